"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``corpus_pipeline.py`` at the top of the
repository chains five of them. ``words`` has the vectorised word splitting and hashing that the
text operators share. Words are runs of characters other than the six ASCII spaces (U+0020 and
U+0009 to U+000D) everywhere in this package.
"""
