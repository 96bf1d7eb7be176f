"""Phrase mining against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import collocations, quotient_filter

SCHEMA = "doc_id long, text string, lang string, word string, f string, block string"


def corpus() -> list[tuple]:
    draw = random.Random(2)
    words = [*"abcdefghij", "é", "ß́", "don't", " ", "New", "YORK", "city"]
    texts = [None, "", " \t ", "...", "one", "a b" * 3, "new york city, " * 40, "x" * 5000]
    for _ in range(300):
        run = [draw.choice(words[: draw.choice((3, 17))]) + draw.choice(("", "", "", ".", ",", "!?", "\n", "\r\n")) for _ in range(draw.randrange(40))]
        texts.append(draw.choice((" ", "  ", "\t")).join(run))
    texts += ["new york state . " * 15] + ["a b c"] * 12
    return [(i, t, (None, "en", "en", "de", "und")[i % 5], "clash", "clash", None) for i, t in enumerate(texts)]


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        for phrase, a in f.items():
            longer = [c for p, c in f.items() if len(p) == 3 and c >= least and phrase in (p[:2], p[1:])]
            if len(phrase) > 1 and a >= least and not any(100 * c >= 50 * a for c in longer):
                score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("top, block", [(2_000, 1 << 23), (7, 500)])
def test_equals_brute_force(spark, monkeypatch, top, block):
    monkeypatch.setattr(collocations, "BLOCK_TEXT", block)
    monkeypatch.setattr(collocations, "RANGE_WORDS", block)
    rows = corpus()
    expected = brute_force(rows, 10, top)
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), top=top)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and len(expected) > 20


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 3_000_000_000_001, 3_000_000_000_003, 3_000_000_000_002
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations._score("a", "l", "r", 1).alias("x")).first()
    assert row.x.score == 10**6 * a * a // (l * r)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.collocations(spark.createDataFrame([(1, None, None, "", "", "")], SCHEMA)).collect() == []


def test_filters_lose_nothing():
    draw = np.random.default_rng(1)
    pairs, thirds = draw.integers(0, 2**64, 3000, np.uint64), draw.integers(0, 2**32, 3000).astype(np.uint64)
    pairs[1000:2000], thirds[2000:] = pairs[:1000], 0  # equal pairs with other thirds
    counts = draw.integers(1, 2**40, 3000).astype(np.uint64)
    whole = quotient_filter.filled(pairs, thirds, counts)
    parts = [quotient_filter.loaded(*quotient_filter.stored(x)) for _, x in quotient_filter.ranges(whole, 7)]
    both, counts_of = quotient_filter.merged([*parts, whole])
    assert (np.concatenate(counts_of[:-1]) == 2 * whole.counts).all() and (counts_of[-1] == 2 * whole.counts).all()
    found = dict(zip(zip(*(x.tolist() for x in quotient_filter.keys(both))), both.counts.tolist()))
    assert found == {(p, t): 2 * c for p, t, c in zip(pairs.tolist(), thirds.tolist(), counts.tolist())}
