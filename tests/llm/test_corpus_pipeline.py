"""Every stage of the corpus pipeline on documents of which several have no id."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from strata.llm.staging import numbered

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(draw: random.Random, n: int = 60) -> str:
    """Made-up text of plain words."""
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, "en", source) for i, text, source in rows], SCHEMA).repartition(3)


def test_quality_filter_drops_junk_without_ids(spark, scratch):
    draw = random.Random(1)
    junk = lambda: " ".join(draw.choice(("|", "BUY!!", "a%%%", "9$9")) for _ in range(60))  # made up for the test
    good, bad = [(i, prose(draw), "s") for i in range(60)], [(100 + i, junk(), "s") for i in range(60)]
    labels = [(r[0], 1) for r in good] + [(r[0], 0) for r in bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    unnamed = [(None, prose(draw), "s") for _ in range(3)]
    docs = table(spark, good + bad + unnamed + [(None, junk(), "s") for _ in range(3)])
    kept = corpus_pipeline.keep_good(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {r[1] for r in good + unnamed}


def test_near_copies_without_ids_go(spark, scratch):
    draw = random.Random(2)
    one, two, three, four = (prose(draw, 100) for _ in range(4))
    rows = [(None, one + " x", "s"), (9, one + " y", "s"), (4, one, "s"), (None, two, "s"), (None, two + " x", "s"), (None, two + " y", "s"), (None, three, "s"), (7, four, "s"), (None, None, "s")]
    kept = corpus_pipeline.keep_one_version(spark, table(spark, rows), scratch).collect()
    assert Counter((r.doc_id, (r.text or "")[:100]) for r in kept) == Counter([(4, one[:100]), (None, two[:100]), (None, three[:100]), (7, four[:100]), (None, "")])


def test_mix_meets_targets_without_ids(spark, scratch):
    draw = random.Random(3)
    docs = table(spark, [(None, prose(draw, 10), source) for source in "ab" for _ in range(30)])
    mixed = corpus_pipeline.mix(spark, docs, scratch).collect()
    assert Counter(r.source for r in mixed) == {"a": 20, "b": 40}  # weights 1 and 2
    assert max(Counter(r.text for r in mixed).values()) == 2


def test_all_texts_without_ids_are_encoded(spark, scratch):
    docs = table(spark, [(None, "one", "s"), (None, "one two", "s"), (None, None, "s"), (1, "one", "s")])
    assert sorted(r.n_tokens > 1 for r in corpus_pipeline.tokenize(spark, docs, scratch).collect()) == [False, True, True, True]


def test_whole_run_keeps_clashing_columns(spark, scratch, monkeypatch):
    draw = random.Random(5)
    texts = [prose(draw, 80) for _ in range(40)]
    rows = [(None if i % 4 == 0 else i, t, "en", "ab"[i % 2], f"mark {i}") for i, t in enumerate(texts)]
    rows += [(None, texts[0], "en", "a", "copy"), (500, texts[1].upper(), "en", "b", "copy"), (501, texts[2] + " x", "en", "a", "copy"), (502, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(1, 40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [s for s in corpus_pipeline.STAGES if s[0] != "source mix"])
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "lang", "source", "_row", "token_ids", "n_tokens"]
    marks = [r["_row"] for r in out.collect()]
    assert len(marks) == 40 and len(set(marks) - {"copy"}) >= 38


def test_rows_are_numbered_alike_on_every_read(spark, scratch):
    spark.range(1000).withColumn("_row", F.lit("x")).repartition(7).write.parquet(f"{scratch}/t")
    rows, name = numbered(spark.read.parquet(f"{scratch}/t"))
    found = {r.id: r[name] for r in rows.collect()}
    assert name == "_row_" and len(set(found.values())) == 1000
    assert {r.id: r[name] for r in rows.where("id % 3 = 0").select(name, "id").collect()} == {i: n for i, n in found.items() if i % 3 == 0}
