"""Classifiers by held-out accuracy, the codec by the library's own ids, URL rules and neighbours by brute force."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from conftest import data_dir

from strata.llm import graph_search, piece_codec, quality, toxicity, url_templates
from strata.llm.queries import SITE_RULES, piece_model


def test_codec_gives_the_librarys_ids(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=piece_model())
    draw = random.Random(1)
    texts = ["", " ", "  a  b ", "\n\n x", "▁x ▁", "</s> <0x0A>", "a\x00b", "日本語 𝕏", "ab" * 3000 + " c", "=" * 5000]
    texts += ["".join(draw.choice(" ab e\nthing▁é日=-") for _ in range(draw.randint(1, 60))) for _ in range(300)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, None])], "i int, text string, token_ids string")
    out = piece_codec.decode_pieces(piece_codec.encode_pieces(table, piece_model()), piece_model()).collect()
    for row in out:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.token_ids == ids and row.decoded == library.decode(ids)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in piece_codec.round_trip_digests(table.withColumn("kept", table.text), piece_model()).collect():
        ids = library.encode(row.kept or "", add_eos=True)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    fit, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1").withColumnRenamed("doc_id", "id")
    for scores, label, verdict in ((toxicity.score_toxicity(docs, fit), "toxic", "toxic"), (quality.score_quality(docs, fit), "quality", "keep")):
        both = [(r[0], r[1]) for r in scores.join(held, scores["doc_id"] == held["id"]).select(held[label] == 1, scores[verdict]).collect()]
        for truth in (True, False):
            assert np.mean([v == t for t, v in both if t == truth]) > 0.9


def test_models_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "b"), (3, "plain words here", "a", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(9, None, None)], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, labels).collect()} == {1: False, 2: False, 3: False}
    assert {r.doc_id: r.keep for r in quality.score_quality(docs, labels).collect()} == {1: False, 2: False, 3: True}


def test_site_rules(spark):
    urls = [
        ("http://A.Example.org/es/1", "a.example.org", "/es/1", "example.org/es/", "block"), ("https://example.org/en/12?x#y", "example.org", "/en/12", "example.org/en/1", "block"),
        ("x://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"), ("//no", "", "", None, None), (None, "", "", None, None),
        ("http://b.com/de/://c", "b.com", "/de/://c", "com/de/", "block"), ("http://c.org", "c.org", "", None, None), ("http://d.com?/fr/", "d.com", "", None, None),
    ]
    table = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    for row in url_templates.judge_urls(table, SITE_RULES).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def test_branches_with_blocked_labels_are_rejected(spark):
    pages = [(i, f"http://s.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(80)] + [(100 + i, f"http://t.com/x/{i}") for i in range(9)]
    rules = [(f"s.com/de/{i}", "block") for i in (1, 3, 5, 7)] + [("s.com/fr/", "allow")]
    found = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert found[0].template == "/fr/*" and found[2].verdict == "allow"
    assert {found[i].verdict for i in (21, 41, 61)} == {"block"}


def test_deep_and_small_sections_are_found(spark):
    deep = [f"http://s.com/a/b/{i % 7}/c/d/{'bad' if i % 2 else 'good'}/{i}" for i in range(80)]
    wide = [f"http://w.com/{i % 100}/{i}" for i in range(2_000)]
    rules = [(u.removeprefix("http://"), "block" if "bad" in u else "allow") for u in deep[:40]]
    rules += [(u.removeprefix("http://"), "block" if u.split("/")[3] == "7" else "allow") for u in wide[:1_000] if u.split("/")[3] in ("7", "8", "9")]
    pages = spark.createDataFrame(list(enumerate(deep + wide)), "page_id long, url string")
    found = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(80))
    assert all(found[80 + i].verdict == ("block" if i % 100 == 7 else "allow") for i in range(2_000))


def test_equally_near_vectors_come_by_id(spark):
    table = spark.createDataFrame([(i, [float(i == j) for j in range(60)]) for i in range(60)], "vec_id long, embedding array<double>")
    for shard_rows in (None, 9):
        found = graph_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_rows=shard_rows).collect()
        for query in (0, 20, 40):
            assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for i in range(22) if i != query][:20]


def test_no_rows_to_judge_search_or_encode(spark):
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), SITE_RULES).collect() == []
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert graph_search.nearest_neighbours(none, none).collect() == []
    assert piece_codec.round_trip_digests(spark.createDataFrame([], "doc_id long, text string"), piece_model()).collect() == []


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 16)) * draw.uniform(0.5, 2, (900, 1))
    vectors[500:560] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [None] * 16), (1060, [float("nan")] * 16), (1080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in graph_search.nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_rows=300).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, answers in found.items():
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:20]
        answers.sort()
        assert [a[0] for a in answers] == list(range(1, 21))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in answers)
        hits += len({i for _, i, _ in answers} & set(best))
    assert hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("case", ["one very long vector", "near copies"])
def test_neighbours_at_small_distances(spark, case):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(2000, 16))
    if case == "near copies":
        vectors = vectors[0] / np.linalg.norm(vectors[0]) + 0.0001 * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if case == "one very long vector":
        vectors[7] *= 10_000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in graph_search.nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    best = {}
    for i in range(0, 2000, 20):
        order = np.argsort(-(vectors @ vectors[i]), kind="stable")
        best[i] = set(order[order != i][:20].tolist())
    assert np.mean([len(found[i] & best[i]) / 20 for i in best]) >= 0.9
