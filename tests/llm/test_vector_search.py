"""Exhaustive vector searches against brute force on small tables with odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from strata.llm import tiles
from strata.llm.exact_search import accumulate, exact_top_k
from strata.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<float>, label int, row long, shard string, size string, score string"


def table() -> list[tuple]:
    """Made-up vectors: ties, repeated vectors, nulls, non-finite and missing components, and a few of another length."""
    draw = np.random.default_rng(3)
    rows = [[i, [float(x) for x in np.float32(draw.normal(size=6) + (1 if i % 4 else 0))], i % 3] for i in range(90)]
    for i in range(10, 40, 3):
        rows[i][1] = list(rows[10][1])
    rows[5][1], rows[6][1][2], rows[7][1][0], rows[8][1][1], rows[9][2] = None, None, math.nan, math.inf, None
    rows[11][1] = [0.0] * 6
    rows += [[100 + i, [1.0, float(i)], i % 2] for i in range(8)] + [[120, [], 1]]
    return [(*row, 1, "clash", None, "clash") for row in rows]


def whole(rows: list[tuple]) -> list[tuple]:
    return [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def ranked(query: tuple, others: list[tuple]) -> list[tuple]:
    near = [(-sum(a * b for a, b in zip(query[1], v)), i) for i, v, _ in others if i != query[0] and len(v) == len(query[1])]
    return sorted(near)


def same_rows(df, expected: list[tuple]) -> None:
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected)


@pytest.fixture(params=[False, True])
def small_tiles(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(tiles, "TILE_ROWS", 7)
        monkeypatch.setattr(tiles, "QUERY_ROWS", 3)


def test_strassen_and_accumulation_are_exact():
    draw = np.random.default_rng(0)
    for rows, inner, columns in ((1, 1, 1), (17, 5, 33), (100, 33, 70), (40, 64, 129), (20, 0, 20)):
        a, b = draw.integers(-(2**30), 2**30, (rows, inner)), draw.integers(-(2**26), 2**26, (inner, columns))
        assert (strassen(a, b, leaf=4) == a @ b).all()
        a[a % 3 == 0] = 0
        b[b % 2 == 0] = 0
        assert (accumulate(a, b.T) == a @ b).all()


def test_exact_top_k(spark, small_tiles):
    rows = table()
    df = spark.createDataFrame(rows, SCHEMA)
    expected = []
    for query in whole(rows):
        if query[0] % 5 == 0:
            expected += [(query[0], rank, i, -score) for rank, (score, i) in enumerate(ranked(query, whole(rows))[:5], 1)]
    same_rows(exact_top_k(df, df.where("vec_id % 5 = 0")), expected)


def test_hard_negatives(spark, small_tiles):
    rows = table()
    df = spark.createDataFrame(rows, SCHEMA)
    known, expected = [r for r in whole(rows) if r[2] is not None], []
    for anchor in known:
        if anchor[0] % 2 == 0:
            near = ranked(anchor, [r for r in known if r[2] == anchor[2]])[:5]
            far = ranked(anchor, [r for r in known if r[2] != anchor[2]])
            for positive, i in near:
                fit = [(score, j) for score, j in far if 30 * -positive <= 100 * -score <= 90 * -positive][:10]
                expected += [(anchor[0], i, rank, j, -positive, -score) for rank, (score, j) in enumerate(fit, 1)]
    assert len(expected) > 500
    same_rows(hard_negatives(df, df.where("vec_id % 2 = 0")), expected)


def test_repeated_rows_count_each(spark):
    df = spark.createDataFrame([(1, [1.0], 0), (1, [1.0], 0), (2, [2.0], 0), (2, [2.0], 0), (3, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    same_rows(exact_top_k(df, df.where("vec_id = 1"), k=2), [(1, 1, 2, 131072), (1, 2, 2, 131072)] * 2)
    same_rows(hard_negatives(df, df.where("vec_id = 1"), positives=1), [(1, 2, 1, 3, 131072, 65536)] * 2)


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(df, df).collect() == [] == hard_negatives(df, df).collect()
