"""Exact top-k search by inner product, accumulating scores term by term.

A component number is a term, and the rows with a non-zero component there form its postings. Every
non-zero component of a query scatters its weight times the postings into a dense array of scores, one per row of the tile.
A partial sort then selects each query's best rows of the tile, and the best of all tiles are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tiles import Tile, against_all, best_of_each, candidate_tiles, integer_vectors

SCALE = 256


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of each query with each row, one term after the other."""
    postings = []
    for weights in rows.T:
        posted = np.flatnonzero(weights)
        full = len(posted) == len(rows)
        postings.append((slice(None) if full else posted, np.ascontiguousarray(weights if full else weights[posted])))
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for query, found in zip(queries, scores):
        for term in np.flatnonzero(query).tolist():
            posted, weights = postings[term]
            found[posted] += query[term] * weights
    return scores


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = SCALE, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest score for each row of ``queries``, rows with the query's id excluded.

    Components become ``floor(scale * x)`` and scores are exact integer inner products, which must fit in 64 bits. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller id. If there are fewer candidates, all are returned. Vectors that are null or hold a
    null or non-finite component take no part; only vectors of equal length are compared. Repeated rows count each, as candidates and as queries.
    """
    tiles, shards = candidate_tiles(integer_vectors(vectors, id_column, vector, scale))

    def compare(query: Tile, tile: Tile) -> list[np.ndarray]:
        scores = accumulate(query["ints"], tile["ints"])
        asked, found = best_of_each(scores, query["id"][:, None] != tile["id"], k)
        return [query["row"][asked], query["id"][asked], tile["id"][found], scores[asked, found]]

    asked = integer_vectors(queries, id_column, vector, scale, row=F.monotonically_increasing_id())
    hits = against_all(asked, tiles, shards, compare, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
