"""Mine hard negatives: rows of another label that score close to an anchor's positives, but not too close.

Scores are exact integer inner products, multiplied by Strassen's recursion on tiles of anchors and candidates. Two passes
over the tiles are needed, since the scores wanted of a negative depend on those of the positives. Each
tile gives a bounded heap per anchor (its best positives) or per anchor and positive (the best rows in the window below it), and heaps of
all tiles are merged by rank.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tiles import Tile, against_all, best_of_each, candidate_tiles, integer_vectors

SCALE = 256
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 16


def _recursive(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return a @ b
    (m, k), n = (x // 2 for x in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = _recursive(a11 + a22, b11 + b22, depth - 1)
    p2 = _recursive(a21 + a22, b11, depth - 1)
    p3 = _recursive(a11, b12 - b22, depth - 1)
    p4 = _recursive(a22, b21 - b11, depth - 1)
    p5 = _recursive(a11 + a12, b22, depth - 1)
    p6 = _recursive(a21 - a11, b11 + b12, depth - 1)
    p7 = _recursive(a12 - a22, b21 + b22, depth - 1)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices, padded with zeros so that every level halves evenly.

    Sums may wrap around 64 bits on the way; the result is exact whenever it fits itself.
    """
    depth = max(0, (min(*a.shape, b.shape[1]) - 1) // leaf).bit_length()
    step = 1 << depth
    pad = lambda x: np.pad(x, [(0, -side % step) for side in x.shape])
    return _recursive(pad(a), pad(b), depth)[: len(a), : b.shape[1]]


def _share(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` % of whole numbers, rounded up or down, without leaving 64 bits."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = SCALE,
    id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each row of ``anchors`` and each of its best positives, the best rows of other labels in a window of scores.

    Components become ``floor(scale * x)``; a score is the integer inner product with the anchor and must fit in 64 bits. Higher scores come first, ties
    by smaller id. An anchor's positives are its first ``positives`` rows of the same label, those with its own id excluded. A negative's score
    must be between the ``window``'s two percentages of the positive's. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Anchors without positives and positives without negatives give no rows. Rows with a null label or a vector that is null or holds a null or
    non-finite component take no part; only vectors of equal length are compared. Repeated rows count each.
    """
    prepared = lambda rows, **others: integer_vectors(rows.where(F.col(label).isNotNull()), id_column, vector, scale, label=F.col(label), **others)
    tiles, shards = candidate_tiles(prepared(vectors))
    asked = prepared(anchors, row=F.monotonically_increasing_id())

    def near(anchor: Tile, tile: Tile) -> list[np.ndarray]:
        scores = strassen(anchor["ints"], tile["ints"].T)
        same = (anchor["label"][:, None] == tile["label"]) & (anchor["id"][:, None] != tile["id"])
        at, found = best_of_each(scores, same, positives)
        return [anchor["row"][at], tile["id"][found], scores[at, found]]

    first = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    best = against_all(asked, tiles, shards, near, "row long, positive_id long, positive_score long")
    best = best.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    best = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("best"))
    # lists in a tile are equally long: a missing positive repeats the last one and is left out again by its count
    filled = lambda field: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get(F.col("best")[field], F.least(i, F.size("best") - 1)))
    paired = asked.join(best, "row").select(*asked.columns, F.size("best").cast("long").alias("count"), filled("positive_id").alias("positive_id"), filled("positive_score").alias("positive_score"))

    def below(anchor: Tile, tile: Tile) -> list[np.ndarray]:
        scores = strassen(anchor["ints"], tile["ints"].T)
        own, wanted = (anchor[c].reshape(len(scores), positives) for c in ("positive_id", "positive_score"))
        low, high = _share(wanted, window[0], True), _share(wanted, window[1], False)
        found = []
        for at, others in enumerate(anchor["label"][:, None] != tile["label"]):
            others = np.flatnonzero(others)
            others = others[np.argsort(-scores[at, others], kind="stable")]
            falling = -scores[at, others]
            for place in range(anchor["count"][at]):
                start = np.searchsorted(falling, -high[at, place])
                end = min(start + negatives, np.searchsorted(falling, -low[at, place], "right"))
                held = others[start:end]
                if len(held):
                    about = (anchor["row"][at], place, anchor["id"][at], own[at, place], wanted[at, place])
                    found.append(np.stack([*(np.full(len(held), x) for x in about), tile["id"][held], scores[at, held]]))
        return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 7

    hits = against_all(paired, tiles, shards, below, "row long, place long, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    each = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    hits = hits.withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= negatives)
    return hits.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
