"""Approximate nearest neighbours by inner product over robustly pruned graphs.

Distinct vectors are dealt over shards, which grow with the table, so that a query has fewer of them to visit. Each shard builds a directed graph after
DiskANN's Vamana: greedy searches for every vector propose neighbours, and relaxed pruning drops a candidate that a closer
neighbour already covers, which keeps short and long edges. Queries then walk each shard's graph with a
beam, and their best finds are merged. All searches of a block advance together in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged

#: Rows of a shard in a table of that size; eight times the rows double it.
SHARD_ROWS = 4_096
DEGREE = 32
BEAM = 64
#: Beam of a query: wider than that of building, which costs far more.
QUERY_BEAM = 128
RELAX = 1.2
QUERY_BLOCK = 512
#: Unexpanded candidates that a search follows in one step.
STEP = 4


def inner_product(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.einsum("qnd,qd->qn", points, queries)


def closeness(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Minus the squared distance, taken from differences so that it stays exact among vectors that are nearly equal."""
    apart = points - queries[:, None]
    return -np.einsum("qnd,qnd->qn", apart, apart)


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int, similarity: Callable[[np.ndarray, np.ndarray], np.ndarray] = inner_product,
) -> tuple[np.ndarray, np.ndarray]:
    """Places and similarities of the best ``beam`` vectors found for each query, best first; -1 where there are fewer.

    ``edges`` has the out-neighbours of each vector, -1 for none. Search stops when all in the beam have been expanded.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, -1] = True  # the place of -1
    found = np.tile(entries, (count, 1))
    seen[:, entries] = True
    near = similarity(vectors[found], queries)
    done = np.zeros(found.shape, bool)
    while True:
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        found, near, done = found[rows, order], near[rows, order], done[rows, order]
        waiting = np.where(done | (found < 0), np.inf, np.arange(found.shape[1]))
        if np.isinf(waiting.min()):
            return found, near
        step = np.argsort(waiting, axis=1, kind="stable")[:, :STEP]
        open_ = ~np.isinf(waiting[rows, step])
        done[rows, step] = True
        new = np.where(open_[:, :, None], edges[found[rows, step]], -1).reshape(count, -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        close = np.where(new < 0, -np.inf, similarity(vectors[new], queries))
        found, near = np.concatenate((found, new), axis=1), np.concatenate((near, close), axis=1)
        done = np.concatenate((done, new < 0), axis=1)


def prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, relax: float, degree: int) -> np.ndarray:
    """Diverse neighbours for the vectors at ``own``: nearest first, dropping what a chosen one covers.

    A candidate is covered when ``relax`` times its distance from a chosen neighbour is at most its distance from the vector itself.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    points = vectors[candidates] - vectors[own][:, None]  # seen from the vector itself, so rounding is small against its distances
    apart = np.where(candidates < 0, np.inf, np.einsum("qnd,qnd->qn", points, points))
    order = np.argsort(apart, axis=1, kind="stable")
    rows = np.arange(len(own))
    candidates, apart, points = candidates[rows[:, None], order], apart[rows[:, None], order], points[rows[:, None], order]
    between = apart[:, :, None] + apart[:, None] - 2 * points @ points.transpose(0, 2, 1)
    alive, chosen = ~np.isinf(apart), np.full((len(own), degree), -1)
    for place in range(degree):
        best = np.argmax(alive, axis=1)
        some = alive[rows, best]
        if not some.any():
            break
        chosen[some, place] = candidates[rows, best][some]
        alive &= relax**2 * between[rows, best] > apart
        alive[rows, best] = False
    return chosen


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX, block: int = 256) -> np.ndarray:
    """Out-neighbours of each vector, -1 for none."""
    size, random = len(vectors), np.random.default_rng(0)
    edges = random.integers(0, size, (size, degree))
    edges[edges == np.arange(size)[:, None]] = -1
    for own in np.array_split(random.permutation(size), -(-size // block)):
        met, _ = beam_search(vectors, edges, entry_points(vectors), vectors[own], beam, closeness)
        edges[own] = prune(vectors, own, np.concatenate((met, edges[own]), axis=1), relax, degree)
        # neighbours point back, and those with too many edges are pruned again
        source, target = np.repeat(own, degree), edges[own].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        hit, start, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(hit), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(hit)), count), np.arange(len(target)) - np.repeat(start, count)] = source
        for low in range(0, len(hit), block):
            part = slice(low, low + block)
            edges[hit[part]] = prune(vectors, hit[part], np.concatenate((edges[hit[part]], back[part]), axis=1), relax, degree)
    return edges


def entry_points(vectors: np.ndarray, count: int = 16) -> np.ndarray:
    """The vector nearest the middle, and some spread over the shard; all of a shard that fits into a beam."""
    if len(vectors) <= BEAM:
        return np.arange(len(vectors))
    middle = int(np.argmax(vectors @ vectors.mean(axis=0)))
    return np.unique(np.append(np.linspace(0, len(vectors) - 1, count).astype(np.int64), middle))


def _unit(stored: pd.Series, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so the largest inner product is the nearest."""
    vectors = np.stack([np.frombuffer(x, np.float64) for x in stored]) / longest
    rest = np.sqrt(np.maximum(0, 1 - np.sum(vectors**2, axis=1, keepdims=True)))
    return np.concatenate((vectors, rest), axis=1)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = QUERY_BEAM, shard_rows: int | None = None, id_column: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, itself excluded by id.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go to the smaller id. If there are fewer candidates, all are
    returned. Rows whose vector is null, empty, zero, or holds nulls or non-finite numbers take no part, as query or candidate. Only vectors of
    equal length are compared. Equal vectors are searched once, and of each the ``k + 1`` smallest ids are kept, which are all that an answer can need. Rows that repeat
    an id and its vector are candidates each but ask once.
    """
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)

    def told_apart(rows: DataFrame) -> DataFrame:
        rows = rows.where(fine).select(F.col(id_column).cast("long").alias("id"), F.transform(parts, lambda x: x + F.lit(0.0)).alias("v"))
        return rows.withColumn("same", F.xxhash64("v")).withColumn("check", F.hash("v"))

    key = ["same", "check"]
    first = Window.partitionBy(*key).orderBy("id")
    copies = staged(told_apart(vectors).withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1), "copies")
    distinct = copies.where("copy = 1").withColumn("size", F.size("v"))
    count, longest = distinct.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    shard_rows = shard_rows or SHARD_ROWS * max(1, count / SHARD_ROWS) ** (1 / 3)
    shards, longest = max(1, round(count / shard_rows)), (longest or 1.0) * (1 + 1e-9)

    def index(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for size, alike in group.groupby("size"):
            stored = [np.asarray(v, np.float64).tobytes() for v in alike["v"]]
            edges = build_graph(_unit(pd.Series(stored), longest))
            rows.append((size, alike["shard"].iloc[0], *(alike[c].to_numpy(np.int64).tobytes() for c in key), b"".join(stored), edges.astype(np.int32).tobytes()))
        return pd.DataFrame(rows, columns=["size", "shard", *key, "vectors", "edges"])

    # each shard is a partition of its own, here and when it is searched
    distinct = distinct.withColumn("shard", F.pmod("same", F.lit(shards)).cast("int"))
    distinct = distinct.select("size", "shard", "v", *key).repartitionById(shards, F.col("shard"))
    graphs = distinct.groupBy("shard").applyInPandas(index, "size int, shard int, same binary, check binary, vectors binary, edges binary")
    graphs = staged(graphs, "graphs")

    asked = staged(told_apart(queries), "queries")
    each = asked.groupBy(*key).agg(F.first("v").alias("v")).withColumn("size", F.size("v"))
    each = each.withColumn("block", F.pmod("check", F.lit(max(1, asked.count() // QUERY_BLOCK))).cast("int"))
    blocks = each.groupBy(F.col("size").alias("asked_size"), "block").agg(F.collect_list(F.struct(*key, "v")).alias("asked"))
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for graph in table.itertuples(index=False):
                if graph.size != graph.asked_size:
                    continue
                stored = np.frombuffer(graph.vectors, np.float64).reshape(-1, graph.size)
                unit = _unit(pd.Series([x.tobytes() for x in stored]), longest)
                wanted = np.stack([np.asarray(q["v"], np.float64) for q in graph.asked])
                lengths = np.linalg.norm(wanted, axis=1, keepdims=True)
                turned = np.concatenate((wanted / lengths, np.zeros((len(wanted), 1))), axis=1)
                found, _ = beam_search(unit, np.frombuffer(graph.edges, np.int32).reshape(len(stored), -1), entry_points(unit), turned, beam)
                scores = np.where(found < 0, -np.inf, np.einsum("qnd,qd->qn", stored[found], wanted))
                # all that score as well as the last one needed stay, as ids settle ties once the shards are merged
                least = np.partition(scores, -k - 1, axis=1)[:, -k - 1, None] if scores.shape[1] > k + 1 else -np.inf
                rows, at = np.nonzero((found >= 0) & (scores >= least))
                places, scores = found[rows, at], scores[rows, at]
                same, check = np.frombuffer(graph.same, np.int64), np.frombuffer(graph.check, np.int64)
                yield pd.DataFrame({
                    "q_same": np.array([q["same"] for q in graph.asked])[rows], "q_check": np.array([q["check"] for q in graph.asked])[rows],
                    "same": same[places], "check": check[places], "score": scores,
                })

    hits = blocks.repartitionById(shards, F.col("shard")).join(graphs.repartitionById(shards, F.col("shard")), "shard").mapInPandas(search, "q_same long, q_check int, same long, check int, score double")
    best = Window.partitionBy("q_same", "q_check").orderBy(F.desc("score"), "id")
    hits = hits.join(copies.select(*key, "id"), key).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    hits = staged(hits.select(F.col("q_same").alias("same"), F.col("q_check").alias("check"), F.col("id").alias("vec_id"), "score"), "hits")
    ranked = Window.partitionBy("query_id", "same", "check").orderBy(F.desc("score"), "vec_id")
    answers = asked.select(F.col("id").alias("query_id"), *key).distinct().join(hits, key).where("not (vec_id <=> query_id)")
    return answers.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
