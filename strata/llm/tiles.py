"""Hold every query vector against every row, a tile of each at a time.

An exhaustive search has to compare all queries with all rows. Both are packed into tiles of integer
vectors; the rows' tiles are dealt evenly over shards, and every query tile visits each shard once. So a
task only ever holds one tile of either side, whatever the tables' sizes, and what it finds
is cut to a few rows per query before the next shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

TILE_ROWS = 2_048
QUERY_ROWS = 256
#: Rows per shard; fewer where that would leave cores idle.
SHARD_ROWS = 1 << 17

Tile = dict[str, np.ndarray]


def integer_vectors(rows: DataFrame, id_column: str, vector: str, scale: int, **others: Column) -> DataFrame:
    """``id``, ``size``, ``ints`` (each component times ``scale``, rounded down) and ``others`` as whole numbers.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    parts = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = F.col(vector).isNotNull() & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ints = F.transform(parts, lambda x: F.floor(x * scale).cast("long"))
    return rows.where(fine).select(F.col(id_column).cast("long").alias("id"), F.size(vector).cast("long").alias("size"), ints.alias("ints"), *(c.cast("long").alias(n) for n, c in others.items()))


def _pack(names: list[str], most: int):
    """Turn rows of numbers and equally long number lists into tiles: one row with the bytes of each column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = pa.Table.from_batches([batch]).filter(pa.array(sizes == size)).sort_by("id").combine_chunks()
                for low in range(0, part.num_rows, most):
                    columns = [part.column(name).slice(low, most).combine_chunks() for name in names]
                    flat = [c.flatten() if pa.types.is_list(c.type) else c for c in columns]
                    yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy(zero_copy_only=False).astype(np.int64).tobytes()], pa.binary()) for c in flat], names)

    return pack


def _tiles(rows: DataFrame, parts: int, most: int) -> DataFrame:
    names = rows.columns
    return rows.repartition(parts).mapInArrow(_pack(names, most), ", ".join(f"{name} binary" for name in names))


def candidate_tiles(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write the rows' tiles, each with the ``shard`` that holds it, and return them with the number of shards."""
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-count // SHARD_ROWS), min(-(-count // TILE_ROWS), 2 * cores))
    dealt = _tiles(rows, shards, TILE_ROWS).withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(shards)))
    return staged(dealt, "tiles"), shards


def against_all(queries: DataFrame, tiles: DataFrame, shards: int, compare: Callable[[Tile, Tile], list[np.ndarray]], schema: str) -> DataFrame:
    """What ``compare`` finds between every tile of ``queries`` and every one of ``tiles`` with equally long vectors.

    ``compare`` gets both tiles as arrays by column name, with ``ints`` as a matrix, and returns one array per column of ``schema``.
    """
    asked = _tiles(queries, max(1, -(-queries.count() // QUERY_ROWS)), QUERY_ROWS)
    asked = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    names = [part.split()[0] for part in schema.split(",")]

    def unpacked(row: dict, columns: list[str], prefix: str) -> Tile:
        found = {c: np.frombuffer(row[prefix + c], np.int64) for c in columns}
        count = len(found["id"])
        return {c: x if len(x) == count and c != "ints" else x.reshape(count, -1 if len(x) else 0) for c, x in found.items()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [c for c in batch.schema.names if c != "shard" and not c.startswith("q_")]
            others = [c[2:] for c in batch.schema.names if c.startswith("q_")]
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                query, tile = unpacked(row, others, "q_"), unpacked(row, own, "")
                if query["size"][0] == tile["size"][0]:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compare(query, tile)], names)

    pairs = asked.repartitionById(shards, F.col("shard")).join(tiles.repartitionById(shards, F.col("shard")), "shard")
    return pairs.mapInArrow(visit, schema)


def best_of_each(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` largest allowed scores of each row, the leftmost first among equals."""
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        allowed = allowed & (scores >= least)
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept]
