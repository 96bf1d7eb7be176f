"""Order statistics of a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> dict[int, Any]:
    """The exact values at some ranks (from 1) of ``column`` in ascending order, NULLs first.

    Equal values are counted first and the counts dealt over tasks by ranges of values. The totals of the
    ranges tell which of them hold a wanted rank, and only those are sorted. Ranks beyond the last row are missing from the result.
    """
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counted = materialize(counted.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    parts = counted.groupBy("part").agg(F.sum("rows").alias("rows"))
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), "rows")
    wanted = F.filter(F.array(*map(F.lit, ranks)), lambda r: (r > F.col("start")) & (r <= F.col("start") + F.col("rows")))
    held = counted.join(parts.select("part", "start", F.explode(wanted).alias("rank")), "part")
    inside = Window.partitionBy("part", "rank").orderBy(F.col("value").asc_nulls_first())
    reached = held.withColumn("upto", F.col("start") + F.sum("rows").over(inside)).where("upto >= rank")
    found = reached.groupBy("rank").agg(F.min_by(F.struct("value"), "upto").alias("x")).select("rank", "x.value")
    return {row["rank"]: row["value"] for row in found.collect()}
