"""Mix sources to target weights by drawing documents in a random order up to a word budget.

Each document gets a key hashed from its id, or from its text if it has none, so the order is random but the same in every run.
Within a source the keys are cut into equal ranges, small enough for one task each; the words of
whole ranges are summed first, and a running total over the ranges gives every range its starting point.
A running total inside each range then places every document, and the budget cuts the order at
its exact word. A budget above the size of the source starts the order again. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import numbered, staged
from strata.session import passing_steps

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
RANGE_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, n_docs).

    Sources in code point order, null last, take the weights in turn and share the total size by
    them. No target exceeds ``most_repeats`` times its source; what is cut off goes to the others by
    weight. That makes each target the smaller of its limit and its weight times one common level. In
    the order of limit per weight, the level is the highest share that a source would get if all before it were at their limits.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sizes = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", F.col("source_size") * most_repeats)
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = F.max("level").over(everything)
    sizes = sizes.withColumn("level", left / F.sum("weight").over(rest))
    return sizes.withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * level)).drop("weight", "limit", "level")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0,
    id_column: str = "doc_id", source: str = "source", text: str = "text", row: str | None = None,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target and taken.

    ``size`` counts words (0 for a null text) and ``taken`` the words that the mix takes of the
    document, repeats counted: its size times the full passes over its source, plus what the last
    pass reaches. Per source, ``taken`` adds up to the target rounded to whole words. A null source is a
    source of its own. Rows that repeat an id are drawn one by one. An empty table gives an empty result.
    ``row`` names a column that numbers the rows, which the result then has too.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    drawn = staged(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
        F.when(F.col(id_column).isNull(), F.xxhash64(text)).alias("unnamed"), (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
    ), "sizes")
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = staged(source_targets(sources, weights, most_repeats).withColumn("ranges", F.ceil(F.col("n_docs") / RANGE_ROWS)), "targets")

    about = sources.withColumnRenamed("source", "_source")
    drawn = drawn.join(about, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    drawn = drawn.withColumn("key", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), F.col("unnamed")))
    drawn = drawn.withColumn("range", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * F.col("ranges")))
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))

    placed = drawn.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget - passes * F.col("source_size") - begins))
    return placed.select("doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + last).alias("taken"), *([F.col("row").alias(row)] if row else []))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """``docs`` as mixed: each row as many times as the mix takes it, rounded to whole texts.

    Only the one document of a source where its budget ends is rounded. Empty texts, which weigh nothing, stay
    once. Ids may repeat or be null.
    """
    rows, row = numbered(docs)
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    with passing_steps(docs.sparkSession):
        taken = mix_sources(rows, weights, most_repeats, seed, row=row).select(row, times.alias(f"{row}times"))
        taken = staged(taken.where(F.col(f"{row}times") > 0), "times", lasting=True)
    out = rows.join(taken, row)
    return out.withColumn(f"{row}times", F.explode(F.sequence(F.lit(1), f"{row}times"))).select(*docs.columns)
