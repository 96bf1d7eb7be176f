"""Bringing written silver and gold tables up to date with a changed source, without a full refresh.

Every table is compared with what it should hold, as a bag of whole rows, so new, corrected and cancelled rows all
show and nothing has to mark them in the source. Digests of rows are summed up per bucket first, and only those of buckets that differ are moved and counted. A table without changes isn't written. One that only gains rows gets them appended.
Where rows must go, only the partitions that held them are replaced, or the whole table if it has none. A run that was cut
off is mended by the next, which compares with whatever it finds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import clean_column_names
from strata.plans.jobs import lake_paths, read_gold_measures, run_all, silver_frames
from strata.plans.measures import MEASURE_TABLES, measures_row
from strata.plans.silver import SILVER_TABLES
from strata.plans.tables import RetailTables
from strata.session import materialize, passing_steps
from strata.sources.landed import Landing
from strata.sources.sinks import DEFAULT_FORMAT, WRITE_OPTIONS, read_table

COPIES = "copies of the row"
BUCKET = "bucket of the row"

#: Buckets that the rows of one table are dealt into.
BUCKETS = 4096


def changed_rows(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows that the two tables don't hold equally often, with how many ``wanted`` has more (negative: fewer)."""
    both = wanted.withColumn(COPIES, F.lit(1)).unionByName(stored.withColumn(COPIES, F.lit(-1)))
    return both.groupBy(*(f"`{c}`" for c in wanted.columns)).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


def _hashed(rows: DataFrame) -> list[Column]:
    """Every value, and whether it is there, as hashes skip NULLs."""
    values = [F.col(f"`{c}`") for c in rows.columns]
    return values + [v.isNull() for v in values]


def _bucket(rows: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*_hashed(rows)), F.lit(BUCKETS)).cast("int")


def _digests(rows: DataFrame, copies: int) -> DataFrame:
    """96 bits for each row, with its bucket and ``copies``."""
    return rows.select(F.xxhash64(*_hashed(rows)).alias("digest"), F.hash(*_hashed(rows)).alias("check"), _bucket(rows).alias("bucket"), F.lit(copies).alias("copies"))


def _differing_buckets(digests: DataFrame) -> DataFrame:
    """Buckets whose rows differ, with how many more ``wanted`` has. Rows are summed up where they are read, so none is moved."""
    signed = {"copies": F.col("copies"), "high": F.shiftright("digest", 32) * F.col("copies"), "low": F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF)) * F.col("copies"), "rest": F.col("check") * F.col("copies").cast("long")}
    sums = digests.groupBy("bucket").agg(*(F.sum(value).alias(name) for name, value in signed.items()))
    return materialize(sums.where("copies != 0 or high != 0 or low != 0 or rest != 0").select("bucket", "copies"), "buckets")


def _count_changes(digests: DataFrame) -> tuple[int, int]:
    """How many rows must go and how many must come. Digests are dealt out first, as hardly any two rows of one task are alike."""
    each = digests.select("digest", "check", "copies").repartition("digest").groupBy("digest", "check").agg(F.sum("copies").alias("copies"))
    more = lambda value: F.coalesce(F.sum(F.greatest(value, F.lit(0))), F.lit(0))
    return tuple(each.agg(more(-F.col("copies")), more(F.col("copies"))).first())


def carry_over(wanted: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = (), counted: bool = True) -> tuple[int, int] | None:
    """Make the table at ``path`` hold the rows of ``wanted``; returns how many rows were taken out and put in.

    ``wanted`` must not read from ``path``. ``partition_by`` names the columns by which the table is laid out in folders. If the numbers aren't
    needed (``counted=False``), a table that has to be written anew as a whole isn't compared row by row, and None is returned.
    """
    spark = wanted.sparkSession
    stored = read_table(spark, path, fmt).select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in wanted.schema))
    digests = _digests(wanted, 1).unionByName(_digests(stored, -1))
    differ = _differing_buckets(digests)
    if differ.isEmpty():
        return 0, 0
    if not counted and not partition_by and not differ.where("copies < 0").isEmpty():
        _write(wanted, path, fmt, "overwrite")
        return None
    removed, added = _count_changes(digests.join(F.broadcast(differ.select("bucket")), "bucket", "left_semi"))
    if removed and not partition_by:
        _write(wanted, path, fmt, "overwrite")
        return removed, added

    within = lambda rows: rows.withColumn(BUCKET, _bucket(rows)).join(F.broadcast(differ.select(F.col("bucket").alias(BUCKET))), BUCKET, "left_semi").drop(BUCKET)
    changes = materialize(changed_rows(within(stored), within(wanted)), "changes")
    if removed:
        rows, replaced = wanted, "static"
        touched = materialize(changes.select(*partition_by).distinct(), "partitions")
        same = lambda other: reduce(Column.__and__, (F.col(f"w.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in partition_by))
        kept = wanted.alias("w").join(touched.alias("t"), same("t"), "left_semi")
        if kept.select(*partition_by).distinct().count() == touched.count():  # a partition left without rows can't be replaced by itself
            rows, replaced = kept, "dynamic"
        _write(rows, path, fmt, "overwrite", partition_by, replaced)
    else:
        rows = changes.withColumn(COPIES, F.explode(F.sequence(F.lit(1), F.col(COPIES).cast("int")))).drop(COPIES)
        _write(rows, path, fmt, "append", partition_by)
    return removed, added


def _write(rows: DataFrame, path: str, fmt: str, mode: str, partition_by: Sequence[str] = (), replaced: str = "static") -> None:
    rows.write.format(fmt).mode(mode).options(**WRITE_OPTIONS.get(fmt, {})).option("partitionOverwriteMode", replaced).partitionBy(*partition_by).save(path)


def apply_source_changes(
    spark: SparkSession, source: str, lake: str, *, layout: str = "parquet", schema_label: str = "dbo", fmt: str = DEFAULT_FORMAT,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Bring the silver and gold tables of ``lake`` to the state of the raw tables in ``source``.

    ``layout`` and ``schema_label`` say how ``source`` holds them, ``partition_by`` how silver and gold tables are laid out. Returns one row: the nine measures read
    from gold afterwards, and removed_rows and added_rows, the rows taken out of and put into silver tables. A changed row counts in both; a second run finds none.
    """
    _, silver_dir, gold = lake_paths(lake)
    frames = silver_frames(RetailTables(spark, Landing(spark, source, layout, schema_label)))
    laid_out = partition_by or {}
    with passing_steps(spark):
        counts = run_all([(lambda n=n: carry_over(frames[n], f"{silver_dir}/{n}", fmt, laid_out.get(n, ()))) for n in SILVER_TABLES])
        typed = {name: read_table(spark, f"{silver_dir}/{name}", fmt) for name in SILVER_TABLES}
        measures = materialize(measures_row(typed["Sales_Data"], typed["Product_Lookup"], typed["Returns_Data"]))
        published = [(lambda n=n: carry_over(clean_column_names(typed[n], "gold"), f"{gold}/{n}", fmt, laid_out.get(n, ()), counted=False)) for n in SILVER_TABLES]
        run_all(published + [(lambda n=n, c=c: carry_over(measures.select(c), f"{gold}/{n}", fmt, counted=False)) for n, c in MEASURE_TABLES.items()])
    removed, added = map(sum, zip(*counts))
    return read_gold_measures(spark, gold, fmt).withColumns({"removed_rows": F.lit(removed).cast("long"), "added_rows": F.lit(added).cast("long")})
