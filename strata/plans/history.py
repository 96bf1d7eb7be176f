"""A dated history of a table that is delivered as full snapshots.

Each merged snapshot adds one folder ``merged=<date>`` to the history. It holds the rows of that snapshot, each with the date since which
it has been unchanged, and the rows that ended there. So a merge reads and writes about one snapshot, however long the
history is, and a date that was merged before is left as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.sinks import path_exists, write_table


class SnapshotTooOld(ValueError):
    """A later snapshot was merged before."""


def _merged_dates(spark: SparkSession, path: str) -> list[dt.date]:
    """Dates of all complete merges, in order."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found]
    dates = sorted(dt.date.fromisoformat(n.partition("=")[2]) for n in names if n.startswith("merged="))
    return [d for d in dates if path_exists(spark, f"{path}/merged={d}/_SUCCESS")]


def merge_snapshot(snapshot: DataFrame, path: str, date: dt.date, mode: str = "errorifexists") -> int:
    """Merge the ``snapshot`` of a day into the history at ``path`` and return the number of rows written.

    Rows are compared as a whole: NULL equals NULL and a changed row ends the old one. Rows that repeat in a snapshot count once. Snapshots must come
    in order of date; merging a date again writes nothing. After a merge that was cut off, ``mode="overwrite"`` writes its date anew.
    """
    spark, path = snapshot.sparkSession, path.rstrip("/")
    dates = _merged_dates(spark, path)
    if date in dates:
        return 0
    if dates and date < dates[-1]:
        raise SnapshotTooOld(f"{dates[-1]} is merged already, so {date} can't be")
    new = snapshot.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("here"))
    if dates:
        old = spark.read.parquet(f"{path}/merged={dates[-1]}").where("valid_to is null").drop("valid_to")
        new = new.unionByName(old.withColumn("here", F.lit(False)))
    rows = new.groupBy(*snapshot.columns).agg(F.min("valid_from").alias("valid_from"), F.max("here").alias("here"))
    day = F.lit(date)
    rows = rows.withColumn("valid_from", F.coalesce("valid_from", day)).withColumn("valid_to", F.when(~F.col("here"), day)).drop("here")
    return write_table(rows, f"{path}/merged={date}", mode=mode)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every row with the days on which it began (``valid_from``) and ended (``valid_to``, NULL while it lasts)."""
    path = path.rstrip("/")
    dates = _merged_dates(spark, path)
    rows = spark.read.option("basePath", path).parquet(*(f"{path}/merged={d}" for d in dates))
    return rows.where(F.col("valid_to").isNotNull() | (F.col("merged") == F.lit(dates[-1]))).drop("merged")
