"""Intermediate tables that cut a plan in two.

An intermediate result that later steps read more than once is written as Parquet under the folder
the cluster names in ``spark.checkpoint.dir``. Executors can then be lost without recomputing what
came before, and both sides of a following join are plain shuffles, which Spark's adaptive
execution can split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


def staged(df: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to shared scratch storage and return a frame that reads it back."""
    return materialize(df, label, lasting)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number that tells its rows apart, whatever their ids, and the name of that column, which is new to ``df``.

    The numbers stay the same however often the result is read, so decisions about a row can be joined back. Rows
    of a table in files get the place of their file in the sorted list of files and their own place in it. Anything else is written once with its numbers.
    """
    name = "_row"
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    if df._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        return staged(df.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
    place = df.metadataColumn("_metadata")
    files = df.select(place["file_path"].alias("file")).distinct()
    files = staged(files.withColumn("number", F.row_number().over(Window.orderBy("file"))), "files")
    rows = df.select(*(F.col(f"`{c}`") for c in df.columns), place["file_path"].alias(f"{name}file"), place["row_index"].alias(f"{name}index"))
    number = F.shiftleft(F.col("number").cast("long"), 40) + F.col(f"{name}index")
    return rows.join(files, rows[f"{name}file"] == files["file"]).select(*(rows[f"`{c}`"] for c in df.columns), number.alias(name)), name
