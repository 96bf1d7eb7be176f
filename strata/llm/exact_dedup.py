"""Exact duplicates by merging sorted digest runs in a tree.

Every task turns its documents into a run: one row per digest with the identifier that stays and
the number of copies. Runs then meet in rounds: in each round ``FAN_IN`` neighbouring runs exchange
rows so that equal digests fall to the same task, which merges them and keeps the winning
identifier. After logarithmically many rounds one run is left that covers the table. A
text that makes up a third of all rows is one row per run from the start, so it never gathers in one task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import numbered, staged
from strata.session import passing_steps

FAN_IN = 8


def normalized(text: Column) -> Column:
    """A-Z lower-cased and nothing else changed; null becomes empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def merge_runs(digests: DataFrame, last: bool = True) -> DataFrame:
    """Merge runs (run, digest, length, doc_id, row) into one row per text.

    Returns digest, length, ``stays`` (the doc_id and row that stay) and ``group_size``.
    The byte length goes with the digest at every level as a second check that texts are equal.
    """
    best = F.max if last else F.min
    key = ["run", "digest", "length"]
    known = (F.col("doc_id").isNull() != F.lit(last)).alias("known")  # null ids lose in both orders
    runs = digests.groupBy(*key).agg(best(F.struct(known, "doc_id", "row")).alias("stays"), F.count("*").alias("group_size"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        runs = runs.groupBy(*key).agg(best("stays").alias("stays"), F.sum("group_size").alias("group_size"))
        left = -(-left // FAN_IN)
    return runs.drop("run")


def find_copies(docs: DataFrame, last: bool = True, id_column: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest id stays (``last=False``: the smallest); null ids lose
    against others, and of rows that repeat an id one stays. ``row`` names a column that numbers
    the rows, which the result then has too. Other columns are not looked at.
    """
    plain = normalized(F.col(text))
    digests = docs.select(
        F.col(id_column).alias("doc_id"), F.unhex(F.sha2(plain, 256)).alias("digest"), F.octet_length(plain).alias("length"),
        F.spark_partition_id().alias("run"), (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
    )
    digests = staged(digests, "digests")
    copied = staged(merge_runs(digests, last).where("group_size > 1"), "copies")
    out = digests.join(copied, ["digest", "length"], "left")
    return out.select(
        "doc_id",
        F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("stays").isNull() | (F.col("stays.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *([F.col("row").alias(row)] if row else []),
    )


def drop_copies(docs: DataFrame, last: bool = True, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept. Ids may repeat or be null."""
    rows, row = numbered(docs)
    with passing_steps(docs.sparkSession):
        gone = staged(find_copies(rows, last, id_column, text, row).where(~F.col("kept")).select(row), "dropped", lasting=True)
    return rows.join(gone, row, "left_anti").drop(row)
