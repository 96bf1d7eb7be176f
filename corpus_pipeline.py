"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize documents.

``run(spark, folder)`` takes ``<folder>/documents.parquet`` through all stages. Each stage is a function of the session, the documents
that the stage before left, and the folder with the other tables. Its result is written as Parquet
under the session's checkpoint folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import drop_copies
from strata.llm.jaccard_join import similar_groups
from strata.llm.mixing import mixed_documents
from strata.llm.piece_codec import encode_pieces
from strata.llm.quality import score_quality
from strata.llm.queries import piece_model
from strata.llm.staging import numbered, staged
from strata.session import passing_steps


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are junk by their text and the record of where they come from."""
    rows, row = numbered(docs)
    with passing_steps(spark):
        scores = score_quality(rows, spark.read.parquet(f"{folder}/labels.parquet"), row=row)
        junk = staged(scores.where(~F.col("keep")).select(row), "junk", lasting=True)
    return rows.join(junk, row, "left_anti").drop(row)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the last of all documents with the same text up to case."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by sharing 80% of their 5-word shingles.

    Documents without an id give way to others of their group; where none has an id, one stays.
    """
    rows, row = numbered(docs)
    with passing_steps(spark):
        groups = similar_groups(rows, id_column=row).select(F.col("doc_id").alias(row), "component_id")
        order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
        ranked = staged(groups.join(rows.select(row, "doc_id"), row).select("component_id", order.alias("order")), "groups")
        first = ranked.groupBy("component_id").agg(F.min("order").alias("first"), F.count("*").alias("rows")).where("rows > 1")
        gone = ranked.join(first, "component_id").where("order != first").select(F.col("order.row").alias(row))
        gone = staged(gone, "dropped", lasting=True)
    return rows.join(gone, row, "left_anti").drop(row)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode whole texts, each followed by the end id."""
    out = encode_pieces(docs, piece_model()).drop("text")
    return out.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality filter", keep_good),
    ("exact dedup", keep_one_copy),
    ("near-duplicate dedup", keep_one_version),
    ("source mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
