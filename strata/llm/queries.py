"""The corpus operators over a folder of tables, one ``<table>.parquet`` each.

Every function takes a session and the folder and covers all rows and whole texts of its table. Where a result would hold
long texts or ids, it carries their SHA-256 digests instead, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import collocations, exact_dedup, exact_search, graph_search, jaccard_join, mixing, piece_codec, quality, substring_dedup, toxicity, url_templates

#: Which sites are wanted: the longest rule that fits a page decides.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the site rule that fits it, and whether to crawl it."""
    return url_templates.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language per document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, words removed because an earlier document has the same 13-word sequence, and a digest of the rest."""
    out = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 in turn takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("source")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 90% of their 3-word shingles."""
    return jaccard_join.similar_groups(_table(spark, folder, "documents"), 3, (9, 10))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text up to A-Z case; the last of each stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good prose, given its text and the record of its source and language."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with an end id and decoded again: number of ids, and digests of the ids and the decoded text."""
    return piece_codec.round_trip_digests(_table(spark, folder, "documents").select("doc_id", "text"), piece_model())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth vector, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return graph_search.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest exact score for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))
