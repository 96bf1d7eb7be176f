"""Quality classifier that weighs a document's own evidence against the record of its site.

A logistic model reads the shapes of words (``THE!!``, ``a%%%``, lone ``|``) and how often words repeat,
which tell prose from junk in any language. Its evidence is combined with two site
posteriors, for the host and for the path below it. Both are beta-binomial estimates: a
path with few documents is shrunk toward its host and a host toward the whole corpus, by strengths estimated
from how much the sites differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.words import Words, slices, split_words

#: Labelled documents that the model is fitted on, at most; more would hardly change its weights.
FIT_ROWS = 8_000
BUCKETS = 512
WIDTH = BUCKETS + 3

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[ord("a") : ord("z") + 1] = _KINDS[128:] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3


def word_shapes(texts: pa.Array) -> np.ndarray:
    """Per text: root shares of word shapes, of words equal to the last or last but one, and a constant."""
    words = split_words(texts)
    kinds = _KINDS[words.data]
    new = np.append(True, kinds[1:] != kinds[:-1])[: len(kinds)]
    new[words.starts] = True
    at = np.concatenate(([0], np.cumsum(new)))
    shapes = Words(kinds[new], at[words.starts], at[words.ends], words.first).hashes()
    codes, rows, size = words.hashes(), np.repeat(np.arange(len(texts)), words.counts), len(texts)
    out = np.zeros((size, WIDTH))
    out[:, :BUCKETS] = np.bincount(rows * BUCKETS + (shapes % np.uint64(BUCKETS)).astype(np.int64), minlength=size * BUCKETS).reshape(size, BUCKETS)
    for back in (1, 2):
        same = (codes[back:] == codes[:-back]) & (rows[back:] == rows[:-back])
        out[:, BUCKETS + back - 1] = np.bincount(rows[back:][same], minlength=size)
    out = np.sqrt(out / np.maximum(words.counts, 1)[:, None])
    out[:, -1] = 1
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Weights of a ridge logistic model, from at most ``fit_rows`` labelled documents chosen by hash.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad; null: not labelled).
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = staged(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows), "labelled")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shapes = word_shapes(part.column("text")).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array([x.tobytes() for x in shapes], pa.binary())], ["quality", "x"])

    rows = docs.join(chosen, "doc_id").select(F.col("quality").cast("int"), "text").mapInArrow(features, "quality int, x binary").toArrow()
    y = rows.column("quality").to_numpy().astype(float)
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, WIDTH).astype(float)
    weights = np.zeros(WIDTH)
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x.T * (p * (1 - p))) @ x + np.eye(WIDTH)
        weights -= np.linalg.solve(slope, x.T @ (p - y) + weights)
    return weights


def _strength(sites: DataFrame, base: Column) -> float:
    """Documents that the prior of a site counts as, by moments: the less sites differ, the more.

    ``sites`` has ``good`` (expected good documents) and ``n``.
    """
    spread, noise, center = sites.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - base, 2)) / F.sum("n"), F.sum(base * (1 - base)) / F.sum("n"), F.sum(F.col("n") * base * (1 - base)) / F.sum("n"),
    ).first()
    between = max((spread or 0) - (noise or 0), 1e-4)
    return min(max((center or 0) / between - 1, 1.0), 1e4)


def _logit(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(rate / (1 - rate))


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", fit_rows: int = FIT_ROWS, row: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, host, path, evidence, host_rate, path_rate, probability, keep.

    ``host`` and ``path`` name the columns that say where a document comes from; nulls form a site of
    their own. ``evidence`` is the log odds that the text adds to those of its site. A document doesn't count
    toward the record of its own site. A text without words is never kept. Without labels every text has evidence 0.
    ``row`` names a column that numbers the rows, which the result then has too.
    """
    number = [row] if row else []
    docs = docs.select(*number, F.col("doc_id"), F.col("text"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"))
    weights, kept = fit_quality(docs.select("doc_id", "text"), labels, fit_rows), [*number, "doc_id", "host", "path"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shapes = word_shapes(part.column("text"))
                empty = ~shapes[:, :BUCKETS].any(axis=1)
                odds = pa.array(shapes @ weights, mask=empty)
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, odds], [*kept, "odds"])

    schema = docs.select(*kept).withColumn("odds", F.lit(None).cast("double")).schema
    found = staged(docs.mapInArrow(weigh, schema), "evidence")
    good = 1 / (1 + F.exp(-F.col("odds")))
    paths = staged(found.where("odds is not null").groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    base = F.lit(0.5 if total is None else total)
    host_strength = _strength(hosts, base)
    hosts = staged(hosts.select(F.col("host").alias("_host"), F.col("good").alias("host_good"), F.col("n").alias("host_n")), "hosts")
    sites = staged(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"), "sites")
    path_strength = _strength(sites, (F.col("host_good") + host_strength * base) / (F.col("host_n") + host_strength))

    sites = sites.withColumnsRenamed({"host": "_host", "path": "_path"})
    own = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    found = found.join(sites, own, "left").withColumn("self", good)
    host_rate = (F.col("host_good") - F.col("self") + host_strength * base) / (F.col("host_n") - 1 + host_strength)
    path_rate = (F.col("good") - F.col("self") + path_strength * F.col("host_rate")) / (F.col("n") - 1 + path_strength)
    found = found.withColumn("host_rate", host_rate).withColumn("path_rate", path_rate).withColumn("evidence", F.col("odds") - _logit(base))
    found = found.withColumn("probability", F.coalesce(1 / (1 + F.exp(-F.col("evidence") - _logit(F.col("path_rate")))), F.lit(0.0)))
    return found.select("doc_id", "host", "path", "evidence", "host_rate", "path_rate", "probability", (F.col("probability") >= 0.5).alias("keep"), *number)
