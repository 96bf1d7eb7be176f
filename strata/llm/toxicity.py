"""Severity of toxic language by cumulative-link ordinal regression.

Documents get grades from 0 (clean) upwards. One weight vector over sparse text features serves all grades; only
the thresholds between neighbouring grades differ: P(grade > k) = logistic(score - threshold k). The
features are hashed word beginnings, so inflected and derived forms of a word share weights.
A penalty on absolute weights leaves few of them other than zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.words import Words, slices, split_words

#: Labelled documents that the model is fitted on, at most.
FIT_ROWS = 8_000
BUCKETS = 1 << 18
BEGINNINGS = (4, 6)
LEAST_DOCS = 5


def beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and feature numbers of all word beginnings of 4 and 6 bytes, A-Z lower-cased."""
    words = split_words(texts, lower=True)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    rows, features = [], []
    for size in BEGINNINGS:
        long = words.ends - words.starts >= size
        starts = words.starts[long]
        codes = Words(words.data, starts, starts + size, words.first).hashes() if len(starts) else np.zeros(0, np.uint64)
        rows.append(owner[long])
        features.append((codes % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


@dataclass
class OrdinalModel:
    """Shared feature weights and rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and threshold k (column)."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - self.thresholds, -30, 30)))


def fit_ordinal(rows: np.ndarray, features: np.ndarray, counts: np.ndarray, grades: np.ndarray, penalty: float = 2e-4, steps: int = 300) -> OrdinalModel:
    """Maximum likelihood with an absolute penalty, by accelerated proximal gradient steps.

    ``rows``, ``features`` and ``counts`` are the entries of a sparse matrix, ``grades`` the grade of each row.
    """
    size, top = len(grades), int(grades.max(initial=0))
    known, columns = np.unique(features, return_inverse=True)
    share = [np.mean(grades > k) for k in range(top)]
    thresholds = np.array([np.log((1 - s) / s) for s in share])
    weights = np.zeros(len(known))
    weights_ahead, thresholds_ahead, pace = weights, thresholds, 1.0
    # the steepest curvature is at most a quarter of the largest squared row norm, seen here per column
    scale = np.maximum(np.bincount(columns, counts**2, minlength=len(known)), 1) / size
    reach = np.max(np.bincount(rows, counts**0, minlength=size)) if len(rows) else 1
    step = 4 / (scale * min(reach, 50.0) * max(top, 1))
    for _ in range(steps):
        score = np.bincount(rows, weights_ahead[columns] * counts, minlength=size)
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds_ahead, -30, 30)))
        chance = -np.diff(np.concatenate((np.ones((size, 1)), above, np.zeros((size, 1))), axis=1), axis=1)[np.arange(size), grades]
        slopes = np.concatenate((np.zeros((size, 1)), above * (1 - above), np.zeros((size, 1))), axis=1)
        low, high = slopes[np.arange(size), grades], slopes[np.arange(size), grades + 1]
        chance = np.maximum(chance, 1e-9)
        pull = (high - low) / chance / size  # of the loss, by score
        moved = weights_ahead - step * np.bincount(columns, pull[rows] * counts, minlength=len(known))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        by_threshold = np.array([np.sum((low / chance)[grades == k + 1]) - np.sum((high / chance)[grades == k]) for k in range(top)]) / size
        shifted = np.maximum.accumulate(thresholds_ahead - by_threshold + 1e-3 * np.arange(top))
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        weights_ahead, thresholds_ahead = moved + (pace - 1) / faster * (moved - weights), shifted + (pace - 1) / faster * (shifted - thresholds)
        thresholds_ahead = np.maximum.accumulate(thresholds_ahead)
        weights, thresholds, pace = moved, shifted, faster
    full = np.zeros(BUCKETS)
    full[known] = weights
    return OrdinalModel(full, thresholds)


def grades_of(rows: np.ndarray, features: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Refine labels 0 and 1 to grades 0 to 3 by how much telltale language a toxic document holds.

    Telltale features are those seen almost only in toxic documents. Grade 2 has more than the
    median of them, grade 3 more than nine in ten toxic documents have.
    """
    seen = np.bincount(features, minlength=BUCKETS)
    bad = np.bincount(features[toxic[rows] > 0], minlength=BUCKETS)
    telltale = (bad >= LEAST_DOCS) & (bad >= 0.9 * seen)
    amount = np.bincount(rows, counts * telltale[features], minlength=len(toxic))
    grades = np.zeros(len(toxic), np.int64)
    if (toxic > 0).any():
        middle, high = np.quantile(amount[toxic > 0], (0.5, 0.9))
        grades[toxic > 0] = (1 + (amount > middle) + (amount > high))[toxic > 0]
    # leave no grade empty in between
    return np.unique(np.append(grades, 0), return_inverse=True)[1][:-1]


def fit_severity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``fit_rows`` labelled documents chosen by hash.

    ``labels`` has doc_id and toxic (0 or 1; null: not labelled). Without toxic labels the model finds nothing toxic.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = staged(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows), "labelled")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, found = beginnings(part.column("text"))
                keys, counts = np.unique(rows * BUCKETS + found, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(part.num_rows + 1) * BUCKETS)
                pack = lambda x: pa.array([x[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pack(keys % BUCKETS), pack(counts)], ["toxic", "features", "counts"])

    table = docs.join(chosen, "doc_id").select(F.col("toxic").cast("int"), "text").mapInArrow(features, "toxic int, features binary, counts binary").toArrow()
    toxic = table.column("toxic").to_numpy()
    if not (toxic > 0).any() or not (toxic <= 0).any():
        return OrdinalModel(np.zeros(BUCKETS), np.array([30.0]))
    packed = table.column("features").to_pylist()
    rows = np.repeat(np.arange(len(toxic)), [len(x) // 4 for x in packed])
    found = np.frombuffer(b"".join(packed), np.int32).astype(np.int64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32).astype(float)
    grades = grades_of(rows, found, counts, toxic)
    often = np.bincount(found, minlength=BUCKETS)[found] >= LEAST_DOCS
    return fit_ordinal(rows[often], found[often], np.log1p(counts[often]), grades)


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, severity, toxic_probability and toxic.

    ``severity`` is the expected grade. ``toxic`` holds when a grade above 0 is likelier than not. A null or empty text
    has no features and gets the severity that the thresholds alone give it, which is close to 0.
    """
    docs = docs.select("doc_id", "text")
    model = fit_severity(docs, labels, fit_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, found = beginnings(part.column("text"))
                telling = model.weights[found] != 0
                keys, counts = np.unique(rows[telling] * BUCKETS + found[telling], return_counts=True)
                scores = np.bincount(keys // BUCKETS, model.weights[keys % BUCKETS] * np.log1p(counts), minlength=part.num_rows)
                above = model.above(scores)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)], ["doc_id", "severity", "toxic_probability", "toxic"])

    schema = docs.select("doc_id", F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic_probability"), F.lit(True).alias("toxic")).schema
    return docs.mapInArrow(score, schema)
