"""Remove long word sequences that an earlier document already has, over a compacted de Bruijn graph.

Every run of ``WINDOW`` consecutive words is an edge of the graph. Shuffling the edges one by one would multiply the text,
so they travel as paths: neighbouring edges that share a minimizer (their smallest short word
sequence) stay together in one row, and equal edges meet because they have equal minimizers. Where paths meet, each
edge is traced to the earliest document that has it. Traced pieces whose coordinates continue each other, in the
document and in its source alike, are then joined into long repeated spans without a branch in between.

Minimizers avoid short sequences that very many documents share, so a common phrase gathers no large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shingles import common_codes
from strata.llm.staging import staged
from strata.llm.words import Words, ngram_hashes, ngram_starts, slices, sliding_least, split_words

WINDOW = 13
ANCHOR = 5
#: Bytes of an edge's fingerprint. Edges count as equal when these and the 8 bytes of the minimizer agree.
PRINT = 5


def _anchors(words: Words, codes: np.ndarray, common: np.ndarray, window: int) -> np.ndarray:
    """The smallest short sequence in each window of words; common ones count as large."""
    order = ngram_hashes(codes, ANCHOR) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, order), len(common) - 1)
        order[common[at] == order] |= np.uint64(1 << 63)
    return sliding_least(order, window - ANCHOR + 1)


def paths(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Edges grouped by minimizer: anchor, doc_id, start (word of the first edge) and prints of the edges."""

    def used(texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        starts, _ = ngram_starts(words.first, window)
        if len(starts):
            anchors = _anchors(words, words.hashes(), np.zeros(0, np.uint64), window)[starts]
            yield anchors[np.append(True, anchors[1:] != anchors[:-1])]

    common, _ = common_codes(docs, used)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                starts, counts = ngram_starts(words.first, window)
                if not len(starts):
                    continue
                codes = words.hashes()
                anchors = _anchors(words, codes, common, window)[starts]
                prints = ngram_hashes(codes, window)[starts].view(np.uint8).reshape(-1, 8)[:, :PRINT]
                rows = np.repeat(np.arange(part.num_rows), counts)
                first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])))
                ends = np.append(first, len(starts)).astype(np.int32) * PRINT
                packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(prints))])
                ids = part.column("doc_id").take(pa.array(rows[first]))
                places = (starts[first] - words.first[rows[first]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(anchors[first].view(np.int64)), ids, pa.array(places), packed], ["anchor", "doc_id", "start", "prints"])

    return docs.where("doc_id is not null").mapInArrow(cut, "anchor long, doc_id long, start int, prints binary")


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of paths that an earlier document has. Rows come sorted by anchor, doc_id and start.

    Of an anchor that continues in the next batch, only the earliest place of each edge is kept.
    """
    empty = np.zeros(0, np.int64)
    last, known = None, (empty.astype(np.uint64), empty, empty)  # edges, documents and places of the open anchor
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, ids, starts = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "start"))
        packed = batch.column("prints")
        offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
        new = np.append(anchors[0] != last, anchors[1:] != anchors[:-1])
        group = np.cumsum(new)  # 0: the open anchor goes on
        sizes = np.bincount(group)
        tail = group == group[-1]
        used = np.flatnonzero((sizes[group] > 1) | (group == 0) | tail)
        counts = (np.diff(offsets) // PRINT)[used]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        row = np.repeat(used, counts)
        data = np.frombuffer(packed.buffers()[2], np.uint8)
        prints = np.zeros((len(row), 8), np.uint8)
        prints[:, :PRINT] = data[(offsets[row] + within * PRINT)[:, None] + np.arange(PRINT)]
        held = len(known[0]) if not new[0] else 0
        edges = np.concatenate((known[0][:held], prints.view(np.uint64).ravel()))
        docs, places = np.concatenate((known[1][:held], ids[row])), np.concatenate((known[2][:held], starts[row] + within))
        groups = np.concatenate((np.zeros(held, np.int64), group[row]))
        order = np.lexsort((edges, groups))  # stable: the earliest document stays first
        fresh = np.append(True, (edges[order][1:] != edges[order][:-1]) | (groups[order][1:] != groups[order][:-1]))
        source = np.empty(len(order), np.int64)
        source[order] = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        open_ = order[fresh & (groups[order] == group[-1])]
        last, known = anchors[-1], (edges[open_], docs[open_], places[open_])

        repeated = docs[source] < docs
        repeated[:held] = False
        hit = np.flatnonzero(repeated)
        piece = (docs[hit], places[hit], docs[source[hit]], places[source[hit]])
        begins = np.append(True, (np.diff(hit) != 1) | (np.diff(piece[0]) != 0) | (np.diff(piece[1]) != 1) | (np.diff(piece[2]) != 0) | (np.diff(piece[3]) != 1))[: len(hit)]
        begins = np.flatnonzero(begins)
        lengths = np.diff(np.append(begins, len(hit)))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (piece[0][begins], piece[1][begins], lengths, piece[2][begins], piece[3][begins])], ["doc_id", "start", "edges", "source_id", "source_start"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans that an earlier document has too: doc_id, start, n_words, source_id, source_start.

    ``docs`` has doc_id (long) and text. Each window of ``window`` words that starts in a document with a smaller id is in exactly one
    span, with the smallest such id as its source. Spans of one document may overlap in words where their sources differ.
    """
    pieces = paths(docs.select("doc_id", "text"), window).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    pieces = pieces.mapInArrow(_traced, "doc_id long, start long, edges long, source_id long, source_start long")
    order = Window.partitionBy("doc_id").orderBy("start")
    before = lambda c: F.lag(c).over(order)
    goes_on = (before(F.col("start") + F.col("edges")) == F.col("start")) & (before("source_id") == F.col("source_id")) & (before(F.col("source_start") + F.col("edges")) == F.col("source_start"))
    pieces = pieces.distinct().withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("new").over(order))
    spans = pieces.groupBy("doc_id", "span").agg(F.min("start").alias("start"), (F.sum("edges") + window - 1).alias("n_words"), F.first("source_id").alias("source_id"), F.min("source_start").alias("source_start"))
    return spans.drop("span")


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and ``kept``, the words left, joined by spaces.

    A word goes when a window of ``window`` words around it also starts in a document with a smaller id; windows are
    judged on the input. The first document that has a passage keeps it, and repeats within one document stay. A null text has no words. A row without an id is
    left whole. Different texts must have different ids; whole rows may repeat. Other columns are not looked at.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = staged(repeated_spans(docs, window), "spans")
    of_doc = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n_words").alias("sizes"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc_id, words, starts, sizes in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "starts", "sizes"))):
                    words = (words or "").encode().split()
                    kept = words
                    if starts:
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, starts, 1)
                        np.add.at(change, np.add(starts, sizes), -1)
                        kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                    out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(of_doc, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
