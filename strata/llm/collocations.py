"""Mine phrases of two or three words that occur together far more often than their parts would suggest.

Texts are cut into pieces at punctuation and line breaks, and a phrase never reaches over a cut. Blocks of text are written once as
codes into a dictionary of their own. Words that occur often enough then get numbers that hold everywhere; rarer words can't be part of a frequent
phrase, so they only interrupt. Each block counts its pairs of numbers in a lossless counting quotient filter, cut by
ranges of quotients; equal ranges of all blocks meet in one task, which merges them and tells each block which of its pairs are frequent.
Only three words whose two pairs are both frequent are then counted the same way. A phrase is one entry per block however frequent
it is, so common words don't gather anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import quotient_filter
from strata.llm.staging import staged
from strata.llm.words import slices, split_words

#: Cut texts into pieces, as do the bytes 0x0A to 0x0D.
PUNCTUATION = b".,;:!?"
BLOCK_TEXT = 1 << 22
#: About so many words of text are counted in one range of quotients.
RANGE_WORDS = 1 << 21
_UNNAMED = "und"
_HALF = np.uint64(32)


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary of the words in ``texts`` (A-Z lower-cased), their counts, and all words in order as codes; the code after the last word's stands between pieces."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    cuts = np.isin(np.arange(256), [*PUNCTUATION, *range(10, 14)])[data]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(np.where(cuts, np.uint8(32), data)))
    words = split_words(plain, lower=True)
    letters = words.data[(words.data != 32) & (words.data != 9)]
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    coded = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.min_scalar_type(len(coded.dictionary)))
    passed = np.append(0, np.cumsum(cuts))
    apart = passed[words.starts[1:]] != passed[words.ends[:-1]]
    borders = words.first[1:-1]
    apart[borders[(borders > 0) & (borders < len(codes))] - 1] = True
    return coded.dictionary, np.bincount(codes, minlength=len(coded.dictionary)), np.insert(codes, np.flatnonzero(apart) + 1, len(coded.dictionary))


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts in one language: dictionary, counts and codes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BLOCK_TEXT):
                for lang in part.column("lang").unique():
                    words, counts, codes = coded_words(part.filter(pa.compute.equal(part.column("lang"), lang)).column("text"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()]), pa.array([words.to_pylist()], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary())],
                        ["lang", "words", "counts", "codes"],
                    )

    return docs.mapInArrow(cut, "lang string, words array<string>, counts array<long>, codes binary").withColumn("block", F.monotonically_increasing_id())


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with a dense ``id`` from 1 on: its place in its partition after the words of the partitions before."""
    words = staged(words.withColumn("at", F.monotonically_increasing_id()), "vocabulary")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = words.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return words.withColumn("part", part).join(starts, "part").select("lang", "word", "f", (F.col("start") + place + 1).alias("id"))


def _numbers(codes: bytes, size: int, known: pa.StructScalar) -> np.ndarray:
    """A block's words as numbers, 0 for rare words and between pieces."""
    ids = np.zeros(size + 1, np.uint64)
    ids[known.values.field("code").to_numpy()] = known.values.field("id").to_numpy()
    return ids[np.frombuffer(codes, np.min_scalar_type(size))]


def _count_phrases(parts: int):
    """Count phrases in each block and emit its filter by range of quotients: pairs of words, or triples if it is known which pairs are frequent."""

    def pairs_of(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        return starts, *np.unique(ids[starts] << _HALF | ids[starts + 1], return_inverse=True, return_counts=True)

    def triples_of(ids: np.ndarray, frequent: list[dict]) -> quotient_filter.Filter:
        starts, pairs, which, counts = pairs_of(ids)
        good = np.zeros(len(pairs), bool)
        for (_, entries), bits in zip(quotient_filter.ranges(quotient_filter.filled(pairs, np.zeros_like(pairs), counts), parts), frequent):
            held = np.unpackbits(np.frombuffer(bits["bits"], np.uint8), count=len(entries.counts)).astype(bool)
            good[np.searchsorted(pairs, quotient_filter.keys(entries)[0][held])] = True
        good = np.flatnonzero(good[which])
        good = good[np.append(starts[good[1:]] == starts[good[:-1]] + 1, False)[: len(good)]]  # the next pair is frequent, too
        triples, counts = np.unique(which[good].astype(np.uint64) << _HALF | ids[starts[good] + 2], return_counts=True)
        return quotient_filter.filled(pairs[triples >> _HALF], triples & np.uint64(0xFFFFFFFF), counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (block, codes, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("block", "codes", "size")))):
                ids = _numbers(codes, size, batch.column("known")[at])
                if "frequent" in batch.schema.names:
                    found = triples_of(ids, batch.column("frequent")[at].as_py())
                else:
                    _, pairs, _, counts = pairs_of(ids)
                    found = quotient_filter.filled(pairs, np.zeros_like(pairs), counts)
                rows = [(part, block, *quotient_filter.stored(entries)) for part, entries in quotient_filter.ranges(found, parts)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), *[pa.binary()] * 3))], ["part", "block", "gaps", "remainders", "counts"])

    return count


def _merge_filters(least: int):
    """Merge the filters of each range, which come one after the other.

    Emits the phrases found at least ``least`` times, and for each block a bit per entry that tells whether it is one of them. A range holds about
    ``RANGE_WORDS`` entries of all blocks together.
    """

    def merge(part: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        found, totals = quotient_filter.merged([quotient_filter.loaded(*stored) for _, *stored in held])
        found = quotient_filter.Filter(*(column[found.counts >= least] for column in found))
        pairs, thirds = quotient_filter.keys(found)
        phrases = [pa.array(c.astype(np.int64)) for c in (pairs >> _HALF, pairs & np.uint64(0xFFFFFFFF), thirds, found.counts)]
        answers = [pa.array([block for block, *_ in held], pa.int64()), pa.array([part] * len(held), pa.int64()), pa.array([np.packbits(x >= least).tobytes() for x in totals], pa.binary())]
        names, kinds = ["w1", "w2", "w3", "f", "block", "part", "bits"], [*[pa.int64()] * 6, pa.binary()]
        for columns in ([*phrases, *(pa.nulls(len(thirds), k) for k in kinds[4:])], [*(pa.nulls(len(held), k) for k in kinds[:4]), *answers]):
            yield pa.RecordBatch.from_arrays(columns, names)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            for part, *entries in zip(*(batch.column(c).to_pylist() for c in ("part", "block", "gaps", "remainders", "counts"))):
                if held and part != last:
                    yield from merge(last, held)
                    held = []
                last = part
                held.append(tuple(entries))
        if held:
            yield from merge(last, held)

    return split


def _frequent(blocks: DataFrame, parts: int, least: int, label: str) -> DataFrame:
    """Count the phrases of all blocks: rows with w1, w2, w3 and f, and rows that answer a block."""
    filters = blocks.mapInArrow(_count_phrases(parts), "part long, block long, gaps binary, remainders binary, counts binary")
    merged = filters.repartition("part").sortWithinPartitions("part").mapInArrow(_merge_filters(least), "w1 long, w2 long, w3 long, f long, block long, part long, bits binary")
    return staged(merged, label)


def _score(a: str, left: str, right: str, cut: int) -> Column:
    """Score of one cut with what it rests on, comparable so that the lowest score and then the first cut is the least."""
    exact = f"cast(1000000 as decimal(7,0)) * cast({a} as decimal(19,0)) * cast({a} as decimal(19,0)) div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0)))"
    return F.struct(F.expr(exact).alias("score"), F.lit(cut).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(
    docs: DataFrame, least: int = 10, covered: tuple[int, int] = (1, 2), top: int = 2_000, text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts all occurrences of the phrase, at least ``least``, and ``n`` all words of the language. Cutting a phrase in two gives ``l`` and ``r``, the counts
    of both parts, and the score a² / (l r) in millionths, rounded down; the lowest-scoring cut counts, the first among equals. A phrase is left out when a
    frequent longer one contains it and has at least the fraction ``covered`` of its occurrences. Order: score and ``a`` descending, then the
    phrase in byte order. A-Z are lower-cased. A null text is empty, a null language ``und``; documents without words add nothing. Rows
    count each, however often they repeat. There may be up to 2**32 words with ``least`` occurrences.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(_UNNAMED)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = staged(_blocks(docs), "blocks")
    totals = staged(blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")), "totals")
    parts = max(1, (totals.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS)

    met = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "x")).select("block", "lang", "code", "x.*").withColumnRenamed("words", "word")
    words = staged(_numbered(met.groupBy("lang", "word").agg(F.sum("counts").alias("f")).where(F.col("f") >= least)), "words")
    known = staged(met.join(words, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("known")), "known")
    coded = blocks.select("block", "codes", F.size("words").alias("size")).join(known, "block")
    pairs = _frequent(coded, parts, least, "pairs")
    answers = pairs.where("bits is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias("frequent"))
    triples = _frequent(coded.join(answers, "block"), parts, least, "triples").where("f is not null").select("w1", "w2", "w3", "f")
    pairs = pairs.where("f is not null").select("w1", "w2", "f")

    inside = triples.select("f", F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("x")).groupBy("x.w1", "x.w2").agg(F.max("f").alias("longer"))
    kept = pairs.join(inside, ["w1", "w2"], "left").where(F.col("longer").isNull() | (F.col("longer") * covered[1] < F.col("f") * covered[0]))
    count = lambda name: words.select(F.col("id").alias(name), F.col("f").alias(f"f_{name}"))
    two = kept.join(count("w1"), "w1").join(count("w2"), "w2").select("w1", "w2", F.lit(None).cast("long").alias("w3"), "f", _score("f", "f_w1", "f_w2", 1).alias("x"))
    three = triples.join(pairs.withColumnRenamed("f", "f_first"), ["w1", "w2"]).join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f_last")), ["w2", "w3"])
    three = three.join(count("w1"), "w1").join(count("w3"), "w3")
    three = three.select("w1", "w2", "w3", "f", F.least(_score("f", "f_w1", "f_last", 1), _score("f", "f_first", "f_w3", 2)).alias("x"))

    # all that share the last place are kept until their words are known, which settle the order
    scored = two.unionByName(three).join(words.select("lang", F.col("id").alias("w1")), "w1")
    order = [F.desc("x.score"), F.desc("f")]
    scored = staged(scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top), "scored")
    spelled = scored
    for name in ("w1", "w2", "w3"):
        spelled = spelled.join(words.select(F.col("id").alias(name), F.col("word").alias(f"word_{name}")), name, "left")
    spelled = spelled.withColumn("phrase", F.concat_ws(" ", "word_w1", "word_w2", "word_w3"))
    spelled = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    return spelled.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "x.l", "x.r", "n", "x.score")
