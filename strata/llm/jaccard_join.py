"""Find documents whose sets of word shingles are nearly the same: an exact size-aware set join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Small and
large sets are joined in different ways, and a cost comparison draws the border between them:

* **Small sets** list every subset that an eligible partner could share with them: those that
  leave out no more members than the threshold allows. Two small sets link exactly when they list a common
  subset that is large enough for both, so one equality join settles them.
* **Large sets** would have too many subsets. Each is cut into parts by ranges of its members' hashes, one part more
  than linked sets can differ in members, and enters an inverted list under each part. Linked sets must have an equal
  part, so they meet in a list. Scanning the lists gives candidate pairs,
  which a bound on how far the sets differ thins out before the full sets are compared: a short bitmap per set tells
  whether an odd or even number of its members falls into each bucket, and each bit that differs takes a member that only one set has.

Equal sets are collapsed first. The members of a common passage spread over all parts, among those of the rest of
the text, so documents that only share a passage don't meet. In each list the
first document is compared with all others; only where that leaves documents of one list in
different groups are the remaining pairs across those groups compared. No link between two groups can be
missed, and a group of thousands of near copies costs one comparison per copy instead of all pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import ceil, comb, exp, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shingles import shingle_sets
from strata.llm.staging import staged
from strata.llm.words import mix, slices
from strata.operators.components import connected_components
from strata.session import passing_steps

#: Reading one entry of an inverted list and checking what it leads to costs as much as so many subsets.
LIST_COST = 8
#: Bits of the bitmap that tells sets apart; more of them leave fewer pairs to compare in full but make list entries longer.
BUCKETS = 2_048
#: About so many sets are held against one document in a task; more of them are dealt over several tasks.
COMPARED_AT_ONCE = 256
#: Inverted lists longer than this are cut into blocks of about so many documents, and each pair of blocks is scanned by itself.
SCANNED_AT_ONCE = 8_192
#: So many ids, 16 MB, are sent to every task instead of moving the texts they are joined with.
IDS_SENT = 2_000_000
#: Pairs that a task holds back, to pass on each of them once however many lists it shows up in.
PAIRS_HELD = 1 << 20


def spare(size: int, threshold: tuple[int, int]) -> int:
    """How many members a set of this size can lack in common with a partner that it links with."""
    return size - -(-size * threshold[0] // threshold[1])


def subset_border(threshold: tuple[int, int]) -> int:
    """The largest size at which listing all subsets costs no more than scanning inverted lists."""
    size = 1
    while sum(comb(size + 1, k) for k in range(spare(size + 1, threshold) + 1)) <= LIST_COST * (spare(size + 1, threshold) + 1):
        size += 1
    return size


class Parts:
    """Cuts sets into parts so that linked sets have an equal part.

    Sizes fall into classes so narrow that linked sets are in the same or in neighbouring ones. A set is cut for its own class and for
    the next, and two sets meet in the class of the larger one. Parts with no or a single member are weak: many sets
    would meet there. So there are some more parts than needed, and a set with no more weak parts than that leaves them out: linked
    sets still have another equal part. A set with more of them, which is rare, enters them all. Where small parts are too frequent, only empty ones are weak.
    """

    def __init__(self, threshold: tuple[int, int]) -> None:
        self.threshold = threshold
        self.lows = [1]
        self.counts: list[tuple[int, int, int]] = []  # per class: parts, spare parts, and members of the largest weak part

    def _grow(self, size: int) -> None:
        num, den = self.threshold
        while len(self.lows) < 3 or self.lows[-2] <= size:
            self.lows.append(self.lows[-1] * den // num + 1)
            needed = 2 * (self.lows[-1] - 1) * (den - num) // (den + num) + 1
            members = self.lows[max(0, len(self.lows) - 3)] / needed / 1.1
            for weak in (1, 0):
                expected = needed * exp(-members) * sum(members**k / factorial(k) for k in range(weak + 1))
                more = ceil(expected + 4 * sqrt(expected)) if needed > 1 else 0
                if more <= needed / 8:
                    break
            self.counts.append((needed + more, more, weak))

    def keys(self, members: np.ndarray) -> np.ndarray:
        """One 64-bit key per part of a sorted set of hashes."""
        self._grow(len(members))
        own, found = bisect_right(self.lows, len(members)) - 1, []
        for level in (own, own + 1):
            count, more, weak = self.counts[level]
            part = (members >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            salt = np.uint64(level << 32)
            keys = np.add.reduceat(members, starts) ^ mix(part[starts] + salt)
            strong = np.diff(np.append(starts, len(members))) > weak
            if count - strong.sum() <= more:
                found.append(keys[strong])
            else:
                found += [keys, mix(np.setdiff1d(np.arange(count, dtype=np.uint64), part[starts]) + salt)]
        return np.concatenate(found)


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per document (doc_id, text): set size, digest of the set and bitmap of odd buckets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, spreads = [], [], []
                for members in shingle_sets(part.column("text"), n):
                    sizes.append(len(members))
                    digests.append(blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None)
                    odd = np.bincount((members >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS) & 1
                    spreads.append(np.packbits(odd.astype(np.uint8)).tobytes() if len(members) else None)
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(spreads, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "spread"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id binary, spread binary")


def small_sets(docs: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    """One row per subset that a small set can share with a partner: node, size, subset and subset_size."""
    border = subset_border(threshold)

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for node, members in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), n)):
                    size = len(members)
                    if 0 < size <= border:
                        codes = mix(members).tolist()
                        whole = sum(codes)
                        for left_out in range(spare(size, threshold) + 1):
                            for gone in combinations(range(size), left_out):
                                rows.append((node, size, (whole - sum(codes[i] for i in gone)) % (1 << 64) - (1 << 63), size - left_out))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], pa.int64()) for i in range(4)], ["node", "size", "subset", "subset_size"])

    return docs.mapInArrow(subsets, "node long, size long, subset long, subset_size long")


def list_entries(docs: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    """One row per inverted list that a large set enters: part and node."""
    border, parts = subset_border(threshold), Parts(threshold)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for node, members in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), n)):
                    # a partner of more than ``border`` members is found through the lists only
                    if len(members) and (border + 1) * threshold[0] <= len(members) * threshold[1]:
                        keys.append(parts.keys(members))
                        nodes.append(np.full(len(keys[-1]), node, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))], ["part", "node"])

    return docs.mapInArrow(entries, "part long, node long")


def _spreads(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, BUCKETS // 64)


def _apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many buckets one of two sets has an odd number of members and the other an even one."""
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)


def _can_link(total: np.ndarray, apart: np.ndarray, threshold: tuple[int, int]) -> np.ndarray:
    """Sets differ in at least as many members as their bitmaps do in bits, so they share at most (total - apart) / 2."""
    return (total - apart) * threshold[1] >= threshold[0] * (total + apart)


def _possible(threshold: tuple[int, int]):
    """Keep the pairs whose bitmaps allow them to link."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _apart(_spreads(batch.column("a_spread")), _spreads(batch.column("b_spread")))
                total = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(_can_link(total, apart, threshold)))

    return keep


def in_blocks(lists: DataFrame) -> DataFrame:
    """Deal the rows of inverted lists (part, node, blocks) over pairs of blocks, ``left`` and ``right``.

    Any two documents of a list meet in one pair of blocks: where both are the same block, or where one
    has ``in_left`` and the other doesn't.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    rows = lists.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
    return rows.withColumn("in_left", F.col("own") == F.col("left")).drop("own", "other", "blocks")


def _once(pairs: np.ndarray) -> np.ndarray:
    """The different columns of an array with two rows."""
    pairs = pairs[:, np.lexsort(pairs)]
    return pairs[:, np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: pairs.shape[1]]]


def _scanned(threshold: tuple[int, int]):
    """Scan inverted lists for pairs of different groups that can link.

    Rows come sorted by part, pair of blocks and size. Each document is held against those after it whose size is
    in reach, a block at a time, so only the pairs that remain ever become rows.
    """
    num, den = threshold

    def scan(rows: pa.Table) -> np.ndarray:
        nodes, sizes, groups = (rows.column(c).to_numpy() for c in ("node", "size", "component"))
        spreads, in_left = _spreads(rows.column("spread")), rows.column("in_left").to_numpy()
        across = rows.column("left")[0] != rows.column("right")[0]
        reach = np.searchsorted(sizes, sizes * den // num, "right")
        found = []
        for at, end in enumerate(reach.tolist()):
            apart = groups[at + 1 : end] != groups[at]
            others = at + 1 + np.flatnonzero(apart & (in_left[at + 1 : end] != in_left[at]) if across else apart)
            for low in range(0, len(others), 1 << 16):
                part = others[low : low + (1 << 16)]
                apart = _apart(spreads[part], spreads[at])
                part = part[_can_link(sizes[part] + sizes[at], apart, threshold)]
                found.append(np.stack((np.minimum(nodes[part], nodes[at]), np.maximum(nodes[part], nodes[at]))))
        return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, new = np.zeros((2, 0), np.int64), []
        for pairs in lists(batches):
            new.append(pairs)
            if sum(x.shape[1] for x in new) >= PAIRS_HELD:
                kept, new = _once(np.concatenate([kept, *new], axis=1)), []
                if kept.shape[1] >= PAIRS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], ["a", "b"])
                    kept = kept[:, :0]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _once(np.concatenate([kept, *new], axis=1))], ["a", "b"])

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held: list[pa.RecordBatch] = []  # of the pair of blocks that the last batch ended in
        last = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("part", "left", "right")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                if held and high > low and last != keys[low].tolist():
                    yield scan(pa.Table.from_batches(held))
                    held = []
                if high > low:
                    held.append(batch.slice(low, high - low))
                    last = keys[low].tolist()
        if held:
            yield scan(pa.Table.from_batches(held))

    return scanned


def _compared(n: int, threshold: tuple[int, int]):
    """Keep pairs that link. Rows come sorted by ``a`` and ``block``; in each block the row of ``a`` itself is first."""
    num, den = threshold

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, own = None, []
        for batch in batches:
            found = []
            for a, block, b, members in zip(*(batch.column(c).to_pylist() for c in ("a", "block", "b", "members"))):
                members = np.frombuffer(members, np.uint64)
                if (a, block) != pivot:
                    pivot, own = (a, block), []
                if b == a:
                    own.append(members)
                    continue
                for mine in own:
                    at = np.minimum(np.searchsorted(mine, members), len(mine) - 1)
                    both = int((mine[at] == members).sum())
                    if both * den >= num * (len(mine) + len(members) - both):
                        found.append((a, b))
                        break
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return keep


def _sent(ids: DataFrame) -> DataFrame:
    """A written table of ids, sent to all tasks if it is short, so that a join with it doesn't move texts."""
    return F.broadcast(ids) if ids.count() <= IDS_SENT else ids


def _linked(pairs: DataFrame, docs: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets reach the threshold."""
    with passing_steps(docs.sparkSession):
        return staged(_reaching(pairs, docs, n, threshold), "linked", lasting=True)


def _reaching(pairs: DataFrame, docs: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    pairs = staged(pairs.distinct(), "possible")
    if pairs.isEmpty():
        return pairs
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = pa.array([x.tobytes() for x in shingle_sets(part.column("text"), n)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], ["doc_id", "members"])

    sets = staged(docs.join(_sent(wanted), "doc_id", "left_semi").mapInArrow(members, "doc_id long, members binary"), "sets")
    # the copies held against one document are dealt over blocks, each with that document's set
    blocks = F.ceil(F.count("*") / COMPARED_AT_ONCE).alias("blocks")
    many = staged(pairs.groupBy("a").agg(blocks).where("blocks > 1"), "many")
    dealt = pairs.join(many, "a", "left").select("a", "b", F.coalesce(F.pmod(F.xxhash64("b"), "blocks"), F.lit(0)).alias("block"))
    sides = dealt.unionByName(dealt.select("a", F.col("a").alias("b"), "block").distinct())
    rows = sides.join(sets.withColumnRenamed("doc_id", "b"), "b").select("a", "block", "b", "members")
    rows = rows.repartition("a", "block").sortWithinPartitions("a", "block", F.col("a") != F.col("b"))
    return rows.mapInArrow(_compared(n, threshold), "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, threshold: tuple[int, int] = (4, 5), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``threshold`` is a fraction as (numerator, denominator), so the comparison is exact.
    ``component_id`` is the smallest id reachable over links, the document's own included. A
    null or wordless text has no shingles and links with nothing. Rows that share an id count as
    one document: what links with one of them links with all. A row without an id takes part in
    no group of its own but gets the group of documents with an equal set, else null. Other columns of
    ``docs`` are not looked at.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with passing_steps(docs.sparkSession):
        return staged(_grouped(docs, n, threshold), "similar", lasting=True)


def open_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows (part, node) of lists whose documents are in different groups, with their ``component``.

    Near copies meet in hundreds of lists with the same documents, of which one is enough.
    """
    grouped = staged(lists.select("part", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped")
    code = lambda salt: F.sum(F.xxhash64("node", F.lit(salt)).cast("decimal(38,0)"))
    spans = grouped.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("rows"), code(0).alias("x"), code(1).alias("y"))
    kept = spans.where("low != high").groupBy("rows", "x", "y").agg(F.min("part").alias("part"))
    return staged(grouped.join(kept.select("part"), "part"), "open")


def _grouped(docs: DataFrame, n: int, threshold: tuple[int, int]) -> DataFrame:
    num, den = threshold
    described = staged(signatures(docs, n), "signatures")
    about = described.where("n_shingles > 0")
    nodes = staged(about.groupBy("set_id").agg(F.min("doc_id").alias("node")), "nodes")
    about = about.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "spread")
    # of documents with equal sets only the first is compared with others
    copies = staged(about.select(F.col("node").alias("doc_id")).distinct().join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"), "copies")
    distinct = docs.where("doc_id is not null").join(_sent(copies), "doc_id", "left_anti")

    # small sets: the smallest owner of a common subset links with every other that links at all
    owners = Window.partitionBy("subset", "subset_size").orderBy("size", "node")
    subsets = small_sets(distinct, n, threshold)
    subsets = subsets.select(F.first("node").over(owners).alias("a"), F.first("size").over(owners).alias("least"), F.col("node").alias("b"), "size", F.col("subset_size").alias("both"))
    small = subsets.where((F.col("a") != F.col("b")) & (F.col("both") * den >= num * (F.col("size") + F.col("least") - F.col("both")))).select("a", "b")
    links = staged(small, "linked")

    # large sets: documents that meet in an inverted list
    met = Window.partitionBy("part")
    lists = list_entries(distinct, n, threshold)
    lists = staged(lists.select("part", "node", F.min("node").over(met).alias("first"), F.max("node").over(met).alias("last")).where("first != last").drop("last"), "lists")
    pairs = lists.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(about.select(*(F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in about.columns)), side)
    links = links.unionByName(_linked(pairs.mapInArrow(_possible(threshold), "a long, b long"), docs, n, threshold))
    groups = staged(connected_components(links), "groups")

    # lists whose documents are still in different groups
    lists = open_lists(lists, groups)
    blocks = lists.groupBy("part").agg(F.ceil(F.count("*") / SCANNED_AT_ONCE).alias("blocks"))
    apart = in_blocks(lists.join(blocks, "part").join(about, "node").select("part", "node", "size", "component", "spread", "blocks"))
    pair = ["part", "left", "right"]
    apart = apart.repartition(*pair).sortWithinPartitions(*pair, "size").mapInArrow(_scanned(threshold), "a long, b long")
    more = _linked(apart, docs, n, threshold)
    if not more.isEmpty():
        groups = staged(connected_components(links.unionByName(more)), "groups")

    of_set = staged(nodes.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component")), "components")
    return described.join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
