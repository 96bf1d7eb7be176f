"""Split Arrow text columns into words and hash words and word n-grams, vectorised.

Everything here runs inside a task on one Arrow batch at a time. A word is a maximal run of bytes
other than 0x20 and 0x09 to 0x0D, which in UTF-8 are exactly the ASCII spaces, so no decoding is
needed. Hashes are 64-bit and depend only on the bytes, never on the batch, task or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0xD6E8FEB86659FD93
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


@dataclass
class Words:
    """Words of several texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, begin + BLOCK_BYTES - 1, "right")))
            up, down = _UP, _DOWN
            size = int(self.ends[stop - 1] - begin)
            if size >= BLOCK_BYTES:  # one word longer than a block
                up, down = _powers(_BASE, size + 1), _DOWN
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data[begin : begin + size]] * up[:size], out=sums[1:])
            low, high = self.starts[at:stop] - begin, self.ends[at:stop] - begin
            out[at:stop] = (sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64)
            at = stop
        return mix(out)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an Arrow string or large_string array; a null text has none.

    ``lower`` turns A-Z into a-z first and leaves every other character alone.
    """
    texts = texts.cast(pa.large_string())
    size = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + size + 1] if size else np.zeros(1, np.int64)
    if texts.null_count:  # the bytes behind a null are undefined
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + size + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    buffer = texts.buffers()[2] if size else None
    data = np.frombuffer(buffer, np.uint8)[low:high] if buffer is not None and high > low else np.zeros(0, np.uint8)
    offsets = offsets - low
    if lower:
        data = data + ((data - np.uint8(65) < 26).astype(np.uint8) << 5)
    solid = (data != 32) & (data - np.uint8(9) > 4)
    before = np.empty(len(data) + 1, bool)  # is the byte before this place, in the same text, part of a word?
    before[0] = False
    before[1:] = solid
    starts_here = solid.copy()
    starts_here[1:] &= ~solid[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = np.unique(cuts[solid[cuts] & solid[cuts - 1]])  # words that meet at the border of two texts
    starts_here[cuts] = True
    ends_here = before.copy()
    ends_here[:-1] &= ~solid
    ends_here[cuts] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, ignoring text borders (see ``ngram_starts``)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if len(hashes) <= BLOCK_BYTES else (_powers(_BASE, len(hashes)), _powers(pow(_BASE, -1, 1 << 64), count))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[n:] - sums[:count]) * down[:count])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def ngram_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first words of all n-grams that lie within one text, and each text's number."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    ends = np.cumsum(counts)
    shift = np.repeat(first[:-1] - (ends - counts), counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + shift, counts


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text, so memory stays bounded.

    A single longer text forms a run of its own.
    """
    if not batch.num_rows:
        return
    lengths = batch.column(column).cast(pa.large_string()).fill_null("")
    sizes = np.diff(np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1])
    runs = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        yield batch.slice(low, high - low)
