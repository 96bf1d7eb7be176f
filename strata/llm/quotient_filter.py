"""Counting quotient filters that lose nothing: compact, mergeable counters of word-id n-grams.

A key packs up to three word ids of 32 bits. It is scrambled by an invertible permutation and split into a quotient of 32 bits and the full
remainder of 64. Entries are sorted by quotient and remainder, so quotients are stored as small gaps,
filters merge like sorted runs, any range of quotients can be counted by itself, and ranges are equally full. As nothing of the remainder is
dropped, different keys never share a counter, and the ids can be read back.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from strata.llm.words import mix

_HALF = np.uint64(32)
_BACK = [np.uint64(pow(odd, -1, 1 << 64)) for odd in (0x94D049BB133111EB, 0xBF58476D1CE4E5B9)]


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` scrambled."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * _BACK[0]
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * _BACK[1]
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


class Filter(NamedTuple):
    """Sorted entries: quotients and remainders (both uint64, quotients below 2**32) and counts."""

    quotients: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray


def merged(filters: list[Filter]) -> tuple[Filter, list[np.ndarray]]:
    """One filter with the counts of all, and for each of ``filters`` these counts of its own entries."""
    quotients, remainders, counts = (np.concatenate(column) for column in zip(*filters))
    order = np.lexsort((remainders, quotients))
    quotients, remainders, counts = quotients[order], remainders[order], counts[order]
    new = np.append(True, (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1]))[: len(order)]
    starts = np.flatnonzero(new)
    totals = np.add.reduceat(counts, starts) if len(starts) else counts
    each = np.empty_like(totals, shape=len(order))
    each[order] = totals[np.cumsum(new) - 1]
    return Filter(quotients[starts], remainders[starts], totals), np.split(each, np.cumsum([len(x.counts) for x in filters])[:-1])


def filled(pairs: np.ndarray, thirds: np.ndarray, counts: np.ndarray) -> Filter:
    """A filter of keys: the first two ids packed into 64 bits, and the third (0 for none)."""
    remainders = mix(pairs + mix(thirds))
    return merged([Filter(thirds ^ (mix(remainders) >> _HALF), remainders, counts)])[0]


def keys(entries: Filter) -> tuple[np.ndarray, np.ndarray]:
    """The keys that ``filled`` was given, in the filter's order."""
    thirds = entries.quotients ^ (mix(entries.remainders) >> _HALF)
    return unmix(entries.remainders) - mix(thirds), thirds


def _small(x: np.ndarray) -> bytes:
    return x.astype(np.min_scalar_type(int(x.max(initial=0)))).tobytes()


def _grown(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.uint64)


def stored(entries: Filter) -> tuple[bytes, bytes, bytes]:
    """Gaps between quotients, remainders, and counts, each in as few bytes as the largest needs."""
    return _small(np.diff(entries.quotients, prepend=np.uint64(0))), entries.remainders.tobytes(), _small(entries.counts)


def loaded(gaps: bytes, remainders: bytes, counts: bytes) -> Filter:
    count = len(remainders) // 8
    return Filter(np.cumsum(_grown(gaps, count), dtype=np.uint64), np.frombuffer(remainders, np.uint64), _grown(counts, count))


def ranges(entries: Filter, parts: int) -> list[tuple[int, Filter]]:
    """Cut a filter into those of ``parts`` equal ranges of quotients that have entries."""
    part = entries.quotients * np.uint64(parts) >> _HALF
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(part))
    return [(int(part[low]), Filter(*(column[low:high] for column in entries))) for low, high in zip(starts, ends)]
