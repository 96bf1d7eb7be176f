"""Word shingles of documents, and which of them very many documents share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ngram_hashes, slices, split_words

#: A code is common when this share of the documents has it.
COMMON_SHARE = 0.001
MOST_COMMON = 200_000
_COUNTED = 2_000_000


def shingle_sets(texts: pa.Array, n: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's n-word shingles, with A-Z lower-cased if ``lower``.

    A text with fewer words has one shingle, all its words; a text without words, or null, has none.
    """
    words = split_words(texts, lower)
    codes, counts = words.hashes(), words.counts.tolist()
    full = ngram_hashes(codes, n)
    short = {k: ngram_hashes(codes, k) ^ np.uint64(k) for k in range(1, n) if k in counts}
    for low, count in zip(words.first.tolist(), counts):
        if count >= n:
            members = np.sort(full[low : low + count - n + 1])
            yield members[np.concatenate(([True], members[1:] != members[:-1]))]
        else:
            yield short[count][low : low + 1] if count else full[:0]


def common_codes(docs: DataFrame, codes_of: Callable[[pa.Array], Iterable[np.ndarray]], text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Codes that a large share of all documents have, and in how many they were counted.

    ``codes_of`` gives arrays of 64-bit codes for an array of texts. Tasks count blocks of documents and report what is common
    within a block: what is common in the whole table is common in some block. The result has at most
    ``MOST_COMMON`` entries. Callers put common codes last in an order, so they decide how fast a join is, not what it finds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        texts = codes = 0

        def common() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
            found = np.diff(np.append(first, len(values)))
            often = found >= max(4, COMMON_SHARE * texts)
            return pa.RecordBatch.from_arrays([pa.array(values[first[often]].view(np.int64)), pa.array(found[often])], ["code", "found"])

        for batch in batches:
            for part in slices(batch, "text"):
                new = list(codes_of(part.column("text")))
                held += new
                texts, codes = texts + part.num_rows, codes + sum(map(len, new))
                if codes > _COUNTED:
                    yield common()
                    held, texts, codes = [], 0, 0
        if held:
            yield common()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "code long, found long")
    top = counted.groupBy("code").agg(F.sum("found").alias("found")).orderBy(F.desc("found"), "code").limit(MOST_COMMON).toArrow()
    values, found = top.column("code").to_numpy().view(np.uint64), top.column("found").to_numpy()
    order = np.argsort(values)
    return values[order], found[order]
