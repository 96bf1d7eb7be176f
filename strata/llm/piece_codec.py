"""Encode text to the ids of a sentencepiece BPE model and back, merging many words at once.

No piece of such a model continues over the start of a new word, so a text is cut into words and
equal words share one result. The words that a batch brings anew are laid end to end in flat symbol arrays. In each
round every word finds its best-ranked neighbouring pair, leftmost first, all words merge theirs
at once, and merged symbols are squeezed out, until no pair is left. That is the order in which the
library merges, so the ids are the same. The model file supplies pieces and ranks; nothing is trained.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices

SPACE = "▁"
#: Longer words go through a heap, as rounds over them would take quadratic time.
LONG_WORD = 2_000
#: Text that is encoded at once: enough for many new words to merge together.
TEXT_BYTES = 1 << 20
#: Memory for remembered words and their ids; beyond it a task starts afresh.
REMEMBERED_BYTES = 1 << 26
#: What Python needs for an entry besides its text and ids.
_ENTRY_BYTES = 200
_NONE = np.iinfo(np.int64).max


class PieceCodec:
    """Pieces, pair ranks and remembered words of one model file."""

    def __init__(self, model: str | bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model) if isinstance(model, bytes) else SentencePieceProcessor(model_file=model)
        count = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(count)]
        self.end = library.eos_id()
        raw = {f"<0x{b:02X}>": b for b in range(256)}
        self.bytes = [0] * 256
        self.surface: list[bytes] = []
        self.ids: dict[str, int] = {}
        for i, piece in enumerate(pieces):
            if library.is_byte(i):
                self.bytes[raw[piece]] = i
                self.surface.append(bytes([raw[piece]]))
            elif library.is_control(i):
                self.surface.append(b"")
            elif library.is_unknown(i):
                self.surface.append(b" \xe2\x81\x87 ")
            else:
                self.ids[piece] = i
                self.surface.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of this model spans several words")
        # symbols: the pieces, then characters that occur in pieces without being one
        self.symbols = dict(self.ids)
        for piece in self.ids:
            for char in piece:
                self.symbols.setdefault(char, count + len(self.symbols))
        scores = sorted({library.get_score(i) for i in self.ids.values()}, reverse=True)
        rank = {score: r for r, score in enumerate(scores)}
        self.width = count + len(self.symbols) + 1
        self.unknown = self.width - 1
        pairs = sorted(
            (self.symbols[piece[:cut]] * self.width + self.symbols[piece[cut:]], rank[library.get_score(i)], i)
            for piece, i in self.ids.items() for cut in range(1, len(piece)) if piece[:cut] in self.symbols and piece[cut:] in self.symbols
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.pair_of = {k: (r, i) for k, r, i in pairs}
        self.char_symbols = np.full(0x110000, self.unknown, np.int32)
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.char_symbols[ord(symbol)] = i
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.remembered = 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        hit = self.pairs[at] == keys
        return np.where(hit, self.ranks[at], _NONE), self.merged[at]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words after all merges, end to end, and where each word starts."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.char_symbols[codes]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        # rank of each symbol with its right neighbour in the same word, and what they merge to
        ranks, merged = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner], merged[inner] = self._look_up(symbols[inner], symbols[inner + 1])
        settled_symbols, settled_owners = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_ = best != _NONE
            settled_symbols.append(symbols[~open_])
            settled_owners.append(owner[~open_])
            hits = np.flatnonzero((ranks == best) & open_)
            first = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])] if len(hits) else hits
            symbols[first] = merged[first]
            open_[first + 1] = False
            # where the merged symbols are once closed words and merged neighbours are squeezed out
            place = (np.cumsum(open_) - 1)[first]
            symbols, owner, ranks, merged = symbols[open_], owner[open_], ranks[open_], merged[open_]
            changed = np.concatenate((place, place[place > 0] - 1))
            ranks[changed] = _NONE
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed], merged[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        owners = np.concatenate(settled_owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(settled_symbols)[order], np.searchsorted(owners[order], np.arange(len(words) + 1))

    def merge_long(self, word: str) -> list[int]:
        """The same merges for one very long word, taken from a heap."""
        symbols = [self.symbols.get(c, self.unknown) for c in word]
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size and (pair := self.pair_of.get(symbols[at] * self.width + symbols[after[at]])):
                heapq.heappush(heap, (pair[0], at, symbols[at], symbols[after[at]]))

        for at in range(size):
            offer(at)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if symbols[at] != left or gone >= size or symbols[gone] != right:
                continue
            symbols[at], symbols[gone], after[at] = self.pair_of[left * self.width + right][1], -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [s for s in symbols if s >= 0]

    def _with_bytes(self, word: str, symbols: list[int]) -> list[int]:
        """Characters that are no pieces become bytes."""
        ids, at, limit = [], 0, len(self.surface)
        for s in symbols:
            ids += [s] if s < limit else [self.bytes[b] for b in word[at].encode()]
            at += 1 if s >= limit else len(self.surface[s].decode())
        return ids

    def _learn(self, words: list[str]) -> None:
        limit = len(self.surface)
        short = [w for w in words if len(w) <= LONG_WORD]
        if short:
            symbols, starts = self.merge_words(short)
            data, places = symbols.astype(np.int32).tobytes(), (starts * 4).tolist()
            self.known.update((w, data[low:high]) for w, low, high in zip(short, places, places[1:]))
            for at in np.unique(np.searchsorted(starts, np.flatnonzero(symbols >= limit), "right") - 1).tolist():
                self.known[short[at]] = np.array(self._with_bytes(short[at], symbols[starts[at] : starts[at + 1]].tolist()), np.int32).tobytes()
        for word in words:
            if len(word) > LONG_WORD:
                self.known[word] = np.array(self._with_bytes(word, self.merge_long(word)), np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, followed by the end id; a null text counts as empty."""
        if self.remembered > REMEMBERED_BYTES:
            self._forget()
        cut = []
        for text in texts:
            text = (text or "").replace(" ", SPACE)
            text = (SPACE + text if text else "").replace(SPACE, " " + SPACE).replace("\n", " \n ")
            if f"{SPACE} {SPACE}" in text:  # several spaces in a row belong to one word
                text = text.replace(f"{SPACE} {SPACE}", SPACE * 2).replace(f"{SPACE} {SPACE}", SPACE * 2)
            cut.append(text.split(" "))
        new = set().union(*cut).difference(self.known) if cut else ()
        if new:
            self._learn(list(new))
            self.remembered += sum(_ENTRY_BYTES + len(word) + len(self.known[word]) for word in new)
        end, known = np.int32(self.end).tobytes(), self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)) + end, np.int32) for words in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ids that ``encode`` made, without the space it puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with column ``ids``: the ids of the whole text and the end id.

    A null text counts as empty and gives the end id alone. All other columns pass through; one named like ``ids`` is replaced.
    """
    proto = _model(model)
    kept = docs.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(proto)
        for batch in batches:
            for part in slices(batch, text, TEXT_BYTES):
                found = codec.encode(part.column(text).to_pylist())
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return kept.mapInArrow(encode, kept.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def round_trip_digests(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, but with ``n_tokens`` and the SHA-256 digests ``ids_sha256`` and ``decoded_sha256``.

    Each whole text is encoded with an end id and decoded again in one pass. The first digest covers the decimal ids joined by spaces, the second
    the decoded text in UTF-8. A null text counts as empty.
    """
    proto, added = _model(model), ["n_tokens", "ids_sha256", "decoded_sha256"]
    kept = docs.drop(*added)
    names = [c for c in kept.columns if c != text]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(proto)
        for batch in batches:
            for part in slices(batch, text, TEXT_BYTES):
                found = codec.encode(part.column(text).to_pylist())
                digests = [[sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids.tolist())), codec.decode(ids))] for ids in found]
                columns = [pa.array([len(x) for x in found], pa.int64()), *(pa.array([d[i] for d in digests], pa.string()) for i in (0, 1))]
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, *columns], [*names, *added])

    digest = F.lit(None).cast("string")
    schema = kept.select(*names).withColumns({"n_tokens": F.lit(None).cast("long"), "ids_sha256": digest, "decoded_sha256": digest}).schema
    return kept.mapInArrow(check, schema)


def decode_pieces(docs: DataFrame, model: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with column ``text``: the text that the ids stand for; null where there are no ids."""
    proto = _model(model)
    kept = docs.drop(text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(proto)
        for batch in batches:
            column = batch.column(ids)
            found = [codec.decode(np.asarray(x.values)) if x.is_valid else None for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return kept.mapInArrow(decode, kept.withColumn(text, F.lit(None).cast("string")).schema)
