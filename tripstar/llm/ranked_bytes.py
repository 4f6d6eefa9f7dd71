"""Encode texts with a byte-level BPE vocabulary given as ranks, and decode them.

A text is split by a pattern, and each piece is merged by a queue of ranks. The
queue has a bucket per merge rank with the places where that merge can happen,
and a bitmap in two levels that says which buckets are filled, so the lowest
rank is found by its first set bits. Places are byte positions in a linked list
of tokens. A merge changes the ranks of the pairs beside it; what the buckets
still say about the old pairs is skipped when its turn comes. The work grows
with a piece's length and not with its square, so very long pieces are fine.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from tripstar.llm.common import ship_package, slices
from tripstar.llm.word_tokenizer import SPACE

# Contractions; letters, numbers or other symbols after at most one blank; white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_BYTES = 4
NO_MERGE = -1
WORD_BITS = 256
MEMO_PIECES = 500_000
MEMO_LENGTH = 64


def unicode_spaces(pattern: str) -> str:
    r"""``pattern`` with \s and \S spelled out as Unicode's white space; the
    regex module also counts \x1c to \x1f."""
    return pattern.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]")


class RankQueue:
    """Places by merge rank. The lowest rank comes first, and in it the first place."""

    def __init__(self, ranks: np.ndarray):
        """Every place whose rank in ``ranks`` is a merge."""
        places = np.flatnonzero(ranks != NO_MERGE)[::-1]
        places = places[np.argsort(ranks[places], kind="stable")]
        filled, starts = np.unique(ranks[places], return_index=True)
        # The last place of a bucket is taken first.
        self.buckets = dict(zip(filled.tolist(), (part.tolist() for part in np.split(places, starts[1:]))))
        self.unsorted: set[int] = set()
        self.words: dict[int, int] = {}
        self.filled_words = 0
        for rank in self.buckets:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        word = rank // WORD_BITS
        self.words[word] = self.words.get(word, 0) | 1 << rank % WORD_BITS
        self.filled_words |= 1 << word

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [place]
            self._mark(rank)
        else:
            bucket.append(place)
            self.unsorted.add(rank)

    def lowest(self) -> int:
        """The lowest rank with a bucket, or NO_MERGE."""
        if not self.filled_words:
            return NO_MERGE
        word = (self.filled_words & -self.filled_words).bit_length() - 1
        bits = self.words[word]
        return word * WORD_BITS + (bits & -bits).bit_length() - 1

    def bucket(self, rank: int) -> list[int]:
        """The places of a rank, the first one last."""
        if rank in self.unsorted:
            self.unsorted.discard(rank)
            self.buckets[rank].sort(reverse=True)
        return self.buckets[rank]

    def drop(self, rank: int) -> None:
        """Forget an emptied bucket."""
        del self.buckets[rank]
        word = rank // WORD_BITS
        self.words[word] ^= 1 << rank % WORD_BITS
        if not self.words[word]:
            self.filled_words ^= 1 << word


class RankedVocabulary(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, pattern: str = PIECES):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(unicode_spaces(pattern)).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pair_ranks = np.full(1 << 16, NO_MERGE, np.int32)
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.pair_ranks[token[0] << 8 | token[1]] = rank

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece. All pieces share one queue, and no merge crosses their bounds."""
        text = b"".join(pieces)
        ends = np.cumsum([len(piece) for piece in pieces])
        codes = np.frombuffer(text, np.uint8)
        first_pairs = np.append(self.pair_ranks[codes[:-1].astype(np.int32) << 8 | codes[1:]], NO_MERGE).astype(np.int32)
        first_pairs[ends - 1] = NO_MERGE
        queue = RankQueue(first_pairs)
        is_bound = bytearray(len(text) + 1)
        for end in (0, *ends.tolist()):
            is_bound[end] = 1
        # Of the token that begins at a place: its id, the places of its neighbours, the rank of joining it to the next.
        ids = array("i", self.byte_ids[codes].tobytes())
        following = array("i", np.arange(1, len(text) + 2, dtype=np.int32).tobytes())
        previous = array("i", np.arange(-1, len(text), dtype=np.int32).tobytes())
        pair = array("i", first_pairs.tobytes())
        rank_of, push = self.ranks.get, queue.push

        while (rank := queue.lowest()) != NO_MERGE:
            places = queue.bucket(rank)
            lowest = rank
            while places and lowest >= rank:
                place = places.pop()
                if pair[place] != rank:  # stale
                    continue
                absorbed = following[place]
                end = following[absorbed]
                ids[place], ids[absorbed], pair[absorbed] = rank, NO_MERGE, NO_MERGE
                following[place], previous[end] = end, place
                pair[place] = NO_MERGE
                if not is_bound[end]:
                    joined = rank_of(text[place : following[end]], NO_MERGE)
                    if joined != NO_MERGE:
                        pair[place] = joined
                        push(joined, place)
                        if joined < lowest:
                            lowest = joined
                if not is_bound[place]:
                    before = previous[place]
                    pair[before] = joined = rank_of(text[before:end], NO_MERGE)
                    if joined != NO_MERGE:
                        push(joined, before)
                        if joined < lowest:
                            lowest = joined
            if not places:
                queue.drop(rank)

        left = np.array(ids, np.int32)
        bounds = np.append(0, np.cumsum(left != NO_MERGE)[ends - 1]) * TOKEN_BYTES
        merged = left[left != NO_MERGE].astype("<u4").tobytes()
        return [merged[begin:end] for begin, end in zip(bounds.tolist(), bounds[1:].tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of whole texts; a null text is an empty one."""
        split = [self.split(text or "") for text in texts]
        used = set().union(*split)
        unknown = [piece for piece in used if piece not in self]
        if len(self) + len(unknown) > MEMO_PIECES:
            self.clear()
            unknown = list(used)
        spelled = [piece.encode() for piece in unknown]
        # A piece that is a token as a whole needs no merging.
        known = [(piece, self.ranks[name].to_bytes(TOKEN_BYTES, "little")) for piece, name in zip(unknown, spelled) if name in self.ranks]
        rest = [(piece, name) for piece, name in zip(unknown, spelled) if name not in self.ranks]
        self.update(known)
        if rest:
            self.update(zip((piece for piece, _ in rest), self.merge([name for _, name in rest])))
        encoded = [b"".join(map(self.__getitem__, pieces)) for pieces in split]
        for piece in unknown:
            if len(piece) > MEMO_LENGTH:
                del self[piece]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str, pattern: str) -> RankedVocabulary:
    """The vocabulary of a file, read once per Python process."""
    return RankedVocabulary(path, pattern)


def encode(docs: DataFrame, ranks_file: str, pattern: str = PIECES) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every row's whole text.

    Special tokens that a text spells out are ordinary text. A null or empty text
    has no ids. Repeated rows are encoded each on their own, other columns are
    ignored, and an empty table gives an empty one.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary(ranks_file, pattern)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())})

    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode_batches, f"doc_id {key}, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the bytes that ``ids`` stand for.
    They need not be UTF-8 if the ids were cut. Null ids give no bytes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = vocabulary(ranks_file, PIECES)
        for batch in batches:
            decoded = [decoder.decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    ship_package(encoded.sparkSession)
    return encoded.mapInArrow(decode_batches, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
