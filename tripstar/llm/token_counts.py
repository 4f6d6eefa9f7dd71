"""Count the byte-level BPE tokens of whole texts with finite-state transducers.

Two machines are compiled from a tokenizer file.

The splitter reads characters and says where a piece begins. Its eight states
fit a table, so a text is cut into chunks that are all read at once: each chunk
is first a map from entry state to exit state, a parallel prefix scan composes
the maps, and a second reading from the true entry states marks the pieces.

The counter reads a piece. Its states are tokens, and each transition emits one:
it leads to the longest token that the merge rules leave standing beside the
last one. A token sequence in which all neighbours stand is the one that BPE
merging gives, so the emitted tokens need only be counted.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tripstar.llm.common import ship_package
from tripstar.llm.word_tokenizer import SPACE, byte_of_character

# States of the splitter: what the last character belongs to.
CLOSED, LETTERS, NUMBERS, SYMBOLS, SPACES, LEADING_SPACE, LAST_OF_CONTRACTION, IN_CONTRACTION = range(8)
# Symbols it reads: a character's kind, with what follows it where that matters.
LETTER, NUMBER, SYMBOL, SHORT_CONTRACTION, LONG_CONTRACTION, SPACE_BEFORE_SPACE, LAST_BLANK, LAST_OTHER_SPACE, TEXT_START = range(9)
CHUNK = 256
TEXTS_AT_ONCE = 500
MEMO_PIECES = 400_000
MEMO_LENGTH = 64


def splitter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece begins here" for each state and symbol.

    The rules: 's 't 're 've 'm 'll 'd stand alone; letters, numbers and other
    symbols form runs that one leading blank may join; a run of white space
    leaves its last character to what follows.
    """
    after = np.zeros((8, 9), np.uint8)
    begins = np.ones((8, 9), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, SYMBOL: SYMBOLS}
    for state in range(8):
        for symbol, run in runs.items():
            after[state, symbol], begins[state, symbol] = run, state not in (run, LEADING_SPACE)
        joins = state in (SYMBOLS, LEADING_SPACE)
        after[state, SHORT_CONTRACTION] = SYMBOLS if joins else LAST_OF_CONTRACTION
        after[state, LONG_CONTRACTION] = SYMBOLS if joins else IN_CONTRACTION
        begins[state, [SHORT_CONTRACTION, LONG_CONTRACTION]] = not joins
        after[state, SPACE_BEFORE_SPACE], begins[state, SPACE_BEFORE_SPACE] = SPACES, state != SPACES
        after[state, LAST_BLANK], after[state, LAST_OTHER_SPACE] = LEADING_SPACE, CLOSED
    after[IN_CONTRACTION], begins[IN_CONTRACTION] = LAST_OF_CONTRACTION, False
    after[LAST_OF_CONTRACTION], begins[LAST_OF_CONTRACTION] = CLOSED, False
    after[:, TEXT_START], begins[:, TEXT_START] = CLOSED, True
    return after, begins


@lru_cache(maxsize=1)
def kind_of_character() -> np.ndarray:
    """LETTER, NUMBER, SYMBOL or SPACE_BEFORE_SPACE for every code point."""
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (f"[{SPACE}]+", SPACE_BEFORE_SPACE)):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return kinds


def symbols(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The splitter's symbols for code points of texts that begin at ``starts``
    (each with a start mark of code point 0)."""
    kinds = kind_of_character()[codes]
    following = np.append(codes[1:], 0)
    second = np.append(codes[2:], (0, 0))[: len(codes)]
    read = kinds.copy()
    kinds[starts] = SPACE_BEFORE_SPACE  # white space before a text's end is one piece
    last_space = (kinds == SPACE_BEFORE_SPACE) & (np.append(kinds[1:], SPACE_BEFORE_SPACE) != SPACE_BEFORE_SPACE)
    read[last_space] = np.where(codes[last_space] == ord(" "), LAST_BLANK, LAST_OTHER_SPACE)
    quote = codes == ord("'")
    read[quote & np.isin(following, [ord(c) for c in "stmd"])] = SHORT_CONTRACTION
    for first, then in ("re", "ve", "ll"):
        read[quote & (following == ord(first)) & (second == ord(then))] = LONG_CONTRACTION
    read[starts] = TEXT_START
    return read


def piece_starts(read: np.ndarray) -> np.ndarray:
    """True where the splitter begins a piece, with all chunks read in parallel."""
    after, begins = splitter_tables()
    rows = -(-len(read) // CHUNK)
    chunks = np.full(rows * CHUNK, TEXT_START, np.uint8)
    chunks[: len(read)] = read
    columns = np.ascontiguousarray(chunks.reshape(rows, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        maps = after[maps, column[:, None]]
    step = 1
    while step < rows:  # after each step a map covers twice as many chunks
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].copy(), axis=1)
        step *= 2
    state = np.append(np.uint8(CLOSED), maps[:-1, CLOSED])
    marks = np.empty((CHUNK, rows), bool)
    for mark, column in zip(marks, columns):
        mark[:] = begins[state, column]
        state = after[state, column]
    return marks.T.reshape(-1)[: len(read)]


class PieceCounter(dict):
    """Maps a piece of text to its number of tokens."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        bytes_of = byte_of_character()
        as_bytes = lambda token: bytes(map(bytes_of.__getitem__, token))
        self.special = [t["content"] for t in settings["added_tokens"]]
        self._tokens = {as_bytes(t) for t in settings["model"]["vocab"] if t not in self.special}
        # The longest token that begins with given two bytes bounds the search for one.
        self._longest: dict[bytes, int] = {}
        for token in sorted(self._tokens, key=len):
            self._longest[token[:2]] = len(token)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"])
        self._rank = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self._stands: dict[tuple[bytes, bytes], bool] = {}

    def _merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text by plain merging, lowest rank first."""
        parts = [text[i : i + 1] for i in range(len(text))]
        never = len(self._rank)
        while len(parts) > 1:
            rank, at = min((self._rank.get(pair, never), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == never:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _transition(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` can follow ``last``: merging their text gives both back."""
        pair = (last, token)
        stands = self._stands.get(pair)
        if stands is None:
            if len(self._stands) >= MEMO_PIECES:
                self._stands.clear()
            stands = self._stands[pair] = self._merged(last + token) == [last, token]
        return stands

    def _furthest(self, piece: bytes, at: int) -> int:
        return min(len(piece), at + self._longest.get(piece[at : at + 2], 1))

    def count(self, piece: bytes) -> int:
        """Tokens emitted on the one path of standing transitions through ``piece``."""
        path: list[bytes] = []
        at, end, dead = 0, self._furthest(piece, 0), set()
        while at < len(piece):
            while end > at:
                token = piece[at:end]
                if end not in dead and token in self._tokens and (not path or self._transition(path[-1], token)):
                    break
                end -= 1
            if end > at:
                path.append(token)
                at, end = end, self._furthest(piece, end)
            else:  # nothing stands after this token, so the path goes round it
                dead.add(at)
                end = at - 1
                at -= len(path.pop())
        return len(path)

    def __missing__(self, piece: str) -> int:
        tokens = self.count(piece.encode())
        if len(piece) <= MEMO_LENGTH:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Special tokens that it spells out count as one."""
        parts, owner, found = [], [], [0] * len(texts)
        specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        for i, text in enumerate(texts):
            split = specials.split(text)
            found[i] = len(split) - 1
            parts += split
            owner += [i] * len(split)
        joined = "\0" + "\0".join(parts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
        cuts = np.flatnonzero(piece_starts(symbols(codes, starts)))
        first = np.searchsorted(cuts, starts)
        cuts = [*cuts.tolist(), len(joined)]
        for i, begin, end in zip(owner, first.tolist(), [*first[1:].tolist(), len(cuts) - 1]):
            # The first cut is the text's start mark; the next piece begins after it.
            edges = cuts[begin + 1 : end + 1]
            found[i] += sum(map(self.__getitem__, map(joined.__getitem__, map(slice, edges, edges[1:]))))
        return found


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The machines of a tokenizer file, compiled once per Python process."""
    return PieceCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row, its whole text read.

    A null or empty text has none of either. Repeated rows are counted each on their own,
    other columns are ignored, and an empty table gives an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer_file)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                texts = part.column("text").fill_null("")
                counts = pa.array(counter.counts(texts.to_pylist()), pa.int64())
                sizes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_bytes": sizes, "n_tokens": counts})

    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, n_bytes long, n_tokens long")
