"""Encode and decode texts with a lexicon compiled into an automaton.

The words that occur most often in the documents are compiled, with their token
ids, into a minimal acyclic transducer: words share their beginnings and their
endings, and the numbers on a word's transitions add up to its place in a list
of ids. The automaton is one array in one file that all Python workers of a
machine map into memory. Words that it lacks are merged exactly.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstar.llm.common import ship_package, slices
from tripstar.llm.word_tokenizer import WordTokenizer, token_names, word_tokenizer

LEXICON_WORDS = 200_000
ROWS_AT_ONCE = 500
# Longer words are left out of the lexicon and merged instead.
LONGEST_WORD = 40
WORD_END = 0
NOT_UTF8 = b"\xff"
# State 0 leads nowhere, state 1 follows the end of every word.
FINAL = 1


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """Words frequent enough that no more than ``limit`` words can be so, counted
    in all texts.

    A word and the space after it take two bytes or more. So if a word must
    occur once in every 2 * ``limit`` bytes, the texts have room for ``limit``
    such words. Words that occur once are left out.
    """
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    found = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    return [row.word for row in found.groupBy("word").count().where(F.col("count") >= max(2, size / (2 * limit))).select("word").collect()]


def minimal_automaton(entries: list[bytes]) -> tuple[list[dict[int, int]], int]:
    """States (byte to next state) and the start state of the smallest acyclic
    automaton that accepts ``entries``, which are sorted and distinct."""
    states: list[dict[int, int]] = [{}, {}]
    known: dict[tuple, int] = {(): FINAL}
    open_path: list[dict[int, int]] = [{}]  # of the last entry, from the start

    def close(depth: int, entry: bytes) -> None:
        """Give the states below ``depth`` their final numbers, equal ones the same."""
        while len(open_path) - 1 > depth:
            state = open_path.pop()
            number = known.setdefault(tuple(state.items()), len(states))
            if number == len(states):
                states.append(state)
            open_path[-1][entry[len(open_path) - 1]] = number

    last = b""
    for entry in entries:
        shared = len(os.path.commonprefix([last, entry]))
        close(shared, last)
        open_path += [{} for _ in entry[shared:]]
        last = entry
    close(0, last)
    states.append(open_path[0])
    return states, len(states) - 1


class Lexicon:
    """The automaton and the ids of its words, in one array of 32-bit integers:
    sizes, symbol of each byte, next states, numbers to add, starts of ids, ids."""

    def __init__(self, data: np.ndarray):
        self.data = data
        states, alphabet, entries, self.start = map(int, data[:4])
        table = states * alphabet
        self.symbol_of, self.next, self.add, self.starts, self.ids = np.split(data[4:], np.cumsum([256, table, table, entries + 1]))
        self.next, self.add = self.next.reshape(states, alphabet), self.add.reshape(states, alphabet)

    @classmethod
    def compile(cls, ids_of: dict[str, bytes]) -> Lexicon:
        """Compile words and their ids."""
        entries = sorted((word.encode() + bytes([WORD_END]), ids) for word, ids in ids_of.items() if "\0" not in word)
        states, start = minimal_automaton([word for word, _ in entries])
        symbols = sorted({byte for state in states for byte in state})
        # Symbol 0 is any byte that no word holds.
        symbol_of = np.zeros(256, np.int32)
        symbol_of[symbols] = np.arange(1, len(symbols) + 1)
        follow, add = np.zeros((2, len(states), len(symbols) + 1), np.int32)
        below = np.ones(len(states), np.int64)  # words that end below a state
        for number, state in enumerate(states[2:], 2):  # what a state leads to comes before it
            passed = 0
            for byte in sorted(state):
                follow[number, symbol_of[byte]], add[number, symbol_of[byte]] = state[byte], passed
                passed += below[state[byte]]
            below[number] = passed
        follow[FINAL, symbol_of[WORD_END]] = FINAL
        starts = np.cumsum([0, *(len(ids) // 4 for _, ids in entries)])
        ids = np.frombuffer(b"".join(ids for _, ids in entries), np.int32)
        sizes = [len(states), len(symbols) + 1, len(entries), start]
        return cls(np.concatenate([sizes, symbol_of, follow.ravel(), add.ravel(), starts, ids]).astype(np.int32))

    def find(self, wanted: list[str]) -> list[bytes | None]:
        """The ids of each word, None for those that the lexicon lacks. All words
        step through the automaton together, one byte at a time."""
        if len(self.starts) == 1:  # no word was frequent enough
            return [None] * len(wanted)
        encoded = [NOT_UTF8 if "\0" in word else word.encode() for word in wanted]
        width = min(max(map(len, encoded), default=0), LONGEST_WORD * 4) + 1
        lengths = np.minimum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1, width)
        longest_first = np.argsort(-lengths, kind="stable")
        letters = np.array(encoded, f"S{width}").view(np.uint8).reshape(len(encoded), width)[longest_first]  # filled up with WORD_END
        state, place = np.full(len(encoded), self.start), np.zeros(len(encoded), np.int64)
        left = len(encoded) - np.cumsum(np.bincount(lengths, minlength=width + 1))
        for column, n in zip(letters.T, left.tolist()):  # the n longest words have a byte here
            symbols = self.symbol_of[column[:n]]
            place[:n] += self.add[state[:n], symbols]
            state[:n] = self.next[state[:n], symbols]
        state[longest_first], place[longest_first] = state.copy(), place.copy()
        found = state == FINAL
        place[~found] = 0
        return [
            self.ids[begin:end].tobytes() if here else None
            for here, begin, end in zip(found.tolist(), self.starts[place].tolist(), self.starts[place + 1].tolist())
        ]


class LexiconEncoder(WordTokenizer):
    """Ids of texts: from the memo, else from the lexicon, else by merging."""

    def __init__(self, tokenizer_file: str, lexicon_file: str):
        super().__init__(tokenizer_file)
        self.lexicon = Lexicon(np.load(lexicon_file, mmap_mode="r"))

    def look_up(self, wanted: list[str]) -> list[bytes]:
        found = self.lexicon.find(wanted)
        merged = iter(self.merge_all([word for word, ids in zip(wanted, found) if ids is None]))
        return [next(merged) if ids is None else ids for ids in found]


@lru_cache(maxsize=1)
def lexicon_encoder(tokenizer_file: str, lexicon_file: str) -> LexiconEncoder:
    return LexiconEncoder(tokenizer_file, lexicon_file)


def send_lexicon(docs: DataFrame, tokenizer_file: str, limit: int = LEXICON_WORDS) -> str:
    """Compile the documents' frequent words; the name of the file that every
    executor gets. Its size is bounded by ``limit`` words."""
    chosen = frequent_words(docs, limit)
    lexicon = Lexicon.compile(dict(zip(chosen, word_tokenizer(tokenizer_file).merge_all(chosen))))
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="tripstar-"), name)
    np.save(path, lexicon.data)
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, tokenizer_file: str, limit: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text.

    Special tokens that a text spells out get their own ids. A null or empty
    text has no ids. Repeated rows are encoded each on their own, other columns
    are ignored, and an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    lexicon_name = send_lexicon(docs, tokenizer_file, limit)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = lexicon_encoder(tokenizer_file, SparkFiles.get(lexicon_name))
        for batch in batches:
            for part in slices(batch):
                ids, bounds = encoder.encode(part.column("text"))
                column = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "ids": column})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode_batches, f"doc_id {key}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the tokens of ``ids``, special ones
    too, with one space between them. Null or no ids give an empty text."""
    ship_package(encoded.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = token_names(tokenizer_file).__getitem__
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(begin, ROWS_AT_ONCE)
                ids = part.column("ids").fill_null([])
                tokens = list(map(token, ids.flatten().to_numpy().tolist()))
                ends = [0, *np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)).tolist()]
                texts = [" ".join(tokens[begin:end]) for begin, end in zip(ends, ends[1:])]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode_batches, StructType([*encoded.schema, StructField("decoded", StringType())]))
