"""Exact ids of a lower-casing word-end BPE tokenizer, one word at a time.

White space never lies inside a token of such a tokenizer, so the ids of a
text are those of its white-space-separated words in order. Words repeat, so
their ids are kept in a bounded memo; the merges themselves run in tiktoken, in
one call for all new words of a batch.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

END = "</w>"
# White space as Unicode defines it; many libraries also cut at \x1c-\x1f.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The same for Arrow.
SPACES = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
MEMO_WORDS = 400_000
MEMO_LENGTH = 64
# Stands between two words while they are merged. No word holds it.
BETWEEN_WORDS = "  "


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable bytes stand for themselves, the others count up from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(texts: pa.Array) -> pa.ListArray:
    """The white-space-separated words of each text. White space at its ends gives empty words."""
    if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():
        return pc.split_pattern_regex(texts, SPACES)
    return pc.utf8_split_whitespace(texts)


class WordTokenizer(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    tiktoken merges the adjacent pair whose joined bytes have the lowest rank.
    Here a space after each piece stands for the word end; a byte and the
    space that follows it come first in the vocabulary, so they merge first.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary = settings["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        bytes_of = byte_of_character()
        ranks = {}
        for token, rank in vocabulary.items():
            if token not in self.special:
                body = token.removesuffix(END)
                ranks[bytes(map(bytes_of.__getitem__, body)) + b" " * (body != token)] = rank
        self._merges = tiktoken.Encoding("words", pat_str=f"[^ ]+ |{BETWEEN_WORDS}", mergeable_ranks=ranks, special_tokens={})
        self._between = ranks[BETWEEN_WORDS.encode()]
        pieces = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(pieces.replace(r"\s", SPACE))
        self._pieces_and_spaces = regex.compile(self._pieces.pattern + "| ")
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def merge(self, word: str) -> bytes:
        """The ids of one word, computed by merging."""
        ids = array("I")
        for part in self._specials.split(word):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                # Each letter is lowered on its own, so no sigma takes its final form.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pieces = self._pieces.findall(lowered)
                ids.extend(self._merges.encode_ordinary(" ".join(pieces) + " ") if pieces else ())
        return ids.tobytes()

    def merge_all(self, wanted: list[str]) -> list[bytes]:
        """The ids of each word, all merged in one call."""
        joined = " ".join(wanted)
        if self._specials.search(joined) or not wanted:
            return list(map(self.merge, wanted))
        lowered = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        # Joining puts a space after each piece, and two between words.
        ids = np.array(self._merges.encode_ordinary(" ".join(self._pieces_and_spaces.findall(lowered)) + " "), np.uint32)
        between = np.flatnonzero(ids == self._between)
        ends = np.append(between, len(ids)) - np.arange(len(between) + 1)
        merged = ids[ids != self._between].tobytes()
        bounds = [0, *(ends * ids.itemsize).tolist()]
        return [merged[begin:end] for begin, end in zip(bounds, bounds[1:])]

    def look_up(self, wanted: list[str]) -> list[bytes]:
        """The ids of words that the memo lacks."""
        return self.merge_all(wanted)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins and the
        last one ends there. A null text is an empty one."""
        split = split_words(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        used = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        ids_of_used = list(map(self.get, used))
        unknown = [i for i, ids in enumerate(ids_of_used) if ids is None]
        if len(self) + len(unknown) > MEMO_WORDS:
            self.clear()
        names = list(map(used.__getitem__, unknown))
        for i, name, ids in zip(unknown, names, self.look_up(names)):
            ids_of_used[i] = ids
            if len(name) <= MEMO_LENGTH:
                self[name] = ids
        # Copy the ids of each word to its places.
        pool = np.frombuffer(b"".join(ids_of_used), np.uint32)
        sizes = np.fromiter(map(len, ids_of_used), np.int64, len(used)) // pool.itemsize
        places = words.indices.to_numpy()
        ends = np.cumsum(sizes[places])
        shifts = (np.cumsum(sizes) - sizes)[places] - (ends - sizes[places])
        ids = pool[np.repeat(shifts, sizes[places]) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[np.cumsum([0, *split.value_lengths().to_pylist()])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per Python process."""
    return WordTokenizer(path)


@lru_cache(maxsize=2)
def token_names(path: str) -> dict[int, str]:
    """The token of each id, special ones too."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    return {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
