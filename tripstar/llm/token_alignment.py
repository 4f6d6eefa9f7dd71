"""Align the tokens that two tokenizers make of the same texts.

Each token ends at a byte of the text. Where a token of both tokenizers ends,
the text is cut, and the tokens between two cuts form a group. Mostly one token
stands against one, so the two lists of ends run in parallel at a fixed shift.
The search doubles its step as long as both lists agree and halves it when they
do not, which skips such a stretch in few comparisons. Then it settles the one
irregular group that follows and goes on at the new shift.

Two tokens that end together are linked. How often a pair is linked in all texts
tells which tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package, slices
from tripstar.llm.ranked_bytes import PIECES, unicode_spaces
from tripstar.llm.word_tokenizer import byte_of_character

ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>"
# What follows an id in spelled groups: another of the same kind, the other kind, the next group.
MARKS = ",|;"
# The search for the end of a parallel stretch begins with so many tokens at once.
FIRST_STEP = 4
# A link is one number: the id of A, then so many bits for the id of B.
ID_BITS = 32


def common_cuts(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before each common end. Both lists rise
    and have the same last end."""
    a_inside: list[int] = []
    b_inside: list[int] = []
    i = j = 0
    size = len(a_ends)
    while i < size:
        step = FIRST_STEP
        while i < size and a_ends[i : i + step] == b_ends[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        if i >= size:
            break
        while step > 1:  # the lists part within the last step
            step //= 2
            if a_ends[i : i + step] == b_ends[j : j + step]:
                i, j = i + step, j + step
        if i >= size:
            break
        a_end, b_end = a_ends[i], b_ends[j]
        while a_end != b_end:
            if a_end < b_end:
                a_inside.append(i)
                i += 1
                a_end = a_ends[i]
            else:
                b_inside.append(j)
                j += 1
                b_end = b_ends[j]
        i, j = i + 1, j + 1
    every = (np.arange(1, len(ends) + 1) for ends in (a_ends, b_ends))
    return tuple(np.delete(cuts, np.array(inside, np.int64)) for cuts, inside in zip(every, (a_inside, b_inside)))


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece one (B), with the bytes of their tokens."""

    def __init__(self, a_file: str, b_file: str):
        with open(a_file, encoding="utf-8") as file:
            settings = json.load(file)
        special = {token["content"] for token in settings["added_tokens"]}
        bytes_of = byte_of_character()
        # Ids follow the order of merging, so they serve as ranks.
        ranks = {bytes(map(bytes_of.__getitem__, token)): i for token, i in settings["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=unicode_spaces(PIECES), mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.b_bytes = [self._bytes_of_piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.names = [f"{i}{mark}" for i in ids for mark in MARKS]

    def _bytes_of_piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """The columns of ``ALIGNED`` for each text. Both tokenizers end with each
        text, so the texts are aligned as one."""
        a_ids, b_ids, a_ends, b_ends = [], [], [0], [0]
        for text, ids in zip(texts, self.b.encode([text or "" for text in texts], num_threads=1)):
            if text and b"".join(map(self.b_bytes.__getitem__, ids)) == (" " + text).encode():
                a_ids += self.a.encode_ordinary(" " + text)
                b_ids += ids
            a_ends.append(len(a_ids))
            b_ends.append(len(b_ids))
        a, b = np.array(a_ids, np.int32), np.array(b_ids, np.int32)
        a_cuts, b_cuts = common_cuts(np.cumsum(self.a_sizes[a]).tolist(), np.cumsum(self.b_sizes[b]).tolist())
        ends = np.searchsorted(a_cuts, a_ends, "right").astype(np.int32)
        links = a[a_cuts - 1].astype(np.int64) << ID_BITS | b[b_cuts - 1]
        parts = self.spell_groups(a, b, a_cuts, b_cuts)
        part_ends = [i + j for i, j in zip(a_ends, b_ends)]
        groups = ["".join(parts[begin:end])[:-1] for begin, end in zip(part_ends, part_ends[1:])]
        columns = [pa.array(np.diff(n), pa.int64()) for n in (a_ends, b_ends, ends)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, pa.array(links))], ["n_a", "n_b", "n_groups", "groups", "links"])

    def spell_groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[str]:
        """All ids in the order of ``a1,a2|b1;a3|b2,b3;``, each with the mark after it."""
        a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        marked_a, marked_b = a * len(MARKS), b * len(MARKS)
        marked_a[a_cuts - 1] += MARKS.index("|")
        marked_b[b_cuts - 1] += MARKS.index(";")
        marked = np.empty(len(a) + len(b), np.int32)
        marked[np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)] = marked_a
        marked[np.arange(len(b)) + np.repeat(a_cuts, b_sizes)] = marked_b
        return list(map(self.names.__getitem__, marked.tolist()))


@lru_cache(maxsize=1)
def tokenizer_pair(a_file: str, b_file: str) -> TokenizerPair:
    """The two tokenizers, read once per Python process."""
    return TokenizerPair(a_file, b_file)


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How the tokens of two tokenizers cover every row's whole text.

    Tokenizer A (byte-level BPE, a ``.json`` file) reads the text after a space,
    tokenizer B (a sentencepiece model) puts that space there itself. Returns
    ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (ids as in
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (the pairs of ids that end together, in
    order; a pair is the number 2**32 * a + b).

    Special tokens that a text spells out are ordinary text. A text that is null
    or empty, or whose bytes B does not keep, has no tokens. Repeated rows are
    aligned each on their own, other columns are ignored, and an empty table
    gives an empty one.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        for batch in batches:
            for part in slices(batch):
                aligned = pair.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *aligned.columns], ["doc_id", *aligned.schema.names])

    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align_batches, f"doc_id {key}, {ALIGNED}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Pairs of ids that are linked anywhere: ``link``, its ids ``a`` and ``b``,
    ``n_linked`` (how many links hold them) and ``is_best`` (no other ``a`` is
    linked with ``b`` more often).

    Of two tokens that end together, the bytes of one end the other. So there are
    no more pairs than the tokens of both vocabularies have bytes, whatever the texts.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_linked"))
    a = F.shiftright("link", ID_BITS)
    ids = counts.withColumns({"a": a.cast("int"), "b": (F.col("link") - F.shiftleft(a, ID_BITS)).cast("int")})
    return ids.withColumn("is_best", F.col("n_linked") == F.max("n_linked").over(Window.partitionBy("b")))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned``, which has a ``row_id`` of its own for each row, with ``n_links``,
    ``n_best`` (links whose pair is the best of its ``b``) and ``count_sum``
    (``n_linked`` over all links)."""
    links = aligned.select("row_id", F.explode("links").alias("link"))
    known = links.join(F.broadcast(counts.select("link", "n_linked", "is_best")), "link")
    rated = known.groupBy("row_id").agg(F.count("*").alias("n_links"), F.count_if("is_best").alias("n_best"), F.sum("n_linked").alias("count_sum"))
    return aligned.drop("links").join(rated, "row_id", "left").fillna(0, ["n_links", "n_best", "count_sum"])
