"""Exact ranked search for whole texts by words, with ball trees.

Each document is a sparse vector that holds, for each word of the questions, what
that word adds to its score. The score of a document for a question is then the
inner product with a vector of ones and zeros. Documents are put into balls that
halve down to small leaves. A ball with centre c and radius r holds no document
whose score exceeds c's by more than r times the root of the number of the
question's words in the ball. Balls are visited best bound first, and once a
bound falls below the k-th score found, the rest is skipped. Bounds are rounded
up, and leaves are scored in whole numbers, so the answer is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package, slices, stored

# Letters and digits of ASCII and every byte of other characters belong to words; only A-Z is lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
LEAF = 64
DOCUMENTS_A_TREE = 10_000
# Distinct words of so many questions are searched together.
WORDS_AT_ONCE = 1_000_000
ROUND_UP = 1 + 1e-9
FOUND = "item int, doc_id long, score long"


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in order."""
    return (text or "").encode().translate(WORD_BYTES).split()


def question_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The questions with their distinct words, in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        terms = sorted(set(words(text)))
        if block and size + len(terms) > WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((item_id, terms))
        size += len(terms)
    if block:
        yield block


def count_words(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_words`` and, for each word of ``vocabulary`` in the text, its
    number (``terms``) and how often it occurs (``counts``). Texts without a word are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, unknown = shared.value.get, len(shared.value)
        for batch in batches:
            for part in slices(batch):
                split = [words(text) for text in part.column("text").to_pylist()]
                sizes = np.array([len(row) for row in split], np.int64)
                terms = np.fromiter((number(word, unknown) for row in split for word in row), np.int64, int(sizes.sum()))
                places, counts = np.unique(np.repeat(np.arange(len(split)), sizes) * (unknown + 1) + terms, return_counts=True)
                rows, terms = np.divmod(places, unknown + 1)
                known = terms < unknown
                ends = np.searchsorted(rows[known], np.arange(len(split) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, values[known].astype(np.int32)) for values in (terms, counts)]
                counted = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "n_words", "terms", "counts"])
                yield counted.filter(pa.array(sizes > 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, terms array<int>, counts array<int>")


class Rows(NamedTuple):
    """Sparse vectors one after another: row i has the entries from ``starts[i]`` on."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, chosen: np.ndarray) -> Rows:
        """The rows for which ``chosen`` is true."""
        sizes = np.diff(self.starts, append=len(self.terms))
        entries = np.repeat(chosen, sizes)
        return Rows(self.ids[chosen], np.cumsum(sizes[chosen]) - sizes[chosen], self.terms[entries], self.values[entries])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of each row with ``vector``."""
        return np.add.reduceat(self.values * vector[self.terms], self.starts)


class Ball:
    """Rows around their mean, and the two balls that share them out."""

    def __init__(self, rows: Rows, width: int):
        centre = np.bincount(rows.terms, rows.values, width) / len(rows.ids)
        self.terms = np.flatnonzero(centre)
        self.centre = centre[self.terms]
        norms = np.add.reduceat(np.square(rows.values.astype(float)), rows.starts)
        largest = norms.max() + centre @ centre
        away = norms - 2 * rows.times(centre) + centre @ centre
        # The error of the squares is far below a billionth of the largest one.
        self.radius = math.sqrt(max(away.max(), 0) + 1e-9 * largest) * ROUND_UP
        self.rows, self.parts = rows, ()
        if len(rows.ids) > LEAF:
            # From the row farthest from the centre towards the row farthest from that one.
            first = self._dense(rows, int(np.argmax(away)), width)
            second = self._dense(rows, int(np.argmax(norms - 2 * rows.times(first))), width)
            nearer = np.zeros(len(rows.ids), bool)
            nearer[np.argsort(rows.times(first - second), kind="stable")[len(rows.ids) // 2 :]] = True
            self.rows, self.parts = None, (Ball(rows.take(nearer), width), Ball(rows.take(~nearer), width))

    @staticmethod
    def _dense(rows: Rows, i: int, width: int) -> np.ndarray:
        end = rows.starts[i + 1] if i + 1 < len(rows.starts) else len(rows.terms)
        dense = np.zeros(width)
        dense[rows.terms[rows.starts[i] : end]] = rows.values[rows.starts[i] : end]
        return dense

    def bound(self, wanted: np.ndarray) -> float:
        """No row of the ball scores more."""
        present = wanted[self.terms]
        return (self.centre @ present + math.sqrt(np.count_nonzero(present)) * self.radius) * ROUND_UP


def search_tree(tree: Ball, wanted: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
    """Put the tree's rows among the ``k`` best (score, -id) so far, a heap with the
    worst first. Returns how many rows were scored."""
    scored = 0
    waiting = [(-tree.bound(wanted), 0, tree)]
    made = 0
    while waiting:
        bound, _, ball = heapq.heappop(waiting)
        if -bound < (best[0][0] if len(best) == k else 1):
            break
        for part in ball.parts:
            made += 1
            heapq.heappush(waiting, (-part.bound(wanted), made, part))
        if ball.rows:
            scores = ball.rows.times(wanted)
            scored += len(scores)
            hopeful = np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1))
            for score, doc_id in zip(scores[hopeful].tolist(), ball.rows.ids[hopeful].tolist()):
                if len(best) < k:
                    heapq.heappush(best, (score, -doc_id))
                else:
                    heapq.heappushpop(best, (score, -doc_id))
    return scored


def impacts(counted: pa.Table, weights: np.ndarray, documents: int, all_words: int) -> Rows:
    """What each word adds to its document's score: its weight times a share that
    grows with its occurrences and falls with the document's length."""
    lists = [counted[name].combine_chunks() for name in ("terms", "counts")]
    terms, counts = (column.flatten().to_numpy().astype(np.int64) for column in lists)
    sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
    lengths = np.array([100 - 90 + 90 * n * documents // all_words for n in counted["n_words"].to_pylist()], np.int64)
    values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(lengths, sizes)))
    return Rows(counted["doc_id"].to_numpy(), np.cumsum(sizes) - sizes, terms, values)


def search_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents for each question of a block."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*(terms for _, terms in block))))}
    counted = stored(count_words(docs, vocabulary), "words")
    documents, all_words = counted.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # At most one row for each word of the block.
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    questions = [np.array([vocabulary[word] for word in terms], np.int64) for _, terms in block]
    shared = docs.sparkSession.sparkContext.broadcast((questions, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions, weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in questions]
        for batch in batches:
            for begin in range(0, batch.num_rows, DOCUMENTS_A_TREE):
                rows = impacts(pa.Table.from_batches([batch.slice(begin, DOCUMENTS_A_TREE)]), weights, documents, all_words)
                present, local = np.unique(rows.terms, return_inverse=True)
                tree = Ball(rows._replace(terms=local), len(present))
                for found, terms in zip(best, questions):
                    search_tree(tree, np.isin(present, terms).astype(np.int64), found, k)
        rows = [(item, -negative, score) for item, found in enumerate(best) for score, negative in found]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))]
        if columns:
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    found = counted.where(F.size("terms") > 0).mapInArrow(search, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return stored(ranked, "found")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``
    and ``score``, ties to the smaller id.

    ``docs`` has whole numbers as ``doc_id`` and ``text``, ``items`` has ``item_id``
    and ``text``; other columns are ignored. Only documents that share a word with
    an item are ranked for it, so null, empty and wordless texts never are, and an
    item without words gets no rows. Documents without an id are no documents here.
    Rows that repeat are documents or items of their own. If either table is empty,
    so is the result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key = items.schema["item_id"].dataType.simpleString()
    known = docs.where(F.col("doc_id").isNotNull())
    answers = spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")
    for block in question_blocks(items):
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item int, item_id {key}")
        answers = answers.union(search_block(known, block, k).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return answers
