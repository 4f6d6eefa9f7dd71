"""Pack documents into token sequences of one length: concatenate and cut.

All documents form one long row of tokens, which is cut into fixed windows.
Where a document starts in that row follows from two passes of prefix sums:
each partition adds up its own documents, then the partition totals give every
partition's offset. Only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package, slices, stored
from tripstar.llm.word_tokenizer import word_tokenizer

TOKEN_BYTES = 4


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Tokens of each document, ``end_id`` after the last, with the partition
    that made them (``part``) and the tokens before them there (``before``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        part, before = TaskContext.get().partitionId(), 0
        for batch in (part for batch in batches for part in slices(batch)):
            ids, bounds = tokenizer.encode(batch.column("text"))
            tokens = np.insert(ids, bounds[1:], end_id).tobytes()
            bounds += np.arange(len(bounds))
            cuts = (bounds * TOKEN_BYTES).tolist()
            counts = np.diff(bounds)
            ends = before + bounds[1:]
            columns = {
                "doc_id": batch.column("doc_id"),
                "tokens": pa.array([tokens[begin:end] for begin, end in zip(cuts, cuts[1:])], pa.binary()),
                "doc_tokens": counts,
                "part": np.full(len(counts), part, np.int32),
                "before": ends - counts,
            }
            yield pa.RecordBatch.from_pydict(columns)
            before += int(counts.sum())

    ship_package(docs.sparkSession)
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, tokens binary, doc_tokens long, part int, before long")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before the
    piece), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the place in the sequence).
    A null or empty text is a document of just ``end_id``. Rows that repeat are
    documents of their own, other columns are ignored, and an empty table
    gives no pieces.
    """
    tokens = stored(tokenize(docs, tokenizer_file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_offset"))
    # One row for each partition of the input, so it is small enough to send everywhere.
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_offset") + F.col("before"))

    def cut(sequence: Column) -> Column:
        begin = F.greatest(F.col("first"), sequence * length)
        end = F.least(F.col("first") + F.col("doc_tokens"), (sequence + 1) * length)
        start = begin - F.col("first")
        ids = F.col("tokens").substr((start * TOKEN_BYTES + 1).cast("int"), ((end - begin) * TOKEN_BYTES).cast("int"))
        return F.struct(start.alias("start"), (end - begin).alias("length"), ids.alias("tokens"), sequence.alias("sequence_id"), (begin - sequence * length).alias("offset"))

    last = F.floor((F.col("first") + F.col("doc_tokens") - 1) / length)
    pieces = F.transform(F.sequence(F.floor(F.col("first") / length), last), cut)
    return placed.select("doc_id", "doc_tokens", F.inline(pieces)).select("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence, ready for a trainer: ``tokens`` of the whole window
    and ``boundaries``, the offsets where documents or their parts begin. A
    window holds at most its length in pieces, so each group is small."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["tokens"]))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select("sequence_id", joined.alias("tokens"), F.col("pieces.offset").alias("boundaries"))
