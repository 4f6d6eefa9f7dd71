"""Tell the language of texts with string kernels.

Two texts are as alike as the letter sequences of one to four characters that
both hold: a blended-spectrum presence kernel, scaled so that a text is 1 like
itself. Labelled landmark texts span the kernel (Nyström method), and one ridge
regression for each language separates it from the rest. Sequences are hashed to
a fixed number of features, so a fitted model is one matrix of weights, and a
batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package

FEATURES = 2**14
LONGEST_SEQUENCE = 4
# Texts that a model is fitted on, and landmarks among them, for each language.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 100
RIDGE = 1e-3
TEXTS_AT_ONCE = 128
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """True for every code point that is a letter."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for run in regex.finditer(r"\p{L}+", "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))):
        table[ord(run[0][0]) : ord(run[0][-1]) + 1] = True
    return table


def features(texts: list[str | None]) -> np.ndarray:
    """One row for each text: which hashed sequences occur anywhere in it. Case
    does not count, and everything between letters is one blank."""
    rows = np.zeros((len(texts), FEATURES), np.uint8)
    for row, text in zip(rows, texts):
        codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
        is_letter = letters()[codes]
        if not is_letter.any():
            continue
        kept = is_letter | np.append(True, is_letter[:-1])
        codes = np.where(is_letter, codes, 32)[kept]
        hashes = np.zeros(len(codes), np.uint32)
        for length in range(LONGEST_SEQUENCE):
            hashes = (hashes[: len(codes) - length] + codes[length:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            row[hashes >> np.uint32(18)] = 1
    return rows


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, so that products are kernel values; empty rows stay 0."""
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))


@dataclass
class LanguageModel:
    """Weights of each feature for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; above one half, the
        regression takes the text for that language rather than for another."""
        rows = features(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        values = scaled(rows) @ self.weights
        known = rows.any(axis=1)
        best = values.argmax(axis=1)
        names = [self.languages[i] if k else UNDETERMINED for i, k in zip(best.tolist(), known)]
        return names, np.where(known, np.clip((values.max(axis=1) + 1) / 2, 0, 1), 0).astype(float)


def fit_rows(rows: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Fit a model to features and languages of texts."""
    languages = sorted(set(labels.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    chosen = np.concatenate([np.flatnonzero(labels == name)[:LANDMARKS_PER_LANGUAGE] for name in languages])
    texts = scaled(rows)
    landmarks = texts[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    usable = values > values.max() * 1e-6
    to_span = vectors[:, usable] / np.sqrt(values[usable])
    spanned = texts @ landmarks.T @ to_span
    targets = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    system = spanned.T @ spanned + RIDGE * len(texts) * np.eye(spanned.shape[1])
    solution = np.linalg.solve(system, spanned.T @ targets)
    return LanguageModel(languages, (landmarks.T @ (to_span @ solution)).astype(np.float32))


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit a model to at most TEXTS_PER_LANGUAGE texts of each ``lang``, chosen by
    a hash of ``doc_id``. Rows without a language or without letters do not count,
    and of rows that share id and language only the least text does. Without any
    such row the model knows no language."""
    ship_package(labelled.sparkSession)
    named = labelled.where("lang is not null").select("doc_id", "lang", "text")
    # From 0 to 1. A bound on it leaves a few times the texts wanted, however many a language has.
    ticket = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    totals = named.groupBy("lang").count()  # one row for each language, as in the model
    few = named.select("doc_id", "lang", ticket.alias("ticket")).join(F.broadcast(totals), "lang")
    few = few.where(F.col("ticket") * F.col("count") < 4 * TEXTS_PER_LANGUAGE).select("lang", "ticket", "doc_id").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("ticket", "doc_id"))
    chosen = few.withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.packbits(features(batch.column("text").to_pylist()), axis=1)
            bits = pa.array(map(bytes, rows), pa.binary())
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "place": batch.column("place"), "bits": bits})

    # The chosen ids are at most TEXTS_PER_LANGUAGE for each language; so are the rows that come back, of 2 KB each.
    texts = named.join(F.broadcast(chosen.drop("ticket")), ["doc_id", "lang"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
    found = texts.mapInArrow(describe, "lang string, place int, bits binary").toPandas()
    # In the order of the hash, so that the landmarks are texts of every length.
    found = found.sort_values(["lang", "place"])
    packed = np.frombuffer(b"".join(found["bits"]), np.uint8).reshape(len(found), FEATURES // 8)
    rows = np.unpackbits(packed, axis=1)
    known = rows.any(axis=1)
    return fit_rows(rows[known], found["lang"].to_numpy(dtype=object)[known])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``.

    Whole texts are read, and no other column. A text that is null or holds no
    letter is ``und`` with score 0. Repeated rows get equal results, and an
    empty table stays empty. Columns of ``docs`` with these names are replaced.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(texts.slice(i, TEXTS_AT_ONCE).to_pylist()) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            names = pa.array([name for names, _ in found for name in names], pa.string())
            scores = pa.array(np.concatenate([scores for _, scores in found] or [np.zeros(0)]))
            yield pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    ship_package(docs.sparkSession)
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name not in ("lang_pred", "score")]
    language = F.arrow_udf(predict, "struct<lang_pred: string, score: double>")("text")
    return docs.select(F.struct("*").alias("row"), language.alias("language")).select(*kept, "language.*")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used to fit a model, to measure its accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
