"""The stages from raw documents to training sequences. All rows are made up for these tests."""

from __future__ import annotations

import os
import random
import uuid

import pytest

import corpus_pipeline

# Columns named like those that the stages make must come through unchanged.
SCHEMA = "doc_id long, text string, lang string, source string, kept string, score string, row string, others string"


def prose(letters: str, seed: int, n_words: int = 120) -> str:
    """Words that only one of the made-up languages has."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices(letters, k=chosen.randint(2, 8))) for _ in range(n_words))


@pytest.fixture(scope="module")
def docs(spark):
    rest = ("web", "k", "s", "r", "o")
    rows = [(i, prose("abcdefgh" if i % 2 else "rstuvwxyz", i), "ab" if i % 2 else "yz", *rest) for i in range(120)]
    rows += [(200, None, "ab", *rest), (201, "", None, *rest), (202, "12 34", "yz", *rest), (203, "abba", None, *rest)]
    rows += [(204, prose("abcdefgh", 204), None, None, None, None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_one_row_of_each_group_of_copies_stays(spark):
    chosen = random.Random(5)
    a, b, c, d = (" ".join(f"word{chosen.randrange(900)}" for _ in range(80)) for _ in range(4))
    rows = [(7, a), (7, a), (3, b), (9, b), (None, b), (None, c), (None, c), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, a), (3, b), (None, c), (7, d)], key=str)


def ids(df) -> list:
    return sorted(row.doc_id for row in df.collect())


def test_each_stage_keeps_clean_rows_as_they_are(spark, docs):
    clean = [*range(120), 204, 204]
    before = sorted(map(tuple, docs.where("doc_id < 200 or doc_id = 204").collect()), key=str)
    assert ids(corpus_pipeline.in_known_language(spark, docs, "")) == sorted([*clean, 203])
    kept = corpus_pipeline.of_good_quality(spark, docs, "")
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect()), key=str) == before
    assert ids(corpus_pipeline.without_near_copies(spark, docs, "")) == [*range(120), 200, 202, 203, 204]


def test_all_stages(spark, docs, scratch):
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {*range(120), 204}
    for doc_id in (0, 204):
        own = [piece for piece in pieces if piece.doc_id == doc_id]
        assert sum(piece.length for piece in own) == own[0].doc_tokens


def test_empty_and_unlabelled_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").isEmpty()
    with pytest.raises(ValueError, match="lang"):
        corpus_pipeline.in_known_language(spark, docs.drop("lang").selectExpr("*", "cast(null as string) as lang"), "")
