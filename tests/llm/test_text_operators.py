"""Tokenizing, packing, languages, licences and quality, against plain versions of each.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripstar.llm import language_id, license_scan, packing, quality_rules, token_counts, word_lexicon
from tripstar.llm.common import tokenizer_path
from tripstar.llm.license_templates import templates

WORD_FILE, BYTE_FILE = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
ODD_TEXTS = [None, "", " \n\t ", "It's  the 'same'\r\n\nwe'll ", "<|endoftext|> a<|startoftext|>b", "a\x1cb \0 \x85c", "ΣΑΣ İx é́", "中文字 123", "ab" * 9000]
SCHEMA = "doc_id long, text string, lang string, source string, part int, tokens string, row string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chosen = random.Random(1)
    pieces = ["'s", "'", "r", "e", " ", "\n", "the", "ing", "1", "!", "É", "中", "<|endoftext|>"]
    return ODD_TEXTS + ["".join(chosen.choices(pieces, k=chosen.randint(1, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like the operators' own must not disturb them."""
    rows = [(i, text, "en", None, 1, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(BYTE_FILE)
    found = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(docs, BYTE_FILE).collect()}
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_lexicon_encodes_and_decodes_like_the_library(docs, texts):
    library = Tokenizer.from_file(WORD_FILE)
    coded = word_lexicon.decode(word_lexicon.encode(docs, WORD_FILE, limit=50), WORD_FILE).collect()
    for row in coded:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_words_are_counted_in_all_texts(spark):
    # Made-up texts of 80 MB in all, each with a word of its own.
    docs = spark.range(80).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 200) || repeat('often ', 170000) AS text")
    assert sorted(word_lexicon.frequent_words(docs, limit=1_000_000)) == sorted(["often", *(f"word{i}" for i in range(80))])


def test_automaton_holds_exactly_its_words():
    words = {"walk": b"\1\0\0\0", "walking": b"\2\0\0\0\3\0\0\0", "talking": b"\4\0\0\0", "é": b"", "w": b"\5\0\0\0"}
    lexicon = word_lexicon.Lexicon.compile(words)
    others = ["wal", "walkin", "walkings", "", "e", "w\0", "x" * 500]
    assert lexicon.find([*words, *others]) == [*words.values(), *[None] * len(others)]


def test_packing_places_every_token_once(docs, texts):
    library = Tokenizer.from_file(WORD_FILE)
    pieces = packing.pack(docs, WORD_FILE, length=64)
    by_doc: dict[int, list] = {}
    for row in pieces.collect():
        by_doc.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(texts):
        ids = b"".join(bytes(row.tokens) for row in sorted(by_doc[i], key=lambda row: row.start))
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert ids == b"".join(x.to_bytes(4, "little") for x in expected)
    lengths = [len(row.tokens) // 4 for row in packing.sequences(pieces).orderBy("sequence_id").collect()]
    assert set(lengths[:-1]) == {64} and 0 < lengths[-1] <= 64


def test_quality_counts_and_verdicts(spark):
    chosen = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "klmnprst" for b in ("amo", "ebi", "ilo", "ora", "une")]
    clean = [" ".join(chosen.choices(vocabulary, k=80)) for _ in range(150)]
    symbols = ["### ".join(chosen.choices(vocabulary, k=80)) for _ in range(5)]
    repeated = ["same three words " * 30, "a b c a b c\nx\nx\n \nx"]
    texts = clean + symbols + repeated + [None, "", " x "]
    docs = spark.createDataFrame([(i, t, None, "web", 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    judged = {row.doc_id: row for row in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        row = judged[i]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
        assert row.kept == (i < len(clean))
    assert quality_rules.judge(docs).where("kept and n_repeat_words >= 0").count() == len(clean)


def test_sources_of_any_size_keep_their_own_style(spark):
    chosen = random.Random(4)
    words = [f"{a}{b}" for a in "klmnprst" for b in ("amo", "ebi", "ilo", "ora", "une")]
    plain = [(" ".join(chosen.choices(words, k=80)), "prose") for _ in range(1000)]
    sizes = {"manual 30": 30, "manual 99": 99, "manual 100": 100}
    marked = [(" ".join(word + "#" * (i % 2) for i, word in enumerate(chosen.choices(words, k=80))), source) for source, size in sizes.items() for _ in range(size)]
    junk = [(" ".join(word + "###" for word in chosen.choices(words, k=80)), source) for source in ("prose", *sizes) for _ in range(2)]
    docs = spark.createDataFrame([(text, "en", source) for text, source in plain + marked + junk], "text string, lang string, source string")
    kept = Counter(row.source for row in quality_rules.judge(docs).where("kept").collect())
    assert kept == {"prose": 1000, **sizes}


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = language_id.held_out(docs.doc_id)
    found = language_id.identify(docs.where(held_out), language_id.fit(docs.where(~held_out)))
    right = found.selectExpr("avg(if(lang = lang_pred, 1, 0))").first()[0]
    assert right > 0.97


def test_languages_equal_direct_kernel_regression(spark):
    """With every text a landmark, the scores are those of ridge regression with the
    kernel itself, here taken from sets of letter sequences."""
    chosen = random.Random(8)
    letters = {"de": "äeinrstu", "en": "aeinrsty", "fr": "éaeinrsu"}
    rows = [(i, "".join(chosen.choices(letters[lang] + " ", k=60)), lang) for i, lang in enumerate(sorted(letters) * 20)]

    def sequences(text):
        text = f" {' '.join(text.split())} "
        return {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}

    def kernel(a, b):
        return np.array([[len(x & y) / np.sqrt(len(x) * len(y)) for y in b] for x in a])

    known = [sequences(text) for _, text, _ in rows]
    targets = np.array([[1.0 if lang == name else -1.0 for name in sorted(letters)] for _, _, lang in rows])
    weights = np.linalg.solve(kernel(known, known) + language_id.RIDGE * len(rows) * np.eye(len(rows)), targets)
    fresh = ["".join(chosen.choices(letters[lang] + " ", k=60)) for lang in sorted(letters) * 10]
    direct = kernel([sequences(text) for text in fresh], known) @ weights

    labelled = spark.createDataFrame(rows * 3, "doc_id long, text string, lang string")  # repeated rows count once
    names, scores = language_id.fit(labelled).predict(fresh)
    assert names == [sorted(letters)[i] for i in direct.argmax(axis=1)]
    # The model hashes sequences, and a few of them share a feature.
    assert np.abs(scores - np.clip((direct.max(axis=1) + 1) / 2, 0, 1)).max() < 0.05


def test_texts_without_letters_or_model_are_undetermined(docs):
    model = language_id.fit(docs.where("false"))
    assert {row.lang_pred for row in language_id.identify(docs, model).collect()} == {"und"}


def test_licences(spark):
    notice = "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted, provided that the above copyright notice\nand this permission notice appear in all copies."
    texts = [None, "", "First line.\nReleased under the MIT license!\nLast line.", notice, "Released under the old bridge."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.licence, texts[row.doc_id][row.begin : row.end]) for row in license_scan.scan_licences(docs).collect()}
    assert found == {2: ("MIT", "Released under the MIT license!"), 3: ("ISC", notice)}


def test_licences_anywhere_in_a_text():
    known = license_scan.LicenceTemplates(templates())
    full = {t.licence: t.text for t in templates() if len(t.text) > 600}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "LGPL-2.1", "AGPL-3.0", "CC-BY-NC-4.0"} <= full.keys()
    for licence, text in full.items():
        comment = "int a;\n/*\n" + "".join(f" * {line}\n" for line in text.split("\n")) + " */\nint b;"
        assert [found[0] for found in known.scan(comment)] == [licence]
    notice = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    for licence, words in {
        "GPL-2.0": ("program", "General Public", "2"),
        "GPL-3.0": ("program", "General Public", "3"),
        "LGPL-2.1": ("library", "Lesser General Public", "2.1"),
        "AGPL-3.0": ("program", "Affero General Public", "3"),
    }.items():
        assert [found[0] for found in known.scan(notice.format(*words))] == [licence]
    prose = "The tools that we wrote for this purpose were Released under the MIT License. They are small."
    assert [(found[0], prose[found[2] : found[3]]) for found in known.scan(prose)] == [("MIT", "Released under the MIT License.")]
    assert not list(known.scan("This project is licensed under the Old Bridge License, and the GNU General Public License, version 2 is long."))
