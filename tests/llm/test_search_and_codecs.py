"""Ranked search, the byte-level codec and token alignment, against plain versions of each.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tripstar.llm import lexical_search, queries, ranked_bytes, token_alignment
from tripstar.llm.common import tokenizer_path

RANKS_FILE, BYTE_FILE, PIECE_FILE = map(tokenizer_path, ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = ["'s", "'", "re", " ", "  ", "\n", "the", "The", "ing", "12", "!", "É", "é", "中文", "\x1c", "\x85", "　", "<|endoftext|>", "ß", "\0", "▁", "<0x41>", "😀"]
SCHEMA = "doc_id long, text string, ids string, groups string, links int, rank int, score string, item string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    chosen = random.Random(7)
    mixed = ["".join(chosen.choices(PARTS, k=chosen.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "ab" * 9000, "a" * 20_000, "the same text", "the same text"] + mixed


def table(spark, texts):
    """Columns named like the operators' own must not disturb them."""
    return spark.createDataFrame([(i, text, "x", None, 1, 2, "y", "z") for i, text in enumerate(texts)], SCHEMA).repartition(3, "doc_id")


def test_bytes_are_encoded_like_the_library(spark, texts):
    ranks = ranked_bytes.RankedVocabulary(RANKS_FILE).ranks
    library = tiktoken.Encoding("plain", pat_str=ranked_bytes.PIECES, mergeable_ranks=ranks, special_tokens={})
    coded = ranked_bytes.decode(ranked_bytes.encode(table(spark, texts), RANKS_FILE), RANKS_FILE).collect()
    assert len(coded) == len(texts)
    for row in coded:
        text = texts[row.doc_id] or ""
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert bytes(row.decoded) == text.encode()


def test_memo_that_is_full_changes_nothing(texts, monkeypatch):
    expected = ranked_bytes.RankedVocabulary(RANKS_FILE).encode(texts)
    monkeypatch.setattr(ranked_bytes, "MEMO_PIECES", 5)
    small = ranked_bytes.RankedVocabulary(RANKS_FILE)
    assert [small.encode([text])[0] for text in texts] == expected


def plain_alignment(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor):
    """Ids of both kinds in groups, by comparing the text's pieces end by end."""
    if not text:
        return [], [], []
    as_bytes = token_alignment.byte_of_character()
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_bytes = [bytes(as_bytes[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], []
    a_ends = [sum(map(len, a_bytes[: i + 1])) for i in range(len(a_ids))]
    b_ends = [sum(map(len, b_bytes[: i + 1])) for i in range(len(b_ids))]
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((a_ids[i : a_ends.index(end) + 1], b_ids[j : b_ends.index(end) + 1]))
        i, j = a_ends.index(end) + 1, b_ends.index(end) + 1
    return a_ids, b_ids, groups


def test_alignment_and_pair_counts(spark, texts, tmp_path):
    texts = [text for text in texts if len(text or "") < 5000]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    a, b = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a.encode_special_tokens = True
    plain = [plain_alignment(text, a, b) for text in texts]
    links = [[(group_a[-1], group_b[-1]) for group_a, group_b in groups] for _, _, groups in plain]
    counts = Counter(link for row in links for link in row)
    most = Counter()
    for (_, b_id), n in counts.items():
        most[b_id] = max(most[b_id], n)
    found = {row.doc_id: row for row in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) and sum(map(len, links)) > 1000
    for i, ((a_ids, b_ids, groups), linked) in enumerate(zip(plain, links)):
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a_ids), len(b_ids), len(groups), len(linked))
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in linked), sum(counts[x] for x in linked))
        spelled = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert row.groups_sha256 == (hashlib.sha256(spelled.encode()).hexdigest() if spelled else "")


def test_cuts_of_any_two_lists():
    chosen = random.Random(5)
    for _ in range(300):
        size = chosen.randint(1, 40)
        a, b = (sorted({size, *chosen.choices(range(1, size + 1), k=chosen.randint(0, size * 2))}) for _ in range(2))
        common = sorted(set(a) & set(b))
        found = token_alignment.common_cuts(a, b)
        assert tuple(cuts.tolist() for cuts in found) == ([a.index(x) + 1 for x in common], [b.index(x) + 1 for x in common])


def plain_ranking(texts, items, k):
    lowered = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lowered))
    docs = [(i, Counter(words(text))) for i, text in enumerate(texts) if words(text)]
    n_docs, n_words = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(word for _, c in docs for word in c)
    rows = []
    for item_id, item in items:
        scores = []
        for i, c in docs:
            length = 10 + 90 * sum(c.values()) * n_docs // n_words
            weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) for w in set(words(item)) if w in c}
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in weight), i))
        rows += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return rows


@pytest.mark.parametrize("leaf, words_at_once", [(64, 1_000_000), (2, 3)])
def test_ranking_equals_brute_force(spark, texts, monkeypatch, leaf, words_at_once):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "WORDS_AT_ONCE", words_at_once)
    chosen = random.Random(9)
    vocabulary = [a + b for a in ("ka", "mo", "Ri", "é") for b in ("la", "n", "TU", "s")]
    texts = texts[:30] + [" ".join(chosen.choices(vocabulary, k=chosen.randint(1, 30))) for _ in range(300)]
    texts += texts[-40:]
    items = [(1, "kala mon éS"), (2, None), (3, "nowhere"), (4, texts[200]), (4, "the same")]
    found = lexical_search.rank_documents(table(spark, texts), spark.createDataFrame(items, "item_id int, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(texts, items, 7))


def test_far_balls_are_skipped():
    """Two groups of texts without a common word: a question for one scores none of the other."""
    import numpy as np

    chosen = np.random.default_rng(1)
    terms = np.sort(np.argsort(chosen.random((2000, 50)), axis=1)[:, :10] + np.repeat([0, 50], 1000)[:, None], axis=1)
    rows = lexical_search.Rows(np.arange(2000), np.arange(2000) * 10, terms.ravel(), chosen.integers(900, 1000, 20_000))
    wanted = np.isin(np.arange(100), terms[5]).astype(np.int64)
    best: list = []
    assert lexical_search.search_tree(lexical_search.Ball(rows, 100), wanted, best, 3) <= 1100
    assert sorted(best, reverse=True) == sorted(((s, -i) for i, s in enumerate(rows.times(wanted).tolist())), reverse=True)[:3]


def test_empty_tables(spark, texts):
    docs, none = table(spark, texts[:9]), table(spark, texts[:1]).where("false")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert ranked_bytes.encode(none, RANKS_FILE).count() == 0
    assert token_alignment.align(none, BYTE_FILE, PIECE_FILE).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0
