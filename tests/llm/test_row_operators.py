"""Near-duplicates, shards, vector search and archives, against plain versions of each.

All rows are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import uuid
import zlib

import numpy as np
from pyspark.sql import functions as F

from tripstar.llm import queries, sharding, simhash, vector_search, warc
from tripstar.llm.components import connected_components


def smallest_reachable(nodes, links) -> dict:
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(40, 50)] + [(60, 60), (71, 70), (71, 70)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert found == {node: low for node, low in expected.items() if node != low}


def test_near_duplicates_equal_comparing_all_pairs(spark):
    chosen = random.Random(3)
    base = [f"word{chosen.randrange(900)}" for _ in range(300)]
    texts = [None, "", "one", "one two", "One TWO"]
    for _ in range(150):
        copy = base[:]
        for _ in range(chosen.randrange(12)):
            copy[chosen.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(f"w{chosen.randrange(900)}" for _ in range(40)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash.fingerprint(text) & (2**64 - 1) for text in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    found = {row.doc_id: row.component_id for row in simhash.near_duplicates(docs).collect()}
    assert found == smallest_reachable(range(len(texts)), links)
    assert len(set(found.values())) < len(texts) - 50


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = spark.range(0, 1003, numPartitions=7).select(F.col("id").alias("doc_id"), F.lit("x").alias("row"), F.lit(None).cast("int").alias("shard"))
    rows = sharding.shard(docs, 4).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1003))
    for shard, size in enumerate([251, 251, 251, 250]):
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(size))
    assert sharding.shard(docs.limit(0), 4).count() == 0


def test_whole_documents_are_sharded(spark, scratch, monkeypatch):
    texts = [None, "", "é" * 3_000_000] + [f"text {i}" for i in range(400)]
    docs = spark.createDataFrame([(i, text, "en", "rare" if i % 100 == 0 else "hot") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    folder = os.path.join(scratch, uuid.uuid4().hex)
    docs.write.parquet(f"{folder}/documents.parquet")
    dealt, shard = [], sharding.shard
    monkeypatch.setattr(sharding, "shard", lambda docs, shards: dealt.append(shard(docs, shards)) or dealt[-1])
    rows = queries.document_shards(spark, folder).collect()
    assert dealt[0].columns == [*docs.columns, "shard", "slot"]
    expected = {i: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in enumerate(texts)}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected and len(rows) == len(texts)
    assert {sum(row.shard == shard for row in rows) for shard in range(queries.SHARDS)} == {25, 26}


def test_hypergeometric_counts_have_the_right_mean():
    drawn = [sharding.hypergeometric(np.random.default_rng(seed), 30, 70, 20) for seed in range(3000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3


def test_vector_search_equals_sorting_all_scores(spark):
    random_ = np.random.default_rng(4)
    vectors = [[float(x) for x in random_.integers(-3, 4, 6) / 2] for _ in range(120)]
    vectors += [None, [], [1.0], [math.nan, 1.0], [None, 1.0], [math.inf], [1e30, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_search.search(rows, F.col("vec_id") % 10 == 0, k=4).collect()
    finite = {i: v for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in finite.items()}
    best = set()
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], other)), i) for i, other in whole.items() if i != query)
        best |= {(query, rank, i, min(-score, 2**63 - 1)) for rank, (score, i) in enumerate(scores[:4], 1)}
    assert len(found) == len(best) and set(map(tuple, found)) == best


def test_archives_return_what_was_written(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 10
    pages = [(5, "http://a/\r\nx: y", long), (3, None, long), (9, "http://b/", long), (4, "http://c/", "short"), (6, "http://d/", "short"), (7, "http://e/", None)]
    path = os.path.join(scratch, f"archives-{uuid.uuid4().hex}")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {row.page_id: row for row in warc.read_archives(spark, path).collect()}
    assert {i: row.refers_to for i, row in found.items()} == {3: None, 5: 3, 9: 3, 4: None, 6: None, 7: None}
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert row.payload == (data if row.record_type == "response" else None)
