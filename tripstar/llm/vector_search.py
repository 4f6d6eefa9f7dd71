"""Exact top-k search by inner product, one vector component at a time.

Each component is a term. A block of candidates is turned into postings (for
each term, the candidates that have it and their weights), and every query row
scatters its weighted postings into dense score arrays. The best scores of each
block are selected by partitioning, then merged over all blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package, stored

SCALE = 256
CANDIDATES_AT_ONCE = 8192
QUERIES_A_BLOCK = 4096
QUERIES_AT_ONCE = 64
LEAST_LONG = -(2**63)


def scaled(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """floor(SCALE * x) of each component as whole numbers; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width))
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(rows * SCALE)


def whole_numbers(limit: float) -> type:
    """The fastest type that holds whole numbers up to ``limit`` exactly."""
    return np.int32 if limit < 2**31 else np.int64 if limit < 2**62 else object


def exact(rows: np.ndarray, kind: type) -> np.ndarray:
    return np.vectorize(int, otypes=[object])(rows) if kind is object and rows.size else rows.astype(kind)


def best_of_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of a block for each query, ties to the smaller id."""
    candidates = candidates.sort_by([("vec_id", "ascending"), ("row_id", "ascending")])
    n, k = len(candidates), min(k + 1, len(candidates))
    widths = [len(v) for t in (queries, candidates) for v in t["embedding"]]
    weights, terms = (scaled(t["embedding"], max(widths, default=0)) for t in (queries, candidates))
    limit = np.abs(weights).max(initial=0) * np.abs(terms).max(initial=0) * max(1, terms.shape[1])
    kind = whole_numbers(limit)
    weights, terms = exact(weights, kind), np.ascontiguousarray(exact(terms, kind).T)
    postings = [(docs, values[docs]) for values in terms for docs in [np.flatnonzero(values)]]
    order = np.arange(n - 1, -1, -1)
    rows, ids = candidates["row_id"].to_numpy(), candidates["vec_id"].to_numpy()
    found = []
    for begin in range(0, len(queries), QUERIES_AT_ONCE):
        some = weights[begin : begin + QUERIES_AT_ONCE]
        scores = np.zeros((len(some), n), kind)
        for weight, (docs, values) in zip(some.T, postings):
            if len(docs) == n:
                scores += np.multiply.outer(weight, values)
            elif len(docs):
                scores[:, docs] += np.multiply.outer(weight, values)
        # One number holds score and place, so that equal scores keep the order of ids.
        keys = scores.astype(whole_numbers(limit * n * 4)) * n + order
        best = np.argpartition(keys, n - k, axis=1)[:, n - k :]
        own = queries["row_id"].to_numpy()[begin : begin + QUERIES_AT_ONCE]
        query = np.repeat(np.arange(len(some)), k)
        best = best.ravel()
        other = rows[best] != own[query]
        query, best = query[other], best[other]
        found.append((own[query], queries["vec_id"].to_numpy()[begin + query], ids[best], np.clip(scores[query, best], LEAST_LONG, -LEAST_LONG - 1).astype(np.int64)))
    columns = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in (zip(*found) if found else [()] * 4)]
    return pa.table(dict(zip(("query_row", "query_id", "vec_id", "score"), columns)))


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row its ``k`` best other rows: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product of the components in steps of
    1 / 256. Ties go to the smaller id.

    Rows whose id is null, or whose vector is null or holds a null or non-finite
    component, take no part. Rows that repeat are rows of their own: each is
    answered and each can be found. Scores that a long cannot hold are ranked
    exactly and returned as its limit. With fewer than ``k`` other rows, all of
    them are returned; an empty table gives no rows. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite)
    rows = stored(usable.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("is_query"), F.monotonically_increasing_id().alias("row_id")), "vectors")
    sizes = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    blocks, query_blocks = math.ceil(sizes["all"] / CANDIDATES_AT_ONCE), math.ceil(sizes["queries"] / QUERIES_A_BLOCK)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(0, count - 1))))

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("row_id"), F.lit(max(1, count))).cast("int")

    columns = ["vec_id", "embedding", "row_id"]
    candidates = rows.select(*columns, one_of(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select(*columns, every(blocks).alias("block"), one_of(query_blocks).alias("query_block"))
    pairs = queries.groupBy("block", "query_block").cogroup(candidates.groupBy("block", "query_block"))
    best = pairs.applyInArrow(lambda some, block: best_of_block(some, block, k), "query_row long, query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
