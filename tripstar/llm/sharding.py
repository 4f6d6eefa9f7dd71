"""Shuffle rows uniformly into shards whose sizes differ by one row at most.

How many rows go from each partition to each shard is drawn first: these counts
follow a hypergeometric law, as those of a uniform shuffle do, and add up to
the exact shard sizes. Each partition then deals out its own rows at random
under its counts, the rows are exchanged, and each shard orders them at random.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stored

# monotonically_increasing_id() holds the partition above this bit, and the row's place in it below.
PLACE_BITS = 33
# Rows of a shard that one task puts in order.
BLOCK_ROWS = 20_000


def hypergeometric(random: np.random.Generator, marked: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` balls are marked, for urns of any size.

    The chances are built from their ratios, out from the most likely count;
    more than 12 deviations away they are below the precision of a double.
    """
    total = marked + others
    least, most = max(0, drawn - others), min(marked, drawn)
    if least == most:
        return least
    middle = min(most, max(least, (drawn + 1) * (marked + 1) // (total + 2)))
    spread = 20 + 12 * math.isqrt(1 + drawn * marked // total * others // total)
    counts = np.arange(max(least, middle - spread), min(most, middle + spread) + 1, dtype=np.float64)
    ratio = (marked - counts[:-1]) * (drawn - counts[:-1]) / ((counts[:-1] + 1) * (others - drawn + counts[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratio))])
    chances = np.exp(logs - logs.max()).cumsum()
    return int(counts[np.searchsorted(chances, random.random() * chances[-1], side="right")])


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard, drawn as a uniform shuffle would."""
    total = sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(rows), shards), np.int64)
    for part, left in enumerate(rows):
        others = sum(room)
        for shard in range(shards):
            others -= room[shard]
            sent = hypergeometric(random, room[shard], others, left)
            matrix[part, shard] = sent
            room[shard] -= sent
            left -= sent
    return matrix


def shard(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with the columns ``shard``, from 0, and ``slot``, the row's place
    in its shard, from 0 and without gaps.

    Each row is placed on its own, so nulls, empty texts and repeated rows are
    rows like any other. Columns of ``docs`` that have these names are replaced.
    An empty table stays empty. The same input files and seed give the same
    shards.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "rows")
    part = F.shiftrightunsigned("row_id", PLACE_BITS)
    sizes = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
    parts = sorted(sizes)
    matrix = dict(zip(parts, communication_matrix([sizes[p] for p in parts], shards, seed)))

    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        @lru_cache(maxsize=2)
        def dealt(part: int) -> np.ndarray:
            targets = np.repeat(np.arange(shards, dtype=np.int32), matrix[part])
            return np.random.default_rng([seed, part]).permutation(targets)

        for row_ids in batches:
            places = row_ids & ((1 << PLACE_BITS) - 1)
            yield places.groupby(row_ids.to_numpy() >> PLACE_BITS).transform(lambda place: dealt(place.name)[place])

    blocks = max(1, math.ceil(sum(sizes.values()) / shards / BLOCK_ROWS))
    ticket = F.xxhash64("row_id", F.lit(seed))
    placed = rows.withColumn("shard", F.pandas_udf(deal, "int")("row_id")).withColumn("block", F.pmod(ticket, F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "block").count()
    begins = counts.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(ticket, "row_id")) - 1
    # One row for each BLOCK_ROWS rows of the input.
    ordered = placed.withColumn("place", place).join(F.broadcast(begins), ["shard", "block"])
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")]
    return ordered.select(*kept, "shard", (F.col("begin") + F.col("place")).alias("slot"))
