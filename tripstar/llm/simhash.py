"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in at most ``radius`` bits are linked. Each quarter of
a fingerprint then has nearly the same population count on both sides: the
differences over the four quarters add up to ``radius`` at most. Fingerprints
with equal counts form tiles, tile pairs whose counts differ by more are
skipped, and the others are compared whole with exclusive-or and bit counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import ship_package, stored
from tripstar.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
TILE_ROWS = 1024
# The population counts of a fingerprint's quarters, 0 to 16, take five bits each.
QUARTERS, QUARTER_BITS, COUNT_BITS = 4, 16, 5


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if over half of the shingles' 64-bit hashes have it. A text of
    fewer words is one shingle; without any word the fingerprint is 0."""
    words = (text or "").encode().lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints, pa.int64())})

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def near(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius


def roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a tile the first one that it is linked to within the tile."""
    close = near(prints, prints, radius)
    root = np.arange(len(prints))
    open_ = close.sum(axis=1) > 1
    while open_.any():
        first = open_.argmax()
        reached = close[first]
        while (more := close[reached].any(axis=0)).sum() > reached.sum():
            reached = more
        root[reached] = first
        open_ &= ~reached
    return root


def near_steps(radius: int) -> list[int]:
    """What to add to a tile's packed counts to get those of each tile in reach,
    one of the two directions each; the first, 0, stays."""
    steps = itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
    near_ones = [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    return [sum(n << COUNT_BITS * i for i, n in enumerate(step)) for step in near_ones]


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``nodes`` (``node``, ``fingerprint``)
    within ``radius`` bits, directly or over others."""
    quarter = lambda i: F.bit_count(F.shiftrightunsigned("fingerprint", QUARTER_BITS * i).bitwiseAND(F.lit(2**QUARTER_BITS - 1)))
    cell = sum((F.shiftleft(quarter(i), COUNT_BITS * i) for i in range(1, QUARTERS)), quarter(0))
    placed = nodes.withColumn("cell", cell)
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    # At most 17 ** 4 cells, whatever the input.
    tiles = placed.join(F.broadcast(sizes), "cell").groupBy("cell", tile.alias("tile")).agg(F.collect_list(F.struct("fingerprint", "node")).alias("rows"))

    def join_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for prints, ids in zip(batch.column("prints"), batch.column("nodes")):
                ids = ids.values.to_numpy()
                found.append(ids[roots(prints.values.to_numpy(), radius)])
            yield batch.append_column("roots", pa.array(found, pa.list_(pa.int64())))

    columns = "cell int, tile long, prints array<long>, nodes array<long>"
    tiles = tiles.select("cell", "tile", F.col("rows.fingerprint").alias("prints"), F.col("rows.node").alias("nodes"))
    tiles = stored(tiles.mapInArrow(join_inside, f"{columns}, roots array<long>"), "tiles")

    def join_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for left, left_roots, right, right_roots in zip(*(batch.column(name) for name in ("prints", "roots", "other_prints", "other_roots"))):
                a, b = np.nonzero(near(left.values.to_numpy(), right.values.to_numpy(), radius))
                if len(a):
                    pairs = np.column_stack([left_roots.values.to_numpy()[a], right_roots.values.to_numpy()[b]])
                    found.append(np.unique(pairs, axis=0))
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    step = F.explode(F.array(*map(F.lit, near_steps(radius))))
    left = tiles.select("cell", "tile", "prints", "roots", step.alias("step")).withColumn("other_cell", F.col("cell") + F.col("step"))
    right = tiles.select(F.col("cell").alias("other_cell"), F.col("tile").alias("other_tile"), F.col("prints").alias("other_prints"), F.col("roots").alias("other_roots"))
    pairs = left.join(right, "other_cell").where("step <> 0 or tile < other_tile")
    across = pairs.select("prints", "roots", "other_prints", "other_roots").mapInArrow(join_across, "a long, b long")
    inside = tiles.select(F.explode(F.arrays_zip("nodes", "roots")).alias("link")).select("link.nodes", "link.roots")
    return across.union(inside.where("nodes <> roots"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row: documents
    linked directly or over others share the smallest ``doc_id`` among them.

    Null and empty texts have the fingerprint 0 and are linked like any other.
    Repeated rows get equal results. Rows without an id get the component of
    their fingerprint, null if no row with an id has it. An empty table gives an
    empty one, and other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one node from here on, however many documents have them.
    nodes = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    linked = connected_components(links(nodes, radius))
    named = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
