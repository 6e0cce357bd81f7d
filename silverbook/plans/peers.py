"""Peer groups: for every municipality the others whose GDP grew most alike.

Comparing all pairs takes time with the square of their number. Here random
projections bring near profiles together: a tree halves the profiles again and
again along random directions, and only members of one leaf are compared. A
neighbour may be cut off in one tree, but hardly in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.plans.modeling import suppressed_cell_interpolation
from silverbook.plans.silver import SilverTables
from silverbook.session import ship_package

PEERS = 10
FIRST_YEAR, LAST_YEAR = 2013, 2022  # of the growth rates
TREES = 16
LEAF = 1024  # profiles in a leaf, about
DEEPEST = 14  # levels of a tree, at most
SAMPLE_ROWS = 100_000  # profiles that the trees are fitted on, at most; every profile is indexed
_STRIDE = 256  # rows compared with their leaf at once


def growth_vectors(values: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """``municipio_id, v``: log growth of each year from ``values (municipio_id, ano, x)``.

    Members without a positive value in every year, the one before the first
    included, are left out.
    """
    years = range(first - 1, last + 1)
    wide = values.where(F.col("x") > 0).groupBy("municipio_id").agg(*(F.max(F.when(F.col("ano") == y, F.log("x"))).alias(f"y{y}") for y in years))
    return wide.dropna().select("municipio_id", F.array(*(F.col(f"y{y}") - F.col(f"y{y - 1}") for y in years[1:])).alias("v"))


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class ProjectionTrees:
    """Trees that halve a sample along one random direction per level."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 17):
        self.directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
        self.middles = np.zeros((trees, 1 << depth))  # node 1 is the root; node n has the children 2n and 2n + 1
        for t in range(trees):
            node = np.ones(len(sample), dtype=np.int64)
            for level in range(depth):
                at = sample @ self.directions[t, level]
                order = np.lexsort((at, node))
                first = np.searchsorted(node[order], np.arange(1 << level, (2 << level) + 1))
                filled = np.flatnonzero(np.diff(first))
                self.middles[t, (1 << level) + filled] = at[order][(first[filled] + first[filled + 1]) // 2]
                node = 2 * node + (at >= self.middles[t, node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.ones((len(vectors), len(self.directions)), dtype=np.int64)
        for t, directions in enumerate(self.directions):
            for direction in directions:
                out[:, t] = 2 * out[:, t] + (vectors @ direction >= self.middles[t, out[:, t]])
        return out


def _nearest(table: pa.Table) -> pa.Table:
    """The nearest members of each member of a leaf."""
    ids, v = table.column("municipio_id").to_numpy(), _vectors(table.column("v"))
    square, found, k = (v**2).sum(axis=1), [], min(PEERS, len(ids) - 1)
    for start in range(0, len(ids) if k else 0, _STRIDE):
        rows = np.arange(start, min(start + _STRIDE, len(ids)))
        apart = square[rows, None] + square - 2 * v[rows] @ v.T
        apart[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(apart, k - 1, axis=1)[:, :k]
        found.append((np.repeat(ids[rows], k), ids[near].ravel(), np.linalg.norm(v[rows, None] - v[near], axis=2).ravel()))
    columns = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return pa.table(dict(zip(("municipio_id", "peer_id", "distance"), columns)))


def nearest_profiles(vectors: DataFrame) -> DataFrame:
    """``municipio_id, peer_id, distance``: up to ``PEERS`` near rows of ``vectors (municipio_id, v)`` for each row.

    Distances are exact. Few of the nearest are missed, and none where all rows
    fit into one leaf. A leaf with far too many rows, as equal profiles
    bring about, is dealt into blocks.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.checkpoint(eager=True)
    count = vectors.count()
    depth = min(DEEPEST, max(0, int(np.ceil(np.log2(max(count, 1) / LEAF)))))
    trees = None
    if depth:
        share = min(1.0, 0.9 * SAMPLE_ROWS / count)
        chosen = F.pmod(F.xxhash64("municipio_id"), F.lit(1 << 20)) < int(share * (1 << 20))
        trees = ProjectionTrees(_vectors(vectors.where(chosen).limit(SAMPLE_ROWS).select("v").toArrow().column("v")), depth)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = trees.leaves(_vectors(batch.column("v"))) if trees else np.ones((batch.num_rows, 1), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves), pa.list_(pa.int64()))], names=["municipio_id", "v", "leaves"])

    indexed = vectors.mapInArrow(placed, "municipio_id long, v array<double>, leaves array<long>").select("municipio_id", "v", F.posexplode("leaves").alias("tree", "leaf"))
    blocks = indexed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / (4 * LEAF)).alias("blocks"))
    dealt = indexed.join(blocks, ["tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("municipio_id"), F.col("blocks")))
    near = dealt.select("tree", "leaf", "block", "municipio_id", "v").groupBy("tree", "leaf", "block").applyInArrow(_nearest, "municipio_id long, peer_id long, distance double")
    once = near.groupBy("municipio_id", "peer_id").agg(F.min("distance").alias("distance"))
    place = F.row_number().over(Window.partitionBy("municipio_id").orderBy("distance", "peer_id"))  # a few from each tree
    return once.withColumn("place", place).where(F.col("place") <= PEERS).drop("place")


def peer_municipalities(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The ten municipalities of any state whose GDP grew most like each one's, with the distance of their profiles."""
    filled = suppressed_cell_interpolation(tables, layout)
    values = filled.select("municipio_id", (F.col("ano_id") + layout.first_year - 1).alias("ano"), F.col("valor_pib").alias("x"))
    return nearest_profiles(growth_vectors(values))
