"""Hard negatives for contrastive training: near rows of other labels, in a band below each positive.

Every anchor is compared with all rows, in blocks. Segments of a vector are
summarised by their mean and their deviation from it, which bound an inner
product from both sides:

    n * mean * mean' - dev * dev'  <=  product of a segment  <=  n * mean * mean' + dev * dev'

Long segments are tried first. Anchors and rows that no bound keeps are left
out before shorter segments are tried, and what remains is scored exactly.
Bounds only leave out what can't be in the result, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.session import ship_package

SCALE = 256  # components are rounded down to whole 256ths
LARGEST = 1 << 22  # of a scaled component; below it, scores are exact in doubles
POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # a negative's score in percent of the positive's
RESULT = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
SEGMENTS = (16, 4)  # components in a segment, coarse to fine
ROW_BLOCK, ANCHOR_BLOCK = 4096, 512  # vectors that meet in one task


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, v`` of the rows that take part, one for each id.

    Rows with a null id or label, a null vector, or any null or non-finite
    component take no part. Of rows that share an id, the one with the smallest
    label and vector stays. A scaled component beyond ``LARGEST`` fails the job.
    """
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    fits = F.forall("v", lambda x: F.abs(x) <= LARGEST)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"), scaled.alias("v")
    )
    checked = F.when(fits, F.col("v").cast("array<int>")).otherwise(F.raise_error(F.lit("vector component too large to score exactly")))
    return rows.withColumn("v", checked).groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.label", "row.v")


def _read(left: pa.Table, right: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of both tables as rows of doubles, and which pairs have the same label."""
    codes = pa.chunked_array([*left.column("label").chunks, *right.column("label").chunks], left.schema.field("label").type)
    codes = codes.combine_chunks().dictionary_encode().indices.to_numpy()
    return _matrix(left, width), _matrix(right, width), codes[: len(left), None] == codes[len(left) :]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    lists = table.column("v").combine_chunks()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def _summary(v: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each segment, times the root of its size, and the length of what deviates from the mean."""
    parts = np.pad(v, ((0, 0), (0, -v.shape[1] % size))).reshape(len(v), -(-v.shape[1] // size), size)
    mean = parts.mean(axis=2)
    return mean * np.sqrt(size), np.linalg.norm(parts - mean[..., None], axis=2)


def _scored(a: np.ndarray, b: np.ndarray, allowed: np.ndarray, limits: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``a``, row of ``b`` and score of the allowed pairs that can lie within the limits.

    ``limits(lower, left)`` gives the least and the greatest useful score for the
    rows ``left`` of ``a``, where ``lower`` bounds the scores of their pairs from
    below.
    """
    left, right = np.arange(len(a)), np.arange(len(b))
    for size in SEGMENTS:
        (mean, rest), (other_mean, other_rest) = _summary(a[left], size), _summary(b[right], size)
        rounding = 1e-6 + 1e-9 * np.outer(np.linalg.norm(a[left], axis=1), np.linalg.norm(b[right], axis=1))
        middle, width = mean @ other_mean.T, rest @ other_rest.T + rounding
        least, greatest = limits(np.where(allowed, middle - width, -np.inf), left)
        allowed = allowed & (middle + width >= least[:, None]) & (middle - width <= greatest[:, None])
        rows, columns = allowed.any(axis=1), allowed.any(axis=0)
        left, right, allowed = left[rows], right[columns], allowed[np.ix_(rows, columns)]
    i, j = np.nonzero(allowed)
    return left[i], right[j], (a[left] @ b[right].T)[i, j].astype(np.int64)


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, group))
    g = group[order]
    return order[np.arange(len(g)) - np.searchsorted(g, g) < k]


def _in_blocks(anchors: DataFrame, rows: DataFrame, score: Callable, names: tuple[str, ...]) -> DataFrame:
    """``score(anchors, rows)`` for every block of anchors with every block of rows.

    Blocks are dealt by a hash of the ids, which are unique, so their sizes are
    even. Anchors are the stated query set; rows never meet each other.
    """
    anchor_blocks, row_blocks = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def met(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return score(left, right)
        return pa.schema([(name, pa.int64()) for name in names]).empty_table()

    left = anchors.select(*(F.col(c).alias(c) for c in anchors.columns), dealt(anchor_blocks).alias("p"), every(row_blocks).alias("q"))
    right = rows.select("*", every(anchor_blocks).alias("p"), dealt(row_blocks).alias("q"))
    return left.groupBy("p", "q").cogroup(right.groupBy("p", "q")).applyInArrow(met, ", ".join(f"{name} long" for name in names))


def _first(found: DataFrame, k: int, group: list[str], score: str, other_id: str) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), other_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_of_label(rows: DataFrame, anchors: DataFrame, k: int = POSITIVES) -> DataFrame:
    """``anchor_id, positive_id, positive_score``: the ``k`` best other rows of each anchor's label."""
    width = _width(rows)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        a, b, same = _read(left, right, width)

        def limits(lower: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            place = lower.shape[1] - k  # at least k scores reach the k-th largest lower bound
            least = np.partition(lower, place, axis=1)[:, place] if place >= 0 else np.full(len(lower), -np.inf)
            return least, np.full(len(lower), np.inf)

        i, j, found = _scored(a, b, same & (ids[:, None] != others), limits)
        best = _best(i, found, others[j], k)
        return pa.table({"anchor_id": ids[i[best]], "positive_id": others[j[best]], "positive_score": found[best]})

    found = _in_blocks(anchors, rows, score, ("anchor_id", "positive_id", "positive_score"))
    return _first(found, k, ["anchor_id"], "positive_score", "positive_id").drop("rank")


def negatives_in_band(rows: DataFrame, anchors: DataFrame, positives: DataFrame, k: int = NEGATIVES) -> DataFrame:
    """The ``k`` best rows of other labels that score between ``LOW`` and ``HIGH`` percent of each positive."""
    width = _width(rows)
    pairs = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores")
    )  # a handful for each anchor

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        a, b, same = _read(left, right, width)
        positive, reach = left.column("ids").to_pylist(), left.column("scores").to_pylist()
        least, greatest = (np.array([f(r) for r in reach]) * percent / 100 for f, percent in ((min, LOW), (max, HIGH)))
        i, j, found = _scored(a, b, ~same, lambda _, left: (least[left] - 1, greatest[left] + 1))
        parts = []
        for place in range(max(map(len, reach))):  # each anchor's first positive, then the second ...
            bar = np.array([r[place] if place < len(r) else -1 for r in reach])[i]  # no score lies in a negative band
            inside = np.flatnonzero((LOW * bar <= 100 * found) & (100 * found <= HIGH * bar))
            best = inside[_best(i[inside], found[inside], others[j[inside]], k)]
            other = np.array([p[place] if place < len(p) else -1 for p in positive])[i[best]]
            parts.append((ids[i[best]], other, others[j[best]], bar[best], found[best]))
        return pa.table(dict(zip(RESULT, map(np.concatenate, zip(*parts)))))

    found = _in_blocks(anchors.join(pairs, "vec_id"), rows, score, RESULT)
    return _first(found, k, ["anchor_id", "positive_id"], "negative_score", "negative_id")


def _width(rows: DataFrame) -> int:
    return rows.agg(F.max(F.size("v"))).first()[0] or 1


def hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within the band below the positive.

    ``anchors`` says which rows of ``vectors (vec_id, label, embedding)`` are
    anchors. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: up to ``POSITIVES`` positives for each anchor and up to
    ``NEGATIVES`` rows for each of them. Scores are inner products of scaled
    vectors, and ties go to the smaller id. Shorter vectors count as if they
    ended in zeros. See ``whole_vectors`` for rows that take no part. An empty
    table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = written(whole_vectors(vectors), "vectors")
    queries = rows.where(anchors)
    positives = written(nearest_of_label(rows, queries), "positives")
    return negatives_in_band(rows, queries, positives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
