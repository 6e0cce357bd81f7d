"""Positions and ranks inside groups that may be very large.

``Window.partitionBy(group).orderBy(x)`` sorts each group in one task, so a
group holding a third of all rows would stall one executor. Here the rows
are range-partitioned on ``(group, x)`` instead: a large group spans many
partitions, every partition is sorted locally, and a small table of
``(partition, group)`` counts turns local positions into positions within
the group. Rows with equal keys always land in one partition, so ties are
never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverbook.session import checkpoint_root

_POSITION_BITS = 33
_SMALL_ROWS = 200_000  # broadcast the per-partition offsets only below this many rows


def broadcast_if_small(df: DataFrame, max_rows: int = _SMALL_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _order(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()


def positions_in_group(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    descending: bool = False,
    pos_col: str = "position",
    num_partitions: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``pos_col`` = 1-based position of each row in its group, ordered by ``order_col``.

    Ties get consecutive positions in an unspecified but fixed order.
    ``size_col``, if named, gets the number of rows in the group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(g).asc_nulls_first() for g in group] + [_order(order_col, descending)]
    # Without an explicit count, AQE may merge adjacent ranges of small data.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_pid", F.shiftrightunsigned(mid, _POSITION_BITS)).withColumn(
        "_local", mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    chunks = tagged.groupBy("_pid", *group).agg(F.min("_local").alias("_start"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if size_col:
        chunks = chunks.withColumn(size_col, F.sum("_cnt").over(Window.partitionBy(*group)))
    chunks = chunks.drop("_cnt")
    joined = tagged.join(broadcast_if_small(chunks), ["_pid", *group], "inner")
    position = (F.col("_offset") + F.col("_local") - F.col("_start") + F.lit(1)).cast("long")
    return joined.withColumn(pos_col, position).drop("_pid", "_local", "_start", "_offset")


def rank_in_group(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    descending: bool = True,
    rank_col: str = "rank",
    num_partitions: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows of the group that come strictly first.

    Equal values share a rank and gaps follow, like SQL ``RANK()``.
    ``size_col``, if named, gets the number of rows in the group.
    """
    pos = positions_in_group(df, group, order_col, descending, "_pos", num_partitions, size_col)
    first = pos.groupBy(*group, order_col).agg(F.min("_pos").alias(rank_col))
    return pos.join(first, [*group, order_col], "inner").drop("_pos")


def max_over_earlier(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the greatest ``value_col`` among rows with a strictly smaller ``order_col``.

    A running maximum over a global order, without a single-task window:
    rows are range-partitioned on ``order_col`` (equal keys share a
    partition, so ties never see each other), each partition contributes
    its maximum to a prefix over earlier partitions (one number per
    partition reaches the driver), and a running maximum inside each
    partition covers the rest.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(F.col(order_col).asc_nulls_first()).sortWithinPartitions(order_col)
    tagged = ranged.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    maxima = {r[0]: r[1] for r in tagged.groupBy("_pid").agg(F.max(value_col)).collect()}  # one per partition
    prefix: list = []
    running = None
    for pid in range(max(maxima, default=-1) + 1):
        prefix.append(running)
        v = maxima.get(pid)
        running = v if running is None else (running if v is None else max(running, v))
    value_type = df.schema[value_col].dataType
    earlier_parts = (
        F.element_at(F.array(*[F.lit(p).cast(value_type) for p in prefix]), F.col("_pid") + 1)
        if prefix
        else F.lit(None).cast(value_type)
    )
    within = Window.partitionBy("_pid").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return tagged.withColumn(out_col, F.greatest(F.max(value_col).over(within), earlier_parts)).drop("_pid")
