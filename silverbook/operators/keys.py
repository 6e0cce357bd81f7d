"""Surrogate keys: gap-free ordered numbering and positional seed keys.

A global ``row_number() OVER (ORDER BY ...)`` runs in a single task. The
ordered key here is distributed instead: the rows are range-partitioned on
the sort key and sorted within each partition, then checkpointed so every
later use sees the same partitions. The rows of each partition are counted
(one number per partition reaches the driver), the counts become offsets,
and each row's key is its partition's offset plus its position inside the
partition, which ``monotonically_increasing_id`` already encodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbook.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | row position


def distinct_members(df: DataFrame, keys: Sequence[str] = ("nome_municipio", "uf_id")) -> DataFrame:
    """One row per distinct natural key (exact bytes), before any numbering."""
    return df.select(*keys).distinct()


def ordered_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1..n in ascending order of ``order_by``, with no gaps.

    Strings order by their UTF-8 bytes (Spark's binary collation). The sort
    key must be unique for the result to be deterministic; deduplicate first.
    The result does not depend on the input's partitioning or row order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = [F.col(c).asc() for c in order_by]
    # Without an explicit count, AQE may merge adjacent ranges of small data;
    # merged partitions stay contiguous, so the global order holds.
    ranged = df.repartitionByRange(num_partitions, *ordered) if num_partitions else df.repartitionByRange(*ordered)
    ranged = ranged.sortWithinPartitions(*ordered)
    # Cut lineage: both passes below must see the same sampled ranges and order.
    ranged = ranged.checkpoint(eager=True)

    counts = (
        ranged.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    )  # one row per partition, bounded by the partition count
    by_pid = {r["pid"]: r["count"] for r in counts}
    offsets: list[int] = []
    running = 0
    for pid in range(max(by_pid, default=-1) + 1):
        offsets.append(running)
        running += by_pid.get(pid, 0)

    mid = F.monotonically_increasing_id()
    pid = F.shiftrightunsigned(mid, _POSITION_BITS)
    position = mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    if offsets:
        offset: Column = F.element_at(F.array(*[F.lit(o) for o in offsets]), (pid + 1).cast("int"))
    else:
        offset = F.lit(0)
    key = (offset + position + F.lit(1)).cast("long")
    return ranged.withColumn(id_col, key)


def positional_key(rows: Sequence[tuple], id_first: bool = True) -> list[tuple]:
    """Number seed rows 1..n in the order they are listed."""
    return [((i + 1, *r) if id_first else (*r, i + 1)) for i, r in enumerate(rows)]
