"""Landed workbook rows and the delivery manifest.

``sheet_rows`` holds every row of every landed workbook, once per delivery;
``release_manifest`` says which edition each delivery belongs to. A workbook
path may have been delivered more than once, and only its latest delivery
counts. Selecting that delivery is a small aggregation over the manifest
(one row per delivery) followed by a semi-join of the large row table on
``delivery_id``, so the row table is never shuffled by anything but its key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


KIND_LANDED_ROWS = "planilha_extraida"
KIND_RAW_FILE = "arquivo_xlsx"

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_deliveries(manifest: DataFrame) -> DataFrame:
    """One row per delivery: announcements repeat as identical rows."""
    return manifest.dropDuplicates(["delivery_id"])


def latest_deliveries(manifest: DataFrame, kind: str | None = None) -> DataFrame:
    """Per source_file, the one delivery whose rows count.

    The latest delivery wins: greatest ``landed_at``, ties broken by the
    greater ``delivery_id``. Computed as a grouped ``max`` of a struct, which
    aggregates partially on the map side instead of sorting a window.
    Returns ``source_file, delivery_id, release, landed_at, deliveries``.
    """
    m = manifest if kind is None else manifest.where(F.col("kind") == kind)
    best = F.max(F.struct("landed_at", "delivery_id", "release"))
    return (
        m.select("source_file", "delivery_id", "release", "landed_at")
        .groupBy("source_file")
        .agg(best.alias("_best"), F.countDistinct("delivery_id").alias("deliveries"))
        .select(
            "source_file",
            F.col("_best.delivery_id").alias("delivery_id"),
            F.col("_best.release").alias("release"),
            F.col("_best.landed_at").alias("landed_at"),
            "deliveries",
        )
    )


def counted_rows(
    sheet_rows: DataFrame,
    manifest: DataFrame,
    releases: Iterable[int] | None = None,
    sheets: Iterable[int] | None = None,
) -> DataFrame:
    """Rows of the latest delivery of every workbook, tagged with ``release``.

    ``releases`` and ``sheets`` restrict the editions and sheet positions;
    the sheet filter reaches the Parquet scan as a pushed predicate.
    """
    chosen = latest_deliveries(manifest).select("delivery_id", "release")
    if releases is not None:
        chosen = chosen.where(F.col("release").isin(list(releases)))
    rows = sheet_rows
    if sheets is not None:
        rows = rows.where(F.col("sheet_index").isin(list(sheets)))
    return rows.join(chosen, "delivery_id", "inner")


def edition_rows(
    sheet_rows: DataFrame,
    manifest: DataFrame,
    release: int,
    sheets: Iterable[int] | None = None,
) -> DataFrame:
    """Rows of one edition, latest delivery per workbook."""
    return counted_rows(sheet_rows, manifest, [release], sheets)


def measure_sheet(rows: DataFrame, sheet_index: int) -> DataFrame:
    """The bronze table of one measure: the rows of one sheet position."""
    return rows.where(F.col("sheet_index") == sheet_index)


def epoch_micros(df: DataFrame, col: str) -> F.Column:
    """Microseconds since 1970-01-01 UTC for a TIMESTAMP or TIMESTAMP_NTZ column.

    Wall-clock (NTZ) times in the landed tables are UTC, so both kinds give
    the same instant whatever the session time zone is.
    """
    if isinstance(df.schema[col].dataType, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))
    return F.unix_micros(F.col(col))
