"""Streams of delivery announcements: deduplication and lateness against a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from silverbook.operators.ranking import max_over_earlier
from silverbook.sources.landed import epoch_micros
from silverbook.streaming.common import read_batches, write_batch

LATE_AFTER_MICROS = 30 * 24 * 3600 * 1_000_000  # 30 days


def dedup_announcements(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Emit each delivery once, whatever the order and batching of its repeats.

    Seen delivery ids live in the query's state store under ``checkpoint``,
    so a restart neither re-emits nor loses a delivery; the file sink
    commits each batch exactly once.
    """
    return (
        stream.dropDuplicates(["delivery_id"])
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


#: Latest landing time so far, and the latest publication among deliveries up to it and strictly before it.
_STATE_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("last_landed_us", "max_published_us", "earlier_published_us")])
_CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("release", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


def classify_lateness(batch: DataFrame, last_landed_us: int | None, max_published_us: int | None, earlier_published_us: int | None) -> DataFrame:
    """Classify one batch of distinct deliveries against the event-time watermark.

    For a delivery d the watermark is the greatest ``published_at`` among
    deliveries that landed strictly before d (in this batch, or earlier as
    the carried state says) minus 30 days. d is 'late' if published before the
    watermark, 'unknown' without a publication time, else 'on_time'.
    """
    d = batch.select(
        "delivery_id", "release",
        epoch_micros(batch, "published_at").alias("pub_us"),
        epoch_micros(batch, "landed_at").alias("land_us"),
    )
    d = max_over_earlier(d, "land_us", "pub_us", "seen")
    seen = F.col("seen")
    tied = F.coalesce(F.col("land_us") == F.lit(last_landed_us).cast("long"), F.lit(False))
    carried = F.when(tied, F.lit(earlier_published_us).cast("long")).otherwise(F.lit(max_published_us).cast("long"))
    seen = F.greatest(seen, carried)
    watermark = seen - F.lit(LATE_AFTER_MICROS)
    status = (
        F.when(F.col("pub_us").isNull(), F.lit("unknown"))
        .when(watermark.isNotNull() & (F.col("pub_us") < watermark), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return d.select("delivery_id", "release", status.alias("status"))


def lateness_stream(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Run the lateness classification over a stream of announcements.

    Deliveries must arrive in landing order across batches. The watermark
    carried between batches is kept in ``<root>/state``; classifications go
    to ``<root>/classified``, one folder per batch.
    """
    state_root, out_root = f"{root}/state", f"{root}/classified"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = read_batches(spark, state_root, _STATE_SCHEMA, before=batch_id)
        last, published, earlier = prior.agg(
            F.max("last_landed_us"), F.max("max_published_us"), F.max_by("earlier_published_us", F.struct("last_landed_us", "max_published_us", "earlier_published_us"))
        ).first()
        distinct = batch.dropDuplicates(["delivery_id"])
        write_batch(classify_lateness(distinct, last, published, earlier), out_root, batch_id)
        landed, sent = epoch_micros(distinct, "landed_at"), epoch_micros(distinct, "published_at")
        top = distinct.agg(F.max(landed)).first()[0]
        newest = max((v for v in (last, top) if v is not None), default=None)
        now, before = distinct.agg(F.max(sent), F.max(F.when(landed < F.lit(newest).cast("long"), sent))).first()
        latest = lambda *values: max((v for v in values if v is not None), default=None)
        state = spark.createDataFrame([(newest, latest(published, now), latest(earlier if newest == last else published, before))], _STATE_SCHEMA)
        write_batch(state, state_root, batch_id)

    return (
        stream.dropDuplicates(["delivery_id"])
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def lateness_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final counts per edition and status from all classified batches."""
    rows = read_batches(spark, f"{root}/classified", _CLASSIFIED_SCHEMA)
    return rows.groupBy("release", "status").agg(F.countDistinct("delivery_id").alias("deliveries"))


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

STREAM_MANIFEST_DEDUP_SQL = """
SELECT DISTINCT delivery_id, source_file, release, kind, territory, published_at, landed_at FROM release_manifest
"""

STREAM_LATE_DELIVERY_WATERMARK_SQL = """
WITH d AS (SELECT DISTINCT * FROM release_manifest),
w AS (
    SELECT d.*, (SELECT max(e.published_at) FROM d e WHERE e.landed_at < d.landed_at) AS seen FROM d
)
SELECT release,
       CASE WHEN published_at IS NULL THEN 'unknown'
            WHEN seen IS NOT NULL AND published_at < seen - INTERVAL 30 DAY THEN 'late'
            ELSE 'on_time' END AS status,
       count(DISTINCT delivery_id) AS deliveries
FROM w GROUP BY 1, 2
"""
