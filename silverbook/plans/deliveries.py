"""Delivery bookkeeping: which delivery counts, what arrived, how late.

The manifest has one row per announcement (about one per workbook), so
these reports are small aggregations; the only large input is the landed
row table, reduced to one count per delivery before it meets the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT

from silverbook.sources.landed import (
    KIND_LANDED_ROWS,
    KIND_RAW_FILE,
    distinct_deliveries,
    epoch_micros,
    latest_deliveries,
)

LATE_AFTER_HOURS = 720.0  # 30 days

_MICROS_PER_HOUR = 3_600_000_000.0


def latest_delivery_per_file(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per landed workbook: its edition, redeliveries, the chosen delivery and its row count."""
    chosen = latest_deliveries(distinct_deliveries(manifest), KIND_LANDED_ROWS)
    counts = sheet_rows.groupBy("delivery_id").agg(F.count("*").alias("row_count"))
    out = chosen.join(counts, "delivery_id", "left")
    return out.select(
        "source_file",
        "release",
        "deliveries",
        F.col("delivery_id").alias("chosen_delivery_id"),
        "landed_at",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
    )


def manifest_reconciliation(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Announced raw workbooks against received files: missing, unannounced and late ones."""
    announced = (
        distinct_deliveries(manifest)
        .where(F.col("kind") == KIND_RAW_FILE)
        .groupBy(F.col("source_file").alias("path"))
        .agg(F.max("release").alias("release"), F.min("published_at").alias("published_at"))
        .withColumn("announced", F.lit(True))
    )
    announced = announced.withColumn("_published_us", epoch_micros(announced, "published_at"))
    received = files.select(
        "path", "modification_time", epoch_micros(files, "modification_time").alias("_modified_us")
    ).withColumn("received", F.lit(True))
    both = announced.join(received, "path", "full_outer")
    late_micros = F.lit(int(LATE_AFTER_HOURS * _MICROS_PER_HOUR))
    gap = F.col("_modified_us") - F.col("_published_us")
    late = F.when(F.col("modification_time").isNotNull() & F.col("published_at").isNotNull(), gap > late_micros)
    return both.select(
        "path",
        F.coalesce("announced", F.lit(False)).alias("announced"),
        F.coalesce("received", F.lit(False)).alias("received"),
        "release",
        "published_at",
        "modification_time",
        late.alias("late"),
    )


def delivery_latency_by_release(manifest: DataFrame) -> DataFrame:
    """Hours from publication to landing per edition and kind: median, maximum, late count."""
    d = distinct_deliveries(manifest).where(F.col("published_at").isNotNull())
    hours = (epoch_micros(d, "landed_at") - epoch_micros(d, "published_at")) / F.lit(_MICROS_PER_HOUR)
    d = d.withColumn("latency", hours)
    return d.groupBy("release", "kind").agg(
        F.countDistinct("delivery_id").alias("deliveries"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").alias("p50_hours"),
        F.max("latency").alias("max_hours"),
        F.count_if(F.col("latency") > LATE_AFTER_HOURS).alias("late"),
    )


def delivery_completeness_by_territory(manifest: DataFrame, sheet_rows: DataFrame, states: DataFrame) -> DataFrame:
    """Per landed workbook and state: was the state announced, and did its municipalities land?

    The chosen delivery of each workbook is compared with its announced
    territory (a comma-separated list of codes) and with the state codes of
    the municipality labels of its rows (sheets of all positions, known
    codes only). One row per workbook and state that is announced or landed.
    """
    from silverbook.functions.columns import is_municipality_label, label_state_code

    chosen = latest_deliveries(distinct_deliveries(manifest), KIND_LANDED_ROWS)
    territory = distinct_deliveries(manifest).select("delivery_id", "territory")
    announced = (
        chosen.join(territory, "delivery_id", "inner")
        .select("source_file", "release", F.explode(F.split("territory", ",")).alias("sigla_uf"))
        .select("source_file", "release", F.trim("sigla_uf").alias("sigla_uf"))
        .distinct()
        .withColumn("announced", F.lit(True))
    )
    codes = F.broadcast(states.select("sigla_uf"))
    landed = (
        sheet_rows.where(is_municipality_label("localidade"))
        .select("delivery_id", label_state_code("localidade").alias("sigla_uf"))
        .join(codes, "sigla_uf", "inner")
        .distinct()
        .join(chosen.select("delivery_id", "source_file", "release"), "delivery_id", "inner")
        .select("source_file", "release", "sigla_uf")
        .withColumn("landed", F.lit(True))
    )
    both = announced.join(landed, ["source_file", "release", "sigla_uf"], "full_outer")
    return both.select(
        "source_file", "release", "sigla_uf",
        F.coalesce("announced", F.lit(False)).alias("announced"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

LATEST_DELIVERY_PER_FILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM release_manifest WHERE kind = 'planilha_extraida'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) AS rn,
           count(DISTINCT delivery_id) OVER (PARTITION BY source_file) AS deliveries
    FROM d
),
counts AS (SELECT delivery_id, count(*) AS n FROM sheet_rows GROUP BY delivery_id)
SELECT r.source_file, r.release, r.deliveries, r.delivery_id AS chosen_delivery_id, r.landed_at,
       coalesce(c.n, 0) AS row_count
FROM ranked r LEFT JOIN counts c ON c.delivery_id = r.delivery_id
WHERE r.rn = 1
"""

MANIFEST_RECONCILIATION_SQL = """
WITH a AS (
    SELECT source_file AS path, max(release) AS release, min(published_at) AS published_at
    FROM (SELECT DISTINCT * FROM release_manifest) m WHERE kind = 'arquivo_xlsx' GROUP BY source_file
)
SELECT coalesce(a.path, f.path) AS path, a.path IS NOT NULL AS announced, f.path IS NOT NULL AS received,
       a.release, a.published_at, f.modification_time,
       CASE WHEN f.modification_time IS NOT NULL AND a.published_at IS NOT NULL
            THEN f.modification_time > a.published_at + INTERVAL 30 DAY END AS late
FROM a FULL OUTER JOIN workbook_files f ON f.path = a.path
"""

DELIVERY_LATENCY_BY_RELEASE_SQL = """
WITH d AS (
    SELECT DISTINCT delivery_id, release, kind,
           (epoch_us(landed_at) - epoch_us(published_at)) / 3600000000.0 AS latency
    FROM release_manifest WHERE published_at IS NOT NULL
)
SELECT release, kind, count(DISTINCT delivery_id) AS deliveries,
       quantile_disc(latency, 0.5) AS p50_hours, max(latency) AS max_hours,
       count(*) FILTER (WHERE latency > 720) AS late
FROM d GROUP BY release, kind
"""

DELIVERY_COMPLETENESS_BY_TERRITORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM release_manifest WHERE kind = 'planilha_extraida'),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) AS rn FROM d
    ) r WHERE rn = 1
),
uf(sigla_uf) AS (VALUES """ + ", ".join(f"('{c}')" for c, _ in DEFAULT_LAYOUT.states) + """),
a AS (
    SELECT DISTINCT source_file, release, trim(unnest(string_split(territory, ','))) AS sigla_uf FROM chosen
),
l AS (
    SELECT DISTINCT c.source_file, c.release, substring(right(s.localidade, 3), 1, 2) AS sigla_uf
    FROM sheet_rows s JOIN chosen c USING (delivery_id)
    WHERE s.localidade LIKE '%)' AND substring(right(s.localidade, 3), 1, 2) IN (SELECT sigla_uf FROM uf)
)
SELECT coalesce(a.source_file, l.source_file) AS source_file, coalesce(a.release, l.release) AS release,
       coalesce(a.sigla_uf, l.sigla_uf) AS sigla_uf, a.sigla_uf IS NOT NULL AS announced, l.sigla_uf IS NOT NULL AS landed
FROM a FULL OUTER JOIN l ON a.source_file = l.source_file AND a.release = l.release AND a.sigla_uf = l.sigla_uf
"""
