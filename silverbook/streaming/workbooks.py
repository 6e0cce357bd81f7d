"""Continuous load of incoming workbooks into the silver tables.

Each micro-batch of newly arrived files is decoded once on the executors and
checked. Rejected files go to a quarantine table; accepted ones add their new
municipalities and their typed facts. Municipality ids are ranks, so a new
member would renumber all others. Facts are therefore kept under the natural
key (name and state), which never changes, and ids are attached when the tables
are read. A batch costs in proportion to its own rows; of earlier batches it
reads only the small tables of seen files, members and waiting rows.

A tax or value-added row may arrive before its municipality is known from a GDP
sheet. It waits, and becomes facts in the batch that brings the municipality.

Every write of a batch goes to that batch's own folder, so a batch that is
replayed after a failure rewrites the same rows. The list of seen files is
written last, and readers take only batches that have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from silverbook.functions.columns import strict_double
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import dim_tempo, dim_uf, member_rows
from silverbook.operators.facts import lookup_year_key
from silverbook.operators.keys import ordered_surrogate_key
from silverbook.operators.reshape import unpivot_years
from silverbook.plans.silver import SilverTables
from silverbook.sources import workbooks as wb
from silverbook.streaming.common import batch_folder, read_batches, write_batch

MEMBER = ["nome_municipio", "uf_id"]
MEMBER_SCHEMA = T.StructType([T.StructField("nome_municipio", T.StringType()), T.StructField("uf_id", T.LongType())])
FACT_SCHEMA = T.StructType(
    [T.StructField("sheet_index", T.IntegerType()), *MEMBER_SCHEMA.fields, T.StructField("ano_id", T.LongType()), T.StructField("valor", T.DoubleType())]
)

_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)


def _quarantine_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("sheet_count", T.IntegerType()),
            T.StructField("header_a", T.StringType()),
            T.StructField("header_b", T.StringType()),
            T.StructField("duplicate_of", T.StringType()),
            T.StructField("accepted", T.BooleanType()),
            T.StructField("reason", T.StringType()),
        ]
    )


def ingest_batch(
    spark: SparkSession, files: DataFrame, batch_id: int, root: str, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Load one batch of files (``path, content``) into the tables under ``root``."""
    seen_before = read_batches(spark, f"{root}/seen", _SEEN_SCHEMA, before=batch_id)
    fresh = files.join(seen_before.select("path"), "path", "left_anti")
    decoded = wb.decode_workbooks(fresh, layout).checkpoint(eager=True)
    report = wb.layout_report(decoded, layout)
    digests = wb.file_records(decoded).select("path", "digest")
    report = report.join(digests, "path", "inner")
    seen = seen_before.where("accepted").select("digest", F.lit(True).alias("_seen")).distinct()
    report = report.join(seen, "digest", "left").withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("_seen"), F.lit(wb.REASON_DUPLICATE))),
    ).withColumn("accepted", F.col("reason").isNull())
    report = report.checkpoint(eager=True)

    write_batch(report.where(~F.col("accepted")).select(*_quarantine_schema().fieldNames()), f"{root}/quarantine", batch_id)
    rows = wb.named_rows(decoded, layout).join(report.where("accepted").select("path"), "path", "left_semi")
    _add_rows(rows, batch_id, root, layout)
    write_batch(report.select("path", "digest", "accepted"), f"{root}/seen", batch_id)


def _add_rows(rows: DataFrame, batch_id: int, root: str, layout: Layout) -> None:
    """Write a batch's new members, its facts, and the rows that wait for their member."""
    spark = rows.sparkSession
    keyed = member_rows(rows, dim_uf(spark, layout), layout.label_col).select("sheet_index", *MEMBER, *layout.year_cols)
    known = read_batches(spark, f"{root}/members", MEMBER_SCHEMA, before=batch_id).select(*MEMBER)
    write_batch(keyed.where(F.col("sheet_index") == 0).select(*MEMBER).distinct().join(known, MEMBER, "left_anti"), f"{root}/members", batch_id)
    new = spark.read.schema(MEMBER_SCHEMA).parquet(batch_folder(f"{root}/members", batch_id))

    waiting = read_batches(spark, f"{root}/waiting", keyed.schema, before=batch_id).select(keyed.columns)
    ready = keyed.join(known.unionByName(new), MEMBER, "left_semi").unionByName(waiting.join(new, MEMBER, "left_semi"))
    cells = lookup_year_key(unpivot_years(ready, ["sheet_index", *MEMBER], layout), dim_tempo(spark, layout), layout.year_prefix)
    typed = strict_double("valor", layout.suppressed)
    write_batch(cells.select("sheet_index", *MEMBER, "ano_id", typed.alias("valor")), f"{root}/facts", batch_id)
    write_batch(keyed.join(known.unionByName(new), MEMBER, "left_anti"), f"{root}/waiting", batch_id)


def current_silver(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> SilverTables:
    """The six silver tables over all finished batches, with municipality ids as ranks of all members so far."""
    done = read_batches(spark, f"{root}/seen", _SEEN_SCHEMA).agg(F.max("batch_id")).first()[0]
    before = 0 if done is None else done + 1
    members = read_batches(spark, f"{root}/members", MEMBER_SCHEMA, before=before).select(*MEMBER)
    ranked = ordered_surrogate_key(members, MEMBER, "municipio_id").select("municipio_id", *MEMBER)
    facts = read_batches(spark, f"{root}/facts", FACT_SCHEMA, before=before).join(ranked, MEMBER)
    tables = {
        m: facts.where(F.col("sheet_index") == i).select("municipio_id", "ano_id", F.col("valor").alias(layout.value_col(m)))
        for i, m in enumerate(layout.measures)
    }
    return SilverTables(dim_uf(spark, layout), dim_tempo(spark, layout), ranked, tables)


def workbook_stream(
    files_stream: DataFrame, root: str, checkpoint: str, layout: Layout = DEFAULT_LAYOUT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous load over a stream of files with ``path`` and ``content``.

    In production ``files_stream`` is
    ``spark.readStream.format("binaryFile").load(landing_folder)``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch.sparkSession, batch.select("path", "content"), batch_id, root, layout)

    writer = files_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", _quarantine_schema())
