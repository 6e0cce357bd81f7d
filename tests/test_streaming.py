"""Streaming jobs: final results, split batches and restarts from a checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.sources.landed import read_table
from silverbook.sources.sinks import TableStore
from silverbook.streaming import landed as L
from silverbook.streaming import manifest as M
from silverbook.streaming.common import table_stream
from tests.conftest import duck, rows_of, same_rows

CASES = {
    "stream_manifest_dedup": M.STREAM_MANIFEST_DEDUP_SQL,
    "stream_late_delivery_watermark": M.STREAM_LATE_DELIVERY_WATERMARK_SQL,
    "stream_state_year_totals": L.STREAM_STATE_YEAR_TOTALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, mid_dir, name):
    assert same_rows(rows_of(getattr(jobs, name)(spark, mid_dir)), duck(mid_dir, CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    assert same_rows(rows_of(getattr(jobs, name)(spark, odd_dir)), duck(odd_dir, CASES[name]))


@pytest.mark.parametrize("name", sorted(CASES))
def test_tables_may_be_folders_of_files(spark, mid_dir, tmp_path, name):
    for table in ("sheet_rows", "release_manifest"):
        read_table(spark, mid_dir, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert same_rows(rows_of(getattr(jobs, name)(spark, str(tmp_path))), duck(mid_dir, CASES[name]))


@pytest.mark.parametrize("name", ["stream_late_delivery_watermark", "stream_state_year_totals"])
def test_tables_may_be_partitioned(spark, mid_dir, tmp_path, name):
    for table, column in (("sheet_rows", "sheet_index"), ("release_manifest", "kind")):
        read_table(spark, mid_dir, table).write.partitionBy(column).parquet(f"{tmp_path}/{table}.parquet")
    assert same_rows(rows_of(getattr(jobs, name)(spark, str(tmp_path))), duck(mid_dir, CASES[name]))


def _split(df, folder: str, name: str, parts: list, order: str, of: int | None = None):
    """Write slices ``parts`` of ``df`` (cut into ``of`` slices by ``order``) as files ``<name>_<i>.parquet``."""
    import pyarrow.parquet as pq
    from pyspark.sql import Window

    ranked = df.withColumn("_part", F.ntile(of or len(parts)).over(Window.orderBy(order)))
    for i in parts:
        table = ranked.where(F.col("_part") == i + 1).drop("_part").toArrow()
        pq.write_table(table, f"{folder}/{name}_{i}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)


def test_dedup_survives_restart(spark, mid_dir):
    manifest = read_table(spark, mid_dir, "release_manifest")
    doubled = manifest.unionByName(manifest)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _split(doubled, src, "m", [0, 1], "landed_at", of=3)
    stream = table_stream(spark, src, "m_*.parquet", manifest.schema, max_files_per_trigger=1)
    M.dedup_announcements(stream, f"{work}/out", f"{work}/ck").awaitTermination()
    _split(doubled, src, "m", [2], "landed_at", of=3)
    stream = table_stream(spark, src, "m_*.parquet", manifest.schema, max_files_per_trigger=1)
    M.dedup_announcements(stream, f"{work}/out", f"{work}/ck").awaitTermination()
    assert same_rows(rows_of(spark.read.parquet(f"{work}/out")), duck(mid_dir, M.STREAM_MANIFEST_DEDUP_SQL))


def test_lateness_over_many_batches(spark, mid_dir):
    manifest = read_table(spark, mid_dir, "release_manifest")
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _split(manifest, src, "m", [0, 1, 2, 3], "landed_at")
    stream = table_stream(spark, src, "m_*.parquet", manifest.schema, max_files_per_trigger=1)
    M.lateness_stream(stream, work, f"{work}/ck").awaitTermination()
    assert same_rows(rows_of(M.lateness_counts(spark, work)), duck(mid_dir, M.STREAM_LATE_DELIVERY_WATERMARK_SQL))


def test_totals_survive_restart(spark, mid_dir):
    rows = read_table(spark, mid_dir, "sheet_rows")
    manifest = read_table(spark, mid_dir, "release_manifest")
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    store = TableStore(spark, work, register=False)
    _split(rows, src, "r", [0, 1], "row_no", of=3)
    L.totals_stream(table_stream(spark, src, "r_*.parquet", rows.schema, 1), manifest, store, f"{work}/ck").awaitTermination()
    _split(rows, src, "r", [2], "row_no", of=3)
    L.totals_stream(table_stream(spark, src, "r_*.parquet", rows.schema, 1), manifest, store, f"{work}/ck").awaitTermination()
    assert same_rows(rows_of(store.read(L.TOTALS_TABLE)), duck(mid_dir, L.STREAM_STATE_YEAR_TOTALS_SQL))


def test_workbook_stream_equals_batch_load(spark, mid_dir):
    from silverbook.streaming.workbooks import current_silver, workbook_stream

    files = read_table(spark, mid_dir, "workbook_files")
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    n = files.count()
    _split(files, src, "w", list(range(n - 1)), "modification_time", of=n)
    stream = table_stream(spark, src, "w_*.parquet", files.schema, 1)
    workbook_stream(stream, f"{work}/tables", f"{work}/ck").awaitTermination()
    _split(files, src, "w", [n - 1], "modification_time", of=n)
    stream = table_stream(spark, src, "w_*.parquet", files.schema, 1)
    workbook_stream(stream, f"{work}/tables", f"{work}/ck").awaitTermination()
    streamed = rows_of(current_silver(spark, f"{work}/tables").tagged())
    batch = rows_of(jobs.silver_load_from_workbooks(spark, mid_dir))
    assert same_rows(streamed, batch)


def test_rows_wait_for_their_municipality(spark, tmp_path):
    """Tax rows that arrive before the GDP sheet become facts later, and a batch can be replayed."""
    from silverbook.streaming.workbooks import current_silver, ingest_batch
    from tests.xlsx_writer import build_xlsx, measure_sheet

    def book(gdp, tax):
        sheets = [measure_sheet(t, [[None, "2002"], *rows]) for t, rows in (("a", gdp), ("b", tax), ("c", []))]
        return bytearray(build_xlsx(sheets))

    books = [book([["Beta (SP)", "1"]], [["Alfa (SP)", "2"], ["Gama (ZZ)", "x"]]), book([["Alfa (SP)", "3"]], [["Alfa (SP)", "4"], ["Beta (SP)", "..."]])]
    for n in (0, 1, 1):
        ingest_batch(spark, spark.createDataFrame([(f"{n}.xlsx", books[n])], "path string, content binary"), n, str(tmp_path))
        tables = current_silver(spark, str(tmp_path))
        if n == 0:
            assert rows_of(tables.dim_municipio) == [(1, "Beta", 26)]
            assert rows_of(tables.facts["imp"]) == []
    assert sorted(rows_of(tables.dim_municipio)) == [(1, "Alfa", 26), (2, "Beta", 26)]
    assert sorted(rows_of(tables.facts["pib"])) == [(1, 1, 3.0), (2, 1, 1.0)]
    assert sorted(rows_of(tables.facts["imp"]), key=str) == [(1, 1, 2.0), (1, 1, 4.0), (2, 1, None)]
