"""The history of published values against a replay of the current facts at every landing time."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.layout import DEFAULT_LAYOUT
from silverbook.plans import value_history as V
from silverbook.plans.revisions import RELEASE_UPSERT_FACTS_SQL
from silverbook.session import scratch_folder
from silverbook.sources.sinks import TableStore
from tests.conftest import rows_of, same_rows

YEARS = DEFAULT_LAYOUT.year_cols


def replayed(sheet_rows: str, manifest: str) -> list[tuple]:
    """Spans found by computing all current facts again after each landing."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sheet_rows AS SELECT * FROM read_parquet('{sheet_rows}')")
    con.execute(f"CREATE TABLE announced AS SELECT * FROM read_parquet('{manifest}')")
    open_spans, closed = {}, []
    for (moment,) in con.execute("SELECT DISTINCT landed_at FROM announced ORDER BY 1").fetchall():
        con.execute("CREATE OR REPLACE TABLE release_manifest AS SELECT * FROM announced WHERE landed_at <= ?", [moment])
        now = {r[:4]: r[4] for r in con.execute(RELEASE_UPSERT_FACTS_SQL).fetchall()}
        for key in [k for k, (_, v) in open_spans.items() if k not in now or now[k] != v]:
            since, value = open_spans.pop(key)
            closed.append((*key, since, moment, value))
        for key, value in now.items():
            open_spans.setdefault(key, (moment, value))
    return closed + [(*k, since, None, value) for k, (since, value) in open_spans.items()]


def naive(rows: list[tuple]) -> list[tuple]:
    return [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in rows]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_a_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(jobs.published_value_history(spark, data_dir))
    assert same_rows(naive(got), naive(replayed(f"{data_dir}/sheet_rows.parquet", f"{data_dir}/release_manifest.parquet")))


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Made-up workbooks of three editions with redeliveries, ties, gaps and rows that come and go."""
    day = lambda n: datetime(2024, 1, n)
    manifest = [(1, "a", 2021, day(2)), (2, "b", 2022, day(4)), (3, "a", 2021, day(6)), (4, "c", 2023, day(6)), (5, "c", 2023, day(6)), (6, "b", 2022, day(9)), (6, "b", 2022, day(9)), (7, "a", 2021, day(12)), (8, "d", 2020, day(1))]
    cells = {
        1: [(0, "A (SP)", "1"), (0, "B (SP)", "5"), (1, "A (SP)", "7"), (1, "C (SP)", "3")],
        2: [(0, "A (SP)", "2"), (0, "C (SP)", "4"), (0, "Note)", "n/d")],
        3: [(0, "A (SP)", "1"), (1, "A (SP)", "8"), (0, "C (SP)", "4")],
        4: [(0, "A (SP)", "n/d")],  # never counts: delivery 5 of the same workbook lands with it
        5: [(0, "A (SP)", "2"), (0, "A (SP)", "1"), (0, "B (SP)", "..."), (2, "A (SP)", "...")],
        6: [(0, "C (SP)", None), (1, "C (SP)", "6")],
        7: [(0, "B (SP)", "5"), (1, "A (SP)", "9"), (1, "B (SP)", "0")],
        8: [(0, "B (SP)", "5"), (0, "D (RJ)", "1"), (0, "D (XX)", "1")],
    }
    rows = [(d, s, k, label, text, text if text == "5" else None) for d, of in cells.items() for k, (s, label, text) in enumerate(of)]
    columns = ["delivery_id long", "sheet_index int", "row_no int", "localidade string", "ano_2002 string", "ano_2003 string"]
    sheet_rows = spark.createDataFrame(rows, ", ".join(columns)).select("*", F.lit("x").alias("source_file"), *(F.lit(None).cast("string").alias(c) for c in YEARS[2:]))
    announced = spark.createDataFrame(manifest, "delivery_id long, source_file string, release int, landed_at timestamp_ntz")
    root = tmp_path_factory.mktemp("deliveries")
    sheet_rows.write.parquet(f"{root}/rows")
    announced.write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/manifest"), replayed(f"{root}/rows/*.parquet", f"{root}/manifest/*.parquet")


@pytest.mark.parametrize("order", [[[1, 2, 3, 4, 5, 6, 7, 8]], [[7], [5, 8, 4], [2], [6, 1], [3], [5, 1]], [[6], [2, 3, 4, 5, 7, 8], [1]]])
def test_deliveries_can_be_taken_in_in_any_order(spark, deliveries, order):
    sheet_rows, manifest, expected = deliveries
    store = TableStore(spark, scratch_folder(spark, "history"), register=False)
    known: set[int] = set()
    for part in order:
        known |= set(part)
        landed = sheet_rows.where(F.col("delivery_id").isin(known))
        history = V.take_in(store, landed, manifest.where(F.col("delivery_id").isin(part)))
    assert same_rows(rows_of(history), expected)
    at = rows_of(V.values_at(history, F.lit(datetime(2024, 1, 7)).cast("timestamp_ntz")))
    assert same_rows(at, [r[:4] + r[6:] for r in expected if r[4] <= datetime(2024, 1, 7) and (r[5] is None or r[5] > datetime(2024, 1, 7))])


def test_junk_fails_only_if_it_was_current(spark, deliveries):
    sheet_rows, manifest, _ = deliveries
    store = TableStore(spark, scratch_folder(spark, "history"), register=False)
    with pytest.raises(Exception, match="unparsable cell text: n/d"):
        V.take_in(store, sheet_rows, manifest.where("delivery_id <> 5"))
    assert not store.exists(V.HISTORY_TABLE)


def test_greatest_cell_is_junk_if_there_is_any(spark):
    from silverbook.operators.reshape import typed_cells

    texts = ["1.5", "...", None, "n/d", "2\n", "-3e1"]
    table = spark.createDataFrame([(t,) for t in texts], "ano_2002 string").select("*", *(F.lit(None).cast("string").alias(c) for c in YEARS[1:]))
    cells = typed_cells(table).select("ano_2002")
    assert [r[0] and tuple(r[0]) for r in cells.collect()] == [(None, 1.5), (None, None), None, ("n/d", None), ("2\n", None), (None, -30.0)]
    assert tuple(cells.agg(F.max("ano_2002")).first()[0]) == ("n/d", None)
