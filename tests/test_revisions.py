"""Across editions and durable tables: SQL statements and merge properties."""

from __future__ import annotations

import pytest

from silverbook import jobs
from silverbook.layout import DEFAULT_LAYOUT
from silverbook.plans import durable as U
from silverbook.plans import revisions as R
from silverbook.session import scratch_folder
from silverbook.sources.sinks import TableStore
from tests.conftest import duck, rows_of, same_rows

CASES = {
    "edition_revision_diff": R.EDITION_REVISION_DIFF_SQL,
    "revision_summary_by_year": R.REVISION_SUMMARY_BY_YEAR_SQL,
    "release_upsert_facts": R.RELEASE_UPSERT_FACTS_SQL,
    "scd2_municipality_history": R.SCD2_MUNICIPALITY_HISTORY_SQL,
    "write_if_absent": U.WRITE_IF_ABSENT_SQL,
    "write_replace": U.WRITE_REPLACE_SQL,
    "silver_rerun_keeps_dimensions": U.SILVER_RERUN_KEEPS_DIMENSIONS_SQL,
    "stable_key_incremental_load": U.STABLE_KEY_INCREMENTAL_LOAD_SQL,
    "silver_export_partitioned": U.SILVER_EXPORT_PARTITIONED_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, mid_dir, name):
    assert same_rows(rows_of(getattr(jobs, name)(spark, mid_dir)), duck(mid_dir, CASES[name]))


@pytest.mark.parametrize("name", ["release_upsert_facts", "scd2_municipality_history", "stable_key_incremental_load"])
def test_odd_rows(spark, odd_dir, name):
    assert same_rows(rows_of(getattr(jobs, name)(spark, odd_dir)), duck(odd_dir, CASES[name]))


def test_upsert_order_and_reapply(spark, mid_dir):
    rows = jobs._all_measure_rows(spark, mid_dir)
    store = TableStore(spark, scratch_folder(spark, "upsert"), register=False)
    once = rows_of(R.current_facts_at_once(rows).select(*R.KEY, "valor", "edition"))
    stepwise = rows_of(R.upsert_editions(store, rows, [2021, 2022, 2023, 2024]))
    assert same_rows(stepwise, once)
    again = rows_of(R.upsert_editions(store, rows, [2024, 2022]))
    assert same_rows(again, once)


def test_history_merge_matches_islands(spark, mid_dir):
    rows = jobs._all_measure_rows(spark, mid_dir)
    store = TableStore(spark, scratch_folder(spark, "history"), register=False)
    merged = rows_of(R.history_by_edition(store, rows, [2021, 2022]))
    merged = rows_of(R.history_by_edition(store, rows, [2021, 2022, 2023, 2024]))
    assert same_rows(merged, rows_of(R.history_at_once(rows)))


def test_late_edition_joins_the_history(spark):
    from silverbook.plans.revisions import member_intervals

    def intervals(*editions):
        rows = [(e, m, "SP") for e in editions for m in ("AB" if e != 2022 else "A")]
        members = spark.createDataFrame(rows, "release int, nome_municipio string, sigla_uf string")
        return sorted((r.nome_municipio, r.valid_from, r.valid_to, r.is_current) for r in member_intervals(members).collect())

    assert intervals(2021, 2023) == [("A", 2021, 2023, True), ("B", 2021, 2023, True)]
    assert intervals(2023, 2022, 2021) == [("A", 2021, 2023, True), ("B", 2021, 2021, False), ("B", 2023, 2023, True)]


def test_merge_parses_only_winning_cells(spark):
    from silverbook.plans.revisions import merge_edition

    schema = "release int, name string, sigla_uf string, measure string, ano int, texto string"
    # Made-up cells: edition 2023 holds junk that 2024 supersedes for key A.
    old = spark.createDataFrame([(2023, "A", "SP", "pib", 2020, "1,5"), (2023, "B", "SP", "pib", 2020, "7")], schema)
    new = spark.createDataFrame([(2024, "A", "SP", "pib", 2020, "3"), (2024, "A", "SP", "pib", 2020, "...")], schema)
    current = merge_edition(merge_edition(None, new), old)
    assert sorted(rows_of(current)) == [("A", "SP", "pib", 2020, 3.0, 2024), ("B", "SP", "pib", 2020, 7.0, 2023)]
    with pytest.raises(Exception, match="unparsable"):
        rows_of(merge_edition(None, old))


def test_new_table_merges_whole_series(spark):
    year_cols = DEFAULT_LAYOUT.year_cols
    schema = ", ".join(["release int", "sheet_index int", "localidade string", *(f"{c} string" for c in year_cols)])

    def row(release, sheet, label, *cells):
        return (release, sheet, label, *cells, *[None] * (len(year_cols) - len(cells)))

    # Made-up rows: repeats, blank cells, superseded junk, a label without a GDP row and rows without a municipality.
    rows = spark.createDataFrame(
        [
            row(2023, 0, "A (SP)", "1", "2,5", "3", "..."),
            row(2024, 0, "A (SP)", "9", "8", None, "..."),
            row(2024, 0, "A (SP)", "10", "...", None, "..."),
            row(2023, 0, "B (SP)", "7"),
            row(2024, 0, "B (SP)"),
            row(2024, 1, "C (SP)", "5"),
            row(2024, 0, None, "5"),
            row(2024, 0, "Nota (XX)", "5"),
        ],
        schema,
    )
    merged = R.merge_edition(None, R.member_series(rows))
    expected = [
        ("A", "SP", "pib", 2002, 10.0, 2024), ("A", "SP", "pib", 2003, 8.0, 2024), ("A", "SP", "pib", 2004, 3.0, 2023),
        ("A", "SP", "pib", 2005, None, 2024), ("B", "SP", "pib", 2002, 7.0, 2023),
    ]
    assert same_rows(rows_of(merged), expected)
    assert same_rows(rows_of(R.merge_edition(None, R.member_cells(rows))), expected)
    assert same_rows(rows_of(R.merge_edition(merged, R.member_series(rows))), expected)

    class Recorded(TableStore):
        def replace(self, df, name, partition_by=None):
            self.plan = df._jdf.queryExecution().optimizedPlan().toString()
            return super().replace(df, name, partition_by)

    store = Recorded(spark, scratch_folder(spark, "series"), register=False)
    assert same_rows(rows_of(R.upsert_editions(store, rows, [2023, 2024])), expected)
    assert store.plan.index("Expand") < store.plan.index("Aggregate")  # years are unfolded last
    assert same_rows(rows_of(R.upsert_editions(store, rows, [2023])), expected)
