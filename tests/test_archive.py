"""Editions side by side in one archive, and loads that fail, repeat or overlap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.layout import DEFAULT_LAYOUT
from silverbook.plans.archive import SILVER_EDITION_ARCHIVE_SQL, EditionArchive
from silverbook.sources.sinks import OverlappingLoad, TableStore
from tests.conftest import duck, rows_of, same_rows


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert same_rows(rows_of(jobs.silver_edition_archive(spark, data_dir)), duck(data_dir, SILVER_EDITION_ARCHIVE_SQL))


def test_failed_edition_is_recorded_and_publishes_nothing(spark, small_dir, tmp_path):
    rows = jobs._all_measure_rows(spark, small_dir).where("release >= 2022").checkpoint()
    archive = EditionArchive(spark, str(tmp_path), register=False)
    archive.load([2022, 2023], rows)
    before = {e: rows_of(archive.read(e).tagged()) for e in archive.editions()}

    # Deliberately corrupted cells: 2023 must keep its version, 2024 must not appear until it is repaired.
    junk = F.when((F.col("sheet_index") == 2) & (F.col("release") > 2022) & F.col("ano_2010").isNotNull(), "n/d").otherwise(F.col("ano_2010"))
    archive.load([2024, 2023], rows.withColumn("ano_2010", junk))
    assert sorted(rows_of(archive.loads())) == [(2022, True, None), (2023, False, "unparsable cell text: n/d"), (2024, False, "unparsable cell text: n/d")]
    assert archive.editions() == [2022, 2023]
    assert all(same_rows(rows_of(archive.read(e).tagged()), before[e]) for e in before)

    archive.load([2024], rows)
    assert archive.editions() == [2022, 2023, 2024]
    again = EditionArchive(spark, str(tmp_path), register=False)
    again.load([2022], rows.where("sheet_index = 0"))
    assert again.read(2022).facts["imp"].count() == 0
    assert same_rows(rows_of(again.read(2023).tagged()), before[2023])


def test_other_errors_end_the_load(spark, small_dir, tmp_path):
    rows = jobs._all_measure_rows(spark, small_dir).withColumn("localidade", F.raise_error(F.lit("disk gone")).cast("string"))
    with pytest.raises(Exception, match="disk gone"):
        EditionArchive(spark, str(tmp_path), register=False).load([2024], rows)


def test_of_overlapping_loads_one_fails_and_tables_stay_together(spark, tmp_path):
    first, second = (TableStore(spark, str(tmp_path), register=False) for _ in range(2))
    tables = lambda n: {"members": lambda _: spark.range(n), "values": lambda new: new["members"]}
    first.replace_all(tables(1))

    def meanwhile(new):
        second.replace_all(tables(3))
        return new["members"]

    with pytest.raises(OverlappingLoad):
        first.replace_all({"members": lambda _: spark.range(2), "values": meanwhile})
    assert [first.read(t).count() for t in ("members", "values")] == [3, 3]
    assert len(list((tmp_path / "silver" / "members").iterdir())) == 2
    first.replace_all(tables(4))
    assert [second.read(t).count() for t in ("members", "values")] == [4, 4]


def test_landed_rows_are_read_once(spark, monkeypatch):
    years, read = DEFAULT_LAYOUT.year_cols, spark.sparkContext.accumulator(0)
    # Made-up rows: a repeated label, a missing one, and an edition without any municipality.
    labels = [(2022, 0, "A (SP)"), (2022, 0, "A (SP)"), (2022, 1, "A (SP)"), (2022, 0, None), (2023, 0, "Nota")]

    def landed(r):
        read.add(1)
        return (*r, "1", *[None] * (len(years) - 1))

    schema = ", ".join(["release int", "sheet_index int", "localidade string", *(f"{c} string" for c in years)])
    rows = spark.createDataFrame(spark.sparkContext.parallelize(labels, 2).map(landed), schema)
    monkeypatch.setattr(jobs, "_all_measure_rows", lambda *_: rows)
    found = jobs.silver_edition_archive(spark, "unused").groupBy("edition", "table_name").count().collect()
    assert read.value == len(labels)
    seeds = {"dim_uf": 27, "dim_tempo": len(years)}
    assert {(r.edition, r.table_name): r["count"] for r in found} == {
        **{(e, t): n for e in (2022, 2023) for t, n in seeds.items()},
        (2022, "dim_municipio"): 1, (2022, "fact_pib"): 2, (2022, "fact_imp"): 1,
    }
