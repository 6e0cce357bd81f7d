"""The silver load against an independent SQL statement of its rules."""

from __future__ import annotations

import pytest

from silverbook import jobs
from silverbook.plans import silver
from tests.conftest import duck, rows_of, same_rows

CASES = [
    (jobs.dim_municipio, silver.DIM_MUNICIPIO_SQL),
    (jobs.fact_pib, silver.FACT_PIB_SQL),
    (jobs.fact_imp, silver.FACT_IMP_SQL),
    (jobs.fact_valor_add, silver.FACT_VALOR_ADD_SQL),
    (jobs.measure_long_union, silver.MEASURE_LONG_UNION_SQL),
    (jobs.silver_load_from_bronze, silver.SILVER_TAGGED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert same_rows(rows_of(job(spark, mid_dir)), duck(mid_dir, sql))


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_odd_rows(spark, odd_dir, job, sql):
    assert same_rows(rows_of(job(spark, odd_dir)), duck(odd_dir, sql))


def test_keys_are_gap_free(spark, mid_dir):
    dim = jobs.dim_municipio(spark, mid_dir)
    ids = sorted(r[0] for r in dim.select("municipio_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_keys_do_not_depend_on_partitioning(spark, mid_dir):
    from silverbook.operators.keys import ordered_surrogate_key
    from silverbook.sources.landed import read_table

    labels = read_table(spark, mid_dir, "sheet_rows").select("localidade").where("localidade IS NOT NULL").distinct()
    a = ordered_surrogate_key(labels, ["localidade"], "id", num_partitions=3).collect()
    b = ordered_surrogate_key(labels.repartition(11), ["localidade"], "id", num_partitions=17).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_bytes = sorted((r[0] for r in a), key=lambda s: s.encode("utf-8"))
    assert [dict(map(tuple, a))[s] for s in by_bytes] == list(range(1, len(by_bytes) + 1))


def test_replace_switches_the_catalog_table(spark):
    from silverbook.session import scratch_folder
    from silverbook.sources.sinks import TableStore

    store = TableStore(spark, scratch_folder(spark, "switch"), namespace="silver_switch_check")
    store.replace(spark.range(3), "t")
    assert spark.sql("SELECT count(*) FROM silver_switch_check.t").first()[0] == 3
    store.replace(spark.range(5), "t")
    assert spark.sql("SELECT count(*) FROM silver_switch_check.t").first()[0] == 5
    assert store.read("t").count() == 5
    assert store.write_if_absent(spark.range(9), "t") is False
