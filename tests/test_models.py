"""Estimates, samples and models: tolerance checks against exact answers and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.plans import estimates as E
from silverbook.plans.silver import SilverTables
from tests.conftest import duck, rows_of


@pytest.mark.parametrize("data", ["mid_dir", "odd_dir"])
def test_percentiles_within_rank_tolerance(spark, request, data):
    d = request.getfixturevalue(data)
    exact = {(s, a): v for s, a, v in duck(d, E.EXACT_PERCENTILE_RANKS_SQL)}
    got = rows_of(jobs.pib_percentiles_approx(spark, d))
    assert len(got) == len(exact)
    for s, a, n, p50, p90 in got:
        vals = exact[(s, a)]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_distinct_estimates_within_two_percent(spark, mid_dir):
    exact = {(r, s): n for r, s, n in duck(mid_dir, E.EXACT_DISTINCT_LABELS_SQL)}
    got = rows_of(jobs.distinct_municipalities_approx(spark, mid_dir))
    assert {(r, s) for r, s, _ in got} == set(exact)
    for r, s, est in got:
        assert abs(est - exact[(r, s)]) <= 0.02 * exact[(r, s)]


def test_heavy_municipalities(spark, mid_dir):
    totals = dict(duck(mid_dir, E.EXACT_MUNICIPALITY_TOTALS_SQL))
    got = rows_of(jobs.heavy_municipalities_approx(spark, mid_dir))
    assert len(got) == min(100, len(totals)) and len({m for m, _ in got}) == len(got)
    hundredth = sorted(totals.values(), reverse=True)[min(100, len(totals)) - 1]
    for m, approx in got:
        assert totals[m] >= 0.99 * hundredth
        assert abs(approx - totals[m]) <= 0.01 * abs(totals[m])


def test_sample_is_seeded_and_covers_every_state(spark, mid_dir):
    a = rows_of(jobs.stratified_municipality_sample(spark, mid_dir))
    b = rows_of(jobs.stratified_municipality_sample(spark, mid_dir))
    assert sorted(a) == sorted(b)
    members = rows_of(jobs.municipality_with_state_job(spark, mid_dir))
    assert {s for _, _, s in members} == {r[0] for r in a}
    assert len(a) <= 0.05 * len(members) + 27


def test_clusters_are_seeded_and_bounded(spark, mid_dir):
    out = rows_of(jobs.growth_profile_clusters(spark, mid_dir))
    assert out and len({r[1] for r in out}) <= 6
    again = rows_of(jobs.growth_profile_clusters(spark, mid_dir))
    assert sorted(out) == sorted(again)


def planted_tables(spark, values) -> SilverTables:
    """Silver tables of members ``A1, A2, ...`` in one state with the GDP ``values (municipio_id, ano_id, x)``."""
    facts = spark.createDataFrame(values, "municipio_id long, ano_id long, valor_pib double")
    members = facts.select("municipio_id", F.concat(F.lit("A"), "municipio_id").alias("nome_municipio"), F.lit(1).cast("long").alias("uf_id")).distinct()
    states = spark.createDataFrame([(1, "SP", "São Paulo")], "uf_id long, sigla_uf string, nome_uf string")
    return SilverTables(states, None, members, {"pib": facts})


def read_files(spark, d):
    from silverbook.sources.landed import read_table

    return read_table(spark, d, "workbook_files")
