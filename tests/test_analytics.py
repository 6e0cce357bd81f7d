"""Analyses of one edition against plain-SQL statements of their definitions."""

from __future__ import annotations

import pytest

from silverbook import jobs
from silverbook.plans import analytics as A
from tests.conftest import duck, rows_of, same_rows

CASES = {
    "state_year_totals": A.STATE_YEAR_TOTALS_SQL,
    "national_year_totals": A.NATIONAL_YEAR_TOTALS_SQL,
    "municipality_state_share": A.MUNICIPALITY_STATE_SHARE_SQL,
    "municipality_rank_in_state": A.MUNICIPALITY_RANK_IN_STATE_SQL,
    "top_municipalities_by_state": A.TOP_MUNICIPALITIES_BY_STATE_SQL,
    "pib_yoy_growth": A.PIB_YOY_GROWTH_SQL,
    "pib_cagr": A.PIB_CAGR_SQL,
    "tax_share_of_pib": A.TAX_SHARE_OF_PIB_SQL,
    "concentration_hhi_by_state_year": A.CONCENTRATION_HHI_BY_STATE_YEAR_SQL,
    "gini_by_state_year": A.GINI_BY_STATE_YEAR_SQL,
    "state_share_of_national_gdp": A.STATE_SHARE_OF_NATIONAL_GDP_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, mid_dir, name):
    got = rows_of(getattr(jobs, name)(spark, mid_dir))
    assert got
    assert same_rows(got, duck(mid_dir, CASES[name]))


@pytest.mark.parametrize("name", ["municipality_rank_in_state", "gini_by_state_year", "top_municipalities_by_state"])
def test_odd_rows(spark, odd_dir, name):
    assert same_rows(rows_of(getattr(jobs, name)(spark, odd_dir)), duck(odd_dir, CASES[name]))


@pytest.mark.parametrize("parts", [None, 13])
def test_rank_with_one_huge_group(spark, parts):
    """Ranks and positions stay exact when one group dominates and ties abound."""
    from pyspark.sql import functions as F

    from silverbook.operators.ranking import positions_in_group, rank_in_group

    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") % 37).cast("double").alias("x"),
        F.col("id"),
    )
    rows = rows_of(rank_in_group(df, ["g"], "x", descending=True, rank_col="r", num_partitions=parts))
    by_group: dict = {}
    for g, x, _, _r in rows:
        by_group.setdefault(g, []).append(x)
    for g, x, _, r in rows:
        assert r == 1 + sum(1 for y in by_group[g] if y > x)
    pos = rows_of(positions_in_group(df, ["g"], "x", pos_col="p", num_partitions=parts and 5).select("g", "p"))
    for g in by_group:
        assert sorted(p for gg, p in pos if gg == g) == list(range(1, len(by_group[g]) + 1))


def test_max_over_earlier_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from silverbook.operators.ranking import max_over_earlier

    df = spark.range(3000).select(
        (F.col("id") % 173).alias("k"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 1000).cast("long").alias("v"),
    ).repartition(9)
    got = rows_of(max_over_earlier(df, "k", "v", "m").select("k", "v", "m"))
    rows = [(k, v) for k, v, _ in got]
    for k, _, m in got:
        earlier = [v for kk, v in rows if kk < k and v is not None]
        assert m == (max(earlier) if earlier else None)
