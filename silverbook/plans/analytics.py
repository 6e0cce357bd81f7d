"""Analyses over the silver tables: totals, shares, ranks, growth and concentration.

All of them start from the fact tables and the municipality dimension of
one edition. Yearly values per municipality are first reduced with a
partial (map-side) aggregation, which bounds every later per-municipality
step by the number of years. Per-state totals are tiny (states x years)
and are joined back by broadcast; rankings inside a state use the
range-partitioned positions of :mod:`silverbook.operators.ranking`, so a
state holding a large share of municipalities is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import municipality_with_state
from silverbook.operators.ranking import positions_in_group, rank_in_group
from silverbook.plans.edition_sql import EDITION_2024_PRELUDE as _P
from silverbook.plans.silver import SilverTables


def _year(layout: Layout = DEFAULT_LAYOUT):
    return (F.col("ano_id") + F.lit(layout.first_year - 1)).cast("int")


def member_states(tables: SilverTables) -> DataFrame:
    """``municipio_id, nome_municipio, sigla_uf`` of every member."""
    return municipality_with_state(tables.dim_municipio, tables.dim_uf)


def yearly_values(fact: DataFrame, value_col: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``municipio_id, ano_id, ano, x``: x = sum of non-NULL values (NULL if none); repeats count."""
    return (
        fact.groupBy("municipio_id", "ano_id")
        .agg(F.sum(value_col).alias("x"))
        .withColumn("ano", _year(layout))
    )


def yearly_pib(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    m = layout.measures[0]
    return yearly_values(tables.facts[m], layout.value_col(m), layout)


def valued_with_state(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Yearly GDP of members that have a value, with their state code."""
    x = yearly_pib(tables, layout).where(F.col("x").isNotNull())
    return x.join(member_states(tables).select("municipio_id", "sigla_uf"), "municipio_id", "inner")


def state_year_totals(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per state and year: the three measure totals and the members with a GDP value."""
    long = tables.long_facts(layout)
    keyed = long.join(member_states(tables).select("municipio_id", "sigla_uf"), "municipio_id", "inner")
    pib, imp, vab = layout.measures
    valued_pib = F.when((F.col("measure") == pib) & F.col("valor").isNotNull(), F.col("municipio_id"))
    return (
        keyed.groupBy("sigla_uf", "ano_id")
        .agg(
            F.sum(F.when(F.col("measure") == pib, F.col("valor"))).alias("pib"),
            F.sum(F.when(F.col("measure") == imp, F.col("valor"))).alias("imp"),
            F.sum(F.when(F.col("measure") == vab, F.col("valor"))).alias("valor_add"),
            F.countDistinct(valued_pib).alias("municipios"),
        )
        .select("sigla_uf", _year(layout).alias("ano"), "pib", "imp", "valor_add", "municipios")
    )


def national_year_totals(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per year: national totals of the three measures and the tax share of GDP."""
    pib, imp, vab = layout.measures
    long = tables.long_facts(layout)
    totals = long.groupBy("ano_id").agg(
        F.sum(F.when(F.col("measure") == pib, F.col("valor"))).alias("pib"),
        F.sum(F.when(F.col("measure") == imp, F.col("valor"))).alias("imp"),
        F.sum(F.when(F.col("measure") == vab, F.col("valor"))).alias("valor_add"),
    )
    share = F.when(F.col("pib") != 0, F.col("imp") / F.col("pib"))
    return totals.select(_year(layout).alias("ano"), "pib", "imp", "valor_add", share.alias("imp_share"))


def _state_sums(valued: DataFrame) -> DataFrame:
    """Per state and year: the sum of member values (at most states x years rows)."""
    return valued.groupBy("sigla_uf", "ano").agg(F.sum("x").alias("state_pib"))


def municipality_state_share(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each member's share of its state's GDP per year."""
    valued = valued_with_state(tables, layout)
    sums = _state_sums(valued)
    out = valued.join(F.broadcast(sums), ["sigla_uf", "ano"], "inner").where(F.col("state_pib") != 0)
    return out.select(
        "municipio_id", "sigla_uf", "ano", F.col("x").alias("pib"), "state_pib",
        (F.col("x") / F.col("state_pib")).alias("share"),
    )


def municipality_rank_in_state(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every valued member ranked within its state by GDP, per year (ties share a rank)."""
    valued = valued_with_state(tables, layout).select("municipio_id", "sigla_uf", "ano", "x")
    ranked = rank_in_group(valued, ["sigla_uf", "ano"], "x", descending=True, rank_col="state_rank", size_col="members")
    return ranked.select("municipio_id", "ano", "sigla_uf", F.col("x").alias("pib"), "state_rank", "members")


def top_municipalities_by_state(
    tables: SilverTables, year: int = 2022, k: int = 10, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """The k largest members of each state in one year, every tie at the boundary kept.

    A salted first pass keeps, per (state, salt), the rows ranked k or better
    there; any member within the state's top k (ties included) survives it,
    and the final rank among the survivors equals the rank in the state.
    """
    valued = valued_with_state(tables, layout).where(F.col("ano") == year)
    salted = valued.withColumn("_salt", F.xxhash64("municipio_id") % 64)
    local = Window.partitionBy("sigla_uf", "_salt").orderBy(F.col("x").desc())
    survivors = salted.withColumn("_r", F.rank().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("sigla_uf").orderBy(F.col("x").desc())
    ranked = survivors.withColumn("state_rank", F.rank().over(final).cast("long")).where(
        F.col("state_rank") <= k
    )
    names = tables.dim_municipio.select("municipio_id", "nome_municipio")
    return ranked.join(names, "municipio_id", "inner").select(
        "sigla_uf", "state_rank", "municipio_id", "nome_municipio", F.col("x").alias("pib")
    )


def pib_yoy_growth(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Nominal growth over the previous year, when that year has a positive value."""
    x = yearly_pib(tables, layout).select("municipio_id", "ano", "x")
    prev = x.select(
        "municipio_id", (F.col("ano") + 1).alias("ano"), F.col("x").alias("pib_prev")
    ).where(F.col("pib_prev") > 0)
    out = x.where(F.col("x").isNotNull()).join(prev, ["municipio_id", "ano"], "inner")
    return out.select(
        "municipio_id", "ano", F.col("x").alias("pib"), "pib_prev",
        (F.col("x") / F.col("pib_prev") - F.lit(1)).alias("growth"),
    )


def pib_cagr(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Compound annual growth between the first and last years with a positive value."""
    x = yearly_pib(tables, layout).where(F.col("x") > 0)
    spans = x.groupBy("municipio_id").agg(
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
        F.min_by("x", "ano").alias("first_pib"),
        F.max_by("x", "ano").alias("last_pib"),
    )
    years = (F.col("last_year") - F.col("first_year")).cast("double")
    cagr = F.pow(F.col("last_pib") / F.col("first_pib"), F.lit(1.0) / years) - F.lit(1.0)
    return spans.where(F.col("last_year") > F.col("first_year")).select(
        "municipio_id", "first_year", "last_year", "first_pib", "last_pib", cagr.alias("cagr")
    )


def tax_share_of_pib(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Net taxes as a share of GDP per member and year."""
    pib, imp = layout.measures[0], layout.measures[1]
    sums = tables.long_facts(layout).where(F.col("measure").isin(pib, imp)).groupBy("municipio_id", "ano_id").agg(
        F.sum(F.when(F.col("measure") == pib, F.col("valor"))).alias("x"),
        F.sum(F.when(F.col("measure") == imp, F.col("valor"))).alias("t"),
    )
    both = sums.where(F.col("x").isNotNull() & F.col("t").isNotNull() & (F.col("x") != 0))
    return both.select(
        "municipio_id", _year(layout).alias("ano"), F.col("x").alias("pib"), F.col("t").alias("imp"),
        (F.col("t") / F.col("x")).alias("tax_share"),
    )


def concentration_hhi_by_state_year(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Herfindahl-Hirschman index of member GDP per state and year, with the top share."""
    valued = valued_with_state(tables, layout)
    sums = _state_sums(valued).where(F.col("state_pib") > 0)
    shares = valued.join(F.broadcast(sums), ["sigla_uf", "ano"], "inner").withColumn(
        "s", F.col("x") / F.col("state_pib")
    )
    return shares.groupBy("sigla_uf", "ano").agg(
        F.count("*").alias("members"),
        F.sum(F.col("s") * F.col("s")).alias("hhi"),
        F.max("s").alias("top_share"),
    )


def gini_by_state_year(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Gini coefficient of member GDP per state and year (n >= 2, mean > 0).

    Uses the sorted form sum_i (2i - n - 1) x_(i) / (n * sum x), equal to the
    mean absolute difference over all ordered pairs divided by twice the mean,
    without forming any pair.
    """
    valued = valued_with_state(tables, layout).select("sigla_uf", "ano", "x")
    ordered = positions_in_group(valued, ["sigla_uf", "ano"], "x", descending=False, pos_col="i", size_col="n")
    weighted = ordered.groupBy("sigla_uf", "ano", "n").agg(
        F.sum((F.lit(2) * F.col("i") - F.col("n") - F.lit(1)) * F.col("x")).alias("w"), F.sum("x").alias("total")
    )
    return weighted.where((F.col("n") >= 2) & (F.col("total") > 0)).select(
        "sigla_uf", "ano", F.col("n").alias("members"), (F.col("w") / (F.col("n") * F.col("total"))).alias("gini")
    )


def state_share_of_national_gdp(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each state's share of national GDP per year.

    State and national totals are partial aggregates (states x years rows);
    the national totals are joined back by broadcast.
    """
    pib = layout.measures[0]
    long = tables.long_facts(layout).where(F.col("measure") == pib)
    keyed = long.join(member_states(tables).select("municipio_id", "sigla_uf"), "municipio_id", "inner")
    states = keyed.groupBy("sigla_uf", "ano_id").agg(F.sum("valor").alias("state_pib"))
    national = states.groupBy("ano_id").agg(F.sum("state_pib").alias("national_pib"))
    out = states.join(F.broadcast(national), "ano_id", "inner").where(
        F.col("state_pib").isNotNull() & (F.col("national_pib") != 0)
    )
    return out.select(
        "sigla_uf", _year(layout).alias("ano"), "state_pib", "national_pib",
        (F.col("state_pib") / F.col("national_pib")).alias("share"),
    )


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

_X = """
, x AS (
    SELECT f.municipio_id, f.ano, sum(f.valor) AS x, u.sigla_uf
    FROM facts f JOIN dim d ON d.municipio_id = f.municipio_id JOIN uf u ON u.uf_id = d.uf_id
    WHERE f.sheet_index = 0
    GROUP BY f.municipio_id, f.ano, u.sigla_uf
),
v AS (SELECT * FROM x WHERE x IS NOT NULL)
"""

STATE_YEAR_TOTALS_SQL = _P + """
SELECT u.sigla_uf, CAST(f.ano AS INTEGER) AS ano,
       sum(f.valor) FILTER (WHERE f.sheet_index = 0) AS pib,
       sum(f.valor) FILTER (WHERE f.sheet_index = 1) AS imp,
       sum(f.valor) FILTER (WHERE f.sheet_index = 2) AS valor_add,
       count(DISTINCT f.municipio_id) FILTER (WHERE f.sheet_index = 0 AND f.valor IS NOT NULL) AS municipios
FROM facts f JOIN dim d ON d.municipio_id = f.municipio_id JOIN uf u ON u.uf_id = d.uf_id
GROUP BY u.sigla_uf, f.ano
"""

NATIONAL_YEAR_TOTALS_SQL = _P + """
SELECT CAST(ano AS INTEGER) AS ano, pib, imp, valor_add, CASE WHEN pib <> 0 THEN imp / pib END AS imp_share
FROM (
    SELECT ano,
           sum(valor) FILTER (WHERE sheet_index = 0) AS pib,
           sum(valor) FILTER (WHERE sheet_index = 1) AS imp,
           sum(valor) FILTER (WHERE sheet_index = 2) AS valor_add
    FROM facts GROUP BY ano
) t
"""

MUNICIPALITY_STATE_SHARE_SQL = _P + _X + """
SELECT municipio_id, sigla_uf, CAST(ano AS INTEGER) AS ano, x AS pib, s AS state_pib, x / s AS share
FROM (SELECT v.*, sum(x) OVER (PARTITION BY sigla_uf, ano) AS s FROM v) t
WHERE s <> 0
"""

MUNICIPALITY_RANK_IN_STATE_SQL = _P + _X + """
SELECT municipio_id, CAST(ano AS INTEGER) AS ano, sigla_uf, x AS pib,
       rank() OVER (PARTITION BY sigla_uf, ano ORDER BY x DESC) AS state_rank,
       count(*) OVER (PARTITION BY sigla_uf, ano) AS members
FROM v
"""

TOP_MUNICIPALITIES_BY_STATE_SQL = _P + _X + """
SELECT sigla_uf, state_rank, municipio_id, nome_municipio, pib FROM (
    SELECT v.sigla_uf, rank() OVER (PARTITION BY v.sigla_uf ORDER BY v.x DESC) AS state_rank,
           v.municipio_id, d.nome_municipio, v.x AS pib
    FROM v JOIN dim d ON d.municipio_id = v.municipio_id
    WHERE v.ano = 2022
) t WHERE state_rank <= 10
"""

PIB_YOY_GROWTH_SQL = _P + _X + """
SELECT a.municipio_id, CAST(a.ano AS INTEGER) AS ano, a.x AS pib, b.x AS pib_prev, a.x / b.x - 1 AS growth
FROM v a JOIN x b ON b.municipio_id = a.municipio_id AND b.ano = a.ano - 1
WHERE b.x > 0
"""

PIB_CAGR_SQL = _P + _X + """
SELECT municipio_id, CAST(y0 AS INTEGER) AS first_year, CAST(y1 AS INTEGER) AS last_year,
       p0 AS first_pib, p1 AS last_pib, power(p1 / p0, 1.0 / (y1 - y0)) - 1 AS cagr
FROM (
    SELECT municipio_id, min(ano) AS y0, max(ano) AS y1, arg_min(x, ano) AS p0, arg_max(x, ano) AS p1
    FROM x WHERE x > 0 GROUP BY municipio_id
) t WHERE y1 > y0
"""

TAX_SHARE_OF_PIB_SQL = _P + """
, s AS (
    SELECT municipio_id, ano, sum(valor) FILTER (WHERE sheet_index = 0) AS x,
           sum(valor) FILTER (WHERE sheet_index = 1) AS t,
           count(*) FILTER (WHERE sheet_index = 0) AS nx, count(*) FILTER (WHERE sheet_index = 1) AS nt
    FROM facts GROUP BY municipio_id, ano
)
SELECT municipio_id, CAST(ano AS INTEGER) AS ano, x AS pib, t AS imp, t / x AS tax_share
FROM s WHERE x IS NOT NULL AND t IS NOT NULL AND x <> 0
"""

CONCENTRATION_HHI_BY_STATE_YEAR_SQL = _P + _X + """
SELECT sigla_uf, CAST(ano AS INTEGER) AS ano, count(*) AS members, sum((x / total) * (x / total)) AS hhi,
       max(x / total) AS top_share
FROM (SELECT v.*, sum(x) OVER (PARTITION BY sigla_uf, ano) AS total FROM v) t
WHERE total > 0
GROUP BY sigla_uf, ano
"""

GINI_BY_STATE_YEAR_SQL = _P + _X + """
, g AS (SELECT sigla_uf, ano, count(*) AS n, avg(x) AS mu FROM v GROUP BY sigla_uf, ano),
pairs AS (
    SELECT a.sigla_uf, a.ano, sum(abs(a.x - b.x)) AS d
    FROM v a JOIN v b ON a.sigla_uf = b.sigla_uf AND a.ano = b.ano
    GROUP BY a.sigla_uf, a.ano
)
SELECT g.sigla_uf, CAST(g.ano AS INTEGER) AS ano, g.n AS members, p.d / (2 * g.n * g.n * g.mu) AS gini
FROM g JOIN pairs p ON p.sigla_uf = g.sigla_uf AND p.ano = g.ano
WHERE g.n >= 2 AND g.mu > 0
"""

STATE_SHARE_OF_NATIONAL_GDP_SQL = _P + """
, s AS (
    SELECT u.sigla_uf, f.ano, sum(f.valor) AS state_pib
    FROM facts f JOIN dim d ON d.municipio_id = f.municipio_id JOIN uf u ON u.uf_id = d.uf_id
    WHERE f.sheet_index = 0 GROUP BY u.sigla_uf, f.ano
),
n AS (SELECT ano, sum(state_pib) AS national_pib FROM s GROUP BY ano)
SELECT s.sigla_uf, CAST(s.ano AS INTEGER) AS ano, s.state_pib, n.national_pib, s.state_pib / n.national_pib AS share
FROM s JOIN n USING (ano)
WHERE s.state_pib IS NOT NULL AND n.national_pib <> 0
"""
