"""Estimates and samples over the silver tables and landed rows.

Percentiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``'s quantile summaries and HyperLogLog++), which
aggregate partially on every executor and merge small fixed-size states,
so no group's values are ever gathered in one place. The heaviest
municipalities are found exactly: totals are a partial aggregation and the
top 100 is a distributed take-ordered, each partition keeping only its own
best 100. The audit sample is a seeded hash of the natural key, so it does
not depend on partitioning and stays the same across runs and editions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbook.functions.columns import is_municipality_label, label_state_code
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import dim_uf
from silverbook.plans.analytics import member_states
from silverbook.plans.edition_sql import EDITION_2024_PRELUDE as _P
from silverbook.plans.silver import SilverTables
from silverbook.sources.landed import distinct_deliveries

PERCENTILE_ACCURACY = 10_000  # rank error at most n / 10000
SKETCH_LOG_SIZE = 16  # of HyperLogLog sketches: a relative standard error of about 0.4 %


def pib_percentiles_approx(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Approximate median and 90th percentile of municipal GDP per state and year."""
    m = layout.measures[0]
    vals = tables.facts[m].where(F.col(layout.value_col(m)).isNotNull())
    keyed = vals.join(member_states(tables).select("municipio_id", "sigla_uf"), "municipio_id", "inner")
    q = F.percentile_approx(layout.value_col(m), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        keyed.groupBy("sigla_uf", "ano_id")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "sigla_uf",
            (F.col("ano_id") + F.lit(layout.first_year - 1)).cast("int").alias("ano"),
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def distinct_municipalities_approx(sheet_rows: DataFrame, manifest: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Approximate distinct municipality labels per edition and state, over every delivery."""
    label = layout.label_col
    releases = distinct_deliveries(manifest).select("delivery_id", "release")
    states = F.broadcast(dim_uf(sheet_rows.sparkSession, layout).select("sigla_uf"))
    rows = (
        sheet_rows.where(F.col("sheet_index") < len(layout.measures))
        .where(is_municipality_label(label))
        .select("delivery_id", label, label_state_code(label).alias("sigla_uf"))
        .join(states, "sigla_uf", "inner")
        .join(releases, "delivery_id", "inner")
    )
    return rows.groupBy("release", "sigla_uf").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(label, SKETCH_LOG_SIZE)).cast("double").alias("estimate")
    )


def heavy_municipalities(tables: SilverTables, k: int = 100, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The k members with the largest cumulative GDP over all years (exact totals)."""
    m = layout.measures[0]
    totals = tables.facts[m].groupBy("municipio_id").agg(F.sum(layout.value_col(m)).alias("approx_total"))
    return totals.where(F.col("approx_total").isNotNull()).orderBy(
        F.col("approx_total").desc(), F.col("municipio_id")
    ).limit(k)


def stratified_sample(
    tables: SilverTables, fraction: float = 0.01, seed: int = 42, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """A seeded sample of about ``fraction`` of the members of every state, at least one per state.

    A member is drawn when the seeded hash of its natural key (name, state)
    falls below the fraction; each state also contributes its member with
    the smallest hash, so small states are never left out of an audit.
    """
    members = member_states(tables)
    h = F.xxhash64(F.lit(seed), "nome_municipio", "sigla_uf")
    u = (F.abs(h % F.lit(1_000_000)) / F.lit(1_000_000.0)).alias("draw")
    scored = members.select("sigla_uf", "municipio_id", "nome_municipio", u)
    floor = scored.groupBy("sigla_uf").agg(F.min("draw").alias("_first"))
    picked = scored.join(F.broadcast(floor), "sigla_uf", "inner").where(
        (F.col("draw") < F.lit(fraction)) | (F.col("draw") == F.col("_first"))
    )
    return picked.select("sigla_uf", "municipio_id", "nome_municipio", "draw")


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

EXACT_PERCENTILE_RANKS_SQL = _P + """
SELECT u.sigla_uf, CAST(f.ano AS INTEGER) AS ano, list_sort(list(f.valor)) AS vals
FROM facts f JOIN dim d ON d.municipio_id = f.municipio_id JOIN uf u ON u.uf_id = d.uf_id
WHERE f.sheet_index = 0 AND f.valor IS NOT NULL
GROUP BY u.sigla_uf, f.ano
"""

EXACT_DISTINCT_LABELS_SQL = """
WITH uf(sigla_uf) AS (VALUES """ + ", ".join(f"('{c}')" for c, _ in DEFAULT_LAYOUT.states) + """)
SELECT m.release, substring(right(s.localidade, 3), 1, 2) AS sigla_uf, count(DISTINCT s.localidade) AS exact
FROM sheet_rows s JOIN (SELECT DISTINCT delivery_id, release FROM release_manifest) m USING (delivery_id)
WHERE s.sheet_index IN (0, 1, 2) AND s.localidade LIKE '%)'
  AND substring(right(s.localidade, 3), 1, 2) IN (SELECT sigla_uf FROM uf)
GROUP BY 1, 2
"""

EXACT_MUNICIPALITY_TOTALS_SQL = _P + """
SELECT municipio_id, sum(valor) AS total FROM facts WHERE sheet_index = 0 GROUP BY municipio_id
HAVING sum(valor) IS NOT NULL
"""
