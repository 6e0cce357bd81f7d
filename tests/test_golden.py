"""Hand-built bronze rows with every label and cell oddity the load must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT
from silverbook.plans.silver import build_silver, load_silver
from silverbook.session import scratch_folder
from silverbook.sources.sinks import TableStore
from tests.conftest import rows_of

YEARS = DEFAULT_LAYOUT.year_cols


def bronze(spark, rows):
    """Rows of (label, {year: text}) as a wide bronze table."""
    schema = DEFAULT_LAYOUT.bronze_schema()
    data = [(label, *[cells.get(int(c[4:])) for c in YEARS]) for label, cells in rows]
    return spark.createDataFrame(data, schema)


PIB = [
    (None, {y: str(y) for y in range(2002, 2024)}),   # second header row
    ("Rondônia", {2002: "900", 2003: "X", 2023: "950"}),  # subtotal with junk, never cast
    ("Vila Nova (RO)", {2002: "10", 2003: "11", 2023: "..."}),
    ("Vila Nova (AC)", {2002: "20", 2023: "22"}),
    ("Água Funda (SP)", {2002: "-3.5", 2003: "0", 2023: "1e3"}),
    ("Zona Alta (SP)", {2002: "40"}),
    ("Zona Alta (SP)", {2002: "41"}),
    ("Porto (Velho) (BA)", {2002: "50"}),
    ("Lugar Nenhum (ZZ)", {2002: "60"}),
    ("Minúscula (sp)", {2002: "70"}),
    ("Espaço (SP) ", {2002: "80"}),
    ("Colado(MG)", {2002: "90"}),
    ("Olho d'Água (PB)", {}),
    ("(TO)", {2002: "5"}),
]
IMP = [
    ("Vila Nova (RO)", {2002: "1", 2003: "..."}),
    ("Só Imposto (RJ)", {2002: "2", 2003: "3", 2023: "4"}),
]

DIM = [
    (1, "", 27), (2, "Colad", 11), (3, "Olho d'Água", 15), (4, "Porto (Velho)", 5),
    (5, "Vila Nova", 1), (6, "Vila Nova", 21), (7, "Zona Alta", 26), (8, "Água Funda", 26),
]
FACT_PIB = [
    (1, 1, 5.0), (2, 1, 90.0), (4, 1, 50.0), (5, 1, 20.0), (5, 22, 22.0),
    (6, 1, 10.0), (6, 2, 11.0), (6, 22, None), (7, 1, 40.0), (7, 1, 41.0),
    (8, 1, -3.5), (8, 2, 0.0), (8, 22, 1000.0),
]
FACT_IMP = [(6, 1, 1.0), (6, 2, None)]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


def tables_for(spark, pib, imp, vab=()):
    return build_silver(spark, {"pib": bronze(spark, pib), "imp": bronze(spark, imp), "valor_add": bronze(spark, list(vab))})


def test_golden_dimension_and_facts(spark):
    t = tables_for(spark, PIB, IMP)
    assert sorted(rows_of(t.dim_municipio)) == DIM
    assert _sorted(rows_of(t.facts["pib"])) == _sorted(FACT_PIB)
    assert _sorted(rows_of(t.facts["imp"])) == _sorted(FACT_IMP)
    assert rows_of(t.facts["valor_add"]) == []
    assert rows_of(t.dim_uf.where("sigla_uf IN ('AC', 'AM', 'AP', 'TO')").orderBy("uf_id").select("uf_id", "sigla_uf")) == [
        (1, "AC"), (3, "AM"), (4, "AP"), (27, "TO")
    ]
    assert rows_of(t.dim_tempo.agg(F.min("ano"), F.max("ano"), F.min("ano_id"), F.max("ano_id"))) == [(2002, 2023, 1, 22)]


def test_key_numbering_ignores_partitioning(spark):
    shuffled = bronze(spark, PIB).repartition(7)
    t = build_silver(spark, {"pib": shuffled, "imp": bronze(spark, IMP), "valor_add": bronze(spark, [])})
    assert sorted(rows_of(t.dim_municipio)) == DIM


@pytest.mark.parametrize("text", ["-", "..", "X", "1,5", " ...", "…"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_junk_in_matched_row_fails(spark, text, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        t = tables_for(spark, [("Vila Nova (RO)", {2002: text})], [])
        with pytest.raises(Exception, match="unparsable"):
            t.facts["pib"].collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_junk_in_dropped_row_is_harmless(spark):
    t = tables_for(spark, [("Vila Nova (RO)", {2002: "1"}), ("Lugar (ZZ)", {2002: "1,5"}), ("Nota", {2002: "-"})], [])
    assert rows_of(t.facts["pib"]) == [(1, 1, 1.0)]


def test_no_municipality_rows(spark):
    t = tables_for(spark, [("Rondônia", {2002: "X"})], [])
    assert rows_of(t.dim_municipio) == []
    assert t.dim_municipio.columns == ["municipio_id", "nome_municipio", "uf_id"]
    assert t.facts["pib"].columns == ["municipio_id", "ano_id", "valor_pib"]
    assert t.facts["valor_add"].columns == ["municipio_id", "ano_id", "valor_valor_add"]
    assert t.dim_uf.count() == 27 and t.dim_tempo.count() == 22


def test_sinks_keep_dimensions_and_replace_facts(spark):
    store = TableStore(spark, scratch_folder(spark, "golden"), register=False)
    first = {"pib": bronze(spark, [("A (SP)", {2002: "1"})]), "imp": bronze(spark, []), "valor_add": bronze(spark, [])}
    second = {"pib": bronze(spark, [("B (SP)", {2003: "2"}), ("A (SP)", {2003: "3"})]), "imp": bronze(spark, []), "valor_add": bronze(spark, [])}
    load_silver(spark, store, first)
    kept = load_silver(spark, store, second, keep_dimensions=True)
    assert rows_of(kept.dim_municipio) == [(1, "A", 26)]
    assert rows_of(kept.facts["pib"]) == [(1, 2, 3.0)]
    stable = load_silver(spark, store, second, stable_keys=True)
    assert sorted(rows_of(stable.dim_municipio)) == [(1, "A", 26), (2, "B", 26)]
    assert sorted(rows_of(stable.facts["pib"])) == [(1, 2, 3.0), (2, 2, 2.0)]
    fresh = load_silver(spark, store, second)
    assert sorted(rows_of(fresh.dim_municipio)) == [(1, "A", 26), (2, "B", 26)]
    assert store.write_if_absent(bronze(spark, []), "dim_uf") is False
