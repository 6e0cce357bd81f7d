"""Durable silver tables across runs: keep, replace, extend and publish.

A load into tables that already exist must decide, table by table, whether
to keep what is there (seeded and kept dimensions), replace it (facts), or
extend it with stable keys (a dimension that later facts already
reference). Publishing facts as year partitions lets a later run replace
only the years it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.plans.edition_sql import ALL_EDITIONS_PRELUDE, edition_prelude
from silverbook.plans.silver import SilverTables, bronze_by_measure, load_silver
from silverbook.sources.sinks import TableStore, export_partitioned


def rerun_keeping_dimensions(
    spark: SparkSession, store: TableStore, first_rows: DataFrame, second_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> SilverTables:
    """Load ``first_rows``, then rerun with ``second_rows`` leaving existing dimensions untouched."""
    load_silver(spark, store, bronze_by_measure(first_rows, layout), layout, keep_dimensions=True)
    return load_silver(spark, store, bronze_by_measure(second_rows, layout), layout, keep_dimensions=True)


def incremental_with_stable_keys(
    spark: SparkSession, store: TableStore, first_rows: DataFrame, second_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> SilverTables:
    """Load ``first_rows``, then add ``second_rows``: old members keep ids, new ones get the next ids."""
    load_silver(spark, store, bronze_by_measure(first_rows, layout), layout)
    return load_silver(spark, store, bronze_by_measure(second_rows, layout), layout, stable_keys=True)


def publish_facts(root: str, tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> None:
    """Write each fact table to ``<root>/<measure>`` partitioned by year, replacing only its years."""
    for measure, fact in tables.facts.items():
        out = fact.select("municipio_id", "ano_id", F.col(layout.value_col(measure)).alias("valor"))
        export_partitioned(out, f"{root}/{measure}", "ano_id")


def read_published(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """All published fact folders as ``measure, municipio_id, ano_id, valor``."""
    parts = [
        spark.read.parquet(f"{root}/{m}").select(
            F.lit(m).alias("measure"), "municipio_id", F.col("ano_id").cast("long").alias("ano_id"), "valor"
        )
        for m in layout.measures
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

_MEASURE = "CASE sheet_index WHEN 0 THEN 'pib' WHEN 1 THEN 'imp' ELSE 'valor_add' END"
_TABLE = "CASE sheet_index WHEN 0 THEN 'fact_pib' WHEN 1 THEN 'fact_imp' ELSE 'fact_valor_add' END"
_YEARS = ", ".join(DEFAULT_LAYOUT.year_cols)

WRITE_IF_ABSENT_SQL = edition_prelude(2023) + """
SELECT CAST(municipio_id AS BIGINT) AS municipio_id, nome_municipio, uf_id FROM dim
"""

WRITE_REPLACE_SQL = edition_prelude(2024) + """
SELECT municipio_id, ano_id, valor AS valor_pib FROM facts WHERE sheet_index = 0
"""

_SEEDS = """
SELECT 'dim_uf' AS table_name, uf_id AS id, nome_uf AS name, sigla_uf, CAST(NULL AS BIGINT) AS uf_id,
       CAST(NULL AS INTEGER) AS ano, CAST(NULL AS BIGINT) AS ano_id, CAST(NULL AS DOUBLE) AS valor
FROM uf
UNION ALL
SELECT 'dim_tempo', CAST(y - 2001 AS BIGINT), NULL, NULL, NULL, CAST(y AS INTEGER), NULL, NULL
FROM range(2002, 2024) t(y)
"""

SILVER_RERUN_KEEPS_DIMENSIONS_SQL = ALL_EDITIONS_PRELUDE + f"""
, kept AS (SELECT * FROM dim WHERE release = 2023),
new_cells AS (
    SELECT x.sheet_index, k.municipio_id, CAST(replace(x.coluna_ano, 'ano_', '') AS INTEGER) AS ano, x.valor
    FROM (SELECT * FROM (SELECT * FROM known WHERE release = 2024) UNPIVOT (valor FOR coluna_ano IN ({_YEARS}))) x
    JOIN kept k ON k.nome_municipio = x.nome AND k.uf_id = x.uf_id
)
{_SEEDS}
UNION ALL
SELECT 'dim_municipio', CAST(municipio_id AS BIGINT), nome_municipio, NULL, uf_id, NULL, NULL, NULL FROM kept
UNION ALL
SELECT {_TABLE}, CAST(municipio_id AS BIGINT), NULL, NULL, NULL, NULL, CAST(ano - 2001 AS BIGINT),
       CASE WHEN valor = '...' THEN NULL ELSE CAST(valor AS DOUBLE) END
FROM new_cells
"""

STABLE_KEY_INCREMENTAL_LOAD_SQL = ALL_EDITIONS_PRELUDE + f"""
, old AS (SELECT municipio_id, nome_municipio, uf_id FROM dim WHERE release = 2023),
added AS (
    SELECT (SELECT coalesce(max(municipio_id), 0) FROM old)
           + row_number() OVER (ORDER BY nome_municipio, uf_id) AS municipio_id, nome_municipio, uf_id
    FROM (SELECT nome_municipio, uf_id FROM dim WHERE release = 2024
          EXCEPT SELECT nome_municipio, uf_id FROM old) n
),
merged AS (SELECT * FROM old UNION ALL SELECT * FROM added),
new_cells AS (
    SELECT x.sheet_index, m.municipio_id, CAST(replace(x.coluna_ano, 'ano_', '') AS INTEGER) AS ano, x.valor
    FROM (SELECT * FROM (SELECT * FROM known WHERE release = 2024) UNPIVOT (valor FOR coluna_ano IN ({_YEARS}))) x
    JOIN merged m ON m.nome_municipio = x.nome AND m.uf_id = x.uf_id
)
SELECT 'dim_municipio' AS table_name, CAST(municipio_id AS BIGINT) AS id, nome_municipio AS name, uf_id,
       CAST(NULL AS BIGINT) AS ano_id, CAST(NULL AS DOUBLE) AS valor
FROM merged
UNION ALL
SELECT {_TABLE}, CAST(municipio_id AS BIGINT), NULL, NULL, CAST(ano - 2001 AS BIGINT),
       CASE WHEN valor = '...' THEN NULL ELSE CAST(valor AS DOUBLE) END
FROM new_cells
"""

SILVER_EXPORT_PARTITIONED_SQL = ALL_EDITIONS_PRELUDE + f"""
, f AS (SELECT {_MEASURE} AS measure, release, municipio_id, ano_id, valor FROM facts WHERE release IN (2023, 2024))
SELECT measure, municipio_id, ano_id, valor FROM f WHERE release = 2023
UNION ALL
SELECT measure, municipio_id, ano_id, valor FROM f n
WHERE release = 2024 AND NOT EXISTS (
    SELECT 1 FROM f o WHERE o.release = 2023 AND o.measure = n.measure AND o.ano_id = n.ano_id)
"""
