"""Each step of the load, run on its own over whole tables, as an inspectable report.

These show what a single operator does to real landed rows: how labels are
cut, which texts count as numbers, which rows survive each filter or join.
They use exactly the expressions the load uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbook.functions.columns import (
    cell_kind,
    label_name,
    label_state_code,
    number_or_null,
    sentinel_to_null,
    year_from_column,
)
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import (
    dim_tempo,
    dim_uf,
    lookup_state_key,
    member_rows,
    split_label,
)
from silverbook.operators.facts import lookup_municipality_key, lookup_year_key
from silverbook.operators.keys import distinct_members, ordered_surrogate_key
from silverbook.operators.reshape import municipality_rows, unpivot_years
from silverbook.plans.edition_sql import EDITION_2024_PRELUDE


def distinct_labels(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    label = layout.label_col
    return sheet_rows.select(label).where(F.col(label).isNotNull()).distinct()


def label_names(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every distinct label with the name the load cuts out of it."""
    label = layout.label_col
    return distinct_labels(sheet_rows, layout).select(label, label_name(label).alias("nome_municipio"))


def label_state_codes(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every distinct label with the state code the load cuts out of it."""
    label = layout.label_col
    return distinct_labels(sheet_rows, layout).select(label, label_state_code(label).alias("sigla_uf"))


def year_columns(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every year column of the bronze schema with the year parsed from its name."""
    spark = sheet_rows.sparkSession
    names = [c for c in sheet_rows.columns if c.startswith(layout.year_prefix)]
    df = spark.createDataFrame([(c,) for c in names], "coluna_ano string")
    return df.select("coluna_ano", year_from_column("coluna_ano", layout.year_prefix).alias("ano"))


def cell_texts(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct non-NULL texts of all year cells (deduplicated map-side first)."""
    long = sheet_rows.select(*layout.year_cols).unpivot([], layout.year_cols, "coluna_ano", "texto")
    return long.select("texto").where(F.col("texto").isNotNull()).distinct()


def sentinel_map(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each distinct cell text and what the marker mapping makes of it."""
    return cell_texts(sheet_rows, layout).select(
        "texto", sentinel_to_null("texto", layout.suppressed).alias("valor_texto")
    )


def text_kinds(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each distinct cell text classified as number, suppressed or junk, with its value."""
    return cell_texts(sheet_rows, layout).select(
        "texto",
        cell_kind("texto", layout.suppressed).alias("kind"),
        number_or_null("texto").alias("valor"),
    )


def matched_rows(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows whose label ends in ')': ``source_file, sheet_index, row_no, localidade``."""
    return municipality_rows(rows, layout.label_col).select(
        "source_file", "sheet_index", "row_no", layout.label_col
    )


def long_cells(bronze: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Matched rows unpivoted to one row per non-blank year cell, text unchanged."""
    wide = municipality_rows(bronze, layout.label_col).select(
        "source_file", "row_no", layout.label_col, *layout.year_cols
    )
    return unpivot_years(wide, ["source_file", "row_no", layout.label_col], layout)


def long_cells_with_year(bronze: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Long cells with the year key attached through the year dimension."""
    years = dim_tempo(bronze.sparkSession, layout)
    keyed = lookup_year_key(long_cells(bronze, layout), years, layout.year_prefix)
    return keyed.select("source_file", "row_no", layout.label_col, "ano", "ano_id", "valor")


def state_keyed_rows(bronze_pib: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Matched rows with a known state code and its key."""
    states = dim_uf(bronze_pib.sparkSession, layout)
    keyed = lookup_state_key(split_label(municipality_rows(bronze_pib, layout.label_col), layout.label_col), states)
    return keyed.select("source_file", "row_no", "nome_municipio", "sigla_uf", F.col("uf_id").cast("long"))


def members(bronze_pib: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct (name, state key) of matched GDP-sheet rows, before numbering."""
    states = dim_uf(bronze_pib.sparkSession, layout)
    return distinct_members(member_rows(bronze_pib, states, layout.label_col))


def municipality_keyed_rows(
    bronze: DataFrame, members_with_state: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Matched rows of any measure sheet resolved to municipality keys."""
    rows = split_label(municipality_rows(bronze, layout.label_col), layout.label_col).select(
        "source_file", "row_no", "nome_municipio", "sigla_uf"
    )
    return lookup_municipality_key(rows, members_with_state).select("source_file", "row_no", "municipio_id")


def label_ranks(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every distinct label numbered 1..n in byte order, gap-free."""
    return ordered_surrogate_key(distinct_labels(sheet_rows, layout), [layout.label_col], "id")


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

_YEARS = ", ".join(DEFAULT_LAYOUT.year_cols)

LABEL_NAME_SQL = """
SELECT localidade, substring(localidade, 1, length(localidade) - 5) AS nome_municipio
FROM (SELECT DISTINCT localidade FROM sheet_rows WHERE localidade IS NOT NULL) t
"""

LABEL_STATE_CODE_SQL = """
SELECT localidade, substring(right(localidade, 3), 1, 2) AS sigla_uf
FROM (SELECT DISTINCT localidade FROM sheet_rows WHERE localidade IS NOT NULL) t
"""

SENTINEL_TO_NULL_SQL = f"""
SELECT texto, CASE WHEN texto = '...' THEN NULL ELSE texto END AS valor_texto
FROM (SELECT DISTINCT texto FROM sheet_rows UNPIVOT (texto FOR c IN ({_YEARS}))) t
"""

STRICT_DOUBLE_SQL = f"""
SELECT texto,
       CASE WHEN texto = '...' THEN 'suppressed'
            WHEN regexp_full_match(texto, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'number'
            ELSE 'junk' END AS kind,
       CASE WHEN regexp_full_match(texto, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(texto AS DOUBLE) END AS valor
FROM (SELECT DISTINCT texto FROM sheet_rows UNPIVOT (texto FOR c IN ({_YEARS}))) t
"""

MUNICIPALITY_ROWS_SQL = EDITION_2024_PRELUDE + """
SELECT source_file, sheet_index, row_no, localidade FROM edition WHERE localidade LIKE '%)'
"""

UNPIVOT_YEARS_SQL = EDITION_2024_PRELUDE + f"""
SELECT source_file, row_no, localidade, coluna_ano, valor
FROM (SELECT * FROM (SELECT * FROM edition WHERE sheet_index = 0 AND localidade LIKE '%)')
      UNPIVOT (valor FOR coluna_ano IN ({_YEARS}))) u
"""

LOOKUP_YEAR_KEY_SQL = EDITION_2024_PRELUDE + f"""
SELECT source_file, row_no, localidade, CAST(replace(coluna_ano, 'ano_', '') AS INTEGER) AS ano,
       CAST(replace(coluna_ano, 'ano_', '') AS BIGINT) - 2001 AS ano_id, valor
FROM (SELECT * FROM (SELECT * FROM edition WHERE sheet_index = 0 AND localidade LIKE '%)')
      UNPIVOT (valor FOR coluna_ano IN ({_YEARS}))) u
"""

LOOKUP_STATE_KEY_SQL = EDITION_2024_PRELUDE + """
SELECT source_file, row_no, nome AS nome_municipio, sigla AS sigla_uf, uf_id FROM known WHERE sheet_index = 0
"""

DISTINCT_MEMBERS_SQL = EDITION_2024_PRELUDE + """
SELECT DISTINCT nome AS nome_municipio, uf_id FROM known WHERE sheet_index = 0
"""

MUNICIPALITY_WITH_STATE_SQL = EDITION_2024_PRELUDE + """
SELECT CAST(d.municipio_id AS BIGINT) AS municipio_id, d.nome_municipio, u.sigla_uf
FROM dim d JOIN uf u ON u.uf_id = d.uf_id
"""

LOOKUP_MUNICIPALITY_KEY_SQL = EDITION_2024_PRELUDE + """
SELECT k.source_file, k.row_no, CAST(d.municipio_id AS BIGINT) AS municipio_id
FROM known k JOIN dim d ON d.nome_municipio = k.nome AND d.uf_id = k.uf_id
WHERE k.sheet_index = 1
"""

ORDERED_SURROGATE_KEY_SQL = """
SELECT localidade, row_number() OVER (ORDER BY localidade) AS id
FROM (SELECT DISTINCT localidade FROM sheet_rows WHERE localidade IS NOT NULL) t
"""
