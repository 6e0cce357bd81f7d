"""The bronze-to-silver load: six tables from three measure sheets.

``build_silver`` declares the whole snowflake lazily from bronze tables
(one wide, all-text table per measure). ``load_silver`` writes it to a
:class:`~silverbook.sources.sinks.TableStore`: the seeded dimensions only
if absent, the municipality dimension replaced (or kept, on request), and
the facts replaced after being keyed against the dimension as stored, so
facts and dimension never disagree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, TAGGED_SCHEMA, Layout
from silverbook.operators.dimensions import (
    build_dim_municipio,
    dim_tempo,
    dim_uf,
    extend_dim_municipio,
    municipality_with_state,
)
from silverbook.operators.facts import build_fact, build_long_facts
from silverbook.plans.edition_sql import EDITION_2024_PRELUDE
from silverbook.sources.landed import measure_sheet
from silverbook.sources.sinks import TableStore


@dataclass
class SilverTables:
    """The six silver tables as DataFrames; ``facts`` maps measure -> fact table."""

    dim_uf: DataFrame
    dim_tempo: DataFrame
    dim_municipio: DataFrame
    facts: dict[str, DataFrame]
    long: DataFrame | None = None  # all measures from one pass, when built from combined rows

    def tagged(self, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
        return tag_tables(self, layout)

    def long_facts(self, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
        """``municipio_id, ano_id, measure, valor`` of all measures."""
        if self.long is not None:
            return self.long
        from silverbook.operators.facts import measure_long_union

        return measure_long_union(self.facts, layout)


def bronze_by_measure(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """Split landed rows into one bronze table per measure, by sheet position."""
    return {m: measure_sheet(rows, i) for i, m in enumerate(layout.measures)}


def build_silver(
    spark: SparkSession,
    bronze: dict[str, DataFrame],
    layout: Layout = DEFAULT_LAYOUT,
    dim_municipio: DataFrame | None = None,
    rows: DataFrame | None = None,
) -> SilverTables:
    """Declare the six silver tables from bronze (nothing is written).

    The municipality dimension comes from the first measure (GDP) only,
    unless an existing one is given; every fact is keyed against it. When
    the combined measure-sheet ``rows`` are given, a one-pass long form of
    all facts is declared as well.
    """
    states = dim_uf(spark, layout)
    years = dim_tempo(spark, layout)
    first = layout.measures[0]
    dim_m = dim_municipio if dim_municipio is not None else build_dim_municipio(bronze[first], states, layout.label_col)
    members = municipality_with_state(dim_m, states)
    facts = {m: build_fact(bronze[m], members, years, m, layout) for m in layout.measures}
    long = None if rows is None else build_long_facts(rows, members, years, layout)
    return SilverTables(states, years, dim_m, facts, long)


def load_silver(
    spark: SparkSession,
    store: TableStore,
    bronze: dict[str, DataFrame],
    layout: Layout = DEFAULT_LAYOUT,
    keep_dimensions: bool = False,
    stable_keys: bool = False,
) -> SilverTables:
    """Write the six silver tables and return them as stored.

    * ``dim_uf`` and ``dim_tempo`` are written only if absent.
    * ``dim_municipio`` is replaced by a fresh ranking by default; with
      ``keep_dimensions`` an existing one is left untouched (new members get
      no facts); with ``stable_keys`` new members are appended with the next
      ids and existing members keep theirs.
    * Facts are always replaced, keyed against the dimension as stored.

    Dimension and facts become current together, or not at all.
    """
    store.create_namespace()
    # Seeds have a size fixed by the layout: one file each.
    store.write_if_absent(dim_uf(spark, layout).coalesce(1), "dim_uf")
    store.write_if_absent(dim_tempo(spark, layout).coalesce(1), "dim_tempo")
    states = store.read("dim_uf")
    years = store.read("dim_tempo")

    first = layout.measures[0]
    stored = store.read("dim_municipio") if store.exists("dim_municipio") else None
    builders = {}
    if stored is not None and stable_keys and not keep_dimensions:
        builders["dim_municipio"] = lambda _: extend_dim_municipio(stored, bronze[first], states, layout.label_col)
    elif stored is None or not keep_dimensions:
        builders["dim_municipio"] = lambda _: build_dim_municipio(bronze[first], states, layout.label_col)

    def fact(measure: str) -> Callable[[dict[str, DataFrame]], DataFrame]:
        return lambda new: build_fact(
            bronze[measure], municipality_with_state(new.get("dim_municipio", stored), states), years, measure, layout
        )

    store.replace_all(builders | {layout.fact_table(m): fact(m) for m in layout.measures})
    return read_silver(store, layout)


def read_silver(store: TableStore, layout: Layout = DEFAULT_LAYOUT) -> SilverTables:
    return SilverTables(
        store.read("dim_uf"),
        store.read("dim_tempo"),
        store.read("dim_municipio"),
        {m: store.read(layout.fact_table(m)) for m in layout.measures},
    )


def tag_tables(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """All six tables as one DataFrame tagged by ``table_name``.

    ``id`` carries each table's own key (uf_id, ano_id or municipio_id);
    every other source column goes to the tagged column of the same meaning
    and the rest are NULL.
    """

    def shape(df: DataFrame, table: str, **cols) -> DataFrame:
        out = []
        for field in TAGGED_SCHEMA.fields:
            if field.name == "table_name":
                out.append(F.lit(table).alias("table_name"))
            elif field.name in cols:
                out.append(F.col(cols[field.name]).cast(field.dataType).alias(field.name))
            else:
                out.append(F.lit(None).cast(field.dataType).alias(field.name))
        return df.select(*out)

    parts = [
        shape(tables.dim_uf, "dim_uf", id="uf_id", name="nome_uf", sigla_uf="sigla_uf"),
        shape(tables.dim_tempo, "dim_tempo", id="ano_id", ano="ano"),
        shape(tables.dim_municipio, "dim_municipio", id="municipio_id", name="nome_municipio", uf_id="uf_id"),
    ]
    for m, fact in tables.facts.items():
        parts.append(
            shape(fact, layout.fact_table(m), id="municipio_id", ano_id="ano_id", valor=layout.value_col(m))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- plain-SQL statements of the load (DuckDB dialect), for checking ----------------

DIM_MUNICIPIO_SQL = EDITION_2024_PRELUDE + """
SELECT CAST(municipio_id AS BIGINT) AS municipio_id, nome_municipio, uf_id FROM dim
"""

FACT_PIB_SQL = EDITION_2024_PRELUDE + """
SELECT municipio_id, ano_id, valor AS valor_pib FROM facts WHERE sheet_index = 0
"""

FACT_IMP_SQL = EDITION_2024_PRELUDE + """
SELECT municipio_id, ano_id, valor AS valor_imp FROM facts WHERE sheet_index = 1
"""

FACT_VALOR_ADD_SQL = EDITION_2024_PRELUDE + """
SELECT municipio_id, ano_id, valor AS valor_valor_add FROM facts WHERE sheet_index = 2
"""

MEASURE_LONG_UNION_SQL = EDITION_2024_PRELUDE + """
SELECT municipio_id, ano_id,
       CASE sheet_index WHEN 0 THEN 'pib' WHEN 1 THEN 'imp' ELSE 'valor_add' END AS measure,
       valor
FROM facts
"""

SILVER_TAGGED_SQL = EDITION_2024_PRELUDE + """
SELECT 'dim_uf' AS table_name, uf_id AS id, nome_uf AS name, sigla_uf, CAST(NULL AS BIGINT) AS uf_id,
       CAST(NULL AS INTEGER) AS ano, CAST(NULL AS BIGINT) AS ano_id, CAST(NULL AS DOUBLE) AS valor
FROM uf
UNION ALL
SELECT 'dim_tempo', CAST(y - 2001 AS BIGINT), NULL, NULL, NULL, CAST(y AS INTEGER), NULL, NULL
FROM range(2002, 2024) t(y)
UNION ALL
SELECT 'dim_municipio', CAST(municipio_id AS BIGINT), nome_municipio, NULL, uf_id, NULL, NULL, NULL FROM dim
UNION ALL
SELECT CASE sheet_index WHEN 0 THEN 'fact_pib' WHEN 1 THEN 'fact_imp' ELSE 'fact_valor_add' END,
       CAST(municipio_id AS BIGINT), NULL, NULL, NULL, NULL, ano_id, valor
FROM facts
"""


def gdp_facts(spark: SparkSession, bronze_pib: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """GDP of each municipality in each year from a GDP bronze table alone.

    Builds the state, year and municipality dimensions from ``bronze_pib``
    and returns its fact table ``municipio_id, ano_id, valor_pib``.
    """
    first = layout.measures[0]
    return build_silver(spark, {m: bronze_pib for m in layout.measures}, layout).facts[first]


def load_silver_from_workbooks(
    spark: SparkSession,
    files: DataFrame,
    store: TableStore,
    layout: Layout = DEFAULT_LAYOUT,
) -> SilverTables:
    """The whole job from raw workbooks: decode, validate, write the six tables.

    The files are decoded once and written once, as the table
    ``staged_workbooks``: one partition for the rows of each measure and one for
    the facts about the files. The layout report and all three measures read
    their own partition of it. Rejected files go to the ``quarantine_workbooks``
    table with their reason, and their staged rows are left out of the load. In
    the catalog, ``bronze`` is a view of the accepted rows.
    """
    from silverbook.sources import workbooks as wb

    store.create_namespace()
    store.replace(wb.in_parts(wb.decode_workbooks(files, layout), layout), "staged_workbooks", partition_by="part")
    staged = store.read("staged_workbooks")
    report = wb.layout_report(staged.where(F.col("part") == wb.RECORD_FILE), layout)
    store.replace(report.where(~F.col("accepted")), "quarantine_workbooks")
    if store.register:
        columns = ", ".join(f"get(cells, {i}) AS {c}" for i, c in enumerate((layout.label_col, *layout.year_cols)))
        measures = ", ".join(f"'{m}'" for m in layout.measures)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{store.namespace}`.bronze AS SELECT part AS measure, path, row_no, {columns} "
            f"FROM `{store.namespace}`.staged_workbooks s LEFT ANTI JOIN `{store.namespace}`.quarantine_workbooks q ON s.path = q.path "
            f"WHERE part IN ({measures})"
        )
    accepted = report.where("accepted").select("path")
    bronze = {m: wb.named_rows(staged.where(F.col("part") == m), layout).join(accepted, "path", "left_semi") for m in layout.measures}
    return load_silver(spark, store, bronze, layout)
