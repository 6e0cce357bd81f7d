"""Across editions: revisions, a merged current fact table and municipality history.

Each edition republishes every year it covers and revises recent ones. A
cell is identified across editions by its natural key (name, state code,
measure, year), because surrogate keys are ranks and shift between
editions. The durable tables (current facts, municipality history) are
updated one edition at a time with a merge written as a new version of the
table, so a reader never sees half an update and reapplying an edition is
a no-op.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbook.functions.columns import cell_kind, number_or_null, strict_double, year_from_column
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import dim_uf, member_rows
from silverbook.operators.reshape import unpivot_years
from silverbook.plans.edition_sql import ALL_EDITIONS_PRELUDE
from silverbook.plans.quality import classify_rows
from silverbook.sources.sinks import TableStore

SERIES = ["name", "sigla_uf", "measure"]
KEY = [*SERIES, "ano"]


def member_series(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows that reach the facts of their own edition: ``release, name, sigla_uf, measure`` and the year columns.

    ``rows`` must carry ``release`` and ``sheet_index`` (all three measure sheets).
    """
    kept = classify_rows(rows, layout, by_release=True).where(F.col("reason").isNull())
    measure = F.element_at(F.array(*[F.lit(m) for m in layout.measures]), F.col("sheet_index") + 1)
    return kept.select(
        "release", F.col("nome_municipio").alias("name"), "sigla_uf", measure.alias("measure"), *layout.year_cols
    )


def series_cells(series: DataFrame, ids: list[str], value_col: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row for each filled year of ``series``: ``ids, ano, value_col``."""
    long = unpivot_years(series, ids, layout, value_col=value_col)
    return long.select(*ids, year_from_column("coluna_ano", layout.year_prefix).alias("ano"), value_col)


def member_cells(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The filled cells of :func:`member_series`: ``release, name, sigla_uf, measure, ano, texto``."""
    return series_cells(member_series(rows, layout), ["release", *SERIES], "texto", layout)


def edition_series(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``release, name, sigla_uf, sheet_index, series``: the greatest number of each year, NULL without one.

    One row for each municipality and sheet of an edition. Suppressed cells are
    not values.
    """
    known = member_rows(rows, dim_uf(rows.sparkSession, layout), layout.label_col)
    greatest = known.groupBy("release", F.col("nome_municipio").alias("name"), "sigla_uf", "sheet_index").agg(
        *(F.max(number_or_null(c)).alias(c) for c in layout.year_cols)
    )
    return greatest.select("release", "name", "sigla_uf", "sheet_index", F.array(*layout.year_cols).alias("series"))


def consecutive_pairs(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each edition's value next to the previous edition's: ``KEY, release, prev, value``.

    All series of a municipality meet in one small group (one for each sheet and
    edition), which tells as well whether it is a member: an edition's members
    come from its first sheet. Years are unfolded last, so only whole series are
    shuffled.
    """
    held = edition_series(rows, layout).groupBy("name", "sigla_uf").agg(F.collect_list(F.struct("release", "sheet_index", "series")).alias("held"))

    def is_member(release: Column) -> Column:
        return F.exists("held", lambda m: (m["release"] == release) & (m["sheet_index"] == 0))

    def with_previous(e: Column) -> Column:
        before = F.filter("held", lambda o: (o["release"] == e["release"] - 1) & (o["sheet_index"] == e["sheet_index"]) & is_member(o["release"]))
        return F.struct(e["release"].alias("release"), e["sheet_index"].alias("sheet_index"), F.get(before, 0)["series"].alias("prev"), e["series"].alias("value"))

    pairs = held.select("name", "sigla_uf", F.inline(F.transform(F.filter("held", lambda e: is_member(e["release"])), with_previous)))
    years = pairs.where(F.col("prev").isNotNull()).select("*", F.posexplode(F.arrays_zip("prev", "value")).alias("place", "both"))
    measure = F.element_at(F.array(*[F.lit(m) for m in layout.measures]), F.col("sheet_index") + 1)
    return years.where(F.col("both.prev").isNotNull() & F.col("both.value").isNotNull()).select(
        "name", "sigla_uf", measure.alias("measure"), (F.col("place") + layout.first_year).alias("ano"), "release", "both.prev", "both.value"
    )


def edition_revision_diff(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Every value that changed from one edition to the next."""
    both = consecutive_pairs(rows, layout)
    return both.where(F.col("value") != F.col("prev")).select(
        *KEY, F.col("release").alias("edition"), F.col("prev").alias("previous_value"), F.col("value").alias("current_value")
    )


def revision_summary_by_year(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per edition, measure and year: keys compared, keys revised and mean relative change."""
    both = consecutive_pairs(rows, layout)
    rel = F.when(F.col("prev") != 0, F.abs(F.col("value") - F.col("prev")) / F.abs(F.col("prev")))
    return both.groupBy(F.col("release").alias("edition"), "measure", "ano").agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("value") != F.col("prev")).alias("revised"),
        F.avg(rel).alias("mean_abs_rel"),
    )


# -- current facts merged over editions ------------------------------------------------

UPSERT_TABLE = "current_facts"


def merge_edition(current: DataFrame | None, cells: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The current fact table after applying the member cells of one or more editions.

    For every key the cells publish, the newest edition's value replaces the
    held one unless a later edition already holds the key; other keys stay.
    Text that is no number is carried along and fails the job only where it
    wins, so superseded cells are never parsed.

    ``cells`` are rows of :func:`member_cells` or :func:`member_series`. Whole
    series are merged before their years are unfolded, so a task sorts one row
    instead of one for each year. Held rows are single cells and meet new cells
    in one aggregation by key, so with a held table give single cells.
    """

    # The greatest entry wins: newest edition, new before held, then unreadable text, then the greatest number.
    def new(text: str) -> Column:
        junk = F.when(cell_kind(text, layout.suppressed) == "junk", F.col(text))
        return _entry(F.col("release"), F.lit(True), junk, number_or_null(text))

    single = "texto" in cells.columns
    if single:
        entries = cells.select(*KEY, new("texto").alias("entry"))
    else:
        newest = (F.max(F.when(F.col(c).isNotNull(), new(c))).alias(c) for c in layout.year_cols)
        entries = series_cells(cells.groupBy(*SERIES).agg(*newest), SERIES, "entry", layout)
    if current is not None:
        held = _entry(F.col("edition"), F.lit(False), F.lit(None), F.col("valor"))
        entries = entries.unionByName(current.select(*KEY, held.alias("entry")))
    won = entries.groupBy(*KEY).agg(F.max("entry").alias("entry")) if single or current is not None else entries
    failed = F.raise_error(F.concat(F.lit("unparsable cell text: "), F.col("entry.junk"))).cast("double")
    return won.select(*KEY, F.when(F.col("entry.junk").isNotNull(), failed).otherwise(F.col("entry.valor")).alias("valor"), "entry.edition")


def _entry(edition: Column, new: Column, junk: Column, valor: Column) -> Column:
    return F.struct(edition.cast("int").alias("edition"), new.alias("new"), junk.cast("string").alias("junk"), valor.alias("valor"))


def upsert_editions(
    store: TableStore, rows: DataFrame, releases: Iterable[int], layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Merge editions into the durable current-facts table in one pass; return it."""
    current = store.read(UPSERT_TABLE) if store.exists(UPSERT_TABLE) else None
    cells = member_series(rows, layout) if current is None else member_cells(rows, layout)
    store.replace(merge_edition(current, cells.where(F.col("release").isin(list(releases))), layout), UPSERT_TABLE)
    return store.read(UPSERT_TABLE)


def current_facts_at_once(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The same table computed in one pass over all editions."""
    cells = member_cells(rows, layout)
    latest = cells.groupBy(*KEY).agg(F.max("release").alias("release"))
    chosen = cells.join(latest, [*KEY, "release"], "inner")
    typed = chosen.withColumn("v", strict_double("texto", layout.suppressed))
    return typed.groupBy(*KEY).agg(F.max("v").alias("valor"), F.max("release").alias("edition"))


# -- municipality history (type-2 slowly changing dimension) ----------------------------

HISTORY_TABLE = "municipality_history"
MEMBERS_TABLE = "municipality_editions"


def edition_members(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``release, nome_municipio, sigla_uf`` of every member of every edition."""
    kept = classify_rows(rows.where(F.col("sheet_index") == 0), layout, by_release=True)
    return kept.where(F.col("reason").isNull()).select("release", "nome_municipio", "sigla_uf").distinct()


def history_by_edition(
    store: TableStore, rows: DataFrame, releases: Iterable[int], layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Merge editions, in any order, into the durable history table; return it.

    The members of each edition are kept in a table of their own. A late or
    redelivered edition replaces its rows there, and the intervals follow.
    """
    releases = list(releases)
    members = edition_members(rows, layout).where(F.col("release").isin(releases))
    if store.exists(MEMBERS_TABLE):
        members = members.unionByName(store.read(MEMBERS_TABLE).where(~F.col("release").isin(releases)))
    store.replace_all({MEMBERS_TABLE: lambda _: members, HISTORY_TABLE: lambda new: member_intervals(new[MEMBERS_TABLE])})
    return store.read(HISTORY_TABLE)


def history_at_once(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The history of the given rows alone, without a durable table."""
    return member_intervals(edition_members(rows, layout))


def member_intervals(members: DataFrame) -> DataFrame:
    """Runs of consecutive editions of each member."""
    from pyspark.sql import Window

    releases = sorted(r[0] for r in members.select("release").distinct().collect())  # a handful of editions
    if not releases:
        return members.select(
            "nome_municipio", "sigla_uf", F.col("release").alias("valid_from"), F.col("release").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    ordinal = F.array_position(F.array(*[F.lit(r) for r in releases]), F.col("release"))
    per_member = Window.partitionBy("nome_municipio", "sigla_uf").orderBy("release")  # at most one row per edition
    island = ordinal - F.row_number().over(per_member)
    runs = members.withColumn("_island", island).groupBy("nome_municipio", "sigla_uf", "_island").agg(
        F.min("release").alias("valid_from"), F.max("release").alias("valid_to")
    )
    return runs.select(
        "nome_municipio", "sigla_uf", "valid_from", "valid_to", (F.col("valid_to") == F.lit(releases[-1])).alias("is_current")
    )


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

_YEARS = ", ".join(DEFAULT_LAYOUT.year_cols)

EDITION_VALUES_SQL = f"""
, member_rows AS (
    SELECT k.* FROM known k
    WHERE EXISTS (SELECT 1 FROM dim d WHERE d.release = k.release AND d.nome_municipio = k.nome AND d.uf_id = k.uf_id)
),
vcells AS (
    SELECT release, nome AS name, sigla AS sigla_uf,
           CASE sheet_index WHEN 0 THEN 'pib' WHEN 1 THEN 'imp' ELSE 'valor_add' END AS measure,
           CAST(replace(coluna_ano, 'ano_', '') AS INTEGER) AS ano, texto
    FROM (SELECT * FROM member_rows UNPIVOT (texto FOR coluna_ano IN ({_YEARS}))) u
),
vals AS (
    SELECT release, name, sigla_uf, measure, ano,
           max(CASE WHEN regexp_full_match(texto, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    THEN CAST(texto AS DOUBLE) END) AS value
    FROM vcells GROUP BY ALL
    HAVING value IS NOT NULL
)
"""

EDITION_REVISION_DIFF_SQL = ALL_EDITIONS_PRELUDE + EDITION_VALUES_SQL + """
SELECT c.name, c.sigla_uf, c.measure, c.ano, CAST(c.release AS INTEGER) AS edition,
       p.value AS previous_value, c.value AS current_value
FROM vals c JOIN vals p ON p.name = c.name AND p.sigla_uf = c.sigla_uf AND p.measure = c.measure
    AND p.ano = c.ano AND p.release = c.release - 1
WHERE c.value <> p.value
"""

REVISION_SUMMARY_BY_YEAR_SQL = ALL_EDITIONS_PRELUDE + EDITION_VALUES_SQL + """
SELECT CAST(c.release AS INTEGER) AS edition, c.measure, c.ano, count(*) AS compared,
       count(*) FILTER (WHERE c.value <> p.value) AS revised,
       avg(CASE WHEN p.value <> 0 THEN abs(c.value - p.value) / abs(p.value) END) AS mean_abs_rel
FROM vals c JOIN vals p ON p.name = c.name AND p.sigla_uf = c.sigla_uf AND p.measure = c.measure
    AND p.ano = c.ano AND p.release = c.release - 1
GROUP BY c.release, c.measure, c.ano
"""

RELEASE_UPSERT_FACTS_SQL = ALL_EDITIONS_PRELUDE + EDITION_VALUES_SQL + """
, newest AS (SELECT name, sigla_uf, measure, ano, max(release) AS release FROM vcells GROUP BY ALL)
SELECT c.name, c.sigla_uf, c.measure, c.ano,
       max(CASE WHEN c.texto = '...' THEN NULL ELSE CAST(c.texto AS DOUBLE) END) AS valor,
       CAST(c.release AS INTEGER) AS edition
FROM vcells c JOIN newest l USING (name, sigla_uf, measure, ano, release)
GROUP BY c.name, c.sigla_uf, c.measure, c.ano, c.release
"""

SCD2_MUNICIPALITY_HISTORY_SQL = ALL_EDITIONS_PRELUDE + """
, em AS (SELECT DISTINCT release, nome AS nome_municipio, sigla AS sigla_uf FROM known WHERE sheet_index = 0),
ed AS (SELECT release, dense_rank() OVER (ORDER BY release) AS n FROM (SELECT DISTINCT release FROM em) e),
isl AS (
    SELECT em.*, ed.n - row_number() OVER (PARTITION BY nome_municipio, sigla_uf ORDER BY em.release) AS island
    FROM em JOIN ed USING (release)
)
SELECT nome_municipio, sigla_uf, CAST(min(release) AS INTEGER) AS valid_from, CAST(max(release) AS INTEGER) AS valid_to,
       max(release) = (SELECT max(release) FROM em) AS is_current
FROM isl GROUP BY nome_municipio, sigla_uf, island
"""
