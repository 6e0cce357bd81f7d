"""Fact tables: resolve keys, unpivot the years and type the cells.

The order matters for cost and for correctness. Labels are split and the
municipality key is resolved on the wide rows, before the unpivot, so the
join sees one row per sheet row instead of one per year cell. Blank cells
are dropped before the suppression marker is mapped to NULL (a blank yields
no fact; ``...`` yields a NULL measure). The strict cast comes last, so only
cells of rows that reach a fact are ever parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbook.functions.columns import strict_double, year_from_column
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import split_label
from silverbook.operators.reshape import municipality_rows, unpivot_years


def lookup_municipality_key(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Attach ``municipio_id`` by (cut name, state code), byte for byte.

    ``members`` is ``municipio_id, nome_municipio, sigla_uf``; rows without a
    member vanish and repeated rows stay. The join strategy is left to the
    planner: AQE broadcasts the members when they are measured small and
    splits skewed keys otherwise.
    """
    return rows.join(members, ["nome_municipio", "sigla_uf"], "inner")


def lookup_year_key(long: DataFrame, years: DataFrame, prefix: str = "ano_") -> DataFrame:
    """Parse the year out of ``coluna_ano`` and attach ``ano_id`` from the year dimension."""
    with_year = long.withColumn("ano", year_from_column("coluna_ano", prefix))
    return with_year.join(F.broadcast(years.select("ano", "ano_id")), "ano", "inner")


def keyed_cells(
    bronze: DataFrame,
    members: DataFrame,
    years: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Long, keyed, untyped cells of one measure sheet: ``keep..., municipio_id, ano, ano_id, valor``."""
    label = layout.label_col
    wide = split_label(municipality_rows(bronze, label), label).select(
        *keep, "nome_municipio", "sigla_uf", *layout.year_cols
    )
    matched = lookup_municipality_key(wide, members).drop("nome_municipio", "sigla_uf")
    long = unpivot_years(matched, [*keep, "municipio_id"], layout)
    return lookup_year_key(long, years, layout.year_prefix)


def build_fact(
    bronze: DataFrame,
    members: DataFrame,
    years: DataFrame,
    measure: str,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The fact table of one measure sheet: ``municipio_id, ano_id, valor_<measure>``.

    One row per matched sheet row and non-blank year cell; repeated labels
    give repeated rows. ``...`` becomes NULL and any other unparsable text
    fails the job.
    """
    cells = keyed_cells(bronze, members, years, layout)
    return cells.select(
        F.col("municipio_id").cast("long").alias("municipio_id"),
        F.col("ano_id").cast("long").alias("ano_id"),
        strict_double("valor", layout.suppressed).alias(layout.value_col(measure)),
    )


def build_long_facts(
    rows: DataFrame, members: DataFrame, years: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """All measures in one pass: ``municipio_id, ano_id, measure, valor``.

    ``rows`` holds the measure sheets together (``sheet_index`` 0, 1, 2...);
    they are scanned, split and keyed against the members once, and the
    measure is bound by sheet position. Row for row equal to stacking the
    fact tables built one sheet at a time.
    """
    measure = F.element_at(F.array(*[F.lit(m) for m in layout.measures]), F.col("sheet_index") + 1)
    sheets = rows.where(F.col("sheet_index") < len(layout.measures)).withColumn("measure", measure)
    cells = keyed_cells(sheets, members, years, layout, keep=("measure",))
    return cells.select(
        F.col("municipio_id").cast("long").alias("municipio_id"),
        F.col("ano_id").cast("long").alias("ano_id"),
        "measure",
        strict_double("valor", layout.suppressed).alias("valor"),
    )


def measure_long_union(facts: dict[str, DataFrame], layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """All fact tables stacked: ``municipio_id, ano_id, measure, valor``."""
    parts = [
        df.select(
            "municipio_id",
            "ano_id",
            F.lit(measure).alias("measure"),
            F.col(layout.value_col(measure)).alias("valor"),
        )
        for measure, df in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
