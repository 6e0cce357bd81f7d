"""Reshaping bronze: name scanned cells, keep municipality rows, unpivot years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbook.functions.columns import is_municipality_label, number_or_null
from silverbook.layout import DEFAULT_LAYOUT, Layout


def name_year_columns(
    scanned: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    keys: Sequence[str] = ("path", "sheet_index", "row_no"),
    cells: str = "cells",
) -> DataFrame:
    """Turn a cell array into the wide bronze shape, binding columns by position.

    Element 1 is the locality label (column A); elements 2.. are the year
    columns in order. Column titles in the sheet are never consulted.
    """
    arr = F.col(cells)
    out = [F.col(k) for k in keys]
    out.append(F.get(arr, 0).alias(layout.label_col))
    out += [F.get(arr, i + 1).alias(name) for i, name in enumerate(layout.year_cols)]
    return scanned.select(*out)


def municipality_rows(df: DataFrame, label: str = "localidade") -> DataFrame:
    """Rows whose label looks like ``Name (UF)``: it ends with ')'.

    Drops the second header row (NULL label), state subtotals, blank labels
    and labels with a trailing space; notes that end in ')' pass and are
    dropped later by the state lookup.
    """
    return df.where(is_municipality_label(label))


def unpivot_years(
    wide: DataFrame,
    ids: Sequence[str],
    layout: Layout = DEFAULT_LAYOUT,
    name_col: str = "coluna_ano",
    value_col: str = "valor",
) -> DataFrame:
    """One long row per non-NULL year cell: ``ids..., coluna_ano, valor``.

    A blank cell yields no row; the suppression marker and any other text
    are kept unchanged for later typing.
    """
    long = wide.unpivot(list(ids), layout.year_cols, name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def typed_cells(wide: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Turn each year column into ``(junk text, number)``; a blank cell stays NULL.

    Of several such cells the greatest is junk if there is any, else the greatest number.
    """
    kept = [c for c in wide.columns if c not in layout.year_cols]
    # The numbers have a step of their own, so that each text is matched only once.
    numbers = wide.select("*", *(number_or_null(c).alias(f"{c}_number") for c in layout.year_cols))

    def cell(c: str) -> Column:
        number = F.col(f"{c}_number")
        junk = F.when(number.isNull() & (F.col(c) != F.lit(layout.suppressed)), F.col(c))
        return F.when(F.col(c).isNotNull(), F.struct(junk.alias("junk"), number.alias("valor")))

    return numbers.select(*kept, *(cell(c).alias(c) for c in layout.year_cols))
