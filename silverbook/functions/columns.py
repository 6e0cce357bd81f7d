"""Column expressions that cut, clean and type bronze cells.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and are evaluated next to the scan; none needs a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverbook.layout import NUMBER_PATTERN, SUPPRESSED

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_municipality_label(label: ColumnOrName) -> Column:
    """True when the label ends with ')', the shape of ``Name (UF)``.

    NULL labels, bare state names (subtotals), notes and labels with a
    trailing space all fail the test; a note ending in ')' passes it.
    """
    return _col(label).endswith(")")


def label_name(label: ColumnOrName) -> Column:
    """The municipality name: the label without its last five code points.

    Cut by position with no trimming, so ``Colado(MG)`` gives ``Colad`` and
    inner parentheses survive; labels of five or fewer code points give ''.
    """
    c = _col(label)
    return F.left(c, F.length(c) - F.lit(5))


def label_state_code(label: ColumnOrName) -> Column:
    """The state code: the first two of the label's last three code points."""
    return F.substring(F.right(_col(label), F.lit(3)), 1, 2)


def year_from_column(name: ColumnOrName, prefix: str = "ano_") -> Column:
    """Parse the year out of a bronze column name such as ``ano_2007``."""
    return F.replace(_col(name), F.lit(prefix), F.lit("")).cast("int")


def sentinel_to_null(text: ColumnOrName, marker: str = SUPPRESSED) -> Column:
    """NULL for exactly the suppression marker, any other text unchanged."""
    return F.nullif(_col(text), F.lit(marker))


def is_number(text: ColumnOrName) -> Column:
    """True when the whole text is a plain decimal number (no spaces or separators)."""
    return _col(text).rlike(NUMBER_PATTERN)


def number_or_null(text: ColumnOrName) -> Column:
    """The text as a double when it is a plain number, else NULL (never fails)."""
    c = _col(text)
    return F.when(is_number(c), c.cast("double"))


def cell_kind(text: ColumnOrName, marker: str = SUPPRESSED) -> Column:
    """Classify a non-NULL cell text as 'suppressed', 'number' or 'junk'."""
    c = _col(text)
    return (
        F.when(c == F.lit(marker), F.lit("suppressed"))
        .when(is_number(c), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def strict_double(text: ColumnOrName, marker: str = SUPPRESSED) -> Column:
    """Type a cell the way the load does: marker -> NULL, number -> double, else fail.

    Unparsable text raises an error that names the text, whatever the
    session's ANSI setting. Apply it last, after the filters and joins, so
    junk in rows that the load drops is never evaluated.
    """
    c = _col(text)
    return (
        F.when(c.isNull() | (c == F.lit(marker)), F.lit(None).cast("double"))
        .when(is_number(c), c.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("unparsable cell text: "), c)).cast("double"))
    )
