"""silverbook: wide statistical workbooks to a dimensional silver layer, on Spark.

Reads landed workbook rows (or raw ``.xlsx`` files decoded on the
executors), splits locality labels into municipality and state, unpivots
year columns, maps the suppression marker to NULL, assigns ordered
surrogate keys and writes state, year and municipality dimensions with one
fact table per measure. Reports, revisions, streaming loads and analytics
build on the same tables.
"""

from silverbook.layout import DEFAULT_LAYOUT, Layout

__all__ = ["DEFAULT_LAYOUT", "Layout"]
