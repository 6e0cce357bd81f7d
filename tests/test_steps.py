"""Single load steps over whole tables, against plain-SQL statements; the golden edge cases."""

from __future__ import annotations

import pytest

from silverbook import jobs
from tests.conftest import rows_of


def test_year_columns(spark, mid_dir):
    got = sorted(rows_of(jobs.year_from_column(spark, mid_dir)))
    assert got == [(f"ano_{y}", y) for y in range(2002, 2024)]
