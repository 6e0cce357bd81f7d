"""Series joined across spellings, landing routes and renames."""

from __future__ import annotations

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.layout import DEFAULT_LAYOUT, STATES
from silverbook.plans import renames
from tests.conftest import duck, rows_of, same_rows


def with_all_years(df):
    """Add the year columns that ``df`` lacks, blank."""
    return df.select("*", *(F.lit(None).cast("string").alias(c) for c in DEFAULT_LAYOUT.year_cols if c not in df.columns))


def expected_panel(rows: list[tuple]) -> list[tuple]:
    """The panel by plain loops; ``rows`` are (edition, sheet, label, cells...)."""
    found: dict[tuple, dict[int, list]] = {}
    for edition, sheet, label, *cells in rows:
        m = re.fullmatch(r"(\S.*?)\s*\((..)\)", (label or "").strip(), re.DOTALL)
        if m is None or m[2].upper() not in dict(STATES):
            continue
        name = " ".join(unicodedata.normalize("NFC", m[1]).lower().split())
        for ano, text in enumerate(cells, start=2002):
            if text is not None:
                found.setdefault((name, m[2].upper(), ano), {}).setdefault(edition, [[], [], []])[sheet].append(text)
    out = []
    for key, editions in found.items():
        listed = [e for e, sheets in editions.items() if sheets[0]]
        if listed:
            values = [max((float(t) for t in sheet if t != "..."), default=None) for sheet in editions[max(listed)]]
            out.append((*key, max(listed), *values))
    return out


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_renames_match_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(jobs.renamed_municipalities(spark, data_dir))
    assert got and same_rows(got, duck(data_dir, renames.RENAMED_MUNICIPALITIES_SQL))


def test_renames_among_common_values(spark):
    """Many members share the value 0 in most years; only those with five equal years are paired."""
    years = DEFAULT_LAYOUT.year_cols[:8]
    rows = [(2021 + k % 2, 0, f"{'Old' if k % 2 == 0 else 'New'} {k // 2} (SP)", *("0" if (k // 2 + j) % 8 < 4 else str(100 * (k // 2 % 9) + j) for j in range(8))) for k in range(80)]
    table = with_all_years(spark.createDataFrame(rows, ", ".join(["release int", "sheet_index int", "localidade string", *(f"{y} string" for y in years)])))
    expected = []
    for _, _, a, *old in (r for r in rows if r[0] == 2021):
        for _, _, b, *new in (r for r in rows if r[0] == 2022):
            equal = sum(x == y for x, y in zip(old, new))
            if equal >= 5:
                expected.append((2022, "SP", a[:-5], b[:-5], equal, 8))
    assert sorted(rows_of(renames.renamed_municipalities(table))) == sorted(expected)
