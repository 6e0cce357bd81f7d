"""Properties: positional label cuts on arbitrary text, number syntax, and load invariants."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.functions.columns import cell_kind, label_name, label_state_code
from silverbook.layout import DEFAULT_LAYOUT
from tests.conftest import rows_of

# Made-up labels: any text, including combining marks, spaces and short strings.
LABELS = st.lists(
    st.one_of(
        st.text(min_size=0, max_size=12),
        st.builds(lambda n, c: f"{n} ({c})", st.text(max_size=20), st.text(min_size=0, max_size=3)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(LABELS)
def test_label_cuts_follow_code_points(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "localidade string")
    got = rows_of(df.select("localidade", label_name("localidade"), label_state_code("localidade")))
    for label, name, code in got:
        assert name == label[: max(len(label) - 5, 0)]
        assert code == label[-3:][:2]


NUMBERS = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,6}(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["...", " ...", "..", "-", "X", "1,5", "1.", ".5", "1 000", "…", "1e", "+", "0x10", "1d"]),
    st.text(max_size=6),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(NUMBERS, min_size=1, max_size=40))
def test_number_syntax(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "texto string")
    pattern = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    for text, kind in rows_of(df.select("texto", cell_kind("texto"))):
        expected = "suppressed" if text == "..." else "number" if pattern.fullmatch(text) else "junk"
        assert kind == expected, text


def test_every_fact_key_resolves_and_counts_match(spark, mid_dir):
    tables = jobs.silver_of_edition(spark, mid_dir)
    dim_ids = {r[0] for r in rows_of(tables.dim_municipio.select("municipio_id"))}
    members = {(n, u) for _, n, u in rows_of(tables.dim_municipio)}
    codes = {c: i + 1 for i, (c, _) in enumerate(DEFAULT_LAYOUT.states)}
    rows = rows_of(jobs.measure_rows(spark, mid_dir).select("sheet_index", "localidade", *DEFAULT_LAYOUT.year_cols))
    expected = {0: 0, 1: 0, 2: 0}
    for sheet, label, *cells in rows:
        if label is None or not label.endswith(")"):
            continue
        key = (label[: max(len(label) - 5, 0)], codes.get(label[-3:][:2]))
        if key in members:
            expected[sheet] += sum(c is not None for c in cells)
    for i, m in enumerate(DEFAULT_LAYOUT.measures):
        fact = tables.facts[m]
        assert fact.count() == expected[i]
        assert {r[0] for r in rows_of(fact.select("municipio_id").distinct())} <= dim_ids
    assert rows_of(tables.dim_municipio.agg(F.min("municipio_id"), F.max("municipio_id"), F.count("*"))) == [(1, len(dim_ids), len(dim_ids))]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=8), min_size=1, max_size=60, unique=True))
def test_ordered_key_ranks_by_utf8_bytes(spark, labels):
    from silverbook.operators.keys import ordered_surrogate_key

    # Made-up labels: arbitrary text, including accents, decomposed forms and symbols.
    df = spark.createDataFrame([(x,) for x in labels], "localidade string").repartition(3)
    got = dict(rows_of(ordered_surrogate_key(df, ["localidade"], "id").select("localidade", "id")))
    expected = {s: i + 1 for i, s in enumerate(sorted(labels, key=lambda s: s.encode("utf-8")))}
    assert got == expected
