"""Raw workbooks: sheet order, cell forms, layout checks, copies and the full load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from silverbook.plans.silver import load_silver_from_workbooks
from silverbook.session import scratch_folder
from silverbook.sources.sinks import TableStore
from tests.conftest import rows_of
from tests.xlsx_writer import build_xlsx, measure_sheet

YEARS = 22


def _files(spark, named: dict[str, bytes]):
    return spark.createDataFrame([(p, c) for p, c in named.items()], "path string, content binary")


def _rows(label, values):
    return [label] + values + [None] * (YEARS - len(values))


def good_book(extra_rows=()):
    pib = [
        _rows(None, [2002, 2003]),
        _rows("Rondônia", ["X", "X"]),
        _rows("Vila Nova (RO)", [10, ("inline", "...")]),
        _rows(("rich", ["Porto ", "(Velho) (BA)"]), [50]),
        _rows("Água Funda (SP)", ["-3.5", 0]),
        *extra_rows,
    ]
    imp = [_rows("Vila Nova (RO)", [1, "..."]), _rows("Só Imposto (RJ)", ["junk"])]
    vab = [_rows("Vila Nova (RO)", [9])]
    return build_xlsx(
        [measure_sheet("PIB", pib), measure_sheet("Impostos 'líquidos'", imp), measure_sheet("VAB", vab),
         ("Notas", {(1, 1): "texto longo " * 200})],
        reverse_parts=True,
    )


def test_load_from_workbooks(spark):
    files = _files(spark, {"a.xlsx": good_book(), "copy.xlsx": good_book()})
    store = TableStore(spark, scratch_folder(spark, "wbtest"), register=False)
    tables = load_silver_from_workbooks(spark, files, store)
    dim = sorted(rows_of(tables.dim_municipio))
    assert dim == [(1, "Porto (Velho)", 5), (2, "Vila Nova", 21), (3, "Água Funda", 26)]
    pib = sorted(rows_of(tables.facts["pib"]), key=str)
    assert sorted(pib, key=str) == sorted([(1, 1, 50.0), (2, 1, 10.0), (2, 2, None), (3, 1, -3.5), (3, 2, 0.0)], key=str)
    assert sorted(rows_of(tables.facts["imp"]), key=str) == sorted([(2, 1, 1.0), (2, 2, None)], key=str)
    quarantined = rows_of(store.read("quarantine_workbooks").select("path", "reason"))
    assert quarantined == [("copy.xlsx", "duplicate")]


def test_junk_in_matched_row_fails(spark):
    book = good_book(extra_rows=[_rows("Quebra (SP)", ["1,5"])])
    files = _files(spark, {"a.xlsx": book})
    store = TableStore(spark, scratch_folder(spark, "wbfail"), register=False)
    with pytest.raises(Exception, match="unparsable"):
        load_silver_from_workbooks(spark, files, store)


def test_load_registers_tables_for_sql(spark):
    files = _files(spark, {"a.xlsx": good_book()})
    store = TableStore(spark, scratch_folder(spark, "wbsql"), namespace="silver_sql_check")
    load_silver_from_workbooks(spark, files, store)
    counts = dict(rows_of(spark.sql("SELECT measure, count(*) FROM silver_sql_check.bronze GROUP BY measure")))
    assert counts == {"pib": 5, "imp": 2, "valor_add": 1}
    facts = rows_of(spark.sql("SELECT count(*) FROM silver_sql_check.fact_pib"))
    assert facts == [(5,)]
