"""Published workbooks read back to the accounts they were made from, also through the load."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from silverbook import jobs
from silverbook.plans import workbook_export
from tests.conftest import duck, rows_of, same_rows


def made_up_tables(spark):
    """Accounts with repeated and suppressed facts, a member without any, and names that need escaping."""
    tables = jobs.SilverTables(
        spark.createDataFrame([(1, "AC", "Acre"), (2, "AL", "Alagoas")], "uf_id long, sigla_uf string, nome_uf string"),
        spark.createDataFrame([(1, 2002), (2, 2023)], "ano_id long, ano int"),
        spark.createDataFrame([(1, " A <&> 'b' (c)\r\n", 1), (2, "Á́", 1), (3, "", 1), (4, "D", 2), (5, "no facts", 1)], "municipio_id long, nome_municipio string, uf_id long"),
        {},
    )
    facts = [(1, 1, "pib", 0.1), (1, 1, "pib", 0.30000000000000004), (1, 1, "pib", None), (1, 2, "pib", None), (2, 2, "imp", -1.5e300), (3, 1, "valor_add", 123456789.0), (4, 1, "pib", 5.0)]
    return replace(tables, long=spark.createDataFrame(facts, "municipio_id long, ano_id long, measure string, valor double"))


def test_names_that_no_workbook_can_hold():
    with pytest.raises(ValueError, match="control character"):
        workbook_export.workbook_bytes(["a\x01"], "AC", [[]])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cells_match_the_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert same_rows(rows_of(jobs.accounts_to_workbooks(spark, data_dir)), duck(data_dir, workbook_export.ACCOUNTS_TO_WORKBOOKS_SQL))
