"""The silver accounts as spreadsheet workbooks in the publisher's layout, which the load can read again.

Each workbook holds municipalities of one state; a state with more of them than
a sheet has rows takes several. Workbooks are built by the tasks, one at a time, and
written by Spark, so a lost executor repeats only its own.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Callable
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.functions.columns import label_name, label_state_code, strict_double, year_from_column
from silverbook.layout import DEFAULT_LAYOUT, Layout, column_letters
from silverbook.operators.ranking import positions_in_group
from silverbook.operators.reshape import municipality_rows, unpivot_years
from silverbook.plans.edition_sql import EDITION_2024_PRELUDE
from silverbook.plans.silver import SilverTables
from silverbook.session import ship_package
from silverbook.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_NOT_IN_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_LINE_END = b"\n"


def workbook_bytes(names: list[str], state: str, cells: list[list[dict]], layout: Layout = DEFAULT_LAYOUT) -> bytes:
    """An xlsx file with one sheet per measure and one row per municipality.

    ``cells`` holds, for each name, its filled cells as ``sheet, ano, text``. The first
    sheet lists every municipality, the others those with a cell. Names with control
    characters, which no workbook can hold, raise an error.
    """
    for name in filter(_NOT_IN_XML.search, names):
        raise ValueError(f"name with a control character: {name!r}")

    def text(ref: str, value: str) -> str:
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t></is></c>'

    columns = {year: column_letters(layout.first_col + 1 + i) for i, year in enumerate(layout.years)}
    label_column, head = column_letters(layout.first_col), layout.first_row
    first = f'<row r="{head}">{text(f"{label_column}{head}", layout.header_locality)}{text(f"{columns[layout.first_year]}{head}", layout.header_year)}</row>'
    years = "".join(f'<c r="{c}{head + 1}"><v>{year}</v></c>' for year, c in columns.items())
    sheets = [[first, f'<row r="{head + 1}">{years}</row>'] for _ in layout.measures]
    for name, filled in zip(names, cells):
        for index, rows in enumerate(sheets):
            own = {c["ano"]: c["text"] for c in filled if c["sheet"] == index}
            if index and not own:
                continue
            r = head + len(rows)
            values = (text(f"{columns[y]}{r}", v) if v == layout.suppressed else f'<c r="{columns[y]}{r}"><v>{v}</v></c>' for y, v in sorted(own.items()))
            rows.append(f'<row r="{r}">{text(f"{label_column}{r}", f"{name} ({state})")}{"".join(values)}</row>')

    numbered = list(enumerate(layout.measures, start=1))
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{CONTENT}.sheet.main+xml"/>'
        + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{CONTENT}.worksheet+xml"/>' for i, _ in numbered)
        + "</Types>",
        "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="rId1" Type="{DOCUMENT_RELATIONS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{DOCUMENT_RELATIONS}"><sheets>'
        + "".join(f'<sheet name="{m}" sheetId="{i}" r:id="rId{i}"/>' for i, m in numbered)
        + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
        + "".join(f'<Relationship Id="rId{i}" Type="{DOCUMENT_RELATIONS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in numbered)
        + "</Relationships>",
    }
    parts |= {f"xl/worksheets/sheet{i}.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>' for i, rows in enumerate(sheets, start=1)}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            # A fixed date makes equal accounts give equal files.
            archive.writestr(zipfile.ZipInfo(path), f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{xml}', zipfile.ZIP_DEFLATED)
        archive.comment = _LINE_END
    return out.getvalue()


def _builder(layout: Layout) -> Callable[[pa.Table], pa.Table]:
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        state, number = rows.column("sigla_uf")[0].as_py(), rows.column("number")[0].as_py()
        cells = [c or [] for c in rows.column("cells").to_pylist()]
        made = workbook_bytes(rows.column("nome_municipio").to_pylist(), state, cells, layout)
        # Spark's text writer ends each row with a line end: here the archive's comment, its last byte.
        return pa.table({"value": pa.array([made.removesuffix(_LINE_END)], pa.binary()), "workbook": [f"{state}-{number}"]})

    return build


def workbook_rows(tables: SilverTables, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``sigla_uf, number, position, nome_municipio, cells``: what each workbook lists, in the order of its rows.

    A cell is the greatest value of its municipality and year, or the suppression
    marker if all are NULL. Numbers are written so that they read back exactly.
    """
    sheet = F.array_position(F.array(*map(F.lit, layout.measures)), F.col("measure")).cast("int") - 1
    values = tables.long_facts(layout).groupBy("municipio_id", "measure", "ano_id").agg(F.max("valor").alias("valor"))
    dated = values.join(F.broadcast(tables.dim_tempo.select("ano_id", "ano")), "ano_id")
    cell = F.struct(sheet.alias("sheet"), "ano", F.coalesce(F.col("valor").cast("string"), F.lit(layout.suppressed)).alias("text"))
    filled = dated.groupBy("municipio_id").agg(F.collect_list(cell).alias("cells"))  # at most one per measure and year
    members = tables.dim_municipio.join(F.broadcast(tables.dim_uf.select("uf_id", "sigla_uf")), "uf_id")
    placed = positions_in_group(members.select("municipio_id", "nome_municipio", "sigla_uf"), ["sigla_uf"], "municipio_id")
    room = layout.last_row - layout.first_row - 1
    number = F.floor((F.col("position") - 1) / room) + 1
    return placed.join(filled, "municipio_id", "left").select("sigla_uf", number.alias("number"), "position", "nome_municipio", "cells")


def publish_workbooks(tables: SilverTables, folder: str, layout: Layout = DEFAULT_LAYOUT) -> str:
    """Write all workbooks into a new folder under ``folder`` and return its path.

    The new folder gets its name once all workbooks are in it, and each run has
    its own, so workbooks of different runs never mix. Earlier folders stay.
    """
    spark = tables.dim_municipio.sparkSession
    ship_package(spark)
    name = f"accounts-{uuid.uuid4().hex[:12]}"
    hidden, final = f"{folder.rstrip('/')}/_{name}", f"{folder.rstrip('/')}/{name}"
    built = workbook_rows(tables, layout).groupBy("sigla_uf", "number").applyInArrow(_builder(layout), "value binary, workbook string")
    built.select(F.col("value").cast("string"), "workbook").write.partitionBy("workbook").text(f"{hidden}/_parts")

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(hidden).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in files.globStatus(path(f"{hidden}/_parts/workbook=*/part-*")) or []:
        workbook = found.getPath().getParent().getName().removeprefix("workbook=")
        if not files.rename(found.getPath(), path(f"{hidden}/{workbook}.xlsx")):
            raise OSError(f"cannot name workbook {workbook} in {hidden}")
    files.delete(path(f"{hidden}/_parts"), True)
    if not files.rename(path(hidden), path(final)):
        raise OSError(f"cannot publish {final}")
    return final


def published_cells(spark: SparkSession, folder: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``measure, nome_municipio, sigla_uf, ano, valor`` of every filled cell in the workbooks of ``folder``.

    A workbook that the load would reject raises an error.
    """
    decoded = workbooks.decode_workbooks(workbooks.read_workbook_folder(spark, folder), layout).checkpoint(eager=True)
    rejected = workbooks.layout_report(decoded, layout).where("NOT accepted").first()
    if rejected:
        raise ValueError(f"workbook {rejected.path} would be rejected: {rejected.reason}")
    cells = unpivot_years(municipality_rows(workbooks.bronze_rows(decoded, layout), layout.label_col), ["measure", layout.label_col], layout)
    return cells.select(
        "measure",
        label_name(layout.label_col).alias("nome_municipio"),
        label_state_code(layout.label_col).alias("sigla_uf"),
        year_from_column("coluna_ano", layout.year_prefix).alias("ano"),
        strict_double("valor", layout.suppressed).alias("valor"),
    )


# -- plain-SQL statement (DuckDB dialect), for checking ----------------------------

ACCOUNTS_TO_WORKBOOKS_SQL = EDITION_2024_PRELUDE + """
SELECT CASE f.sheet_index WHEN 0 THEN 'pib' WHEN 1 THEN 'imp' ELSE 'valor_add' END AS measure,
       d.nome_municipio, u.sigla_uf, f.ano, max(f.valor) AS valor
FROM facts f JOIN dim d ON d.municipio_id = f.municipio_id JOIN uf u ON u.uf_id = d.uf_id
GROUP BY ALL
"""
