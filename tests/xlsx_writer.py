"""A minimal xlsx writer for tests: sheets of cells written as shared, inline, rich or numeric."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def build_xlsx(sheets: list[tuple[str, dict[tuple[int, int], object]]], reverse_parts: bool = False) -> bytes:
    """``sheets`` = [(title, {(row, col): value})]; value is a str, a number,
    ('inline', text), ('rich', [runs]) or ('shared', text)."""
    shared: list[str] = []
    parts = []
    for idx, (_, cells) in enumerate(sheets):
        rows: dict[int, list] = {}
        for (r, c), v in sorted(cells.items()):
            rows.setdefault(r, []).append((c, v))
        xml_rows = []
        for r in sorted(rows):
            xml_cells = []
            for c, v in rows[r]:
                ref = f"{_col(c)}{r}"
                if isinstance(v, (int, float)):
                    xml_cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif isinstance(v, tuple) and v[0] == "inline":
                    xml_cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v[1])}</t></is></c>')
                elif isinstance(v, tuple) and v[0] == "rich":
                    runs = "".join(f"<r><t xml:space=\"preserve\">{escape(x)}</t></r>" for x in v[1])
                    xml_cells.append(f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>')
                else:
                    text = v[1] if isinstance(v, tuple) else v
                    shared.append(text)
                    xml_cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(xml_cells)}</row>')
        parts.append(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    n = len(sheets)
    targets = [n - i if reverse_parts else i + 1 for i in range(n)]
    book = "".join(
        f'<sheet name="{escape(title, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
        for i, (title, _) in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{R_NS}/worksheet" Target="worksheets/sheet{targets[i]}.xml"/>'
        for i in range(n)
    )
    rels += f'<Relationship Id="rId{n + 1}" Type="{R_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{NS}" xmlns:r="{R_NS}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{NS}">{sst}</sst>')
        for i, xml in enumerate(parts):
            z.writestr(f"xl/worksheets/sheet{targets[i]}.xml", xml)
    return buf.getvalue()


def measure_sheet(title: str, rows: list[list[object]], header=("Unidade da Federação e Município", "Ano")) -> tuple:
    """A measure sheet: title lines, header row 3, data from row 4 (label, then years)."""
    cells: dict[tuple[int, int], object] = {(1, 1): "Tabela", (3, 1): header[0], (3, 2): header[1]}
    for r, values in enumerate(rows, start=4):
        for c, v in enumerate(values, start=1):
            if v is not None:
                cells[(r, c)] = v
    return (title, cells)
