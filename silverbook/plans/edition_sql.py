"""Plain-SQL statement of the load rules, used as an independent check of the jobs.

``EDITION_2024_PRELUDE`` is a ``WITH`` clause in portable SQL (it runs on
DuckDB over the landed tables registered as views under their own names)
that restates the load: the latest delivery per workbook, the edition's
measure sheets, the positional label split, the municipality dimension and
the long keyed cells. Query modules append a final ``SELECT`` to it.
"""

from __future__ import annotations

from silverbook.layout import DEFAULT_LAYOUT


def _states_values() -> str:
    return ",\n        ".join(
        f"({i + 1}, '{code}', '{name}')" for i, (code, name) in enumerate(DEFAULT_LAYOUT.states)
    )


def edition_prelude(release: int | None, all_sheets: bool = False) -> str:
    """The shared ``WITH`` clause; ``release=None`` keeps every edition.

    ``edition`` holds the measure sheets only, unless ``all_sheets``.
    """
    years = ", ".join(DEFAULT_LAYOUT.year_cols)
    release_filter = "" if release is None else f"l.release = {release} AND "
    sheet_filter = "TRUE" if all_sheets else "s.sheet_index IN (0, 1, 2)"
    return f"""
WITH deliveries AS (
    SELECT DISTINCT delivery_id, source_file, release, landed_at FROM release_manifest
),
latest AS (
    SELECT delivery_id, release FROM (
        SELECT delivery_id, release,
               row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) AS rn
        FROM deliveries) d
    WHERE rn = 1
),
edition AS (
    SELECT s.*, l.release FROM sheet_rows s JOIN latest l ON s.delivery_id = l.delivery_id
    WHERE {release_filter}{sheet_filter}
),
uf AS (
    SELECT CAST(uf_id AS BIGINT) AS uf_id, sigla_uf, nome_uf FROM (VALUES
        {_states_values()}
    ) t(uf_id, sigla_uf, nome_uf)
),
cut AS (
    SELECT e.*, substring(localidade, 1, length(localidade) - 5) AS nome,
           substring(right(localidade, 3), 1, 2) AS sigla
    FROM edition e
    WHERE localidade LIKE '%)'
),
known AS (
    SELECT c.*, u.uf_id FROM cut c JOIN uf u ON u.sigla_uf = c.sigla
),
dim AS (
    SELECT release, row_number() OVER (PARTITION BY release ORDER BY nome, uf_id) AS municipio_id,
           nome AS nome_municipio, uf_id
    FROM (SELECT DISTINCT release, nome, uf_id FROM known WHERE sheet_index = 0) m
),
cells AS (
    SELECT x.release, x.sheet_index, x.source_file, x.row_no, d.municipio_id, x.nome, x.sigla, x.uf_id,
           CAST(replace(x.coluna_ano, 'ano_', '') AS INTEGER) AS ano, x.valor
    FROM (SELECT * FROM known UNPIVOT (valor FOR coluna_ano IN ({years}))) x
    JOIN dim d ON d.release = x.release AND d.nome_municipio = x.nome AND d.uf_id = x.uf_id
),
facts AS (
    SELECT release, sheet_index, municipio_id, CAST(ano - 2001 AS BIGINT) AS ano_id, ano,
           CASE WHEN valor = '...' THEN NULL ELSE CAST(valor AS DOUBLE) END AS valor
    FROM cells
)
"""


EDITION_2024_PRELUDE = edition_prelude(2024)
ALL_EDITIONS_PRELUDE = edition_prelude(None)
ALL_SHEETS_PRELUDE = edition_prelude(None, all_sheets=True)
