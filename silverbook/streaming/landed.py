"""Running state-by-year totals over a stream of landed workbook rows.

Landed rows are joined to the chosen delivery of their workbook (a static
lookup built from the manifest), filtered to municipality rows of known
states, unpivoted and summed in a stateful streaming aggregation. The
aggregation state lives in the checkpoint, so a restarted query resumes
without losing or double counting rows; the number of groups is bounded
by editions x states x measures x years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverbook.functions.columns import number_or_null
from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import dim_uf, split_label
from silverbook.operators.reshape import municipality_rows, unpivot_years
from silverbook.plans.edition_sql import ALL_EDITIONS_PRELUDE as _P
from silverbook.sources.landed import latest_deliveries
from silverbook.sources.sinks import TableStore

TOTALS_TABLE = "stream_state_year_totals"


def running_totals(rows: DataFrame, manifest: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Totals and numeric cell counts per edition, state, measure and year (batch or stream)."""
    chosen = latest_deliveries(manifest).select("delivery_id", "release")
    states = F.broadcast(dim_uf(rows.sparkSession, layout).select("sigla_uf"))
    measure = F.element_at(F.array(*[F.lit(m) for m in layout.measures]), F.col("sheet_index") + 1)
    kept = (
        split_label(municipality_rows(rows.where(F.col("sheet_index") < len(layout.measures)), layout.label_col))
        .join(chosen, "delivery_id", "inner")
        .join(states, "sigla_uf", "inner")
        .select("release", "sigla_uf", measure.alias("measure"), *layout.year_cols)
    )
    long = unpivot_years(kept, ["release", "sigla_uf", "measure"], layout)
    cells = long.select(
        "release", "sigla_uf", "measure",
        F.replace("coluna_ano", F.lit(layout.year_prefix), F.lit("")).cast("int").alias("ano"),
        number_or_null("valor").alias("v"),
    ).where(F.col("v").isNotNull())
    return cells.groupBy("release", "sigla_uf", "measure", "ano").agg(
        F.sum("v").alias("total"), F.count("v").alias("cells")
    )


def totals_stream(
    rows_stream: DataFrame, manifest: DataFrame, store: TableStore, checkpoint: str, layout: Layout = DEFAULT_LAYOUT
) -> StreamingQuery:
    """Keep the durable totals table current after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, TOTALS_TABLE)

    return (
        running_totals(rows_stream, manifest, layout)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# -- plain-SQL statements (DuckDB dialect), for checking ----------------------------

STREAM_STATE_YEAR_TOTALS_SQL = _P + f"""
SELECT CAST(release AS INTEGER) AS release, sigla AS sigla_uf,
       CASE sheet_index WHEN 0 THEN 'pib' WHEN 1 THEN 'imp' ELSE 'valor_add' END AS measure,
       CAST(replace(coluna_ano, 'ano_', '') AS INTEGER) AS ano,
       sum(CAST(v AS DOUBLE)) AS total, count(*) AS cells
FROM (SELECT * FROM known UNPIVOT (v FOR coluna_ano IN ({", ".join(DEFAULT_LAYOUT.year_cols)}))) u
WHERE regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
GROUP BY 1, 2, 3, 4
"""
