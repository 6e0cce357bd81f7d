"""The history of every published value: what the current figure was at any moment.

A delivery counts from the moment it lands until a later delivery of the same
workbook lands. Among the deliveries that count at a moment, the newest edition
that publishes a cell has the current value. The history holds one row for each
longest span in which a value stayed the same.

It is kept as a durable table. A delivery may be taken in at any time, also long
after deliveries that landed later: the municipalities that it or its workbook
ever held are worked out again from the landed rows, and all others keep their
rows. Taking in a delivery twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import dim_uf, lookup_state_key, split_label
from silverbook.operators.reshape import municipality_rows, typed_cells
from silverbook.session import task_count
from silverbook.sources.landed import distinct_deliveries
from silverbook.sources.sinks import TableStore

HISTORY_TABLE = "value_history"
APPLIED_TABLE = "applied_deliveries"
MEMBER = ["name", "sigla_uf"]
_DELIVERY = ["delivery_id", "source_file", "release", "landed_at"]


def counting_spans(deliveries: DataFrame) -> DataFrame:
    """``delivery_id, release, since, until``: when each delivery counts (``until`` NULL: it still does).

    Of deliveries of one workbook that land together, the greatest id counts.
    """
    by_landing = Window.partitionBy("source_file").orderBy("landed_at", "delivery_id")  # a few deliveries of one workbook
    spans = deliveries.withColumn("until", F.lead("landed_at").over(by_landing)).withColumnRenamed("landed_at", "since")
    return spans.where(F.col("until").isNull() | (F.col("until") > F.col("since"))).select("delivery_id", "release", "since", "until")


def _member_rows(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """Rows of the measure sheets that look like a municipality of a known state."""
    rows = municipality_rows(sheet_rows.where(F.col("sheet_index") < len(layout.measures)), layout.label_col)
    known = lookup_state_key(split_label(rows, layout.label_col), dim_uf(rows.sparkSession, layout))
    return known.select("delivery_id", F.col("nome_municipio").alias("name"), "sigla_uf", "sheet_index", *layout.year_cols)


def value_spans(member_rows: DataFrame, spans: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The history of all values in ``member_rows``: ``name, sigla_uf, measure, ano, known_from, known_to, valor``.

    Repeated rows of a delivery are merged first, so a municipality's group has
    one entry for each sheet and delivery that holds it. All its years and
    measures are worked out from that one group.
    """
    entries = (
        typed_cells(member_rows, layout)
        .join(spans, "delivery_id")
        .groupBy(*MEMBER, "sheet_index", "release", "since", "until")
        .agg(*(F.max(c).alias(c) for c in layout.year_cols))
        .select(*MEMBER, F.struct("sheet_index", "release", "since", "until", F.array(*layout.year_cols).alias("cells")).alias("entry"))
        .repartition(task_count(member_rows.sparkSession), *MEMBER)
        .groupBy(*MEMBER)
        .agg(F.collect_list("entry").alias("entries"))
    )

    def counts(e: Column, moment: Column) -> Column:
        return (e["since"] <= moment) & (e["until"].isNull() | (e["until"] > moment))

    moments = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.transform("entries", lambda e: e["since"]), F.transform("entries", lambda e: e["until"])))))
    members = F.filter("entries", lambda e: e["sheet_index"] == 0)  # an edition's members come from its GDP sheet
    known = entries.select(
        *MEMBER,
        "entries",
        moments.alias("moments"),
        F.transform(members, lambda e: F.struct(e["release"].alias("release"), e["since"].alias("since"), e["until"].alias("until"))).alias("members"),
    )
    blank = F.array_repeat(F.lit(None).cast("struct<release: int, cell: struct<junk: string, valor: double>>"), len(layout.years))

    def current(sheet: int) -> Column:
        """The current cells of all years at every moment: which deliveries count is the same for each year, so it is found once."""
        return F.transform("moments", lambda moment: newest_cells(sheet, moment))

    def newest_cells(sheet: int, moment: Column) -> Column:
        live = F.filter("entries", lambda e: (e["sheet_index"] == sheet) & counts(e, moment) & F.exists("members", lambda m: (m["release"] == e["release"]) & counts(m, moment)))
        return F.aggregate(live, blank, lambda newest, e: F.zip_with(
            newest, e["cells"], lambda n, c: F.greatest(n, F.when(c.isNotNull(), F.struct(e["release"].alias("release"), c.alias("cell"))))
        ))

    def of_year(sheet: int) -> Column:
        """For each year, its current cell at every moment."""
        return F.transform(F.sequence(F.lit(0), F.lit(len(layout.years) - 1)), lambda y: F.struct(
            F.lit(layout.measures[sheet]).alias("measure"),
            (y + layout.first_year).alias("ano"),
            F.zip_with("moments", layout.measures[sheet], lambda m, cells: F.struct(m.alias("known_from"), F.get(cells, y)["cell"].alias("cell"))).alias("states"),
        ))

    sheets = range(len(layout.measures))
    held = known.select(*MEMBER, "moments", *(current(s).alias(layout.measures[s]) for s in sheets))
    states = held.select(*MEMBER, F.inline(F.concat(*(of_year(s) for s in sheets))))
    begins = F.filter("states", lambda s, i: (i == 0) | ~s["cell"].eqNullSafe(F.get("states", i - 1)["cell"]))
    runs = states.withColumn("runs", begins).withColumn(
        "runs", F.transform("runs", lambda r, i: F.struct(r["known_from"].alias("known_from"), F.get("runs", i + 1)["known_from"].alias("known_to"), r["cell"].alias("cell")))
    )
    found = runs.select(*MEMBER, "measure", "ano", F.inline(F.filter("runs", lambda r: r["cell"].isNotNull())))
    failed = F.raise_error(F.concat(F.lit("unparsable cell text: "), F.col("cell.junk"))).cast("double")
    return found.select(
        *MEMBER, "measure", "ano", "known_from", "known_to", F.when(F.col("cell.junk").isNotNull(), failed).otherwise(F.col("cell.valor")).alias("valor")
    )


def take_in(store: TableStore, sheet_rows: DataFrame, deliveries: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Merge ``deliveries`` (rows of the manifest) into the durable history; return it.

    ``sheet_rows`` must hold the landed rows of these and all earlier deliveries.
    """
    new = distinct_deliveries(deliveries).select(*_DELIVERY)
    rows = _member_rows(sheet_rows, layout)
    if not store.exists(HISTORY_TABLE):
        store.replace_all({APPLIED_TABLE: lambda _: new, HISTORY_TABLE: lambda t: value_spans(rows, counting_spans(t[APPLIED_TABLE]), layout)})
        return store.read(HISTORY_TABLE)

    applied, history = store.read(APPLIED_TABLE), store.read(HISTORY_TABLE)

    def changed(known: DataFrame) -> DataFrame:
        """Municipalities in any delivery of the workbooks that arrived."""
        ids = known.join(new.select("source_file").distinct(), "source_file", "left_semi").select("delivery_id")
        return rows.join(ids, "delivery_id", "left_semi").select(*MEMBER).distinct()

    def merged(tables: dict[str, DataFrame]) -> DataFrame:
        known = tables[APPLIED_TABLE]
        members = changed(known)
        again = value_spans(rows.join(members, MEMBER, "left_semi"), counting_spans(known), layout)
        return history.join(members, MEMBER, "left_anti").unionByName(again)

    store.replace_all({APPLIED_TABLE: lambda _: applied.join(new, "delivery_id", "left_anti").unionByName(new), HISTORY_TABLE: merged})
    return store.read(HISTORY_TABLE)


def values_at(history: DataFrame, moment: Column) -> DataFrame:
    """The figures that were current at ``moment``: ``name, sigla_uf, measure, ano, valor``."""
    known = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    return history.where(known).select(*MEMBER, "measure", "ano", "valor")
