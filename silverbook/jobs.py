"""Runnable jobs: each reads the landed tables under a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, ...) -> DataFrame`` and
reads ``<data_dir>/<table>.parquet``. Jobs that write durable tables take
an optional ``store_root``; without one they write to a new folder under
the session's shared checkpoint folder, so repeated runs never collide.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.layout import DEFAULT_LAYOUT, Layout
from silverbook.operators.dimensions import dim_uf, municipality_with_state
from silverbook.plans import steps
from silverbook.plans.silver import SilverTables, bronze_by_measure, build_silver, load_silver
from silverbook.session import scratch_folder
from silverbook.sources.landed import edition_rows, read_table
from silverbook.sources.sinks import TableStore

LATEST_EDITION = 2024


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, data_dir, "sheet_rows")
    return rows, read_table(spark, data_dir, "release_manifest")


def measure_rows(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows of the measure sheets of one edition, latest delivery per workbook."""
    sheet_rows, manifest = _tables(spark, data_dir)
    return edition_rows(sheet_rows, manifest, release, range(len(layout.measures)))


def silver_of_edition(
    spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, layout: Layout = DEFAULT_LAYOUT
) -> SilverTables:
    """The six silver tables of one edition, declared lazily (nothing written)."""
    rows = measure_rows(spark, data_dir, release, layout)
    return build_silver(spark, bronze_by_measure(rows, layout), layout, rows=rows)


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> TableStore:
    """The caller's store; without one, a scratch store that leaves the shared catalog alone."""
    if store_root:
        return TableStore(spark, store_root)
    return TableStore(spark, scratch_folder(spark, purpose), register=False)


# -- the silver load -----------------------------------------------------------


def silver_load_from_bronze(
    spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None
) -> DataFrame:
    """Load one edition of landed rows into the six silver tables; return them tagged."""
    rows = measure_rows(spark, data_dir, release)
    tables = load_silver(spark, _store(spark, store_root, "silver"), bronze_by_measure(rows))
    return tables.tagged()


def dim_municipio(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None) -> DataFrame:
    """Build and write the municipality dimension of one edition."""
    store = _store(spark, store_root, "silver")
    tables = silver_of_edition(spark, data_dir, release)
    store.create_namespace()
    store.replace(tables.dim_municipio, "dim_municipio")
    return store.read("dim_municipio")


def _fact(spark: SparkSession, data_dir: str, measure: str, release: int, store_root: str | None) -> DataFrame:
    store = _store(spark, store_root, "silver")
    tables = silver_of_edition(spark, data_dir, release)
    store.create_namespace()
    name = DEFAULT_LAYOUT.fact_table(measure)
    store.replace(tables.facts[measure], name)
    return store.read(name)


def fact_pib(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None) -> DataFrame:
    """Build and replace the GDP fact table of one edition."""
    return _fact(spark, data_dir, "pib", release, store_root)


def fact_imp(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None) -> DataFrame:
    """Build and replace the net-taxes fact table of one edition."""
    return _fact(spark, data_dir, "imp", release, store_root)


def fact_valor_add(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None) -> DataFrame:
    """Build and replace the gross-value-added fact table of one edition."""
    return _fact(spark, data_dir, "valor_add", release, store_root)


def measure_long_union(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """The three fact tables of one edition stacked and tagged by measure."""
    return silver_of_edition(spark, data_dir, release).long_facts()


# -- single steps over whole tables -------------------------------------------------


def label_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label with the municipality name cut out of it by position."""
    return steps.label_names(read_table(spark, data_dir, "sheet_rows"))


def label_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label with the state code cut out of it by position."""
    return steps.label_state_codes(read_table(spark, data_dir, "sheet_rows"))


def year_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year column of the landed rows with its parsed year."""
    return steps.year_columns(read_table(spark, data_dir, "sheet_rows"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cell text and its value after the suppression marker becomes NULL."""
    return steps.sentinel_map(read_table(spark, data_dir, "sheet_rows"))


def strict_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cell text classified as number, suppressed or junk."""
    return steps.text_kinds(read_table(spark, data_dir, "sheet_rows"))


def municipality_rows(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Measure-sheet rows of one edition whose label looks like a municipality."""
    return steps.matched_rows(measure_rows(spark, data_dir, release))


def unpivot_years(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """GDP-sheet municipality rows of one edition as one row per non-blank year cell."""
    sheet_rows, manifest = _tables(spark, data_dir)
    return steps.long_cells(edition_rows(sheet_rows, manifest, release, [0]))


def lookup_year_key(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Long GDP cells of one edition with their year and year key."""
    sheet_rows, manifest = _tables(spark, data_dir)
    return steps.long_cells_with_year(edition_rows(sheet_rows, manifest, release, [0]))


def lookup_state_key(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """GDP-sheet municipality rows of one edition resolved to state keys."""
    sheet_rows, manifest = _tables(spark, data_dir)
    return steps.state_keyed_rows(edition_rows(sheet_rows, manifest, release, [0]))


def distinct_members(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Distinct (name, state key) members of one edition, before numbering."""
    sheet_rows, manifest = _tables(spark, data_dir)
    return steps.members(edition_rows(sheet_rows, manifest, release, [0]))


def municipality_with_state_job(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """The municipality dimension of one edition with each member's state code."""
    tables = silver_of_edition(spark, data_dir, release)
    return municipality_with_state(tables.dim_municipio, dim_uf(spark))


def lookup_municipality_key(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Net-taxes sheet rows of one edition resolved to the GDP sheet's municipality keys."""
    sheet_rows, manifest = _tables(spark, data_dir)
    tables = silver_of_edition(spark, data_dir, release)
    members = municipality_with_state(tables.dim_municipio, dim_uf(spark))
    imp = edition_rows(sheet_rows, manifest, release, [1])
    return steps.municipality_keyed_rows(imp, members)


def ordered_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label numbered 1..n in byte order, gap-free."""
    return steps.label_ranks(read_table(spark, data_dir, "sheet_rows"))


# -- raw workbooks -------------------------------------------------------------------


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet of every readable workbook, in workbook order."""
    from silverbook.sources import workbooks as wb

    return wb.sheet_records(wb.decode_workbooks(_files(spark, data_dir), with_rows=False))


def workbook_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 4..5601 of sheets 0-2 of every readable workbook, cells A..W as text."""
    from silverbook.sources import workbooks as wb

    return wb.row_records(wb.decode_workbooks(_files(spark, data_dir)))


def name_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned rows in the wide bronze shape, columns bound by position."""
    from silverbook.operators.reshape import name_year_columns as name_cols

    return name_cols(workbook_range_scan(spark, data_dir))


def workbook_layout_check(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Accept or reject every incoming workbook by its layout; rejected ones go to a quarantine table.

    Only the sheet list and the header rows are decoded. A file that is damaged
    further down passes here and is rejected by the load, which reads every row.
    """
    from silverbook.sources import workbooks as wb

    decoded = wb.decode_workbooks(_files(spark, data_dir), with_rows=False)
    report = wb.layout_report(decoded).checkpoint(eager=True)
    store = _store(spark, store_root, "quarantine")
    store.create_namespace()
    store.replace(report.where(~F.col("accepted")), "quarantine_workbooks")
    return report.drop("reason")


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks present more than once under different paths with identical bytes."""
    from silverbook.sources import workbooks as wb

    groups = wb.duplicate_groups(wb.file_digests(_files(spark, data_dir)))
    return groups.where(F.col("copies") >= 2).select("path", "canonical_path", "copies")


def bronze_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted workbooks decoded into wide, all-text bronze rows tagged by measure."""
    from silverbook.sources import workbooks as wb

    decoded = wb.decode_workbooks(_files(spark, data_dir)).checkpoint(eager=True)
    return wb.bronze_rows(decoded)


def silver_load_from_workbooks(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Raw workbooks to the six silver tables, tagged."""
    from silverbook.plans.silver import load_silver_from_workbooks

    store = _store(spark, store_root, "silver")
    return load_silver_from_workbooks(spark, _files(spark, data_dir), store).tagged()


# -- analyses of one edition -----------------------------------------------------------


def _on_edition(module: str, name: str, attr: str | None = None):
    """A job that builds one edition's silver tables and applies ``plans.<module>.<attr>`` to them."""
    import importlib

    fn = getattr(importlib.import_module(f"silverbook.plans.{module}"), attr or name)

    def job(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
        return fn(silver_of_edition(spark, data_dir, release))

    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = fn.__doc__
    return job


state_year_totals = _on_edition("analytics", "state_year_totals")
national_year_totals = _on_edition("analytics", "national_year_totals")
municipality_state_share = _on_edition("analytics", "municipality_state_share")
municipality_rank_in_state = _on_edition("analytics", "municipality_rank_in_state")
pib_yoy_growth = _on_edition("analytics", "pib_yoy_growth")
pib_cagr = _on_edition("analytics", "pib_cagr")
tax_share_of_pib = _on_edition("analytics", "tax_share_of_pib")
concentration_hhi_by_state_year = _on_edition("analytics", "concentration_hhi_by_state_year")
gini_by_state_year = _on_edition("analytics", "gini_by_state_year")


def _of_years(first: int, last: int) -> Layout:
    """The layout with fewer years, so that a scan reads only their columns."""
    return replace(DEFAULT_LAYOUT, first_year=first, last_year=last)


def top_municipalities_by_state(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, year: int = 2022) -> DataFrame:
    """The ten largest municipal economies of each state in one year, ties kept."""
    from silverbook.plans import analytics

    layout = _of_years(year, year)
    return analytics.top_municipalities_by_state(silver_of_edition(spark, data_dir, release, layout), year, layout=layout)


def pib_trend_forecast(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, first: int = 2015, last: int = 2022) -> DataFrame:
    """Log-linear GDP trend per municipality over some years, and its forecast for 2023."""
    from silverbook.plans import modeling

    layout = _of_years(first, last)
    return modeling.pib_trend_forecast(silver_of_edition(spark, data_dir, release, layout), first, last, layout=layout)


# -- quality reports -------------------------------------------------------------------


def dropped_row_report(
    spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None
) -> DataFrame:
    """Rows the load drops, with reasons; also written to a quarantine table."""
    from silverbook.plans import quality

    report = quality.dropped_row_report(measure_rows(spark, data_dir, release))
    store = _store(spark, store_root, "quarantine")
    store.create_namespace()
    store.replace(report, "dropped_rows")
    return store.read("dropped_rows")


def junk_cell_report(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Cell texts that are neither numbers nor the marker, and whether they would fail the load."""
    from silverbook.plans import quality

    return quality.junk_cell_report(measure_rows(spark, data_dir, release))


def repeated_label_report(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Municipality labels repeated within a sheet, and whether the copies agree."""
    from silverbook.plans import quality

    return quality.repeated_label_report(measure_rows(spark, data_dir, release))


def sheet_only_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition, municipalities found in the tax or value-added sheets but not the GDP sheet."""
    from silverbook.plans import quality
    from silverbook.sources.landed import counted_rows

    sheet_rows, manifest = _tables(spark, data_dir)
    return quality.sheet_only_labels(counted_rows(sheet_rows, manifest, sheets=range(3)))


def gdp_identity_check(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Municipality-years where GDP differs from net taxes plus value added."""
    from silverbook.plans import quality

    return quality.gdp_identity_check(silver_of_edition(spark, data_dir, release).long_facts())


def coverage_by_state_year(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Numeric, suppressed and blank cells per state, year and measure."""
    from silverbook.plans import quality

    return quality.coverage_by_state_year(measure_rows(spark, data_dir, release))


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels differing only in case, spacing or accent encoding, grouped."""
    from silverbook.plans import quality

    return quality.label_spelling_variants(read_table(spark, data_dir, "sheet_rows"))


def subtotal_reconciliation(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """State subtotal cells against the sums of their municipality cells."""
    from silverbook.plans import quality

    return quality.subtotal_reconciliation(measure_rows(spark, data_dir, release))


def workbook_sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every landed sheet of the chosen deliveries."""
    from silverbook.plans import quality
    from silverbook.sources.landed import counted_rows

    sheet_rows, manifest = _tables(spark, data_dir)
    return quality.workbook_sheet_profile(counted_rows(sheet_rows, manifest))


# -- deliveries ------------------------------------------------------------------------


def latest_delivery_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery that counts for each landed workbook, with redeliveries and row counts."""
    from silverbook.plans import deliveries

    sheet_rows, manifest = _tables(spark, data_dir)
    return deliveries.latest_delivery_per_file(manifest, sheet_rows)


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced raw workbooks against received files: missing, unannounced and late."""
    from silverbook.plans import deliveries

    files = _files(spark, data_dir).select("path", "modification_time")
    return deliveries.manifest_reconciliation(read_table(spark, data_dir, "release_manifest"), files)


def delivery_latency_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from publication to landing per edition and delivery kind."""
    from silverbook.plans import deliveries

    return deliveries.delivery_latency_by_release(read_table(spark, data_dir, "release_manifest"))


# -- across editions and durable tables --------------------------------------------------


def _all_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from silverbook.sources.landed import counted_rows

    sheet_rows, manifest = _tables(spark, data_dir)
    return counted_rows(sheet_rows, manifest, sheets=range(len(DEFAULT_LAYOUT.measures)))


def _releases(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select("release").distinct().collect())  # a handful of editions


def silver_edition_archive(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the six silver tables of every landed edition as a version of its own; read all of them back."""
    from silverbook.plans.archive import EditionArchive

    rows = _all_measure_rows(spark, data_dir)
    scratch = scratch_folder(spark, "editions")
    # Every edition reads its own part several times; the whole table is scanned once, with the columns that a load uses.
    used = rows.select(DEFAULT_LAYOUT.label_col, *DEFAULT_LAYOUT.year_cols, "release", "sheet_index")
    used.write.partitionBy("release", "sheet_index").parquet(f"{scratch}/rows")
    staged = spark.read.schema(used.schema).parquet(f"{scratch}/rows")
    archive = EditionArchive(spark, store_root or f"{scratch}/tables", register=store_root is not None)
    archive.load(_releases(staged), staged)
    return archive.tagged()


def edition_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published value that changed from one edition to the next."""
    from silverbook.plans import revisions

    return revisions.edition_revision_diff(_all_measure_rows(spark, data_dir))


def revision_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each edition revised each year relative to the previous edition."""
    from silverbook.plans import revisions

    return revisions.revision_summary_by_year(_all_measure_rows(spark, data_dir))


def release_upsert_facts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every edition, oldest first, into the durable current-facts table."""
    from silverbook.plans import revisions

    rows = _all_measure_rows(spark, data_dir)
    store = _store(spark, store_root, "silver")
    store.create_namespace()
    return revisions.upsert_editions(store, rows, _releases(rows))


def published_value_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every announced delivery into the durable history of published values; return it."""
    from silverbook.plans.value_history import take_in

    sheet_rows, manifest = _tables(spark, data_dir)
    return take_in(_store(spark, store_root, "value-history"), sheet_rows, manifest)


def renamed_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vanished and new municipalities of consecutive editions with an equal GDP history."""
    from silverbook.plans import renames
    from silverbook.sources.landed import counted_rows

    return renames.renamed_municipalities(counted_rows(*_tables(spark, data_dir), sheets=[0]))


def repaired_accounts_panel(spark: SparkSession, data_dir: str, workbook_edition: int = 2025, store_root: str | None = None) -> DataFrame:
    """One row per municipality and year from the newest edition of either landing route, spellings joined."""
    from silverbook.plans.panel import write_panel

    store = _store(spark, store_root, "panel")
    return write_panel(store, _all_measure_rows(spark, data_dir), _files(spark, data_dir), workbook_edition)


def scd2_municipality_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge every edition's members, oldest first, into the durable history table."""
    from silverbook.plans import revisions

    rows = _all_measure_rows(spark, data_dir)
    store = _store(spark, store_root, "silver")
    store.create_namespace()
    return revisions.history_by_edition(store, rows, _releases(rows))


def write_if_absent(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the 2023 municipality dimension, then the 2024 one if absent; read back."""
    store = _store(spark, store_root, "silver")
    store.create_namespace()
    for release in (2023, 2024):
        store.write_if_absent(silver_of_edition(spark, data_dir, release).dim_municipio, "dim_municipio")
    return store.read("dim_municipio")


def write_replace(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the 2023 GDP facts, then replace them with the 2024 ones; read back."""
    store = _store(spark, store_root, "silver")
    store.create_namespace()
    for release in (2023, 2024):
        store.replace(silver_of_edition(spark, data_dir, release).facts["pib"], "fact_pib")
    return store.read("fact_pib")


def silver_rerun_keeps_dimensions(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load 2023, then rerun with 2024 keeping the dimensions; the six tables after the rerun."""
    from silverbook.plans import durable

    store = _store(spark, store_root, "silver")
    first, second = (measure_rows(spark, data_dir, r) for r in (2023, 2024))
    return durable.rerun_keeping_dimensions(spark, store, first, second).tagged()


def stable_key_incremental_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load 2023, then add 2024 with stable municipality keys; the merged dimension and facts."""
    from silverbook.plans import durable

    store = _store(spark, store_root, "silver")
    first, second = (measure_rows(spark, data_dir, r) for r in (2023, 2024))
    tagged = durable.incremental_with_stable_keys(spark, store, first, second).tagged()
    tables = ("dim_municipio", "fact_pib", "fact_imp", "fact_valor_add")
    return tagged.where(F.col("table_name").isin(*tables)).select("table_name", "id", "name", "uf_id", "ano_id", "valor")


def silver_export_partitioned(spark: SparkSession, data_dir: str, export_root: str | None = None) -> DataFrame:
    """Publish 2024 facts partitioned by year, then 2023 replacing only its years; read all back."""
    from silverbook.plans import durable

    root = export_root or scratch_folder(spark, "export")
    for release in (2024, 2023):
        durable.publish_facts(root, silver_of_edition(spark, data_dir, release))
    return durable.read_published(spark, root)


def accounts_to_workbooks(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, export_root: str | None = None) -> DataFrame:
    """Publish one edition as workbooks, state by state; return their cells as read back from the files."""
    from silverbook.plans import workbook_export

    tables = silver_of_edition(spark, data_dir, release)
    return workbook_export.published_cells(spark, workbook_export.publish_workbooks(tables, export_root or scratch_folder(spark, "workbooks")))


# -- streams ---------------------------------------------------------------------------


def _stream_of(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from silverbook.streaming.common import table_stream

    schema = read_table(spark, data_dir, name).schema
    return table_stream(spark, data_dir, name, schema, max_files_per_trigger)


def stream_manifest_dedup(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Deduplicate announcements as a stream; the deduplicated deliveries."""
    from silverbook.streaming.manifest import dedup_announcements

    root = work_root or scratch_folder(spark, "stream-manifest")
    query = dedup_announcements(_stream_of(spark, data_dir, "release_manifest"), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def stream_late_delivery_watermark(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Classify deliveries as on time or late as they land; counts per edition and status."""
    from silverbook.streaming.manifest import lateness_counts, lateness_stream

    root = work_root or scratch_folder(spark, "stream-late")
    query = lateness_stream(_stream_of(spark, data_dir, "release_manifest"), root, f"{root}/checkpoint")
    query.awaitTermination()
    return lateness_counts(spark, root)


def stream_state_year_totals(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Running totals per edition, state, measure and year over streamed landed rows."""
    from silverbook.streaming.landed import TOTALS_TABLE, totals_stream

    root = work_root or scratch_folder(spark, "stream-totals")
    store = TableStore(spark, root, register=False)
    manifest = read_table(spark, data_dir, "release_manifest")
    query = totals_stream(_stream_of(spark, data_dir, "sheet_rows"), manifest, store, f"{root}/checkpoint")
    query.awaitTermination()
    return store.read(TOTALS_TABLE)


def workbook_stream_ingest(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Load arriving workbooks continuously into the silver tables; the tables at the end."""
    from silverbook.streaming.workbooks import current_silver, workbook_stream

    root = work_root or scratch_folder(spark, "stream-workbooks")
    query = workbook_stream(_stream_of(spark, data_dir, "workbook_files"), f"{root}/tables", f"{root}/checkpoint")
    query.awaitTermination()
    return current_silver(spark, f"{root}/tables").tagged()


# -- estimates, samples and models -------------------------------------------------------


pib_percentiles_approx = _on_edition("estimates", "pib_percentiles_approx")
heavy_municipalities_approx = _on_edition("estimates", "heavy_municipalities_approx", "heavy_municipalities")
stratified_municipality_sample = _on_edition("estimates", "stratified_municipality_sample", "stratified_sample")
suppressed_cell_interpolation = _on_edition("modeling", "suppressed_cell_interpolation")
outlier_cells = _on_edition("modeling", "outlier_cells")
growth_profile_clusters = _on_edition("modeling", "growth_profile_clusters")
gdp_structural_breaks = _on_edition("breaks", "gdp_structural_breaks")
peer_municipalities = _on_edition("peers", "peer_municipalities")


def balanced_accounts(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION, store_root: str | None = None) -> DataFrame:
    """Municipal accounts of one edition that add up to the state subtotals; state-years that can't are listed apart."""
    from silverbook.plans import balancing

    rows = measure_rows(spark, data_dir, release)
    return balancing.balanced_accounts(_store(spark, store_root, "balanced"), rows, silver_of_edition(spark, data_dir, release).dim_municipio)


def distinct_municipalities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct municipality labels per edition and state over all landed rows."""
    from silverbook.plans.estimates import distinct_municipalities_approx as estimate

    sheet_rows, manifest = _tables(spark, data_dir)
    return estimate(sheet_rows, manifest)


def pib_forecast_evaluation(spark: SparkSession, data_dir: str, release: int = LATEST_EDITION) -> DataFrame:
    """Trend forecasts of one edition against the next year's values in the incoming workbooks."""
    from silverbook.plans.modeling import forecast_evaluation
    from silverbook.sources import workbooks as wb

    decoded = wb.decode_workbooks(_files(spark, data_dir)).checkpoint(eager=True)
    realised = wb.bronze_by_measure(wb.bronze_rows(decoded))[DEFAULT_LAYOUT.measures[0]]
    return forecast_evaluation(silver_of_edition(spark, data_dir, release), realised)


state_share_of_national_gdp = _on_edition("analytics", "state_share_of_national_gdp")


def delivery_completeness_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announced territory of each landed workbook against the states that actually landed."""
    from silverbook.plans import deliveries

    sheet_rows, manifest = _tables(spark, data_dir)
    return deliveries.delivery_completeness_by_territory(manifest, sheet_rows, dim_uf(spark))
