"""Jobs over a delivery folder: each reads the landed tables under ``root`` and returns a DataFrame.

These are the runnable units of the library. Each one states what it
returns; the heavy lifting is in the production, wells, warehouse and
reports modules. Jobs that write take a fresh folder under the session's
shared checkpoint folder and read their output back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.dates import days_in_month, lenient_date, month_start, shift_months
from wellspark.functions.geo import point
from wellspark.functions.numbers import lenient_double
from wellspark.functions.text import clean_county, clean_text, null_if_missing
from wellspark.operators import integrity
from wellspark.operators.keys import number_within_groups
from wellspark.plans import deliveries, history, pads
from wellspark.plans import production as prod
from wellspark.plans import reports as rep
from wellspark.plans import warehouse as wh
from wellspark.plans import wells as wl
from wellspark.schemas import (
    DEFAULT_REGISTRY_STATE,
    PRODUCTS,
    UNIQUE_KEYS,
    WAREHOUSE_TABLES,
    WELLS_SNAPSHOT_COLUMNS,
    create_star_schema,
    empty_table,
)
from wellspark.session import reliable_checkpoint, scratch_path
from wellspark.sources import sinks, workbooks
from wellspark.sources.rate_sheets import header_table, scan_wide_cells, sheet_layout, unpivot_series
from wellspark.sources.registry import missing_registry_fields, scan_registry
from wellspark.sources.store import TableStore
from wellspark.sources.tables import LandedInputs, read_table

log = logging.getLogger(__name__)

# The load time stamped on fact rows by jobs that do not take one.
DEFAULT_LOAD_TS = "2026-02-01 00:00:00"


# -- shared building blocks ---------------------------------------------------


def _inputs(spark: SparkSession, root: str) -> LandedInputs:
    return LandedInputs.from_folder(spark, root)


def _dim_state(spark: SparkSession, root: str) -> DataFrame:
    return wh.seed_states(empty_table(spark, "dim_state"), read_table(spark, root, "state_seed"))


def _production(spark: SparkSession, root: str, include_states=None) -> prod.ProductionLoad:
    i = _inputs(spark, root)
    return prod.load_production(i.oil_rate_sheets, i.gas_rate_sheets, i.rate_sheet_headers, include_states)


def _fact(spark: SparkSession, root: str, load_ts: str = DEFAULT_LOAD_TS) -> DataFrame:
    production = _production(spark, root)
    return prod.upsert_fact(empty_table(spark, "fact_state_production_monthly"), production.rows, _dim_state(spark, root), load_ts)


def _fact_states(spark: SparkSession, root: str) -> DataFrame:
    return rep.join_fact_state(_fact(spark, root), _dim_state(spark, root))


def _series(spark: SparkSession, root: str, product: str, include_states=None) -> prod.SeriesLoad:
    i = _inputs(spark, root)
    sheets = i.oil_rate_sheets if product == "crude_oil" else i.gas_rate_sheets
    return prod.load_series(sheets, i.rate_sheet_headers, product, include_states)


def _cleaned(spark: SparkSession, root: str, registry_state: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    return wl.clean_registry(read_table(spark, root, "well_registry"), registry_state)


def _cleaned_once(spark: SparkSession, root: str, registry_state: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """Cleaned registry lines, written once so that no later filter or dimension cleans them again."""
    lines = wl.clean_registry_to_write(read_table(spark, root, "well_registry"), registry_state)
    return sinks.written(lines, "cleaned-registry")


def _registry_state_id(spark: SparkSession, root: str, registry_state: str = DEFAULT_REGISTRY_STATE) -> int:
    return wl.require_state(_dim_state(spark, root), registry_state)


def _dim_county(spark: SparkSession, root: str, state_id: int) -> DataFrame:
    """The county dimension alone, built from an empty table."""
    return wl.extend_county_dim(empty_table(spark, "dim_county"), _cleaned(spark, root), state_id)


def _dimensions(
    spark: SparkSession, root: str, registry_state: str = DEFAULT_REGISTRY_STATE, wells: bool = True
) -> dict[str, DataFrame]:
    """Registry dimensions built from empty tables (not written), and the well dimension if ``wells``."""
    cleaned = _cleaned_once(spark, root, registry_state)
    state_id = _registry_state_id(spark, root, registry_state)
    tables = create_star_schema(spark)
    # Written dimensions have a known size: Spark broadcasts the small ones, and the registry stays where it is.
    dim_operator = sinks.written(wl.extend_operator_dim(tables["dim_operator"], cleaned), "dim-operator")
    dim_status = sinks.written(wl.extend_status_dim(tables["dim_well_status"], cleaned), "dim-well-status")
    dim_county = sinks.written(wl.extend_county_dim(tables["dim_county"], cleaned, state_id), "dim-county")
    resolved = wl.resolve_foreign_keys(cleaned, dim_operator, dim_status, dim_county, state_id)
    dim_well = wl.insert_wells_first_wins(tables["dim_well"], resolved) if wells else None
    return {
        "cleaned": cleaned,
        "resolved": resolved,
        "dim_operator": dim_operator,
        "dim_well_status": dim_status,
        "dim_county": dim_county,
        "dim_well": dim_well,
        "state_id": state_id,
    }


def _snapshot(spark: SparkSession, root: str) -> DataFrame:
    return wl.wells_snapshot(_dimensions(spark, root, wells=False)["resolved"])


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    """Keyed cleaned lines: the wells snapshot's rows without the dimension ids."""
    return wl.filter_natural_key(_cleaned(spark, root))


def _loaded_store(spark: SparkSession, root: str, load_ts: str = DEFAULT_LOAD_TS) -> tuple[TableStore, wh.LoadResult]:
    store = TableStore(spark, scratch_path(spark, "warehouse"))
    result = wh.load_warehouse(spark, _inputs(spark, root), store, load_ts, source_key=root)
    return store, result


# -- sources --------------------------------------------------------------------


def scan_wide_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Every cell of the oil rate lines as delivered text, under its delivered header."""
    layout = sheet_layout(read_table(spark, root, "rate_sheet_headers"), "crude_oil")
    return scan_wide_cells(read_table(spark, root, "oil_rate_sheets"), layout)


def scan_registry_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registry lines with every field as text and a dense file-order ordinal."""
    return scan_registry(read_table(spark, root, "well_registry"))


def scan_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """First sheet of every rate workbook as long cells (month, header, value, text)."""
    scan = workbooks.scan_workbooks(read_table(spark, root, "rate_workbooks"))
    workbooks.report_unreadable(scan)
    return scan.cells


def unreadable_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every rate workbook that cannot be opened, with the error."""
    return workbooks.unreadable_workbooks(read_table(spark, root, "rate_workbooks"))


def load_workbook_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly volumes per area from every rate workbook; failed workbooks are written as a table."""
    load = deliveries.load_volumes(workbooks.scan_workbooks(read_table(spark, root, "rate_workbooks")))
    failed = sinks.written(load.failed_files, "failed-workbooks").count()
    if failed:
        log.warning("%d rate workbooks failed to load", failed)
    return load.rows


def compare_rate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Every difference in monthly volumes between each release's workbook and its CSV file."""
    books, documents = read_table(spark, root, "rate_workbooks"), read_table(spark, root, "rate_workbook_csvs")
    return deliveries.compare_deliveries(
        books, deliveries.load_volumes(workbooks.scan_workbooks(books)),
        documents, deliveries.load_volumes(workbooks.scan_csv_documents(documents)),
    )


def failed_rate_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Every rate file that failed to load, with its first failing line and the reason."""
    oil, gas = (_series(spark, root, product).failed_files for product in ("crude_oil", "natural_gas"))
    return sinks.written(oil.unionByName(gas), "failed-rate-files")


def rejected_releases_job(spark: SparkSession, root: str) -> DataFrame:
    """Every reason for which a production load rejects a release."""
    return sinks.written(_production(spark, root).rejected_releases, "rejected-releases")


def scan_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """The wells snapshot written as Parquet and read back."""
    store = TableStore(spark, scratch_path(spark, "snapshots"))
    return store.publish("wells_snapshot", _snapshot(spark, root)).select(*WELLS_SNAPSHOT_COLUMNS)


def scan_table_job(spark: SparkSession, root: str) -> DataFrame:
    """County names and ids of the registry state's counties in the county dimension."""
    state_id = _registry_state_id(spark, root)
    return _dim_county(spark, root, state_id).where(F.col("state_id") == state_id).select("county_name", "county_id")


def seed_states_job(spark: SparkSession, root: str) -> DataFrame:
    """The state dimension seeded twice from the seed list: the same 51 rows."""
    seed = read_table(spark, root, "state_seed")
    once = wh.seed_states(empty_table(spark, "dim_state"), seed)
    return wh.seed_states(once, seed)


def sink_production_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """The production snapshot written as Parquet and read back."""
    production = _production(spark, root)
    dim_state = _dim_state(spark, root)
    fact = prod.upsert_fact(empty_table(spark, "fact_state_production_monthly"), production.rows, dim_state, DEFAULT_LOAD_TS)
    store = TableStore(spark, scratch_path(spark, "snapshots"))
    return store.publish("production_snapshot", prod.production_snapshot(fact, production.rows, dim_state))


def sink_wells_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """The wells snapshot written as Parquet and read back."""
    return scan_parquet_job(spark, root)


def sink_county_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """The county counts written as one sorted CSV file; returns its numbered lines."""
    path = scratch_path(spark, "wells-by-county")
    wh.county_csv_writer(wl.wells_by_county(_keyed(spark, root)), path)
    return sinks.read_lines(spark, path)


def sink_geojson_job(spark: SparkSession, root: str) -> DataFrame:
    """Point features written as GeoJSON (one feature per line) and parsed back."""
    features = wh.geojson_features(_snapshot(spark, root))
    path = scratch_path(spark, "wells-geojson")
    sinks.write_geojson_features(features, path)
    return sinks.read_geojson_features(spark, path)


def wells_geojson_document_job(spark: SparkSession, root: str) -> DataFrame:
    """All wells with valid coordinates published as one GeoJSON document; returns its numbered lines."""
    store = TableStore(spark, scratch_path(spark, "wells-document"))
    store.publish("wells_geojson", wh.geojson_features(_snapshot(spark, root)), "text", sinks.write_geojson_document)
    path, _ = store.current()["tables"]["wells_geojson"]
    return sinks.read_lines(spark, path).select(F.col("line_no").cast("long").alias("line_no"), "line")


# -- reshaping and cleaning -------------------------------------------------------


def _both_header_tables(spark: SparkSession, root: str) -> DataFrame:
    h = header_table(read_table(spark, root, "rate_sheet_headers"))
    table_of = F.create_map(*[x for p, s in PRODUCTS.items() for x in (F.lit(p), F.lit(s["table"]))])
    return h.withColumn("table_name", table_of[F.col("product")])


def normalize_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered column header of both rate tables, with surrounding whitespace stripped."""
    return _both_header_tables(spark, root).select("table_name", "header", "clean_header")


def extract_state_label_job(spark: SparkSession, root: str) -> DataFrame:
    """The area name of every area column header of both rate tables."""
    h = _both_header_tables(spark, root)
    return h.where(F.col("clean_header") != "Month").select("table_name", "header", "state_name")


def filter_exclude_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each area label of both rate tables, marked when it is an aggregate that loads drop."""
    h = _both_header_tables(spark, root)
    return h.where(F.col("clean_header") != "Month").select("table_name", "state_name", "excluded")


def require_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Required columns that are absent: Month in each rate table, the nine registry fields."""
    h = _both_header_tables(spark, root)
    tables = spark.createDataFrame([(s["table"], p) for p, s in PRODUCTS.items()], "table_name string, product string")
    months = h.where(F.col("clean_header") == "Month").select("product").distinct()
    missing_month = tables.join(months, "product", "left_anti").select("table_name", F.lit("Month").alias("missing_column"))
    return missing_month.unionByName(missing_registry_fields(spark, read_table(spark, root, "well_registry")))


def unpivot_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Oil rate lines as one row per line and area column, missing cells kept."""
    layout = sheet_layout(read_table(spark, root, "rate_sheet_headers"), "crude_oil")
    return unpivot_series(read_table(spark, root, "oil_rate_sheets"), layout, "oil_kbpd")


def normalize_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct Month text of both rate tables with the first day of its month (or NULL)."""
    texts = (
        read_table(spark, root, "oil_rate_sheets").select("Month")
        .unionByName(read_table(spark, root, "gas_rate_sheets").select("Month"))
        .where(F.col("Month").isNotNull())
        .distinct()
    )
    return texts.select(F.col("Month").alias("month_text"), month_start("Month").alias("period_month"))


def days_in_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Each month of the loaded oil series with its number of days."""
    months = _series(spark, root, "crude_oil").rows.select("period_month").distinct()
    return months.select("period_month", days_in_month("period_month").alias("days"))


def oil_rate_to_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Oil rates of good files with their monthly barrels."""
    return _series(spark, root, "crude_oil").rows.select("row_id", "state_name", "period_month", "oil_kbpd", "oil_bbl")


def gas_rate_to_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Gas rates of good files with their monthly thousand cubic feet."""
    return _series(spark, root, "natural_gas").rows.select("row_id", "state_name", "period_month", "gas_mmcfd", "gas_mcf")


def project_rename_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct registry lines, the used fields under canonical names, text untouched."""
    return wl.project_rename(read_table(spark, root, "well_registry").dropDuplicates(["extract_file", "line_no"]))


def clean_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Registry ids, names, counties, operators and statuses with surrounding whitespace stripped."""
    lines = read_table(spark, root, "well_registry").dropDuplicates(["extract_file", "line_no"])
    return lines.select(
        "extract_file",
        "line_no",
        clean_text("API_WellNo").alias("source_well_id"),
        clean_text("Well_Name").alias("well_name"),
        clean_text("County").alias("county"),
        clean_text("Company_name").alias("operator_name"),
        clean_text("GeneralWellStatus").alias("status_desc"),
    )


def title_case_county_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct county spelling with its stripped, title-cased name."""
    raw = read_table(spark, root, "well_registry").select(F.col("County").alias("county_raw"))
    raw = raw.where(null_if_missing("county_raw").isNotNull()).distinct()
    return raw.select("county_raw", clean_county("county_raw").alias("county_name"))


def clean_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct coordinate text with its lenient numeric value."""
    reg = read_table(spark, root, "well_registry")
    texts = reg.select(F.col("Surface_latitude").alias("raw")).unionByName(reg.select(F.col("Surface_Longitude").alias("raw")))
    return texts.where(F.col("raw").isNotNull()).distinct().select("raw", lenient_double("raw").alias("value"))


def clean_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct registry date text with its lenient date value."""
    reg = read_table(spark, root, "well_registry")
    texts = reg.select(F.col("Date_Spudded").alias("raw")).unionByName(reg.select(F.col("Dt_Mod").alias("raw")))
    return texts.where(F.col("raw").isNotNull()).distinct().select("raw", lenient_date("raw").alias("value"))


def load_wells_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct registry line cleaned into the eleven typed well columns."""
    return wl.load_wells(read_table(spark, root, "well_registry"))


def filter_natural_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned registry lines that have a well number."""
    return wl.filter_natural_key(_cleaned(spark, root)).select("extract_file", "line_no", "source_well_id")


def flag_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned line's coordinates and whether both are present and in range."""
    return _cleaned(spark, root).select("extract_file", "line_no", "latitude", "longitude", "coord_valid")


def filter_valid_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    """Wells snapshot rows with valid coordinates, repeats kept."""
    return _keyed(spark, root).where("coord_valid").select("source_well_id", "latitude", "longitude")


def well_map_tiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Wells per web map tile at zoom levels 0 to 14, repeated well numbers included."""
    return rep.map_tiles(_keyed(spark, root).where("coord_valid"))


def point_features_job(spark: SparkSession, root: str) -> DataFrame:
    """WGS84 point geometries, longitude first, for snapshot rows with valid coordinates."""
    return _keyed(spark, root).where("coord_valid").select("source_well_id", point().alias("geometry"))


def check_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed lines rejected by the well table's coordinate checks, with the reason."""
    _, rejected = wl.check_constraints(wl.filter_natural_key(_cleaned(spark, root)))
    return rejected.select("extract_file", "line_no", "source_well_id", "reason")


# -- production ----------------------------------------------------------------------


def _reported(load: prod.SeriesLoad) -> DataFrame:
    sinks.written(load.failed_files, "failed-rate-files")
    return load.output_rows()


def load_crude_oil_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly oil volumes per area from every crude oil file that can be read; failed files are written as a table."""
    return _reported(_series(spark, root, "crude_oil"))


def load_natural_gas_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gas volumes per area from every natural gas file that can be read; failed files are written as a table."""
    return _reported(_series(spark, root, "natural_gas"))


def filter_include_states_job(spark: SparkSession, root: str) -> DataFrame:
    """Oil volumes for an allow-list of areas (West Virginia, Texas and the U.S. total)."""
    return _series(spark, root, "crude_oil", ["West Virginia", "Texas", "U.S."]).output_rows()


def load_production_job(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted release's oil and gas volumes merged per month and area; rejected releases are written as a table."""
    load = _production(spark, root)
    sinks.written(load.rejected_releases, "rejected-releases")
    return load.output_rows()


def join_outer_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of oil and gas volumes of the same release, without validation."""
    oil = _series(spark, root, "crude_oil").rows
    gas = _series(spark, root, "natural_gas").rows
    return prod.merge_series(oil, gas).select("release_id", "period_month", "state_name", "oil_bbl", "gas_mcf")


def validate_one_to_one_job(spark: SparkSession, root: str) -> DataFrame:
    """(month, area) keys that a release repeats in its oil or gas file."""
    return _production(spark, root).repeated


def sort_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Each release's merged production numbered by state name, then month."""
    rows = _production(spark, root).output_rows()
    numbered = number_within_groups(rows, ["release_id"], ["state_name", "period_month"])
    return numbered.select("release_id", "position", "state_name", "period_month", "oil_bbl", "gas_mcf")


def stamp_constants_job(spark: SparkSession, root: str) -> DataFrame:
    """Merged production rows with the source name and the batch's load time."""
    return prod.stamp_constants(_production(spark, root).output_rows(), prod.load_ts_literal(DEFAULT_LOAD_TS))


def lookup_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Merged production rows with their state id; labels that are no state dropped."""
    keyed = prod.lookup_state(_production(spark, root).rows, _dim_state(spark, root))
    return keyed.select("release_id", "period_month", "state_id", "state_name", "oil_bbl", "gas_mcf")


def unmapped_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Area labels of loaded production that match no seeded state (also logged as a warning)."""
    labels = prod.unmapped_labels(_production(spark, root).rows, _dim_state(spark, root))
    prod.warn_unmapped(labels)
    return labels


def upsert_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """The monthly state production fact after applying every accepted release in order.

    The fact is written to a fresh folder and published by a commit record,
    so an earlier fact stays readable until the new one is complete; the
    published table is read back.
    """
    store = TableStore(spark, scratch_path(spark, "fact"))
    run_key = wh.run_key_for(root, DEFAULT_LOAD_TS, DEFAULT_REGISTRY_STATE, None)
    path = store.write(run_key, "fact_state_production_monthly", _fact(spark, root))
    store.commit(run_key, {"fact_state_production_monthly": (path, "parquet")})
    return store.read("fact_state_production_monthly")


def production_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of the monthly production fact with its validity period."""
    return history.production_history(_production(spark, root).rows, _dim_state(spark, root))


def well_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each well's details over time, the current one without an end."""
    return history.well_history(_cleaned_once(spark, root))


def monthly_well_status_job(spark: SparkSession, root: str) -> DataFrame:
    """How many wells each county had in each status at the end of every month."""
    last = read_table(spark, root, "well_registry").agg(F.date_from_unix_date(F.floor(F.max(F.unix_seconds("extracted_at")) / 86400).cast("int")))
    return history.monthly_status(history.well_history(_cleaned_once(spark, root)), last)


def registry_load_report_job(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered registry line, per extract file; refused lines are written as a table."""
    outcomes = sinks.written(wl.line_outcomes(_cleaned(spark, root)), "registry-lines")
    sinks.write_parquet(outcomes.where("reason IS NOT NULL").drop("line_order"), scratch_path(spark, "refused-registry-lines"))
    return wl.registry_load_report(read_table(spark, root, "well_registry"), outcomes)


# -- reports -------------------------------------------------------------------------


def join_fact_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its state's code and name."""
    return _fact_states(spark, root).select("state_code", "state_name", "period_month", "oil_bbl", "gas_mcf")


def filter_predicates_job(spark: SparkSession, root: str, state_code: str = "WV") -> DataFrame:
    """One state's fact rows, selected by state code."""
    return rep.filter_state(_fact_states(spark, root), state_code).select("period_month", "oil_bbl", "gas_mcf")


def join_params_job(spark: SparkSession, root: str, state_code: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """Fact rows of the state named in a one-row parameter table."""
    rows = rep.fact_for_state(_fact(spark, root), _dim_state(spark, root), state_code)
    return rows.select("state_code", "period_month", "oil_bbl", "gas_mcf")


def cross_join_scalar_job(spark: SparkSession, root: str, state_code: str = "WV") -> DataFrame:
    """One state's fact rows, each with the state's latest month."""
    rows = rep.filter_state(_fact_states(spark, root), state_code)
    return rep.with_latest_period(rows).select("period_month", "oil_bbl", "gas_mcf", "max_dt")


def latest_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest fact month of each state."""
    return rep.latest_period(_fact_states(spark, root))


def trailing_months_job(spark: SparkSession, root: str) -> DataFrame:
    """Each state's fact rows in the 12 months ending at its own latest month."""
    rows = rep.trailing_months(_fact_states(spark, root), 12, by="state_code")
    return rows.select("state_code", "period_month", "oil_bbl", "gas_mcf")


def shift_months_job(spark: SparkSession, root: str) -> DataFrame:
    """Each fact month with the month eleven months earlier."""
    months = _fact(spark, root).select("period_month").distinct()
    return months.select("period_month", shift_months("period_month", -11).alias("window_start"))


def extract_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Each fact month with its calendar year."""
    months = _fact(spark, root).select("period_month").distinct()
    return months.select("period_month", F.year("period_month").alias("year"))


def total_volumes_job(spark: SparkSession, root: str) -> DataFrame:
    """Oil and gas totals over the whole fact."""
    return rep.total_volumes(_fact(spark, root))


def trailing_12m_totals_job(spark: SparkSession, root: str, state_code: str = "WV") -> DataFrame:
    """One state's oil and gas totals over its last 12 calendar months."""
    return rep.trailing_12m_totals(_fact(spark, root), _dim_state(spark, root), state_code)


def annual_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly production rolled up to state and calendar year."""
    return rep.annual_totals(_fact_states(spark, root))


def lag_previous_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual totals with the previous present year's totals."""
    return rep.lag_previous_year(rep.annual_totals(_fact_states(spark, root)))


def change_and_percent_job(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change and percentage of annual oil and gas per state."""
    return rep.change_and_percent(rep.lag_previous_year(rep.annual_totals(_fact_states(spark, root))))


def year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual oil and gas per state with previous year, change and percentage change."""
    return rep.year_over_year(_fact(spark, root), _dim_state(spark, root))


def latest_fact_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent fact rows."""
    return rep.latest_fact_rows(_fact(spark, root), 5)


def _well_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    d = _dimensions(spark, root)
    return d["dim_well"], d["dim_county"], _dim_state(spark, root)


def join_well_county_state_job(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse wells with their county and the county's state."""
    wells = rep.join_well_county_state(*_well_tables(spark, root))
    return wells.select("well_id", "source_well_id", "county_id", "county_name", "state_code")


def vw_wells_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    """Number of warehouse wells per county, with the county's state."""
    return rep.vw_wells_by_county(*_well_tables(spark, root))


def top_county_job(spark: SparkSession, root: str) -> DataFrame:
    """The county with the most warehouse wells."""
    return rep.top_county(rep.vw_wells_by_county(*_well_tables(spark, root)))


def top_k_counties_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k counties with the most warehouse wells."""
    return rep.top_k_counties(rep.vw_wells_by_county(*_well_tables(spark, root)), k)


def state_well_count_job(spark: SparkSession, root: str, state_code: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """Number of warehouse wells in one state, counted through their counties."""
    return rep.state_well_count(*_well_tables(spark, root), state_code)


def production_per_well_job(spark: SparkSession, root: str, state_code: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """One state's 12-month totals per warehouse well."""
    dim_well, dim_county, dim_state = _well_tables(spark, root)
    return rep.production_per_well(_fact(spark, root), dim_state, dim_well, dim_county, state_code)


def safe_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 12-month oil per warehouse well for every state with facts."""
    dim_well, dim_county, dim_state = _well_tables(spark, root)
    return rep.oil_per_well_by_state(_fact(spark, root), dim_state, dim_well, dim_county)


def wells_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    """Wells-snapshot rows with valid coordinates per county, most first."""
    return wl.sort_by_count(wl.wells_by_county(_keyed(spark, root)))


def sort_by_count_job(spark: SparkSession, root: str) -> DataFrame:
    """County counts numbered by count descending, then county name."""
    counts = wl.wells_by_county(_keyed(spark, root))
    numbered = rep.positions(counts, [F.col("well_count").desc(), F.col("county_name").asc()])
    return numbered.select("position", "county_name", "well_count")


def approx_distinct_wells_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct well numbers per county (HyperLogLog, about 1% error)."""
    keyed = wl.filter_natural_key(_cleaned(spark, root)).where(F.col("county_name").isNotNull())
    return keyed.groupBy("county_name").agg(
        F.approx_count_distinct("source_well_id", rsd=0.01).cast("double").alias("approx_wells")
    )


# -- dimensions ----------------------------------------------------------------------


def distinct_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct operators, statuses and counties with the ordinal of the line where each first appears."""
    registry = read_table(spark, root, "well_registry")
    ords = scan_registry(registry).select("extract_file", "line_no", "row_ord")
    cleaned = wl.clean_registry(registry).join(ords, ["extract_file", "line_no"])
    parts = []
    for kind, column in (("operator", "operator_name"), ("status", "status_desc"), ("county", "county_name")):
        members = cleaned.where(F.col(column).isNotNull() & (F.length(column) > 0)).groupBy(column).agg(
            F.min("row_ord").alias("first_row_ord")
        )
        parts.append(members.select(F.lit(kind).alias("kind"), F.col(column).alias("member"), "first_row_ord"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def extend_operator_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """The operator dimension built from the registry, run twice (the second run adds nothing)."""
    cleaned = _cleaned(spark, root)
    once = wl.extend_operator_dim(empty_table(spark, "dim_operator"), cleaned)
    return wl.extend_operator_dim(once, cleaned)


def extend_status_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """The well status dimension built from the registry, run twice."""
    cleaned = _cleaned(spark, root)
    once = wl.extend_status_dim(empty_table(spark, "dim_well_status"), cleaned)
    return wl.extend_status_dim(once, cleaned)


def extend_county_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """The county dimension of the registry state built from the registry."""
    return _dim_county(spark, root, _registry_state_id(spark, root))


def assign_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Operators loaded from extracts before 2021, then extended with all extracts."""
    cleaned = wl.clean_registry(read_table(spark, root, "well_registry"))
    cutoff = F.lit(datetime(2021, 1, 1, tzinfo=timezone.utc))
    early = cleaned.where(F.col("line_order.extracted_at") < cutoff)
    run1 = wl.extend_operator_dim(empty_table(spark, "dim_operator"), early)
    return wl.extend_operator_dim(run1, cleaned)


def resolve_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Operator, status and county ids of every cleaned registry line."""
    return _dimensions(spark, root, wells=False)["resolved"].select("extract_file", "line_no", "operator_id", "status_id", "county_id")


def insert_wells_first_wins_job(spark: SparkSession, root: str) -> DataFrame:
    """The well dimension: the first valid line per well number."""
    return _dimensions(spark, root)["dim_well"]


def well_pads_job(spark: SparkSession, root: str) -> DataFrame:
    """Wells grouped into pads: chains of wells at most 100 metres apart."""
    return pads.well_pads(insert_wells_first_wins_job(spark, root))


def require_state_job(spark: SparkSession, root: str, state_code: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """The registry state's id; fails when the state is not seeded."""
    state_id = _registry_state_id(spark, root, state_code)
    return spark.createDataFrame([(state_code, state_id)], "state_code string, state_id bigint")


# -- the warehouse ---------------------------------------------------------------------


def load_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Load a fresh warehouse and report the rows of each output."""
    store, result = _loaded_store(spark, root)
    return result.report(spark)


def run_etl_job(spark: SparkSession, root: str) -> DataFrame:
    """The entry point run twice with GeoJSON export; the second run's report."""
    store = TableStore(spark, scratch_path(spark, "etl"))
    inputs = _inputs(spark, root)
    wh.run_etl(spark, inputs, store, DEFAULT_LOAD_TS, root, make_geojson=True)
    return wh.run_etl(spark, inputs, store, DEFAULT_LOAD_TS, root, make_geojson=True)


def load_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the state dimension, the fact and the well dimension after a load."""
    store, result = _loaded_store(spark, root)
    names = ["dim_state", "fact_state_production_monthly", "dim_well"]
    return spark.createDataFrame([(n, int(result.counts[n])) for n in names], "table_name string, row_count bigint")


def restart_warehouse_load_job(spark: SparkSession, root: str) -> DataFrame:
    """A load stopped after the dimension step, started again: the resulting fact."""
    store = TableStore(spark, scratch_path(spark, "restart"))
    inputs = _inputs(spark, root)
    try:
        wh.load_warehouse(spark, inputs, store, DEFAULT_LOAD_TS, root, stop_after="dim_county")
    except wh.LoadInterrupted:
        pass
    wh.load_warehouse(spark, inputs, store, DEFAULT_LOAD_TS, root)
    return store.read("fact_state_production_monthly")


def export_geojson_job(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON point features of the written wells snapshot (also written, one per line)."""
    store, result = _loaded_store(spark, root)
    _, features = wh.export_geojson(store, result.run_key)
    return features


def _warehouse_and_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    store, _ = _loaded_store(spark, root)
    return wh.current_tables(store)


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary and natural keys in the loaded warehouse and the wells snapshot."""
    t = _warehouse_and_snapshot(spark, root)
    tables = {name: t[name] for name in UNIQUE_KEYS}
    tables["wells_snapshot"] = t["wells_snapshot"]
    return integrity.check_unique_keys(tables, {"wells_snapshot": [("source_well_id",)]})


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys of the loaded warehouse without a parent row."""
    t = _warehouse_and_snapshot(spark, root)
    return integrity.check_foreign_keys({name: t[name] for name in UNIQUE_KEYS})


def warehouse_integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Every key, foreign key and coordinate violation of a loaded warehouse."""
    t = _warehouse_and_snapshot(spark, root)
    tables = {name: t[name] for name in UNIQUE_KEYS}
    unique = integrity.check_unique_keys(tables).select(
        "table_name", F.concat(F.lit("unique "), F.col("key_columns")).alias("rule"), "key_value"
    )
    foreign = integrity.check_foreign_keys(tables).select(
        "table_name", F.concat(F.lit("foreign "), F.col("column_name")).alias("rule"), F.col("child_id").cast("string").alias("key_value")
    )
    _, bad_wells = wl.check_constraints(tables["dim_well"])
    ranges = bad_wells.select(F.lit("dim_well").alias("table_name"), F.col("reason").alias("rule"), F.col("source_well_id").alias("key_value"))
    declared = {name: [f.name for f in WAREHOUSE_TABLES[name].fields if not f.nullable] for name in tables}
    required = integrity.missing_values(tables, declared).select(
        "table_name", F.concat(F.lit("required "), F.col("column_name")).alias("rule"), "key_value"
    )
    return unique.unionByName(foreign).unionByName(ranges).unionByName(required).distinct()


def delete_restrict_job(spark: SparkSession, root: str) -> DataFrame:
    """Each state requested for deletion after a load: deleted unless something refers to it."""
    t = _warehouse_and_snapshot(spark, root)
    refs = [(t["dim_county"], "state_id"), (t["dim_well"], "state_id"), (t["fact_state_production_monthly"], "state_id")]
    _, outcome = integrity.delete_restrict(t["dim_state"], t["dim_state"].select("state_id"), refs, "state_id")
    outcome = reliable_checkpoint(outcome)
    for row in outcome.where("NOT deleted").collect():  # at most one request per state
        try:
            integrity.raise_refused("dim_state", row.state_id)
        except integrity.ReferencedRowError as error:
            log.warning("%s", error)
    return outcome.join(t["dim_state"].select("state_id", "state_code"), "state_id").select("state_code", "deleted")


def delete_set_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Counties whose name starts with S deleted after a load; their wells' county id set to NULL."""
    t = _warehouse_and_snapshot(spark, root)
    doomed = t["dim_county"].where(F.col("county_name").startswith("S"))
    _, wells = integrity.delete_set_null(t["dim_county"], doomed, t["dim_well"], "county_id")
    return wells.select("well_id", "county_id")


__all__ = [name for name in dir() if name.endswith("_job")]
