"""The warehouse load: seed, fact upsert, dimensions, wells, snapshots and county counts.

``load_warehouse`` reads the current version of a ``TableStore`` (or starts
from empty tables), computes every output as a pure function of that version
and the landed inputs, writes each output to a fresh folder and commits them
together. States, counties, operators, statuses and wells only ever gain rows,
so a load writes just the new ones and the table grows by a folder. Every step reads its inputs back from what was written, so a load
that is stopped and started again with the same input and load time resumes
after its last finished step and ends with exactly the same tables and ids.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.geo import feature_json, valid_coordinates
from wellspark.plans import production as prod
from wellspark.plans import wells as wl
from wellspark.schemas import (
    DEFAULT_REGISTRY_STATE,
    PRODUCTS,
    REGISTRY_FIELDS,
    WAREHOUSE_TABLES,
    WELLS_SNAPSHOT_COLUMNS,
    create_star_schema,
    empty_table,
)
from wellspark.sources.rate_sheets import MissingColumnsError, sheet_layout
from wellspark.sources.sinks import write_geojson_features, write_sorted_csv
from wellspark.sources.store import Place, TableStore, count_rows, parts_of
from wellspark.sources.tables import LandedInputs

log = logging.getLogger(__name__)

OUTPUT_ORDER = (
    "dim_state",
    "fact_state_production_monthly",
    "production_snapshot",
    "dim_operator",
    "dim_well_status",
    "dim_county",
    "dim_well",
    "wells_snapshot",
    "wells_by_county",
)


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a given step (used to exercise restarts)."""


def seed_states(existing: DataFrame, state_seed: DataFrame, only_new: bool = False) -> DataFrame:
    """Insert seeded states whose code is absent; existing rows never change.

    The new state's id is its seed position. With ``only_new`` the added rows
    alone are returned.
    """
    seeded = prod.seed_dimension(state_seed)
    new = seeded.join(existing.select("state_code"), "state_code", "left_anti")
    new = new.select(*existing.columns)
    return new if only_new else existing.unionByName(new)


def wells_county_counts(snapshot: DataFrame) -> DataFrame:
    return wl.wells_by_county(snapshot)


def county_csv_writer(df: DataFrame, path: str) -> None:
    write_sorted_csv(df, path, [F.col("well_count").desc(), F.col("county_name").asc()])


@dataclass
class LoadResult:
    seq: int
    run_key: str
    tables: dict[str, Place]
    counts: dict[str, int]
    unmapped_labels: list[str] = field(default_factory=list)

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(name, int(self.counts[name])) for name in OUTPUT_ORDER], "output_name string, row_count bigint"
        )


def run_key_for(source_key: str, load_ts: str, registry_state: str, previous_seq: int | None) -> str:
    """A repeatable identity of one load: same input files, time and starting version give the same key."""
    text = f"{source_key}|{load_ts}|{registry_state}|{previous_seq}"
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def load_warehouse(
    spark: SparkSession,
    inputs: LandedInputs,
    store: TableStore,
    load_ts: str,
    source_key: str,
    registry_state: str = DEFAULT_REGISTRY_STATE,
    stop_after: str | None = None,
    states_of_lines: Column | None = None,
) -> LoadResult:
    """Load facts, dimensions and wells into a new warehouse version and commit it.

    ``registry_state`` is the state of all registry lines; ``states_of_lines``
    may instead name the state of each line (a column expression on cleaned
    lines), for several registries in one load. If another load commits
    meanwhile, ``CommitConflict`` is raised and nothing is published; started
    again, the load builds on the newer version.
    """
    current = store.current()
    kept: dict[str, Place] = current["tables"] if current else {}
    previous = create_star_schema(spark, {name: store.read_path(*kept[name]) for name in WAREHOUSE_TABLES if name in kept})
    run_key = run_key_for(f"{source_key}|{inputs.fingerprint()}", load_ts, registry_state, current["seq"] if current else None)
    finished = store.finished(run_key)
    written: dict[str, Place] = {}

    def step(name: str, build: Callable[[], DataFrame], fmt: str = "parquet", writer=None, grows: bool = False) -> DataFrame:
        """Write a table, or only its new rows if it ``grows``, unless a stopped run has done so; the table read back."""
        path = finished[name][0] if name in finished else store.write(run_key, name, build(), fmt, writer)
        if grows and name in kept:
            has_new = not store.read_path(path, fmt).isEmpty()
            written[name] = (parts_of(kept[name]) + [path] * has_new, fmt)
        else:
            written[name] = (path, fmt)
        if stop_after == name:
            raise LoadInterrupted(f"stopped after {name}")
        return store.read_path(*written[name])

    def resumable(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """An intermediate table that several steps read, unpublished; a restarted load finds it in the store."""
        return store.read_path(finished[name][0] if name in finished else store.write(run_key, name, build()), "parquet")

    def load_production(dim_state: DataFrame) -> list[str]:
        production = prod.load_production(inputs.oil_rate_sheets, inputs.gas_rate_sheets, inputs.rate_sheet_headers)
        step("failed_rate_files", lambda: production.oil.failed_files.unionByName(production.gas.failed_files))
        step("rejected_releases", lambda: production.rejected_releases)
        # The merged production feeds the fact, the snapshot and the label warning: write it once.
        rows = resumable("merged_production", lambda: production.rows)
        labels = prod.warn_unmapped(prod.unmapped_labels(rows, dim_state))
        applied = store.read_path(*kept["applied_releases"]) if "applied_releases" in kept else None
        name = "fact_state_production_monthly"
        fact = step(name, lambda: prod.upsert_fact(previous[name], rows, dim_state, load_ts, applied))
        step("applied_releases", lambda: prod.applied_releases(applied, rows, dim_state))
        step("production_snapshot", lambda: prod.production_snapshot(fact, rows, dim_state))
        return labels

    def load_registry(dim_state: DataFrame) -> None:
        state: int | DataFrame = wl.require_state(dim_state, registry_state) if states_of_lines is None else dim_state

        def clean() -> DataFrame:
            lines = wl.clean_registry_to_write(inputs.well_registry, registry_state)
            return lines if states_of_lines is None else lines.withColumn("state_code", states_of_lines)

        # Cleaned lines feed three dimensions, the wells and the snapshot: write them once.
        cleaned = resumable("cleaned_registry", clean)
        if states_of_lines is not None:
            wl.require_states(dim_state, cleaned)
        dim_operator = step("dim_operator", lambda: wl.extend_operator_dim(previous["dim_operator"], cleaned, only_new=True), grows=True)
        dim_status = step("dim_well_status", lambda: wl.extend_status_dim(previous["dim_well_status"], cleaned, only_new=True), grows=True)
        dim_county = step("dim_county", lambda: wl.extend_county_dim(previous["dim_county"], cleaned, state, only_new=True), grows=True)
        resolved = wl.resolve_foreign_keys(cleaned, dim_operator, dim_status, dim_county, state)
        step("rejected_wells", lambda: wl.check_constraints(wl.filter_natural_key(cleaned))[1])
        step("dim_well", lambda: wl.insert_wells_first_wins(previous["dim_well"], resolved, only_new=True), grows=True)
        snapshot = step("wells_snapshot", lambda: wl.wells_snapshot(resolved))
        step("wells_by_county", lambda: wells_county_counts(snapshot), fmt="csv", writer=county_csv_writer)

    require_inputs(inputs)
    dim_state = step("dim_state", lambda: seed_states(previous["dim_state"], inputs.state_seed, only_new=True), grows=True)
    with ThreadPoolExecutor(4) as pool:  # production and registry do not depend on each other
        wells, production = pool.submit(load_registry, dim_state), pool.submit(load_production, dim_state)
        wells.result()
        labels = production.result()
        seq = store.commit(run_key, {**kept, **written}, current["seq"] if current else 0)
        counts = dict(zip(OUTPUT_ORDER, pool.map(lambda name: count_rows(store.read_path(*written[name])), OUTPUT_ORDER)))
    return LoadResult(seq=seq, run_key=run_key, tables=written, counts=counts, unmapped_labels=labels)


def require_inputs(inputs: LandedInputs) -> None:
    """Fail before anything is loaded, naming every required column that any input lacks."""
    missing = {}
    for product, spec in PRODUCTS.items():
        if sheet_layout(inputs.rate_sheet_headers, product).month_column is None:
            missing[spec["table"]] = ["Month"]
    absent = [c for c in REGISTRY_FIELDS if c not in inputs.well_registry.columns]
    if absent:
        missing["well_registry"] = absent
    if missing:
        raise MissingColumnsError(", ".join(missing), [f"{table}.{c}" for table, columns in missing.items() for c in columns])


def version_changes(store: TableStore, before: dict | None, after: dict) -> DataFrame:
    """What a load changed between two committed versions, one row per warehouse table.

    Columns: table_name, rows_before, inserted, updated, rows_after. Rows of
    all tables but the fact never change, so the rows of their added folders
    are counted; the fact is compared by key, and counts as updated where a
    volume differs (NULL differs from any number).
    """
    spark, rows = store.spark, []
    for name in WAREHOUSE_TABLES:
        old = before["tables"].get(name) if before else None
        new = after["tables"][name]
        n_before = count_rows(store.read_path(*old)) if old else 0
        if name != "fact_state_production_monthly":
            added = [part for part in parts_of(new) if not old or part not in parts_of(old)]
            inserted, updated = (count_rows(store.read_path(added, new[1])) if added else 0), 0
        else:
            changed = changed_fact_rows(store.read_path(*old) if old else empty_table(spark, name), store.read_path(*new))
            inserted, updated = changed.agg(F.count_if("added"), F.count_if(~F.col("added"))).first()
        rows.append((name, n_before, inserted, updated, n_before + inserted))
    return spark.createDataFrame(rows, "table_name string, rows_before long, inserted long, updated long, rows_after long")


def changed_fact_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows that are new (``added``) or whose volumes differ from ``before``."""
    keys, values = ["state_id", "period_month"], F.struct("oil_bbl", "gas_mcf")
    old = before.select(*keys, values.alias("old"))
    joined = after.select(*keys, "oil_bbl", "gas_mcf").join(old, keys, "left")
    return joined.where(~values.eqNullSafe(F.col("old"))).select(*keys, F.col("old").isNull().alias("added"))


def current_tables(store: TableStore) -> dict[str, DataFrame]:
    """The committed warehouse tables and snapshots of a store, by name."""
    version = store.current()
    if version is None:
        return {}
    return {name: store.read_path(path, fmt) for name, (path, fmt) in version["tables"].items()}


def register_views(store: TableStore) -> list[str]:
    """Register the committed tables as temporary views, plus the wells-per-county view."""
    from wellspark.plans.reports import vw_wells_by_county

    tables = current_tables(store)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if {"dim_well", "dim_county", "dim_state"} <= set(tables):
        vw_wells_by_county(tables["dim_well"], tables["dim_county"], tables["dim_state"]).createOrReplaceTempView(
            "vw_wells_by_county"
        )
    return sorted(tables) + ["vw_wells_by_county"]


def geojson_features(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with valid coordinates as GeoJSON features, repeats kept.

    Returns source_well_id, longitude, latitude and ``feature``, the JSON text
    of the feature with every snapshot column as a property (NULLs as null).
    """
    valid = snapshot.where(valid_coordinates("latitude", "longitude"))
    return valid.select(
        "source_well_id", "longitude", "latitude", feature_json(list(WELLS_SNAPSHOT_COLUMNS)).alias("feature")
    )


def export_geojson(store: TableStore, run_key: str = "geojson") -> tuple[str, DataFrame]:
    """Write the current wells snapshot's valid points as GeoJSON features, one per line."""
    snapshot = store.read("wells_snapshot")
    if snapshot is None:
        raise RuntimeError("no committed wells snapshot to export")
    features = geojson_features(snapshot)
    path = store.write(run_key, "wells_geojson", features, "text", write_geojson_features)
    return path, features


def run_etl(
    spark: SparkSession,
    inputs: LandedInputs,
    store: TableStore,
    load_ts: str,
    source_key: str,
    apply_schema: bool = True,
    make_geojson: bool = False,
    registry_state: str = DEFAULT_REGISTRY_STATE,
) -> DataFrame:
    """Entry point: load the warehouse, optionally export GeoJSON, report output sizes.

    With ``apply_schema`` the missing tables start empty and states are seeded
    (seeding again adds nothing); a load always needs the seeded state list.
    """
    if not apply_schema and store.current() is None:
        raise RuntimeError("the warehouse has no tables; run with apply_schema=True first")
    result = load_warehouse(spark, inputs, store, load_ts, source_key, registry_state)
    register_views(store)
    report = result.report(spark)
    if make_geojson:
        path, _ = export_geojson(store, result.run_key)
        n = count_rows(spark.read.text(path))
        report = report.unionByName(spark.createDataFrame([("wells_geojson", n)], "output_name string, row_count bigint"))
    return report
