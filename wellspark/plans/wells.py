"""Registry loading: cleaned well lines, the operator/status/county dimensions and the wells.

There are three populations of wells, on purpose:

- the wells snapshot: every keyed line (duplicates and bad coordinates kept);
- the county counts and map export: keyed lines with valid coordinates;
- ``dim_well``: per well number, the first line whose coordinates pass the
  table's checks (NULL coordinates pass), never updated afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import lenient_date, prepare_date
from wellspark.functions.geo import valid_coordinates
from wellspark.functions.numbers import lenient_double, prepare_number
from wellspark.functions.text import clean_text, nonblank, title_case_runs
from wellspark.operators.dimensions import distinct_members, extend_dimension, insert_first_wins
from wellspark.schemas import DEFAULT_REGISTRY_STATE, WELL_COLUMNS, WELLS_SNAPSHOT_COLUMNS
from wellspark.sources.registry import LINE_KEY, distinct_lines, line_order, separate_repeats
from wellspark.sources.sinks import written


class StateNotSeededError(RuntimeError):
    """The registry's state is not in the state dimension."""


def project_rename(lines: DataFrame) -> DataFrame:
    """The registry fields the loader uses under canonical names, values untouched."""
    return lines.select(
        *LINE_KEY,
        F.col("API_WellNo").alias("source_well_id"),
        F.col("Well_Name").alias("well_name"),
        F.col("County").alias("county_name"),
        F.col("Company_name").alias("operator_name"),
        F.col("GeneralWellStatus").alias("status_desc"),
        F.col("Surface_latitude").alias("latitude"),
        F.col("Surface_Longitude").alias("longitude"),
        F.col("Date_Spudded").alias("spud_date"),
        F.col("Dt_Mod").alias("last_updated"),
    )


def clean_registry(registry: DataFrame, registry_state: str = DEFAULT_REGISTRY_STATE, missing_text: str | None = None) -> DataFrame:
    """Distinct registry lines cleaned into the eleven typed well columns.

    Also returns extract_file, line_no and ``line_order`` (file order), which
    later steps use for first-appearance rules. ``missing_text="nan"`` turns
    missing text into ``nan`` the way some loaders do; the default keeps NULL.
    """
    return clean_lines(distinct_lines(registry), registry_state, missing_text)


def clean_registry_to_write(registry: DataFrame, registry_state: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """As ``clean_registry``, for results that are written once and read often: it looks for repeated lines at once."""
    return clean_lines(separate_repeats(registry), registry_state)


def clean_lines(
    lines: DataFrame, registry_state: str = DEFAULT_REGISTRY_STATE, missing_text: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Row-by-row cleaning of registry lines (no deduplication), usable on streams.

    Normalised text is computed in one projection and parsed in the next, so
    each regular expression runs once per value. Columns ``keep`` of the
    lines are passed on as they are.
    """
    prepared = lines.select(
        *LINE_KEY,
        line_order().alias("line_order"),
        clean_text("API_WellNo", missing_text).alias("source_well_id"),
        clean_text("Well_Name", missing_text).alias("well_name"),
        F.lit(registry_state).alias("state_code"),
        clean_text("County", missing_text).alias("_ws_county"),
        clean_text("Company_name", missing_text).alias("operator_name"),
        clean_text("GeneralWellStatus", missing_text).alias("status_desc"),
        prepare_number("Surface_latitude").alias("_ws_lat"),
        prepare_number("Surface_Longitude").alias("_ws_lon"),
        prepare_date("Date_Spudded").alias("_ws_spud"),
        prepare_date("Dt_Mod").alias("_ws_mod"),
        *keep,
    )
    parsed = prepared.select(
        *LINE_KEY,
        "line_order",
        "source_well_id",
        "well_name",
        "state_code",
        title_case_runs("_ws_county").alias("county_name"),
        "operator_name",
        "status_desc",
        lenient_double("_ws_lat", prepared=True).alias("latitude"),
        lenient_double("_ws_lon", prepared=True).alias("longitude"),
        lenient_date("_ws_spud", prepared=True).alias("spud_date"),
        lenient_date("_ws_mod", prepared=True).alias("last_updated"),
        *keep,
    )
    return parsed.withColumn("coord_valid", valid_coordinates("latitude", "longitude"))


def load_wells(registry: DataFrame, registry_state: str = DEFAULT_REGISTRY_STATE, missing_text: str | None = None) -> DataFrame:
    """Cleaned lines as extract_file, line_no and the eleven well columns."""
    return clean_registry(registry, registry_state, missing_text).select(*LINE_KEY, *WELL_COLUMNS)


def filter_natural_key(cleaned: DataFrame) -> DataFrame:
    """Lines with a well number (not NULL, not empty after stripping)."""
    return cleaned.where(nonblank("source_well_id"))


def coordinate_violation() -> F.Column:
    """The reason a line fails the well table's coordinate checks, or NULL when it passes.

    NULL coordinates pass; infinities fail.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("latitude_out_of_range"))
        .when(lon.isNotNull() & ~lon.between(-180.0, 180.0), F.lit("longitude_out_of_range"))
    )


def check_constraints(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split keyed lines into (accepted, rejected); rejected rows carry a ``reason``."""
    tagged = keyed.withColumn("reason", coordinate_violation())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def require_state(dim_state: DataFrame, state_code: str) -> int:
    """The state id of ``state_code`` (exact match); fails when it is not seeded."""
    rows = dim_state.where(F.col("state_code") == state_code).select("state_id").limit(2).collect()
    if not rows:
        raise StateNotSeededError(f"state {state_code!r} is not in the state dimension")
    return int(rows[0].state_id)


def require_states(dim_state: DataFrame, cleaned: DataFrame) -> None:
    """Fail naming every state of the cleaned lines that is not seeded."""
    absent = cleaned.select("state_code").distinct().join(F.broadcast(dim_state), "state_code", "left_anti").collect()
    if absent:
        raise StateNotSeededError(f"states not in the state dimension: {sorted(str(r.state_code) for r in absent)}")


def extend_operator_dim(existing: DataFrame, cleaned: DataFrame, only_new: bool = False) -> DataFrame:
    """Add operators not yet present (exact text), in order of first appearance."""
    members = distinct_members(cleaned, "operator_name", "line_order")
    return extend_dimension(existing, members, ["operator_name"], "operator_id", only_new=only_new)


def extend_status_dim(existing: DataFrame, cleaned: DataFrame, only_new: bool = False) -> DataFrame:
    """Add well statuses not yet present; the description is the natural key."""
    members = distinct_members(cleaned, "status_desc", "line_order")
    return extend_dimension(existing, members, ["status_desc"], "status_id", only_new=only_new)


def extend_county_dim(existing: DataFrame, cleaned: DataFrame, state_id: int | DataFrame, only_new: bool = False) -> DataFrame:
    """Add counties not yet present, within the registry's state: key (state_id, county_name).

    For lines of several registries, ``state_id`` is a table that gives the
    state_id of each state_code.
    """
    if isinstance(state_id, DataFrame):
        named = cleaned.join(F.broadcast(state_id.select("state_code", "state_id")), "state_code")  # at most one row per state
        first = named.where(nonblank("county_name")).groupBy("state_id", "county_name").agg(F.min("line_order").alias("first_seen"))
        return extend_dimension(existing, first, ["state_id", "county_name"], "county_id", only_new=only_new)
    members = distinct_members(cleaned, "county_name", "line_order").withColumn("state_id", F.lit(state_id).cast("long"))
    return extend_dimension(existing, members, ["state_id", "county_name"], "county_id", only_new=only_new)


def resolve_foreign_keys(
    cleaned: DataFrame, dim_operator: DataFrame, dim_status: DataFrame, dim_county: DataFrame, state_id: int | DataFrame
) -> DataFrame:
    """Add operator_id, status_id, state_id and county_id by exact cleaned name; misses give NULL.

    A county is looked up within its line's state. The join strategy is
    left to adaptive execution, which broadcasts a dimension once its actual
    size is known to be small.
    """
    if isinstance(state_id, DataFrame):
        placed = cleaned.join(F.broadcast(state_id.select("state_code", "state_id")), "state_code")
    else:
        placed = cleaned.withColumn("state_id", F.lit(state_id).cast("long"))
    return (
        placed.join(dim_operator.select("operator_name", "operator_id"), "operator_name", "left")
        .join(dim_status.select("status_desc", "status_id"), "status_desc", "left")
        .join(dim_county.select("state_id", "county_name", "county_id"), ["state_id", "county_name"], "left")
    )


def wells_snapshot(resolved: DataFrame) -> DataFrame:
    """Every keyed line with its resolved ids: the eleven well columns and four ids."""
    return filter_natural_key(resolved).select(*WELLS_SNAPSHOT_COLUMNS)


_DIM_WELL_VALUES = [
    "source_well_id",
    "well_name",
    "state_id",
    "county_id",
    "operator_id",
    "status_id",
    "latitude",
    "longitude",
    "spud_date",
    "last_updated",
]


def insert_wells_first_wins(existing: DataFrame, resolved: DataFrame, only_new: bool = False) -> DataFrame:
    """Add wells not yet present: per well number, the first line passing the checks.

    Lines are ordered by (extracted_at, extract_file, line_no). Lines failing
    the coordinate checks are skipped before the first line is chosen. Most
    lines are of known wells: the new well numbers are looked up first, so
    that only their lines are moved.
    """
    accepted, _ = check_constraints(filter_natural_key(resolved))
    if not existing.isEmpty():
        numbers = accepted.select("source_well_id").distinct()
        new = written(numbers.join(existing.select("source_well_id"), "source_well_id", "left_anti"), "new-well-numbers")
        accepted = accepted.join(new, "source_well_id", "left_semi")
    return insert_first_wins(existing, accepted, "source_well_id", "line_order", "well_id", _DIM_WELL_VALUES, only_new)


def line_outcomes(cleaned: DataFrame) -> DataFrame:
    """Each cleaned line's key, order and well number, and the ``reason`` for which it is refused, if any."""
    reason = F.when(~F.coalesce(nonblank("source_well_id"), F.lit(False)), F.lit("no_well_number")).otherwise(coordinate_violation())
    return cleaned.select(*LINE_KEY, "line_order", "source_well_id", reason.alias("reason"))


def registry_load_report(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per extract file, what became of its delivered lines; every line counts in one column.

    A well is loaded from its first accepted line. Only those first lines are
    looked up per well, so wells with very many lines cost a partial minimum.
    """
    delivered = registry.groupBy("extract_file").agg(F.count(F.lit(1)).alias("delivered"))
    lines = outcomes.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason") == "no_well_number").alias("no_well_number"),
        F.count_if(F.col("reason") != "no_well_number").alias("out_of_range"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )
    first = outcomes.where("reason IS NULL").groupBy("source_well_id").agg(F.min("line_order").alias("first"))
    loaded = first.groupBy(F.col("first.extract_file").alias("extract_file")).agg(F.count(F.lit(1)).alias("loaded"))
    new = F.coalesce("loaded", F.lit(0))
    return delivered.join(lines, "extract_file").join(loaded, "extract_file", "left").select(
        "extract_file", "delivered", (F.col("delivered") - F.col("lines")).alias("repeated"), "no_well_number", "out_of_range",
        (F.col("accepted") - new).alias("known_well"), new.alias("loaded"),
    )


def wells_by_county(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with valid coordinates counted per county name (repeats counted).

    A partial aggregate: the share of a hot county is summed on the map side.
    """
    return (
        snapshot.where(F.col("coord_valid") & F.col("county_name").isNotNull())
        .groupBy("county_name")
        .agg(F.count(F.lit(1)).alias("well_count"))
    )


def sort_by_count(counts: DataFrame) -> DataFrame:
    """County counts by well_count descending, then county_name ascending."""
    return counts.orderBy(F.col("well_count").desc(), F.col("county_name").asc())
