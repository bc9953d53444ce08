"""Reports over the warehouse: trailing totals, county rankings, per-well production, YoY.

All reports take warehouse tables as DataFrames. The state dimension is the
fixed seed list and is broadcast; everything else is left to the optimizer
and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import shift_months
from wellspark.functions.geo import map_tile
from wellspark.functions.numbers import change, percent_change, safe_ratio
from wellspark.operators.keys import assign_surrogate_keys, rank_first


def join_fact_state(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Every fact row with its state's code and name (inner join on state_id)."""
    return fact.join(F.broadcast(dim_state.select("state_id", "state_code", "state_name")), "state_id")


def filter_state(fact_states: DataFrame, state_code: str) -> DataFrame:
    """Fact rows of one state, by exact state code."""
    return fact_states.where(F.col("state_code") == F.lit(state_code))


def fact_for_state(fact: DataFrame, dim_state: DataFrame, state_code: str) -> DataFrame:
    """One state's fact rows, restricted through a one-row parameter table (a semi-join)."""
    params = fact.sparkSession.createDataFrame([(state_code,)], "target_state_code string")
    states = dim_state.join(F.broadcast(params), F.col("state_code") == F.col("target_state_code"), "left_semi")
    return fact.join(F.broadcast(states.select("state_id", "state_code")), "state_id")


def latest_period(fact_states: DataFrame, by: str = "state_code") -> DataFrame:
    """Latest period_month per group (rows with NULL measures count)."""
    return fact_states.groupBy(by).agg(F.max("period_month").alias("max_period_month"))


def with_latest_period(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Attach the latest period_month (per ``by``, or overall) to every row as ``max_dt``."""
    if by is None:
        latest = rows.agg(F.max("period_month").alias("max_dt"))
        return rows.crossJoin(F.broadcast(latest))
    latest = rows.groupBy(by).agg(F.max("period_month").alias("max_dt"))
    return rows.join(latest, by)


def trailing_months(rows: DataFrame, months: int = 12, by: str | None = "state_code") -> DataFrame:
    """Rows in the ``months`` calendar months ending at their group's own latest month."""
    dated = with_latest_period(rows, by)
    return dated.where(F.col("period_month") >= shift_months("max_dt", 1 - months)).drop("max_dt")


def total_volumes(rows: DataFrame) -> DataFrame:
    """Ungrouped oil and gas sums: NULLs skipped, NULL when nothing is summed."""
    return rows.agg(F.sum("oil_bbl").alias("total_oil_bbl"), F.sum("gas_mcf").alias("total_gas_mcf"))


def trailing_12m_totals(fact: DataFrame, dim_state: DataFrame, state_code: str = "WV", months: int = 12) -> DataFrame:
    """One state's totals over the months ending at its latest month. Always one row."""
    rows = filter_state(join_fact_state(fact, dim_state), state_code)
    last = trailing_months(rows, months, by=None)
    return total_volumes(last).select(
        F.lit(f"{state_code} total last {months} months").alias("metric"), "total_oil_bbl", "total_gas_mcf"
    )


def join_well_county_state(dim_well: DataFrame, dim_county: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Wells with their county and the county's state; wells without a county drop out."""
    counties = dim_county.join(F.broadcast(dim_state.select("state_id", "state_code")), "state_id").select(
        "county_id", "county_name", "state_code"
    )
    return dim_well.where(F.col("county_id").isNotNull()).join(counties, "county_id")


def vw_wells_by_county(dim_well: DataFrame, dim_county: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Wells per county (through the county's state); counties without wells are absent."""
    wells = join_well_county_state(dim_well, dim_county, dim_state)
    return wells.groupBy("county_id", "state_code", "county_name").agg(F.count("well_id").alias("well_count"))


def top_k_counties(view: DataFrame, k: int = 5) -> DataFrame:
    """The k counties with most wells; ties by state_code, then county_name."""
    order = [F.col("well_count").desc(), F.col("state_code").asc(), F.col("county_name").asc()]
    return rank_first(view, order, k).select("rank", "state_code", "county_name", "well_count")


def top_county(view: DataFrame) -> DataFrame:
    """The county with the most wells (no row when no well has a county)."""
    return top_k_counties(view, 1).drop("rank")


def state_well_count(dim_well: DataFrame, dim_county: DataFrame, dim_state: DataFrame, state_code: str) -> DataFrame:
    """Exactly one row: the number of wells whose county belongs to the state (0 if none)."""
    wells = join_well_county_state(dim_well, dim_county, dim_state).where(F.col("state_code") == F.lit(state_code))
    return wells.agg(F.count("well_id").alias("wells_in_state")).select(
        F.lit(state_code).alias("state_code"), "wells_in_state"
    )


def production_per_well(fact: DataFrame, dim_state: DataFrame, dim_well: DataFrame, dim_county: DataFrame,
                        state_code: str = "NY", months: int = 12) -> DataFrame:
    """One state's trailing totals divided by its well count. Exactly one row.

    With no fact rows for the state, totals, the well count and the ratios
    are all NULL; missing gas stays NULL; zero wells give NULL ratios.
    """
    rows = fact_for_state(fact, dim_state, state_code)
    last = trailing_months(rows, months, by=None)
    totals = last.agg(
        F.sum("oil_bbl").alias("total_oil_bbl_12mo"),
        F.sum("gas_mcf").alias("total_gas_mcf_12mo"),
        F.count(F.lit(1)).alias("_ws_rows"),
    )
    wells = state_well_count(dim_well, dim_county, dim_state, state_code).select("wells_in_state")
    # Both sides are single-row aggregates, so the cross join pairs one row with one row.
    both = totals.crossJoin(wells)
    count = F.when(F.col("_ws_rows") > 0, F.col("wells_in_state"))
    return both.select(
        F.lit(state_code).alias("state_code"),
        "total_oil_bbl_12mo",
        "total_gas_mcf_12mo",
        count.alias("wells_in_state"),
        safe_ratio("total_oil_bbl_12mo", count).alias("oil_bbl_per_well_12mo"),
        safe_ratio("total_gas_mcf_12mo", count).alias("gas_mcf_per_well_12mo"),
    )


def oil_per_well_by_state(fact: DataFrame, dim_state: DataFrame, dim_well: DataFrame, dim_county: DataFrame, months: int = 12) -> DataFrame:
    """For every state with facts: trailing oil total, well count (0 if none) and oil per well."""
    rows = join_fact_state(fact, dim_state)
    totals = trailing_months(rows, months, by="state_code").groupBy("state_code").agg(
        F.sum("oil_bbl").alias("total_oil_bbl_12mo")
    )
    wells = join_well_county_state(dim_well, dim_county, dim_state).groupBy("state_code").agg(
        F.count("well_id").alias("wells_in_state")
    )
    out = totals.join(wells, "state_code", "left").withColumn("wells_in_state", F.coalesce("wells_in_state", F.lit(0)).cast("long"))
    return out.select(
        "state_code",
        "total_oil_bbl_12mo",
        "wells_in_state",
        safe_ratio("total_oil_bbl_12mo", "wells_in_state").alias("oil_bbl_per_well_12mo"),
    )


def annual_totals(fact_states: DataFrame) -> DataFrame:
    """Months rolled up to state and calendar year; NULL when a year has no value."""
    return fact_states.groupBy("state_code", F.year("period_month").alias("year")).agg(
        F.sum("oil_bbl").alias("oil_bbl_year"), F.sum("gas_mcf").alias("gas_mcf_year")
    )


def lag_previous_year(annual: DataFrame) -> DataFrame:
    """Each state-year with the state's previous present year's totals (NULL for the first).

    Partitioned by state: one task per state's handful of years.
    """
    w = Window.partitionBy("state_code").orderBy("year")
    return annual.select(
        "state_code",
        "year",
        "oil_bbl_year",
        F.lag("oil_bbl_year").over(w).alias("prev_oil_bbl_year"),
        "gas_mcf_year",
        F.lag("gas_mcf_year").over(w).alias("prev_gas_mcf_year"),
    )


def change_and_percent(lagged: DataFrame) -> DataFrame:
    """Change and percentage change; the percentage is NULL when the previous value is NULL or 0."""
    return lagged.select(
        "state_code",
        "year",
        change("oil_bbl_year", "prev_oil_bbl_year").alias("oil_delta"),
        percent_change("oil_bbl_year", "prev_oil_bbl_year").alias("oil_pct"),
        change("gas_mcf_year", "prev_gas_mcf_year").alias("gas_delta"),
        percent_change("gas_mcf_year", "prev_gas_mcf_year").alias("gas_pct"),
    )


def year_over_year(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Annual totals per state with the previous present year, change and percentage."""
    lagged = lag_previous_year(annual_totals(join_fact_state(fact, dim_state)))
    return lagged.select(
        "state_code",
        "year",
        "oil_bbl_year",
        "prev_oil_bbl_year",
        change("oil_bbl_year", "prev_oil_bbl_year").alias("oil_bbl_yoy_delta"),
        percent_change("oil_bbl_year", "prev_oil_bbl_year").alias("oil_bbl_yoy_pct"),
        "gas_mcf_year",
        "prev_gas_mcf_year",
        change("gas_mcf_year", "prev_gas_mcf_year").alias("gas_mcf_yoy_delta"),
        percent_change("gas_mcf_year", "prev_gas_mcf_year").alias("gas_mcf_yoy_pct"),
    ).orderBy("state_code", "year")


def latest_fact_rows(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k most recent fact rows, by period_month descending then state_id."""
    order = [F.col("period_month").desc(), F.col("state_id").asc()]
    return rank_first(fact, order, k).select("rank", "prod_id", "state_id", "period_month", "oil_bbl", "gas_mcf", "source")


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def positions(df: DataFrame, order_by, position: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order_by`` without a single-task sort."""
    return assign_surrogate_keys(df, order_by, position).withColumn(position, F.col(position).cast("int"))


def map_tiles(points: DataFrame, deepest: int = 14) -> DataFrame:
    """Number of points per web map tile at every zoom level from 0 to ``deepest``.

    Points are counted once, in the tiles of the deepest level; every coarser
    tile holds the sum of its four parts.
    """
    x, y = map_tile(deepest)
    finest = points.groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    levels = finest.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom"))
    up = F.lit(deepest) - F.col("zoom")
    at = lambda c: F.call_function("shiftright", F.col(c), up).alias(c)
    return levels.select("zoom", at("x"), at("y"), "n").groupBy("zoom", "x", "y").agg(F.sum("n").alias("well_count"))
