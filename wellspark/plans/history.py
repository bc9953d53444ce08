"""Versions over time: of the monthly production fact and of the wells.

Rows of one key are put in order, neighbours with equal values form one
version, and a version is valid until the next one starts. Every step uses
the same partitioning and order, so a history takes one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.plans.production import lookup_state
from wellspark.plans.wells import check_constraints, filter_natural_key

WELL_DETAILS = ("well_name", "county_name", "operator_name", "status_desc", "latitude", "longitude", "spud_date")


def versions(rows: DataFrame, keys: list[str], order: list[str], values: list[str], start: str) -> DataFrame:
    """The first row of each run of equal ``values``, with version_no, valid_from and valid_to.

    NULL equals NULL. ``start`` is the column from which a row is valid.
    """
    by = Window.partitionBy(*keys).orderBy(*order)
    state = F.struct(*values)
    changed = rows.withColumn("_ws_same", state.eqNullSafe(F.lag(state).over(by))).where("NOT _ws_same").drop("_ws_same")
    return changed.select(
        "*",
        F.row_number().over(by).alias("version_no"),
        F.col(start).alias("valid_from"),
        F.lead(start).over(by).alias("valid_to"),
    )


def production_history(production: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Every version of each state's monthly volumes, from accepted releases.

    Of releases published at the same instant, the one with the highest id
    counts. Rows without ``valid_to`` are the current fact.
    """
    keys, order = ["state_id", "period_month"], ["published_at", "release_id"]
    keyed = lookup_state(production, dim_state)
    following = F.lead("published_at").over(Window.partitionBy(*keys).orderBy(*order))
    last = keyed.withColumn("_ws_next", following).where("_ws_next IS NULL OR _ws_next <> published_at").drop("_ws_next")
    return versions(last, keys, order, ["oil_bbl", "gas_mcf"], "published_at").select(
        *keys, "version_no", "oil_bbl", "gas_mcf", "release_id", "valid_from", "valid_to"
    )


def well_history(cleaned: DataFrame) -> DataFrame:
    """Every version of each well's details, from cleaned registry lines that the well table accepts.

    A line takes effect on its last update or, without one, on the UTC day of
    its extract. Of a well's lines for one day the last in file order counts;
    they are combined before the shuffle, so a well delivered very often
    leaves at most one row per day.
    """
    accepted, _ = check_constraints(filter_natural_key(cleaned))
    extract_day = F.date_from_unix_date(F.floor(F.unix_seconds("line_order.extracted_at") / 86400).cast("int"))
    daily = (
        accepted.withColumn("effective", F.coalesce("last_updated", extract_day))
        .groupBy("source_well_id", "effective")
        .agg(F.max(F.struct("line_order", *WELL_DETAILS)).alias("last"))
        .select("source_well_id", "effective", *[F.col(f"last.{c}").alias(c) for c in WELL_DETAILS])
    )
    return versions(daily, ["source_well_id"], ["effective"], list(WELL_DETAILS), "effective").select(
        "source_well_id", "valid_from", "valid_to", *WELL_DETAILS
    )


def monthly_status(history: DataFrame, last_day: DataFrame) -> DataFrame:
    """Wells per county and status at the end of every month, from ``well_history``.

    Months run up to that of the one date in ``last_day``. A version counts
    from the month in which it starts up to the one before it is replaced.
    Only those two months of each version are counted; a running sum per
    county and status gives the months between.
    """
    group = ["county_name", "status_desc"]
    month = lambda day: F.trunc(day, "month")
    changes = history.select(*group, F.explode(F.array(
        F.struct(month("valid_from").alias("period_month"), F.lit(1).alias("wells")),
        F.struct(month("valid_to").alias("period_month"), F.lit(-1).alias("wells")),
    )).alias("c")).select(*group, "c.*").where(F.col("period_month").isNotNull())
    changes = changes.groupBy(*group, "period_month").agg(F.sum("wells").alias("wells")).where("wells <> 0")
    by = Window.partitionBy(*group).orderBy("period_month")  # at most one row per month
    running = changes.select(
        *group, "period_month", F.sum("wells").over(by).alias("well_count"), F.add_months(F.lead("period_month").over(by), -1).alias("until")
    ).where("well_count > 0")
    end = month(F.col("_ws_last"))
    bounded = running.crossJoin(F.broadcast(last_day.toDF("_ws_last"))).withColumn("until", F.least("until", end)).where("period_month <= until")
    months = F.explode(F.sequence("period_month", "until", F.expr("INTERVAL 1 MONTH")))
    return bounded.select(months.alias("period_month"), *group, "well_count")
