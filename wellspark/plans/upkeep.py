"""Upkeep of a stored warehouse: monthly refreshes, loads at the same time, annual totals, deletes, merged operators.

Every change reads one committed version, writes the tables that it changes
and commits them together. If another load commits first, the change is
worked out again on the newer version (``TableStore.update``).
"""

from __future__ import annotations

import logging
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.plans import production as prod
from wellspark.plans import reports as rep
from wellspark.plans import warehouse as wh
from wellspark.plans.jobs import DEFAULT_LOAD_TS
from wellspark.schemas import empty_table
from wellspark.session import scratch_path
from wellspark.sources.sinks import written
from wellspark.sources.store import CommitConflict, Place, TableStore
from wellspark.sources.tables import LandedInputs, read_table

log = logging.getLogger(__name__)

FACT = "fact_state_production_monthly"


# -- refreshes ------------------------------------------------------------------------


def delivered(inputs: LandedInputs, until: datetime | None = None, since: datetime | None = None) -> LandedInputs:
    """The releases published and registry lines extracted before ``until`` and not before ``since``."""

    def part(df: DataFrame, at: str) -> DataFrame:
        df = df if until is None else df.where(F.col(at) < F.lit(until))
        return df if since is None else df.where(F.col(at) >= F.lit(since))

    return replace(
        inputs,
        oil_rate_sheets=part(inputs.oil_rate_sheets, "published_at"),
        gas_rate_sheets=part(inputs.gas_rate_sheets, "published_at"),
        well_registry=part(inputs.well_registry, "extracted_at"),
    )


def refresh_warehouse(spark: SparkSession, inputs: LandedInputs, store: TableStore, load_ts: str, source_key: str) -> DataFrame:
    """Add newly delivered files to the warehouse and report, per table, what that changed."""
    while True:
        before = store.current()
        try:
            seq = wh.load_warehouse(spark, inputs, store, load_ts, source_key).seq
        except CommitConflict:
            continue
        after = next(v for v in store.versions() if v["seq"] == seq)
        if (before["seq"] if before else 0) == seq - 1:
            return wh.version_changes(store, before, after)
        return wh.version_changes(store, next(v for v in store.versions() if v["seq"] == seq - 1), after)


def _apply(store: TableStore, base: dict | None, production: DataFrame, dim_state: DataFrame, load_ts: str) -> dict[str, Place]:
    """Write the fact of version ``base`` with more releases applied, and which release each row comes from."""
    fact = store.read(FACT, base) if base else None
    fact = empty_table(store.spark, FACT) if fact is None else fact
    applied = store.read("applied_releases", base) if base else None
    run_key = uuid.uuid4().hex
    return {
        FACT: (store.write(run_key, FACT, prod.upsert_fact(fact, production, dim_state, load_ts, applied)), "parquet"),
        "applied_releases": (
            store.write(run_key, "applied_releases", prod.applied_releases(applied, production, dim_state)), "parquet"
        ),
    }


def load_together(store: TableStore, batches: list[DataFrame], dim_state: DataFrame, load_ts: str) -> None:
    """Apply several batches of accepted releases at the same time, one load each.

    All loads start from the same version. Volumes of a release published
    later win whichever load commits last, and no load's releases are lost.
    """
    start = threading.Barrier(len(batches))

    def load(production: DataFrame) -> None:
        waited = False

        def change(base: dict | None) -> dict[str, Place]:
            nonlocal waited
            if not waited:
                waited = True
                start.wait()
            return _apply(store, base, production, dim_state, load_ts)

        try:
            store.update(change)
        except BaseException:
            start.abort()  # the others must not wait for this one
            raise

    with ThreadPoolExecutor(len(batches)) as pool:
        list(pool.map(load, batches))


# -- annual totals ----------------------------------------------------------------------


def refresh_annual_totals(store: TableStore, production: DataFrame, dim_state: DataFrame, load_ts: str) -> DataFrame:
    """Apply releases to the stored fact and bring the stored annual totals up to date.

    Only state-years with a new or changed fact row are summed again; the
    others are carried over. Returns those state-years with their totals
    before and after, and how many months were added and revised.
    """
    keys = ["state_code", "year"]
    year = F.year("period_month").alias("year")

    def change(base: dict | None) -> dict[str, Place]:
        places = _apply(store, base, production, dim_state, load_ts)
        before = store.read(FACT, base) if base else None
        before = empty_table(store.spark, FACT) if before is None else before
        fact = rep.join_fact_state(store.read_path(*places[FACT]), dim_state)
        changed = wh.changed_fact_rows(before, fact).join(F.broadcast(dim_state.select("state_id", "state_code")), "state_id")
        touched = written(
            changed.groupBy("state_code", year).agg(F.count_if("added").alias("months_added"), F.count_if(~F.col("added")).alias("months_revised")),
            "changed-state-years",
        )
        again = rep.annual_totals(fact.join(touched.select("state_code", F.col("year").alias("_ws_year")),
                                            (F.year("period_month") == F.col("_ws_year")) & (fact.state_code == touched.state_code), "left_semi"))
        old = store.read("annual_totals", base) if base else None
        old = again.limit(0) if old is None else old
        run_key = uuid.uuid4().hex
        totals = old.join(touched, keys, "left_anti").unionByName(again)
        places["annual_totals"] = (store.write(run_key, "annual_totals", totals), "parquet")
        columns = ("oil_bbl_year", "gas_mcf_year")
        report = touched.join(again, keys).join(old.select(*keys, *[F.col(c).alias(f"old_{c}") for c in columns]), keys, "left")
        report = report.select(*keys, "months_added", "months_revised", *[name for c in columns for name in (f"old_{c}", c)])
        places["annual_totals_changes"] = (store.write(run_key, "annual_totals_changes", report), "parquet")
        return places

    return store.read("annual_totals_changes", store.update(change))


# -- deletes ------------------------------------------------------------------------------

#: Dimensions whose rows can go while wells refer to them: (table, id, name).
_OPTIONAL = (
    ("dim_county", "county_id", "county_name"), ("dim_operator", "operator_id", "operator_name"), ("dim_well_status", "status_id", "status_desc"),
)


class RefusedDeletesError(RuntimeError):
    """Some delete requests were refused; ``outcome`` has one row for every request."""

    def __init__(self, outcome: DataFrame):
        refused = outcome.where("NOT deleted")
        sample = [f"{r.table_name} {r.member_id} ({r.member_name})" for r in refused.orderBy("table_name", "member_id").limit(10).collect()]
        super().__init__(f"{refused.count()} rows are still referred to and were not deleted, among them {', '.join(sample)}")
        self.outcome = outcome


def delete_members(store: TableStore, requests: DataFrame) -> DataFrame:
    """Delete dimension rows from the stored warehouse; all tables change in one commit.

    ``requests`` has the columns table_name and member_id. Counties, operators
    and statuses always go, and wells that refer to them get NULL instead. A
    state goes only if no remaining county, well or fact row refers to it.
    Requests for rows that do not exist are ignored. Returns table_name,
    member_id, member_name, deleted and wells_cleared per request. If a state
    is refused, the other deletes are committed and ``RefusedDeletesError``
    is raised with that same table.
    """
    requests = written(requests.select("table_name", F.col("member_id").cast("long").alias("member_id")).distinct(), "delete-requests")

    def change(base: dict | None) -> dict[str, Place]:
        if base is None:
            raise ValueError("the warehouse is empty")
        run_key, places, outcomes = uuid.uuid4().hex, {}, []

        def keep(name: str, df: DataFrame) -> DataFrame:
            places[name] = (store.write(run_key, name, df), "parquet")
            return store.read_path(*places[name])

        wells = store.read("dim_well", base)
        columns, counties = wells.columns, None
        for table, key, name in _OPTIONAL:
            members = store.read(table, base)
            ids = requests.where(F.col("table_name") == table).select(F.col("member_id").alias(key))
            gone = written(members.join(ids, key, "left_semi").select(key, name), "deleted-members")
            cleared = store.read("dim_well", base).groupBy(key).agg(F.count(F.lit(1)).alias("wells_cleared"))
            outcomes.append(gone.join(cleared, key, "left").select(
                F.lit(table).alias("table_name"), F.col(key).alias("member_id"), F.col(name).alias("member_name"),
                F.lit(True).alias("deleted"), F.coalesce("wells_cleared", F.lit(0)).alias("wells_cleared"),
            ))
            wells = wells.join(gone.select(key, F.lit(True).alias("_ws_gone")), key, "left")
            wells = wells.withColumn(key, F.when(F.col("_ws_gone").isNull(), F.col(key))).drop("_ws_gone")
            left = keep(table, members.join(gone, key, "left_anti").select(*members.columns))
            counties = left if table == "dim_county" else counties
        wells = keep("dim_well", wells.select(*columns))
        states = store.read("dim_state", base)
        used = [df.select("state_id").distinct() for df in (counties, wells, store.read(FACT, base))]
        used = used[0].unionByName(used[1]).unionByName(used[2]).distinct().withColumn("_ws_used", F.lit(True))
        ids = requests.where("table_name = 'dim_state'").select(F.col("member_id").alias("state_id"))
        asked = written(
            states.join(ids, "state_id", "left_semi").join(used, "state_id", "left").select(
                F.lit("dim_state").alias("table_name"), F.col("state_id").alias("member_id"), F.col("state_name").alias("member_name"),
                F.col("_ws_used").isNull().alias("deleted"), F.lit(0).cast("long").alias("wells_cleared"),
            ), "deleted-states",
        )
        removed = asked.where("deleted").select(F.col("member_id").alias("state_id"))
        keep("dim_state", states.join(removed, "state_id", "left_anti").select(*states.columns))
        keep("deleted_members", outcomes[0].unionByName(outcomes[1]).unionByName(outcomes[2]).unionByName(asked))
        return places

    outcome = store.read("deleted_members", store.update(change))
    if not outcome.where("NOT deleted").isEmpty():
        raise RefusedDeletesError(outcome)
    return outcome


# -- operators --------------------------------------------------------------------------------


def spelling_key(name: Column) -> Column:
    """What spellings of one name share: its letters, digits and single spaces in lower case; NULL if nothing is left."""
    plain = F.regexp_replace(name, r"(?U)[^\p{L}\p{Nd}\s]", "")
    plain = F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))
    return F.when(F.length(plain) > 0, F.lower(plain))


def merge_operator_spellings(store: TableStore) -> DataFrame:
    """Merge operators whose names differ only in case, punctuation or spacing; operators and wells change together.

    Of each group the smallest id stays. Returns operator_id, operator_name,
    spelling_count and well_count of the remaining operators.
    """

    def change(base: dict | None) -> dict[str, Place]:
        run_key = uuid.uuid4().hex
        operators, wells = store.read("dim_operator", base), store.read("dim_well", base)
        key = F.coalesce(spelling_key(F.col("operator_name")), F.concat(F.lit("\n"), F.col("operator_id")))  # no key holds a line break
        keyed = operators.select("*", key.alias("_ws_key"))
        groups = keyed.groupBy("_ws_key").agg(
            F.min(F.struct("operator_id", "operator_name")).alias("kept"), F.count(F.lit(1)).alias("spelling_count")
        )
        groups = written(groups, "operator-groups")
        moved = keyed.join(groups, "_ws_key").where("operator_id <> kept.operator_id").select("operator_id", F.col("kept.operator_id").alias("_ws_to"))
        changed = wells.join(moved, "operator_id", "left").withColumn("operator_id", F.coalesce("_ws_to", "operator_id")).select(*wells.columns)
        well_path = store.write(run_key, "dim_well", changed)
        counts = store.read_path(well_path, "parquet").groupBy("operator_id").agg(F.count(F.lit(1)).alias("well_count"))
        report = groups.select("kept.*", "spelling_count").join(counts, "operator_id", "left").withColumn("well_count", F.coalesce("well_count", F.lit(0)))
        return {
            "dim_operator": (store.write(run_key, "dim_operator", groups.select("kept.*").select(*operators.columns)), "parquet"),
            "dim_well": (well_path, "parquet"),
            "merged_operators": (store.write(run_key, "merged_operators", report), "parquet"),
        }

    return store.read("merged_operators", store.update(change))


# -- jobs over a delivery folder ------------------------------------------------------------------

#: Where the jobs that load in two steps divide the deliveries.
SECOND_LOAD = datetime(2021, 1, 1, tzinfo=timezone.utc)


def _accepted(inputs: LandedInputs) -> DataFrame:
    return written(prod.load_production(inputs.oil_rate_sheets, inputs.gas_rate_sheets, inputs.rate_sheet_headers).rows, "accepted-releases")


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_path(spark, "warehouse"))


def _loaded(spark: SparkSession, root: str) -> TableStore:
    store = _store(spark)
    wh.load_warehouse(spark, LandedInputs.from_folder(spark, root), store, DEFAULT_LOAD_TS, root)
    return store


def refresh_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Load what was delivered before 2021, then the rest as a refresh; what the refresh changed in each table."""
    store, inputs = _store(spark), LandedInputs.from_folder(spark, root)
    wh.load_warehouse(spark, delivered(inputs, until=SECOND_LOAD), store, DEFAULT_LOAD_TS, f"{root} before {SECOND_LOAD}")
    return refresh_warehouse(spark, delivered(inputs, since=SECOND_LOAD), store, DEFAULT_LOAD_TS, f"{root} since {SECOND_LOAD}")


def concurrent_production_loads_job(spark: SparkSession, root: str) -> DataFrame:
    """Two loads at the same time, of the releases with odd and with even numbers; the fact after both."""
    store, inputs = _store(spark), LandedInputs.from_folder(spark, root)
    dim_state = store.publish("dim_state", wh.seed_states(empty_table(spark, "dim_state"), inputs.state_seed))
    store.publish(FACT, empty_table(spark, FACT))
    rows = _accepted(inputs)
    load_together(store, [rows.where(F.col("release_id") % 2 == k) for k in (1, 0)], dim_state, DEFAULT_LOAD_TS)
    return store.read(FACT).select("state_id", "period_month", "oil_bbl", "gas_mcf", "source")


def refresh_annual_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual totals of the releases before 2021, refreshed with the rest; the state-years that changed."""
    store, inputs = _store(spark), LandedInputs.from_folder(spark, root)
    dim_state = prod.seed_dimension(inputs.state_seed)
    rows = _accepted(inputs)
    refresh_annual_totals(store, rows.where(F.col("published_at") < F.lit(SECOND_LOAD)), dim_state, DEFAULT_LOAD_TS)
    return refresh_annual_totals(store, rows.where(F.col("published_at") >= F.lit(SECOND_LOAD)), dim_state, DEFAULT_LOAD_TS)


def delete_warehouse_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Delete the counties, operators and statuses that start with S, and every state nothing refers to."""
    store = _loaded(spark, root)
    asked = store.read("dim_state").select(F.lit("dim_state").alias("table_name"), F.col("state_id").alias("member_id"))
    for table, key, name in _OPTIONAL:
        asked = asked.unionByName(store.read(table).where(F.col(name).startswith("S")).select(F.lit(table).alias("table_name"), F.col(key).alias("member_id")))
    try:
        return delete_members(store, asked)
    except RefusedDeletesError as error:
        log.warning("%s", error)
        return error.outcome


def merge_operator_spellings_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the spellings of each operator in a loaded warehouse."""
    return merge_operator_spellings(_loaded(spark, root))
