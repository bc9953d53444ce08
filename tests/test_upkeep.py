"""Upkeep of a stored warehouse over small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sheets import frames, ts
from wellspark.operators import integrity
from wellspark.plans import production as prod
from wellspark.plans import reports as rep
from wellspark.plans import upkeep
from wellspark.plans import warehouse as wh
from wellspark.schemas import REGISTRY_FIELDS, UNIQUE_KEYS
from wellspark.sources.rate_sheets import MissingColumnsError
from wellspark.sources.store import CommitConflict, TableStore
from wellspark.sources.tables import LandedInputs

LOAD_TS = "2026-02-01 00:00:00"


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="wellspark-upkeep-"))


@pytest.fixture(scope="module")
def inputs(spark):
    oil, gas, headers, seed = frames(spark)
    wells = [  # number, county, operator, status
        (1, "001", "Sandy", "Acme L.L.C.", "Active"), (1, "002", "Erie", "ACME  llc", "Shut"), (1, "003", "Erie", "Acme Co", "Active"),
        (6, "001", "Erie", "Acmeco", "Shut"), (6, "004", "Sandy", "--", "Active"), (6, "005", "Olean", "..", "New"),
    ]
    rows = [
        (f"x{day}", ts(day), n, api, "w", county, operator, status, "42", "-78", "1/2/2000", "2020-01-01")
        for n, (day, api, county, operator, status) in enumerate(wells)
    ]
    registry = spark.createDataFrame(rows, "extract_file string, extracted_at timestamp, line_no long, " + ", ".join(f"{c} string" for c in REGISTRY_FIELDS))
    return LandedInputs(seed, oil, gas, headers, registry)


def rows_of(df, *drop):
    return sorted((tuple(r) for r in df.drop("load_ts", *drop).collect()), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark, inputs):
    store = new_store(spark)
    cut = ts(4)  # release 3 lands with the second load, but is older than release 2
    late = F.col("release_id") == 2
    first = upkeep.delivered(inputs, until=cut)
    wh.load_warehouse(spark, first, store, LOAD_TS, "first")
    report = upkeep.refresh_warehouse(spark, upkeep.delivered(inputs, since=cut), store, LOAD_TS, "second")
    assert inputs.oil_rate_sheets.where(late).count() == 2
    return store, {r.table_name: tuple(r)[1:] for r in report.collect()}


def test_refresh_equals_one_load(spark, inputs, refreshed):
    store, report = refreshed
    whole = new_store(spark)
    wh.load_warehouse(spark, inputs, whole, LOAD_TS, "all")
    for name in UNIQUE_KEYS:
        assert rows_of(store.read(name)) == rows_of(whole.read(name)), name
    assert report["dim_well"] == (3, 2, 0, 5) and report["dim_county"] == (2, 1, 0, 3) and report["dim_state"][1] == 0
    before, inserted, updated, after = report[upkeep.FACT]
    assert after == before + inserted == whole.read(upkeep.FACT).count() and updated > 0


def test_refresh_writes_only_new_rows(spark, refreshed):
    store, _ = refreshed
    first, second = store.versions()[:2]
    parts = second["tables"]["dim_well"][0]
    assert parts[0] == first["tables"]["dim_well"][0] and spark.read.parquet(parts[1]).count() == 2
    assert store.read("dim_well", first).count() == 3 and second["tables"]["dim_state"][0] == [first["tables"]["dim_state"][0]]


def test_only_one_of_two_commits_wins(spark):
    store = new_store(spark)
    store.commit("a", {})
    with pytest.raises(CommitConflict):
        store.commit("b", {})
    other = []

    def change(base):
        if not other:  # another load commits while this one works
            other.append(store.publish("x", spark.range(2)))
        return {"seen": ([str(base["seq"])], "text")}

    version = store.update(change)
    assert version["tables"]["seen"][0] == ["2"] and "x" in version["tables"] and [v["seq"] for v in store.versions()] == [1, 2, 3]


def test_loads_at_the_same_time(spark, inputs):
    production = prod.load_production(inputs.oil_rate_sheets, inputs.gas_rate_sheets, inputs.rate_sheet_headers).rows
    dim_state = prod.seed_dimension(inputs.state_seed)
    store, whole = new_store(spark), new_store(spark)
    upkeep.load_together(store, [production.where(F.col("release_id") % 2 == k) for k in (0, 1)], dim_state, LOAD_TS)
    upkeep.load_together(whole, [production], dim_state, LOAD_TS)
    assert rows_of(store.read(upkeep.FACT), "prod_id") == rows_of(whole.read(upkeep.FACT), "prod_id")
    ids = [r.prod_id for r in store.read(upkeep.FACT).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) and len(store.versions()) == 2


def test_annual_totals_stay_current(spark, inputs):
    columns = "release_id long, published_at timestamp, period_month date, state_name string, oil_bbl double, gas_mcf double"
    month = lambda y, m: dt.date(y, m, 1)
    early = [(1, ts(1), month(2020, 1), "Texas", 1.0, None), (1, ts(1), month(2020, 2), "Texas", 2.0, 5.0), (1, ts(1), month(2021, 1), "Texas", 4.0, None)]
    late = [(2, ts(2), month(2020, 1), "Texas", 2.0, None), (2, ts(2), month(2020, 2), "Texas", 1.0, 5.0), (2, ts(2), month(2021, 1), "Texas", 4.0, None),
            (2, ts(2), month(2022, 1), "Texas", None, None)]
    store, dim_state = new_store(spark), prod.seed_dimension(inputs.state_seed)
    upkeep.refresh_annual_totals(store, spark.createDataFrame(early, columns), dim_state, LOAD_TS)
    changed = upkeep.refresh_annual_totals(store, spark.createDataFrame(late, columns), dim_state, LOAD_TS)
    assert rows_of(changed) == [("TX", 2020, 0, 2, 3.0, 3.0, 5.0, 5.0), ("TX", 2022, 1, 0, None, None, None, None)]
    assert rows_of(store.read("annual_totals")) == rows_of(rep.annual_totals(rep.join_fact_state(store.read(upkeep.FACT), dim_state)))
    assert upkeep.refresh_annual_totals(store, spark.createDataFrame(late, columns), dim_state, LOAD_TS).count() == 0


def test_deletes_change_the_stored_warehouse(spark, refreshed):
    store, _ = refreshed
    ids = {r.state_code: r.state_id for r in store.read("dim_state").collect()}
    sandy = store.read("dim_county").where("county_name = 'Sandy'").first().county_id
    asked = [("dim_county", sandy), ("dim_state", ids["NY"]), ("dim_county", 999)]
    with pytest.raises(upkeep.RefusedDeletesError, match="New York") as refused:
        upkeep.delete_members(store, spark.createDataFrame(asked, "table_name string, member_id int"))
    assert rows_of(refused.value.outcome) == [("dim_county", sandy, "Sandy", True, 2), ("dim_state", ids["NY"], "New York", False, 0)]
    assert store.read("dim_well").where("county_id IS NULL").count() == 2 and store.read("dim_well").count() == 5
    assert integrity.check_foreign_keys({n: store.read(n) for n in UNIQUE_KEYS}).count() == 0
    again = upkeep.delete_members(store, spark.createDataFrame(asked[:1], "table_name string, member_id int"))
    assert again.count() == 0


def test_operator_spellings_merge(spark, refreshed):
    store, _ = refreshed
    merged = {r.operator_name: (r.spelling_count, r.well_count) for r in upkeep.merge_operator_spellings(store).collect()}
    assert merged == {"Acme L.L.C.": (2, 2), "Acme Co": (1, 1), "Acmeco": (1, 0), "--": (1, 1), "..": (1, 1)}
    assert integrity.check_foreign_keys({n: store.read(n) for n in UNIQUE_KEYS}).count() == 0


def test_missing_columns_are_named_together(spark, inputs):
    lacking = LandedInputs(
        inputs.state_seed, inputs.oil_rate_sheets, inputs.gas_rate_sheets,
        inputs.rate_sheet_headers.where("NOT (product = 'natural_gas' AND header = 'Month')"), inputs.well_registry.drop("County", "Dt_Mod"),
    )
    with pytest.raises(MissingColumnsError) as error:
        wh.load_warehouse(spark, lacking, new_store(spark), LOAD_TS, "lacking")
    assert error.value.missing == ["gas_rate_sheets.Month", "well_registry.County", "well_registry.Dt_Mod"]
