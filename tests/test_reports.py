"""Reports with answers worked out by hand: gaps, ties, zero years and states without wells (made-up volumes)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wellspark.functions.geo import map_tile
from wellspark.plans import history, jobs
from wellspark.plans import reports as rep


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    month = lambda y, m: dt.date(y, m, 1)
    fact = [  # WV has no year 2022, PA produced nothing in 2020, TX has no gas at all
        (1, month(2020, 12), 10.0, 1.0), (1, month(2021, 1), 20.0, None), (1, month(2021, 2), 5.0, 3.0), (1, month(2023, 1), 40.0, 8.0),
        (2, month(2020, 5), 0.0, 0.0), (2, month(2021, 5), 7.0, 2.0), (3, month(2021, 5), 9.0, None),
    ]
    wells = [(1, 10), (2, 10), (3, 11), (4, 11), (5, 12), (6, None)]
    return {
        "fact": spark.createDataFrame(
            [(i + 1, *f, "x") for i, f in enumerate(fact)], "prod_id long, state_id long, period_month date, oil_bbl double, gas_mcf double, source string"
        ),
        "dim_state": spark.createDataFrame([(1, "WV", "a"), (2, "PA", "b"), (3, "TX", "c")], "state_id long, state_code string, state_name string"),
        "dim_county": spark.createDataFrame([(10, 2, "Zed"), (11, 1, "Ash"), (12, 1, "Oak"), (13, 1, "None")], "county_id long, state_id long, county_name string"),
        "dim_well": spark.createDataFrame(wells, "well_id long, county_id long"),
    }


def test_years_are_compared_with_the_previous_present_year(tables):
    got = {(r.state_code, r.year): tuple(r)[2:6] + tuple(r)[6:10] for r in rep.year_over_year(tables["fact"], tables["dim_state"]).collect()}
    assert got == {
        ("WV", 2020): (10.0, None, None, None, 1.0, None, None, None),
        ("WV", 2021): (25.0, 10.0, 15.0, 150.0, 3.0, 1.0, 2.0, 200.0),
        ("WV", 2023): (40.0, 25.0, 15.0, 60.0, 8.0, 3.0, 5.0, 500.0 / 3),
        ("PA", 2020): (0.0, None, None, None, 0.0, None, None, None),
        ("PA", 2021): (7.0, 0.0, 7.0, None, 2.0, 0.0, 2.0, None),
        ("TX", 2021): (9.0, None, None, None, None, None, None, None),
    }


def test_trailing_year_counts_calendar_months(tables):
    early = tables["fact"].where("period_month < '2022-01-01'")
    assert rows(rep.trailing_12m_totals(early, tables["dim_state"], "WV")) == [("WV total last 12 months", 35.0, 4.0)]
    assert rows(rep.trailing_12m_totals(tables["fact"], tables["dim_state"], "WV")) == [("WV total last 12 months", 40.0, 8.0)]
    assert rows(rep.trailing_12m_totals(early, tables["dim_state"], "PA")) == [("PA total last 12 months", 7.0, 2.0)]  # May 2020 is the 13th month


def test_county_ties_and_wells_without_a_county(tables):
    view = rep.vw_wells_by_county(tables["dim_well"], tables["dim_county"], tables["dim_state"])
    assert rows(rep.top_k_counties(view, 5)) == [(1, "PA", "Zed", 2), (2, "WV", "Ash", 2), (3, "WV", "Oak", 1)]
    assert rows(rep.top_county(view.limit(0))) == []


def test_production_per_well(tables):
    per_well = lambda code: rows(rep.production_per_well(tables["fact"], tables["dim_state"], tables["dim_well"], tables["dim_county"], code))
    assert per_well("WV") == [("WV", 40.0, 8.0, 3, 40.0 / 3, 8.0 / 3)]
    assert per_well("TX") == [("TX", 9.0, None, 0, None, None)]
    assert per_well("NY") == [("NY", None, None, None, None, None)]


def test_month_end_status(spark):
    day = dt.date.fromisoformat
    versions = [("A", "On", day("2020-01-31"), day("2020-03-31")), ("A", "Off", day("2020-03-31"), None), (None, "On", day("2020-02-10"), day("2020-02-20"))]
    found = history.monthly_status(
        spark.createDataFrame(versions, "county_name string, status_desc string, valid_from date, valid_to date"),
        spark.createDataFrame([(day("2020-04-02"),)], "last date"),
    )
    assert rows(found) == rows(spark.createDataFrame(
        [(day("2020-01-01"), "A", "On", 1), (day("2020-02-01"), "A", "On", 1), (day("2020-03-01"), "A", "Off", 1), (day("2020-04-01"), "A", "Off", 1)]
    ))


def test_map_tiles(spark):
    points = spark.createDataFrame([(0.0, 0.0), (180.0, 90.0), (-180.0, -90.0), (13.4, 52.5)], "longitude double, latitude double")
    at = [tuple(r) for r in points.select(*map_tile(10)).collect()]
    assert at == [(512, 512), (1023, 0), (0, 1023), (550, 335)]
    tiles = rep.map_tiles(points, 10)
    assert {tuple(r) for r in tiles.groupBy("zoom").agg(F.sum("well_count")).collect()} == {(z, 4) for z in range(11)}


def test_estimated_wells_are_close(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    keyed = jobs.load_wells_job(spark, root).where("source_well_id <> '' AND county_name IS NOT NULL")
    exact = keyed.groupBy("county_name").agg(F.countDistinct("source_well_id").alias("n"))
    both = jobs.approx_distinct_wells_by_county_job(spark, root).join(exact, "county_name", "full")
    assert both.where("approx_wells IS NULL OR n IS NULL OR abs(approx_wells - n) > greatest(0.05 * n, 0.5)").count() == 0
