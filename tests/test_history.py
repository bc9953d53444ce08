"""Histories and reports of the warehouse on made-up rows, and tables replaced on publication."""

from __future__ import annotations

import datetime as dt
import json

from wellspark.plans import history, jobs
from wellspark.plans import wells as wl
from wellspark.session import scratch_path
from wellspark.sources import sinks
from wellspark.sources.store import TableStore

from test_registry import LINES, SCHEMA

MAY = dt.date(2025, 5, 1)


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 6, n, tzinfo=dt.timezone.utc)


def test_production_versions(spark):
    rows = [  # the last two are published together; NULL equals NULL
        (1, day(1), MAY, "Texas", 5.0, None), (2, day(2), MAY, "Texas", 5.0, None), (3, day(3), MAY, "Texas", 6.0, None),
        (4, day(4), MAY, "Texas", 5.0, None), (6, day(5), MAY, "Texas", None, None), (5, day(5), MAY, "Texas", 9.0, 9.0),
        (1, day(1), MAY, "Gulf", 1.0, 1.0),
    ]
    production = spark.createDataFrame(rows, "release_id long, published_at timestamp, period_month date, state_name string, oil_bbl double, gas_mcf double")
    states = spark.createDataFrame([(7, "TX", "Texas")], "state_id long, state_code string, state_name string")
    got = sorted(history.production_history(production, states).collect(), key=lambda r: r.version_no)
    assert [(r.version_no, r.oil_bbl, r.release_id) for r in got] == [(1, 5.0, 1), (2, 6.0, 3), (3, 5.0, 4), (4, None, 6)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]


def test_well_versions(spark):
    line = lambda n, operator, updated: ("x.csv", day(9), n, "001", "A", "ERIE", operator, "Active", "42", "-78", None, updated)
    lines = [
        line(2, "Acme", "1/1/2020"), line(3, "Acme", "2/1/2020"), line(4, "Beta", "3/1/2020"), line(5, "Acme", "3/1/2020"),
        line(6, "Beta", "4/1/2020"), line(6, "Beta", "4/1/2020"), line(7, None, None),
    ]
    got = history.well_history(wl.clean_registry(spark.createDataFrame(lines, SCHEMA))).orderBy("valid_from").collect()
    assert [(r.operator_name, r.valid_from) for r in got] == [
        ("Acme", dt.date(2020, 1, 1)), ("Beta", dt.date(2020, 4, 1)), (None, dt.date(2025, 6, 9))
    ]
    assert [r.valid_to for r in got] == [dt.date(2020, 4, 1), dt.date(2025, 6, 9), None]


def test_every_registry_line_is_accounted_for(spark):
    bad = [("y.csv", *LINES[2][1:])]  # a file whose only line is out of range
    registry = spark.createDataFrame(LINES + bad, SCHEMA)
    report = wl.registry_load_report(registry, wl.line_outcomes(wl.clean_registry(registry)))
    assert {tuple(r) for r in report.collect()} == {("x.csv", 9, 1, 2, 1, 1, 4), ("y.csv", 1, 0, 0, 1, 0, 0)}


def test_document_is_valid_json_and_replaces_the_earlier_one(spark):
    store = TableStore(spark, scratch_path(spark, "document"))
    for n in (3, 1, 0):
        features = spark.range(n).selectExpr("to_json(named_struct('type', 'Feature', 'id', id, 'name', 'Ölfeld')) AS feature")
        store.publish("wells", features, "text", sinks.write_geojson_document)
        path, _ = store.current()["tables"]["wells"]
        assert len(spark.read.text(path).inputFiles()) == 1
        lines = [r.line for r in sinks.read_lines(spark, path).orderBy("line_no").collect()]
        document = json.loads("\n".join(lines))
        assert sorted(f["id"] for f in document["features"]) == list(range(n))
        assert all(f["name"] == "Ölfeld" for f in document["features"])


def test_publishing_replaces_one_table_and_keeps_the_others(spark):
    store = TableStore(spark, scratch_path(spark, "tables"))
    store.publish("a", spark.range(3))
    store.publish("b", spark.range(5))
    store.publish("a", spark.range(1))
    assert (store.read("a").count(), store.read("b").count()) == (1, 5)


def test_well_history_cleans_lines_once(spark, tiny):
    """The filters on cleaned columns read written values instead of parsing the delivered text again."""
    plan = jobs.well_history_job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan.lower() and "try_to_date" not in plan.lower()
