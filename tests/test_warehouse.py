"""The warehouse load end to end: reloads, restarts, integrity, deletes and sinks."""

from __future__ import annotations

import json
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from wellspark.operators import integrity
from wellspark.plans import warehouse as wh
from wellspark.schemas import UNIQUE_KEYS
from wellspark.sources import sinks
from wellspark.sources.store import TableStore
from wellspark.sources.tables import LandedInputs

LOAD_TS = "2026-02-01 00:00:00"


def fresh_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="wellspark-test-"))


def sorted_rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture(scope="module")
def loaded(spark, tiny):
    store = fresh_store(spark)
    result = wh.load_warehouse(spark, LandedInputs.from_folder(spark, tiny), store, LOAD_TS, tiny)
    return store, result


def test_report_lists_every_output(loaded):
    _, result = loaded
    assert set(result.counts) == set(wh.OUTPUT_ORDER)
    assert result.counts["dim_state"] == 51
    assert result.counts["production_snapshot"] == result.counts["fact_state_production_monthly"]
    assert "Lake Shelf Tract" in result.unmapped_labels


def test_loaded_warehouse_has_no_violations(loaded):
    store, _ = loaded
    t = wh.current_tables(store)
    tables = {n: t[n] for n in UNIQUE_KEYS}
    assert integrity.check_unique_keys(tables).count() == 0
    assert integrity.check_foreign_keys(tables).count() == 0


def test_second_load_changes_only_load_time(spark, tiny, loaded):
    store, _ = loaded
    before = wh.current_tables(store)
    wh.load_warehouse(spark, LandedInputs.from_folder(spark, tiny), store, "2026-03-01 00:00:00", tiny)
    after = wh.current_tables(store)
    for name in UNIQUE_KEYS:
        drop = ("load_ts",) if name == "fact_state_production_monthly" else ()
        assert sorted_rows(before[name], drop) == sorted_rows(after[name], drop), name


def test_restart_after_a_stop_gives_the_same_warehouse(spark, tiny, loaded):
    store, first = loaded
    expected = {name: store.read_path(*first.tables[name]) for name in UNIQUE_KEYS}
    restarted = fresh_store(spark)
    inputs = LandedInputs.from_folder(spark, tiny)
    with pytest.raises(wh.LoadInterrupted):
        wh.load_warehouse(spark, inputs, restarted, LOAD_TS, tiny, stop_after="dim_operator")
    assert restarted.current() is None
    wh.load_warehouse(spark, inputs, restarted, LOAD_TS, tiny)
    got = wh.current_tables(restarted)
    for name in UNIQUE_KEYS:
        assert sorted_rows(expected[name]) == sorted_rows(got[name]), name


def test_restart_finds_cleaned_lines_and_merged_production(spark, tiny):
    store, inputs = fresh_store(spark), LandedInputs.from_folder(spark, tiny)
    with pytest.raises(wh.LoadInterrupted):
        wh.load_warehouse(spark, inputs, store, LOAD_TS, tiny, stop_after="dim_operator")
    result = wh.load_warehouse(spark, inputs, store, LOAD_TS, tiny)
    written = [r.table_name for r in spark.read.json(f"{store.root}/_done/*.json").collect()]
    assert written.count("cleaned_registry") == written.count("merged_production") == 1
    assert not {"cleaned_registry", "merged_production"} & set(result.tables)


def test_planted_violations_are_found(spark):
    dim_state = spark.createDataFrame([(1, "AA", "A"), (2, "AA", "B")], "state_id long, state_code string, state_name string")
    dim_county = spark.createDataFrame([(1, 1, "X"), (2, 9, "Y")], "county_id long, state_id long, county_name string")
    dup = integrity.check_unique_keys({"dim_state": dim_state, "dim_county": dim_county})
    assert [(r.table_name, r.key_columns, r.key_value) for r in dup.collect()] == [("dim_state", "state_code", "AA")]
    orphans = integrity.check_foreign_keys({"dim_state": dim_state, "dim_county": dim_county})
    assert [(r.child_id, r.missing_id) for r in orphans.collect()] == [(2, 9)]


def test_deletes(spark):
    states = spark.createDataFrame([(1, "AA"), (2, "BB")], "state_id long, state_code string")
    counties = spark.createDataFrame([(10, 1, "Sx"), (11, 1, "Ty")], "county_id long, state_id long, county_name string")
    wells = spark.createDataFrame([(100, 10), (101, 11), (102, None)], "well_id long, county_id long")
    remaining, outcome = integrity.delete_restrict(states, states.select("state_id"), [(counties, "state_id")], "state_id")
    assert dict((r.state_id, r.deleted) for r in outcome.collect()) == {1: False, 2: True}
    assert [r.state_id for r in remaining.collect()] == [1]
    with pytest.raises(integrity.ReferencedRowError):
        integrity.delete_restrict_or_raise(states, states.select("state_id"), [(counties, "state_id")], "state_id", "dim_state")
    left, updated = integrity.delete_set_null(counties, counties.where(F.col("county_name").startswith("S")), wells, "county_id")
    assert sorted((r.well_id, r.county_id) for r in updated.collect()) == [(100, None), (101, 11), (102, None)]
    assert [r.county_id for r in left.collect()] == [11]


def test_geojson_and_county_csv_round_trip(spark, loaded):
    store, _ = loaded
    snapshot = store.read("wells_snapshot")
    features = wh.geojson_features(snapshot)
    out = tempfile.mkdtemp(prefix="wellspark-geo-") + "/features"
    sinks.write_geojson_features(features, out)
    back = sinks.read_geojson_features(spark, out)
    assert back.count() == snapshot.where("coord_valid").count()
    assert {r.property_count for r in back.collect()} == {15}
    files = [name for name in os.listdir(out) if name.startswith("part-")]
    assert files and all(name.endswith(".txt.gz") for name in files)
    first = json.loads(spark.read.text(out).first().value)
    assert first["type"] == "Feature" and first["geometry"]["type"] == "Point"
    lines = [r.line for r in sinks.read_lines(spark, store.current()["tables"]["wells_by_county"][0]).orderBy("line_no").collect()]
    assert lines[0] == "county_name,well_count"
    counts = [int(line.rsplit(",", 1)[1]) for line in lines[1:]]
    assert counts == sorted(counts, reverse=True)


def test_csv_quotes_and_empty_names(spark):
    df = spark.createDataFrame([('a,"b"', 3), ("", 2), ("plain", 1)], "county_name string, well_count long")
    out = tempfile.mkdtemp(prefix="wellspark-csv-") + "/counts"
    wh.county_csv_writer(df, out)
    lines = [r.line for r in sinks.read_lines(spark, out).orderBy("line_no").collect()]
    assert lines == ["county_name,well_count", '"a,""b""",3', ",2", "plain,1"]


def test_changed_input_is_not_resumed(spark, tiny, tmp_path):
    base = LandedInputs.from_folder(spark, tiny)
    folder = str(tmp_path / "registry")
    base.well_registry.where("line_no < 200").write.parquet(folder)
    inputs = replace(base, well_registry=spark.read.parquet(folder))
    store = fresh_store(spark)
    with pytest.raises(wh.LoadInterrupted):
        wh.load_warehouse(spark, inputs, store, LOAD_TS, "delivery", stop_after="dim_county")
    base.well_registry.where("line_no >= 200").write.mode("append").parquet(folder)
    changed = replace(base, well_registry=spark.read.parquet(folder))
    wh.load_warehouse(spark, changed, store, LOAD_TS, "delivery")
    fresh = fresh_store(spark)
    wh.load_warehouse(spark, changed, fresh, LOAD_TS, "delivery")
    for name in ("dim_operator", "dim_well"):
        assert sorted_rows(store.read(name)) == sorted_rows(fresh.read(name)), name


def test_load_keeps_what_it_refused(loaded):
    store, _ = loaded
    tables = wh.current_tables(store)
    failed = tables["failed_rate_files"]
    assert failed.columns == ["product", "release_id", "source_file", "line_no", "reason", "state_name", "value"]
    named = tables["rejected_releases"].where("reason = 'failed_file'").select("source_file")
    assert sorted_rows(named) == sorted_rows(failed.select("source_file"))
    assert "rejected_wells" in tables


def test_missing_values_are_found(spark):
    states = spark.createDataFrame([(1, None, "A"), (2, "BB", None)], "state_id long, state_code string, state_name string")
    found = integrity.missing_values({"dim_state": states}, {"dim_state": ["state_code", "state_name"]})
    assert sorted_rows(found) == [("dim_state", "state_code", "1"), ("dim_state", "state_name", "2")]


def test_every_refused_key_is_named(spark):
    keys = spark.range(1500).withColumnRenamed("id", "state_id")
    with pytest.raises(integrity.ReferencedRowError) as refused:
        integrity.delete_restrict_or_raise(keys, keys, [(keys, "state_id")], "state_id", "dim_state")
    assert len(refused.value.keys) == 1500


def test_all_tasks_write_the_geojson_document(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(sinks, "_write_document_in_one_task")  # a shared folder does without
    made_up = '{"type":"Feature","properties":{"n":%d,"name":"Østmark"},"geometry":null}'
    features = spark.range(0, 60_000, 1, 6).select(F.format_string(made_up, "id").alias("feature"))
    for name, rows in (("all", features), ("none", features.where("feature IS NULL"))):
        sinks.write_geojson_document(rows, str(tmp_path / name))
        (file,) = [f for f in (tmp_path / name).iterdir() if f.name[0] not in "._"]
        document = json.loads(file.read_text(encoding="utf-8"))
        assert document["type"] == "FeatureCollection"
        assert sorted(f["properties"]["n"] for f in document["features"]) == (list(range(60_000)) if name == "all" else [])
