"""Registry cleaning, the dimensions and the three well populations, on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from wellspark.plans import wells as wl
from wellspark.schemas import REGISTRY_FIELDS, empty_table
from wellspark.sources.rate_sheets import MissingColumnsError
from wellspark.sources.registry import distinct_lines, scan_registry, separate_repeats

SCHEMA = "extract_file string, extracted_at timestamp, line_no long, " + ", ".join(f"{c} string" for c in REGISTRY_FIELDS)
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Made-up registry lines in file order: padded and repeated well numbers, bad and
# out-of-range coordinates, a missing county, a blank and a missing well number.
LINES = [
    ("x.csv", T0, 2, " 001 ", "Well A ", "ERIE", "Acme LLC", " Active ", "42.5", "-78.5", "3/4/2020", "2020-01-01 08:00:00"),
    ("x.csv", T0, 3, "001", "Well B", "erie", "ACME LLC", "Active", "42.6", "-78.6", "2/30/2020", None),
    ("x.csv", T0, 4, "002", "Well C", "ERIE", "Acme LLC", "Plugged", "95", "-78", "", None),
    ("x.csv", T0, 5, "002", "Well D", "ERIE", "Acme LLC", "Plugged", "42", "-78", "19850910", None),
    ("x.csv", T0, 6, "003", "Well E", "st.lawrence", None, "NA", "bad", None, "unknown", None),
    ("x.csv", T0, 7, "004", "Well F", None, "Beta Inc", "Active", "90", "-180", None, None),
    ("x.csv", T0, 8, "  ", "Well G", "YATES", "Beta Inc", "Active", "42", "-77", None, None),
    ("x.csv", T0, 9, None, "Well H", "ERIE", "Beta Inc", "Active", "0", "0", None, None),
    ("x.csv", T0, 9, None, "Well H", "ERIE", "Beta Inc", "Active", "0", "0", None, None),
]


@pytest.fixture()
def registry(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def build(spark, registry):
    cleaned = wl.clean_registry(registry)
    tables = {name: empty_table(spark, name) for name in ("dim_operator", "dim_well_status", "dim_county", "dim_well")}
    ops = wl.extend_operator_dim(tables["dim_operator"], cleaned)
    sts = wl.extend_status_dim(tables["dim_well_status"], cleaned)
    cts = wl.extend_county_dim(tables["dim_county"], cleaned, 33)
    resolved = wl.resolve_foreign_keys(cleaned, ops, sts, cts, 33)
    wells = wl.insert_wells_first_wins(tables["dim_well"], resolved)
    return cleaned, ops, sts, cts, resolved, wells


def test_cleaning(spark, registry):
    rows = {r.line_no: r for r in wl.load_wells(registry).collect()}
    assert len(rows) == 8
    assert rows[2].source_well_id == "001" and rows[2].well_name == "Well A" and rows[2].status_desc == "Active"
    assert rows[2].spud_date == dt.date(2020, 3, 4) and rows[2].last_updated == dt.date(2020, 1, 1)
    assert rows[3].spud_date is None
    assert rows[6].county_name == "St.Lawrence" and rows[6].latitude is None and rows[6].status_desc is None
    assert rows[6].coord_valid is False
    assert rows[7].county_name is None and rows[7].coord_valid is True
    assert rows[8].source_well_id == ""
    assert rows[9].source_well_id is None and rows[9].coord_valid is True


def test_three_populations(spark, registry):
    cleaned, ops, sts, cts, resolved, wells = build(spark, registry)
    snapshot = wl.wells_snapshot(resolved)
    assert sorted(r.source_well_id for r in snapshot.collect()) == ["001", "001", "002", "002", "003", "004"]
    counts = {r.county_name: r.well_count for r in wl.wells_by_county(snapshot).collect()}
    assert counts == {"Erie": 3}
    got = {r.source_well_id: r for r in wells.collect()}
    assert sorted(got) == ["001", "002", "003", "004"]
    assert got["001"].well_name == "Well A" and got["001"].well_id == 1
    assert got["002"].well_name == "Well D"
    assert got["003"].latitude is None and got["004"].county_id is None
    assert [got[k].well_id for k in ("001", "002", "003", "004")] == [1, 2, 3, 4]


def test_dimensions_first_appearance_and_exact_text(spark, registry):
    cleaned, ops, sts, cts, resolved, wells = build(spark, registry)
    assert [tuple(r) for r in ops.orderBy("operator_id").collect()] == [(1, "Acme LLC"), (2, "ACME LLC"), (3, "Beta Inc")]
    assert [tuple(r) for r in sts.orderBy("status_id").collect()] == [(1, "Active"), (2, "Plugged")]
    assert [tuple(r) for r in cts.orderBy("county_id").collect()] == [(1, 33, "Erie"), (2, 33, "St.Lawrence"), (3, 33, "Yates")]
    again = wl.extend_operator_dim(ops, cleaned)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in ops.collect())


def test_rejected_lines_have_reasons(spark, registry):
    _, rejected = wl.check_constraints(wl.filter_natural_key(wl.clean_registry(registry)))
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(4, "latitude_out_of_range")]


def test_scan_orders_distinct_lines(spark, registry):
    rows = scan_registry(registry).orderBy("row_ord").collect()
    assert [r.row_ord for r in rows] == list(range(1, 9))
    assert rows[0].API_WellNo == " 001 "


def test_missing_fields_are_named(spark, registry):
    with pytest.raises(MissingColumnsError, match="County, Dt_Mod"):
        wl.load_wells(registry.drop("County", "Dt_Mod"))


def test_unseeded_state_fails(spark):
    dim_state = spark.createDataFrame([(1, "WV", "West Virginia")], "state_id long, state_code string, state_name string")
    with pytest.raises(wl.StateNotSeededError):
        wl.require_state(dim_state, "NY")


def test_missing_as_nan_text(spark, registry):
    rows = {r.line_no: r for r in wl.load_wells(registry, missing_text="nan").collect()}
    assert rows[7].county_name == "Nan" and rows[9].source_well_id == "nan"


def test_county_counts_are_sorted(spark, registry):
    counts = wl.sort_by_count(spark.createDataFrame([("b", 2), ("a", 2), ("c", 5)], "county_name string, well_count long"))
    assert [r.county_name for r in counts.collect()] == ["c", "a", "b"]


def test_hot_county_does_not_change_counts(spark):
    # Made-up skewed input: one county holds most lines.
    rows = [("y.csv", T0, i, f"{i:05d}", "w", "HOT" if i % 3 else f"C{i % 7}", "op", "Active", "42", "-78", None, None) for i in range(2, 600)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    counts = {r.county_name: r.well_count for r in wl.wells_by_county(wl.filter_natural_key(wl.clean_registry(df))).collect()}
    assert counts["Hot"] == sum(1 for i in range(2, 600) if i % 3)
    assert sum(counts.values()) == 598


def test_lines_delivered_twice_count_once(spark, registry):
    assert wl.clean_registry(registry.unionByName(registry)).count() == wl.clean_registry(registry).count()


def test_only_repeated_lines_are_moved(spark, registry):
    # Made-up lines without a file name or number, some of them repeated.
    nameless = [(None, T0, None, *LINES[0][3:])] * 3 + [(None, T0, 4, *LINES[1][3:]), ("y.csv", T0, None, *LINES[2][3:])]
    lines = registry.unionByName(spark.createDataFrame(nameless, SCHEMA))
    expected = sorted(map(str, distinct_lines(lines).collect()))
    once = separate_repeats(lines)
    assert once.columns == lines.columns
    assert sorted(map(str, once.collect())) == expected and len(expected) == 11
    assert sorted(map(str, separate_repeats(lines, shared_repeats=0).collect())) == expected
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("Aggregate") :]
    assert "LeftSemi" in moved and "LeftAnti" not in moved  # lines of their own are not part of the aggregate


def test_known_wells_stay_and_new_ones_are_added(spark, registry):
    *_, resolved, _ = build(spark, registry)
    first = wl.insert_wells_first_wins(empty_table(spark, "dim_well"), resolved.where("source_well_id = '002'")).localCheckpoint()
    both = {r.source_well_id: (r.well_id, r.well_name) for r in wl.insert_wells_first_wins(first, resolved).collect()}
    assert both == {"002": (1, "Well D"), "001": (2, "Well A"), "003": (3, "Well E"), "004": (4, "Well F")}


def test_nothing_is_looked_up_in_an_empty_table(spark, registry):
    known = empty_table(spark, "dim_well").selectExpr("source_well_id AS API_WellNo")
    plan = registry.join(known, "API_WellNo", "left_anti")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_cleaned_lines_keep_further_columns(spark):
    marked = spark.createDataFrame(LINES, SCHEMA).selectExpr("*", "line_no * 2 AS twice", "'a ' AS note")
    got = wl.clean_lines(marked, keep=("twice", "note"))
    assert got.columns[-3:] == ["twice", "note", "coord_valid"]
    assert all((r.twice, r.note) == (2 * r.line_no, "a ") for r in got.collect())
