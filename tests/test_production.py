"""Rate sheets to monthly volumes, release validation and the fact upsert."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheets import frames
from wellspark.plans import production as prod
from wellspark.schemas import empty_table
from wellspark.sources.rate_sheets import MissingColumnsError

MAY, JUN, APR = dt.date(2025, 5, 1), dt.date(2025, 6, 1), dt.date(2025, 4, 1)


def test_oil_volumes_and_failed_files(spark):
    oil, _, headers, _ = frames(spark)
    load = prod.load_crude_oil(oil, headers)
    failed = {r.source_file: (r.reason, r.state_name) for r in load.failed_files.collect()}
    assert failed == {"oil_r4.csv": ("bad_rate", "West Virginia"), "oil_r5.csv": ("bad_month", None)}
    rows = {(r.source_file, r.line_no, r.state_name): r.oil_bbl for r in load.rows.collect()}
    assert rows[("oil_r1.csv", 2, "West Virginia")] == 41 * 1000.0 * 31
    assert rows[("oil_r1.csv", 3, "West Virginia")] == 38 * 1000.0 * 30
    assert rows[("oil_r1.csv", 3, "Texas")] is None
    assert rows[("oil_r2.csv", 3, "West Virginia")] is None
    assert ("oil_r1.csv", 2, "U.S.") not in rows
    assert rows[("oil_r1.csv", 2, "Lake Shelf Tract")] == 31000.0
    assert not any(k[0] in ("oil_r4.csv", "oil_r5.csv") for k in rows)


def test_allow_list_skips_other_columns(spark):
    oil, _, headers, _ = frames(spark)
    load = prod.load_crude_oil(oil, headers, include_states=["Texas", "U.S."])
    assert {r.state_name for r in load.rows.collect()} == {"Texas"}
    assert {r.source_file for r in load.failed_files.collect()} == {"oil_r5.csv"}
    everything = prod.load_crude_oil(oil, headers, include_states=[])
    assert everything.rows.count() == prod.load_crude_oil(oil, headers).rows.count()


def test_gas_bad_cell_in_aggregate_is_ignored(spark):
    _, gas, headers, _ = frames(spark)
    load = prod.load_natural_gas(gas, headers)
    assert load.failed_files.count() == 0
    assert {r.state_name for r in load.rows.collect()} == {"West Virginia"}


def test_only_three_texts_are_missing_rates(spark):
    cells = ["", "NULL", "NA", " 5 ", "N/A", "nan", "None", "#N/A", "W"]
    texts = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", F.trim("cell").alias("t"))
    value, bad = prod._rate_cell(F.col("t"))
    got = {r.cell: (r.v, r.b) for r in texts.select("cell", value.alias("v"), bad.alias("b")).collect()}
    assert [got[c] for c in cells[:4]] == [(None, False)] * 3 + [(5.0, False)]
    assert all(got[c] == (None, True) for c in cells[4:])


def test_missing_month_column_raises(spark):
    oil, _, headers, _ = frames(spark)
    without_month = headers.where(F.col("column_name") != "Month")
    with pytest.raises(MissingColumnsError, match="Month"):
        prod.load_crude_oil(oil, without_month)


def test_release_rejection_and_merge(spark):
    oil, gas, headers, _ = frames(spark)
    load = prod.load_production(oil, gas, headers)
    rejected = [(r.release_id, r.side, r.reason, r.source_file) for r in load.rejected_releases.collect()]
    assert {r[0] for r in rejected} == {4, 5, 6} and (4, "oil", "failed_file", "oil_r4.csv") in rejected
    assert sum(r[0] == 6 for r in rejected) == load.repeated.where("release_id = 6").count() > 0
    assert {(r.release_id, r.side, r.occurrences) for r in load.repeated.collect()} >= {(6, "oil", 2)}
    rows = {(r.release_id, r.period_month, r.state_name): (r.oil_bbl, r.gas_mcf) for r in load.rows.collect()}
    assert rows[(1, MAY, "West Virginia")] == (1271000.0, 309473000.0)
    assert rows[(1, APR, "West Virginia")] == (1140000.0, None)
    assert rows[(3, MAY, "Texas")] == (217000.0, None)


def test_upsert_applies_releases_in_publication_order(spark):
    oil, gas, headers, seed = frames(spark)
    dim_state = prod.seed_dimension(seed)
    production = prod.load_production(oil, gas, headers).rows
    fact = prod.upsert_fact(empty_table(spark, "fact_state_production_monthly"), production, dim_state, "2026-01-01 00:00:00")
    got = {(r.state_id, r.period_month): (r.prod_id, r.oil_bbl, r.gas_mcf) for r in fact.collect()}
    # Release 2 (published last) revises West Virginia May to blank; release 3 lands later but is older.
    assert got[(49, MAY)][1:] == (None, None)
    assert got[(44, MAY)][1] == 102 * 1000.0 * 31
    assert got[(49, JUN)][1:] == (40 * 1000.0 * 30, 9000 * 1000.0 * 30)
    ids = sorted((v[0], k) for k, v in got.items())
    assert [i for i, _ in ids] == list(range(1, len(ids) + 1))
    # Release 1 inserts first: Texas before West Virginia, April before May.
    assert [k for _, k in ids[:4]] == [(44, APR), (44, MAY), (49, APR), (49, MAY)]


def test_second_upsert_keeps_ids(spark):
    oil, gas, headers, seed = frames(spark)
    dim_state = prod.seed_dimension(seed)
    production = prod.load_production(oil, gas, headers).rows
    first = prod.upsert_fact(empty_table(spark, "fact_state_production_monthly"), production, dim_state, "2026-01-01 00:00:00")
    first = spark.createDataFrame(first.collect(), first.schema)
    again = prod.upsert_fact(first, production, dim_state, "2026-01-02 00:00:00")
    a = sorted(tuple(r)[:6] for r in first.collect())
    b = sorted(tuple(r)[:6] for r in again.collect())
    assert a == b
    assert {r.load_ts for r in again.collect()} == {dt.datetime(2026, 1, 2)}


def test_unmapped_labels(spark):
    oil, gas, headers, seed = frames(spark)
    production = prod.load_production(oil, gas, headers).rows
    labels = prod.unmapped_labels(production, prod.seed_dimension(seed))
    assert sorted(r.state_name for r in labels.collect()) == ["Lake Shelf Tract"]
