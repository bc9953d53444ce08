"""Streams give the batch results, whatever the landing order, across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile


from sheets import frames
from test_registry import LINES, SCHEMA
from wellspark.plans import production as prod
from wellspark.schemas import empty_table
from wellspark.streaming import rate_releases, registry_extracts


def test_registry_stream_matches_first_wins_across_a_restart(spark):
    folder = tempfile.mkdtemp(prefix="wellspark-landing-")
    base = tempfile.mkdtemp(prefix="wellspark-stream-")
    later = [("y.csv", dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)) + row[2:] for row in LINES[:3]]
    first_batch = spark.createDataFrame(LINES[3:], SCHEMA)
    second_batch = spark.createDataFrame(LINES[:3] + later, SCHEMA)
    first_batch.write.parquet(f"{folder}/part-a")
    schema = first_batch.schema
    q = registry_extracts.start(spark, f"{folder}/*", schema, f"{base}/out", f"{base}/cp")
    q.awaitTermination()
    second_batch.write.parquet(f"{folder}/part-b")
    q = registry_extracts.start(spark, f"{folder}/*", schema, f"{base}/out", f"{base}/cp")
    q.awaitTermination()
    got = {r.source_well_id: r for r in registry_extracts.current_wells(spark, f"{base}/out").collect()}
    whole = first_batch.unionByName(second_batch)
    expected = {r.source_well_id: r for r in registry_extracts.current_wells_of(registry_extracts.first_valid_lines(whole)).collect()}
    assert got == expected
    # The extract dated 2019 comes first in file order, so its line wins for well 001.
    assert got["001"].well_name == "Well A" and set(got) == {"001", "002", "003", "004"}


def test_release_stream_matches_the_batch_fact(spark):
    oil, gas, headers, seed = frames(spark)
    folder = tempfile.mkdtemp(prefix="wellspark-rates-")
    base = tempfile.mkdtemp(prefix="wellspark-release-stream-")
    oil.write.parquet(f"{folder}/oil_rate_sheets.parquet")
    gas.write.parquet(f"{folder}/gas_rate_sheets.parquet")
    dim_state = prod.seed_dimension(seed)
    sources = {"crude_oil": (f"{folder}/oil_rate_sheets.parquet", None), "natural_gas": (f"{folder}/gas_rate_sheets.parquet", None)}
    query, sink = rate_releases.start(spark, sources, headers, dim_state, f"{base}/state", f"{base}/cp")
    query.awaitTermination()
    got = sorted(tuple(r) for r in sink.fact().drop("prod_id").collect())
    batch = prod.upsert_fact(empty_table(spark, "fact_state_production_monthly"), prod.load_production(oil, gas, headers).rows,
                             dim_state, "2026-01-01 00:00:00")
    expected = sorted(tuple(r) for r in batch.select("state_id", "period_month", "oil_bbl", "gas_mcf", "source").collect())
    assert got == expected
    ids = [r.prod_id for r in sink.fact().collect()]
    assert len(ids) == len(set(ids))
    assert {r.release_id for r in sink.rejected_releases().collect()} == {4, 5, 6}


def test_streams_read_folder_tables(spark, tiny):
    folder = tempfile.mkdtemp(prefix="wellspark-folders-")
    for name in ("oil_rate_sheets", "gas_rate_sheets", "rate_sheet_headers", "state_seed", "well_registry"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (rate_releases.stream_rate_releases_job, registry_extracts.stream_registry_extracts_job):
        one, many = ({tuple(r) for r in job(spark, root).collect()} for root in (tiny, folder))
        assert one == many and one
