"""Raw CSV deliveries read into the landed layout give the same loads as the landed tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sheets import OIL_HEADERS
from wellspark.schemas import REGISTRY_FIELDS
from wellspark.plans import production as prod
from wellspark.plans import wells as wl
from wellspark.sources.rate_sheets import read_rate_csv
from wellspark.sources.registry import read_registry_csv, read_registry_files, split_plain_lines


def test_rate_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="wellspark-rates-")
    path = os.path.join(folder, "oil_rates_202505.csv")
    header = ",".join('"' + h.replace('"', '""') + '"' for _, _, _, h in OIL_HEADERS)
    # Made-up file: newest month first, a padded cell, a blank and an NA cell.
    body = ["May 2025,41, 100,W,1", "Apr 2025,38,,999,NA"]
    with open(path, "w") as f:
        f.write("\n".join([header, *body]) + "\n")
    sheets, headers = read_rate_csv(spark, path, "crude_oil", 7, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    assert [r.line_no for r in sheets.orderBy("line_no").collect()] == [2, 3]
    load = prod.load_crude_oil(sheets, headers)
    got = {(r.period_month, r.state_name): r.oil_bbl for r in load.rows.collect()}
    assert got[(dt.date(2025, 5, 1), "Texas")] == 3100000.0
    assert got[(dt.date(2025, 4, 1), "Texas")] is None
    assert got[(dt.date(2025, 4, 1), "Lake Shelf Tract")] is None
    assert load.failed_files.count() == 0


def test_registry_csv_keeps_padding_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="wellspark-registry-")
    path = os.path.join(folder, "wells_extract_1.csv")
    # Made-up extract lines.
    lines = [
        "API_WellNo,Well_Name,County,Company_name,GeneralWellStatus,Surface_latitude,Surface_Longitude,Date_Spudded,Dt_Mod,Town",
        '" 001 ","Well ""A""",o\'kell,Acme LLC , Active ,42.5,-78.5,3/4/2020,2020-01-01 08:00:00,x',
        '002,Well B,NA,,Active,bad,,unknown,,y',
    ]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_registry_csv(spark, folder)
    rows = {r.line_no: r for r in raw.collect()}
    assert rows[2].API_WellNo == " 001 " and rows[2].Well_Name == 'Well "A"' and rows[2].extract_file == "wells_extract_1.csv"
    cleaned = {r.line_no: r for r in wl.load_wells(raw).collect()}
    assert cleaned[2].source_well_id == "001" and cleaned[2].county_name == "O'Kell" and cleaned[2].operator_name == "Acme LLC"
    assert cleaned[3].county_name is None and cleaned[3].latitude is None and cleaned[3].coord_valid is False
    assert raw.where(F.col("line_no") == 3).count() == 1


def test_registry_columns_follow_each_header(spark, tmp_path):
    # Made-up extracts whose columns are ordered differently; one field holds a line break.
    for name, order in (("a", 1), ("b", -1)):
        fields = list(REGISTRY_FIELDS)[::order]
        record = ",".join(f'"{f}\nof {name}"' for f in fields)
        (tmp_path / f"{name}.csv").write_text(",".join(fields) + "\n" + record + "\n")
    rows = read_registry_csv(spark, str(tmp_path), multi_line=True).collect()
    assert sorted(r.extract_file for r in rows) == ["a.csv", "b.csv"]
    for r in rows:
        assert r.line_no == 2 and all(r[f] == f"{f}\nof {r.extract_file[0]}" for f in REGISTRY_FIELDS)


def test_malformed_records_are_listed_not_shifted(spark, tmp_path):
    # Made-up extract: an unquoted comma in a name, and a line that ends early.
    good = "001,Well,ERIE,Acme,Active,42.5,-78.5,3/4/2020,2020-01-01"
    lines = [",".join(REGISTRY_FIELDS), good, good.replace("Well", "Smith, Jr. 1"), "003,Well,ERIE", good.replace("001", "004")]
    (tmp_path / "x.csv").write_text("\n".join(lines) + "\n")
    for multi_line in (False, True):
        files = read_registry_files(spark, str(tmp_path), multi_line)
        assert sorted((r.line_no, r.API_WellNo, r.County) for r in files.lines.collect()) == [(2, "001", "ERIE"), (5, "004", "ERIE")]
        assert sorted((r.extract_file, r.line_no, r.line) for r in files.malformed.collect()) == [("x.csv", 3, lines[2]), ("x.csv", 4, lines[3])]


def test_plain_lines_keep_their_columns(spark):
    lines = spark.createDataFrame([(1, 'a,"b,c'), (2, "a,b,c,d"), (3, "a,"), (4, "")], "line_no long, line string")
    got = [tuple(r)[2:] for r in split_plain_lines(lines, ["x", "y", "z"]).orderBy("line_no").collect()]
    assert got == [
        (3, None, "a", '"b', "c"), (4, "too_many_fields", None, None, None), (2, "too_few_fields", "a", "", None), (1, "too_few_fields", "", None, None),
    ]
