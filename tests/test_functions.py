"""Column functions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from wellspark.functions.dates import days_in_month, lenient_date, month_start, rate_to_monthly_volume, shift_months
from wellspark.functions.geo import feature_json, point, valid_coordinates
from wellspark.functions.numbers import lenient_double, percent_change, safe_ratio
from wellspark.functions.text import clean_county, clean_text, strip
from wellspark.sources.rate_sheets import is_aggregate_label, state_label


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace_only_at_the_edges(spark):
    got = one_column(spark, ["\t a  b  ", "  ", "x", None], strip)
    assert got == ["a  b", "", "x", None]


def test_clean_text_nulls_missing_tokens_and_keeps_blank_as_empty(spark):
    got = one_column(spark, ["NA", "nan", "", "  ", " N/A ", "None", "ok "], clean_text)
    assert got == [None, None, None, "", "N/A", None, "ok"]


def test_clean_text_can_mimic_nan_text(spark):
    got = one_column(spark, [None, "NA", "x"], lambda c: clean_text(c, missing_text="nan"))
    assert got == ["nan", "nan", "x"]


def test_county_title_case_by_letter_runs(spark):
    raw = ["o'kell", "ST.MARROW", " RÉVILLE\t", "østmark", "lac-vieux", "van der hoek", "   ", "NA"]
    got = one_column(spark, raw, clean_county)
    assert got == ["O'Kell", "St.Marrow", "Réville", "Østmark", "Lac-Vieux", "Van Der Hoek", "", None]


def test_lenient_double(spark):
    raw = ["42.5", " -78.25 ", "1e3", "1E-2", ".5", "5.", "nan", "inf", "-Infinity", "1d", "1,000", "1_000", "0x1p3", "bad", "", None]
    got = one_column(spark, raw, lenient_double)
    assert got[:6] == [42.5, -78.25, 1000.0, 0.01, 0.5, 5.0]
    assert got[6] is None
    assert math.isinf(got[7]) and got[7] > 0
    assert math.isinf(got[8]) and got[8] < 0
    assert got[9:] == [None] * 7


def test_lenient_date_formats_and_impossible_dates(spark):
    raw = ["3/4/2020", "2/30/2020", "1963-11-29", "19850910", "12/23/2022 12:00:00 AM", "2014-10-10 21:28:55", "unknown", "", None, "1985091"]
    got = one_column(spark, raw, lenient_date)
    assert got == [dt.date(2020, 3, 4), None, dt.date(1963, 11, 29), dt.date(1985, 9, 10), dt.date(2022, 12, 23),
                   dt.date(2014, 10, 10), None, None, None, None]


def test_month_start_formats(spark):
    raw = ["May 2025", "MAY 2025", "September 2019", "9/15/2019", "2019-09-01", "2019-09-01 00:00:00", "Sept 2019", "Source: notes", None]
    got = one_column(spark, raw, month_start)
    may, sep = dt.date(2025, 5, 1), dt.date(2019, 9, 1)
    assert got == [may, may, sep, sep, sep, sep, None, None, None]


def test_days_and_volumes_leap_aware(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 1), 42.0), (dt.date(2025, 5, 1), 41.0), (dt.date(2023, 2, 1), None)], "m date, r double")
    rows = df.select(days_in_month("m"), rate_to_monthly_volume("r", "m"), shift_months("m", -11)).collect()
    assert [tuple(r) for r in rows] == [
        (29, 1218000.0, dt.date(2023, 3, 1)),
        (31, 1271000.0, dt.date(2024, 6, 1)),
        (28, None, dt.date(2022, 3, 1)),
    ]


def test_ratio_and_percent_never_fail(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, None), (None, 5.0), (0.0, 0.0), (15.0, 10.0)], "cur double, prev double")
    rows = df.select(safe_ratio("cur", "prev"), percent_change("cur", "prev")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (None, None), (None, None), (1.5, 50.0)]


def test_labels_and_aggregates(spark):
    headers = [
        "  Ohio Crude Oil (Thousand Barrels per Day)  thousand barrels per day  ",
        "Federal Offshore--Gulf of America Natural Gas Gross Withdrawals (Million Cubic Feet per Day)  million cubic feet per day",
        "U.S. Crude Oil (Thousand Barrels per Day)  thousand barrels per day",
        "Month",
        "crude oil lower case",
    ]
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    rows = df.select(state_label("h").alias("s")).select("s", is_aggregate_label("s")).collect()
    assert [tuple(r) for r in rows] == [
        ("Ohio", False),
        ("Federal Offshore--Gulf of America", False),
        ("U.S.", True),
        ("Month", False),
        ("crude oil lower case", False),
    ]


def test_coordinates_and_features(spark):
    df = spark.createDataFrame(
        [("1", 42.0, -78.0), ("2", 95.0, -78.0), ("3", None, -78.0), ("4", 0.0, 0.0), ("5", 90.0, -180.0)],
        "id string, latitude double, longitude double",
    )
    rows = df.select("id", valid_coordinates(), point(), feature_json(["id", "latitude"])).collect()
    assert [r[1] for r in rows] == [True, False, False, True, True]
    assert list(rows[0][2]) == ["Point", [-78.0, 42.0]]
    assert '"latitude":null' in rows[2][3]


def test_impossible_clock_times_are_no_dates(spark):
    texts = ["1/2/2020 12:00:00 AM", "1/2/2020 23:59", "1/2/2020 99:99", "1/2/2020 25:61:61", "1/2/2020 13:00 PM"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", lenient_date("t").alias("d")).collect()
    assert [r.d is not None for r in rows] == [True, True, False, False, False]
