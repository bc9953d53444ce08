"""Small landed rate sheets built in tests (made-up releases, areas and rates)."""

from __future__ import annotations

import datetime as dt

OIL_HEADERS = [
    ("crude_oil", "Month", 1, "Month"),
    ("crude_oil", "area_01", 2, "West Virginia Crude Oil (Thousand Barrels per Day)  thousand barrels per day"),
    ("crude_oil", "area_02", 3, " Texas Crude Oil (Thousand Barrels per Day)  thousand barrels per day"),
    ("crude_oil", "area_03", 4, "U.S. Crude Oil (Thousand Barrels per Day)  thousand barrels per day"),
    ("crude_oil", "area_04", 5, "Lake Shelf Tract Crude Oil (Thousand Barrels per Day)  thousand barrels per day"),
]
GAS_HEADERS = [
    ("natural_gas", "Month", 1, "Month"),
    ("natural_gas", "area_01", 2, "West Virginia Natural Gas Gross Withdrawals (Million Cubic Feet per Day)  million cubic feet per day"),
    ("natural_gas", "area_02", 3, "Other States Natural Gas Gross Withdrawals (Million Cubic Feet per Day)  million cubic feet per day"),
]
SEED = [("WV", "West Virginia", 49), ("TX", "Texas", 44), ("NY", "New York", 33)]

SHEET_SCHEMA = "row_id long, release_id long, source_file string, published_at timestamp, line_no int, Month string"


def ts(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc)


def oil_rows():
    """Release 1 (published day 1): two months. Release 2 (day 5): revises May to blank, adds June.
    Release 3 (day 3, landed last): would overwrite May but is older than release 2.
    Release 4: 'W' in a state column fails the file. Release 5: a note line fails the Month.
    Release 6: repeats a month, so it is rejected."""
    return [
        (1, 1, "oil_r1.csv", ts(1), 2, "May 2025", "41", "100", "W", "1"),
        (2, 1, "oil_r1.csv", ts(1), 3, "Apr 2025", " 38", "NA", "999", None),
        (3, 2, "oil_r2.csv", ts(5), 2, "Jun 2025", "40", "101", "1000", "2"),
        (4, 2, "oil_r2.csv", ts(5), 3, "May 2025", "", "102", "W", "2"),
        (5, 3, "oil_r3.csv", ts(3), 2, "May 2025", "7", "7", "7", "7"),
        (6, 4, "oil_r4.csv", ts(6), 2, "Jul 2025", "W", "1", "1", "1"),
        (7, 5, "oil_r5.csv", ts(7), 2, "Aug 2025", "1", "1", "1", "1"),
        (8, 5, "oil_r5.csv", ts(7), 3, "Source: notes", None, None, None, None),
        (9, 6, "oil_r6.csv", ts(8), 2, "9/1/2025", "1", "1", "1", "1"),
        (10, 6, "oil_r6.csv", ts(8), 3, "2025-09-01", "2", "2", "2", "2"),
    ]


def gas_rows():
    return [
        (101, 1, "gas_r1.csv", ts(1), 2, "May 2025", "9983", "5"),
        (102, 2, "gas_r2.csv", ts(5), 2, "June 2025", "9000", "bad"),
    ]


def frames(spark):
    oil = spark.createDataFrame(oil_rows(), SHEET_SCHEMA + ", area_01 string, area_02 string, area_03 string, area_04 string")
    gas = spark.createDataFrame(gas_rows(), SHEET_SCHEMA + ", area_01 string, area_02 string")
    headers = spark.createDataFrame(OIL_HEADERS + GAS_HEADERS, "product string, column_name string, position int, header string")
    seed = spark.createDataFrame(SEED, "state_code string, state_name string, seed_order int")
    return oil, gas, headers, seed
