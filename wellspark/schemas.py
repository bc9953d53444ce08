"""Warehouse table schemas, keys and the fixed vocabularies of the input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Cell texts that mean "missing" in delivered files (the usual CSV reader tokens).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A")

# Area labels of the rate files that are totals or regions, not states.
AGGREGATE_LABELS = ("U.S.", "Federal Offshore Gulf of America", "Federal Offshore Pacific", "Other States")

# Registry fields the well loader reads, by their delivered names.
REGISTRY_FIELDS = (
    "API_WellNo",
    "Well_Name",
    "County",
    "Company_name",
    "GeneralWellStatus",
    "Surface_latitude",
    "Surface_Longitude",
    "Date_Spudded",
    "Dt_Mod",
)

# Columns of the landed rate sheet tables that are not area columns.
RATE_SHEET_ID_COLUMNS = ("row_id", "release_id", "source_file", "published_at", "line_no")

PRODUCTS = {
    "crude_oil": {"table": "oil_rate_sheets", "measure": "oil_bbl", "rate": "oil_kbpd", "side": "oil"},
    "natural_gas": {"table": "gas_rate_sheets", "measure": "gas_mcf", "rate": "gas_mmcfd", "side": "gas"},
}

SOURCE_NAME = "EIA"
DEFAULT_REGISTRY_STATE = "NY"

DIM_STATE = T.StructType(
    [
        T.StructField("state_id", T.LongType(), False),
        T.StructField("state_code", T.StringType(), False),
        T.StructField("state_name", T.StringType(), False),
    ]
)
DIM_COUNTY = T.StructType(
    [
        T.StructField("county_id", T.LongType(), False),
        T.StructField("state_id", T.LongType(), False),
        T.StructField("county_name", T.StringType(), False),
    ]
)
DIM_OPERATOR = T.StructType(
    [
        T.StructField("operator_id", T.LongType(), False),
        T.StructField("operator_name", T.StringType(), False),
    ]
)
DIM_WELL_STATUS = T.StructType(
    [
        T.StructField("status_id", T.LongType(), False),
        T.StructField("status_desc", T.StringType(), True),
    ]
)
DIM_WELL = T.StructType(
    [
        T.StructField("well_id", T.LongType(), False),
        T.StructField("source_well_id", T.StringType(), True),
        T.StructField("well_name", T.StringType(), True),
        T.StructField("state_id", T.LongType(), False),
        T.StructField("county_id", T.LongType(), True),
        T.StructField("operator_id", T.LongType(), True),
        T.StructField("status_id", T.LongType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("spud_date", T.DateType(), True),
        T.StructField("last_updated", T.DateType(), True),
    ]
)
FACT_PRODUCTION = T.StructType(
    [
        T.StructField("prod_id", T.LongType(), False),
        T.StructField("state_id", T.LongType(), False),
        T.StructField("period_month", T.DateType(), False),
        T.StructField("oil_bbl", T.DoubleType(), True),
        T.StructField("gas_mcf", T.DoubleType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("load_ts", T.TimestampNTZType(), False),
    ]
)

WAREHOUSE_TABLES = {
    "dim_state": DIM_STATE,
    "dim_county": DIM_COUNTY,
    "dim_operator": DIM_OPERATOR,
    "dim_well_status": DIM_WELL_STATUS,
    "dim_well": DIM_WELL,
    "fact_state_production_monthly": FACT_PRODUCTION,
}

# Primary and natural keys per table, in the order integrity reports list them.
UNIQUE_KEYS = {
    "dim_state": [("state_id",), ("state_code",)],
    "dim_county": [("county_id",), ("state_id", "county_name")],
    "dim_operator": [("operator_id",), ("operator_name",)],
    "dim_well_status": [("status_id",), ("status_desc",)],
    "dim_well": [("well_id",), ("source_well_id",)],
    "fact_state_production_monthly": [("prod_id",), ("state_id", "period_month")],
}

PRIMARY_KEYS = {table: keys[0][0] for table, keys in UNIQUE_KEYS.items()}

# (child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = [
    ("dim_county", "state_id", "dim_state", "state_id"),
    ("dim_well", "state_id", "dim_state", "state_id"),
    ("dim_well", "county_id", "dim_county", "county_id"),
    ("dim_well", "operator_id", "dim_operator", "operator_id"),
    ("dim_well", "status_id", "dim_well_status", "status_id"),
    ("fact_state_production_monthly", "state_id", "dim_state", "state_id"),
]

WELL_COLUMNS = (
    "source_well_id",
    "well_name",
    "state_code",
    "county_name",
    "operator_name",
    "status_desc",
    "latitude",
    "longitude",
    "spud_date",
    "last_updated",
    "coord_valid",
)

WELLS_SNAPSHOT_COLUMNS = WELL_COLUMNS + ("state_id", "operator_id", "status_id", "county_id")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty warehouse table with its declared schema; the limit tells Spark so, which then leaves out joins with it."""
    return spark.createDataFrame([], WAREHOUSE_TABLES[name]).limit(0)


def create_star_schema(spark: SparkSession, existing: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six warehouse tables: the given ones kept, the absent ones created empty."""
    tables = dict(existing or {})
    for name in WAREHOUSE_TABLES:
        if name not in tables:
            tables[name] = empty_table(spark, name)
    return tables
