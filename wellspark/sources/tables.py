"""The landed input tables of one delivery folder, read as Parquet."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = (
    "state_seed",
    "oil_rate_sheets",
    "gas_rate_sheets",
    "rate_sheet_headers",
    "well_registry",
    "rate_workbooks",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landing_place(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a landed table: a folder, and a file-name pattern if the table is one file in it."""
    files = read_table(spark, root, name).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return root, f"{name}.parquet"
    return f"{root.rstrip('/')}/{name}.parquet", None


@dataclass
class LandedInputs:
    """The raw inputs of a warehouse load, exactly as delivered."""

    state_seed: DataFrame
    oil_rate_sheets: DataFrame
    gas_rate_sheets: DataFrame
    rate_sheet_headers: DataFrame
    well_registry: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "LandedInputs":
        return cls(
            state_seed=read_table(spark, root, "state_seed"),
            oil_rate_sheets=read_table(spark, root, "oil_rate_sheets"),
            gas_rate_sheets=read_table(spark, root, "gas_rate_sheets"),
            rate_sheet_headers=read_table(spark, root, "rate_sheet_headers"),
            well_registry=read_table(spark, root, "well_registry"),
        )

    def fingerprint(self) -> str:
        """Changes when any input file is replaced, added or removed."""
        parts = []
        for table in fields(self):
            df = getattr(self, table.name)
            if df.inputFiles():
                seen = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
                parts.append(str(seen.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))
        return "|".join(parts)
