"""Monthly volumes from rate files delivered whole, and a comparison of two deliveries of one release."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import month_start
from wellspark.plans.production import load_cells, lookup_state
from wellspark.schemas import PRODUCTS
from wellspark.sources.rate_sheets import is_aggregate_label, state_label
from wellspark.sources.sinks import written
from wellspark.sources.workbooks import DeliveredFiles


@dataclass
class DeliveredVolumes:
    rows: DataFrame  # file_name, product, sheet_row, period_month, state_name, volume
    failed_files: DataFrame  # file_name, product, sheet_row, reason


def load_volumes(files: DeliveredFiles) -> DeliveredVolumes:
    """Volumes of every decoded file, by the rules for landed rate sheets; a faulty file gives no rows.

    A number cell is read as its decimal text, which gives the same number.
    """
    sheets = files.readable.where(F.col("header").isNotNull() & F.col("error").isNull()).select(
        F.lit(None).cast("long").alias("row_id"),
        F.lit(None).cast("long").alias("release_id"),
        F.col("file_name").alias("source_file"),
        F.lit(None).cast("timestamp").alias("published_at"),
        F.col("sheet_row").alias("line_no"),
        F.col("month_text").alias("Month"),
        month_start("month_text").alias("period_month"),
        F.col("header").alias("area"),
        state_label("header").alias("state_name"),
        F.coalesce("text", F.col("number").cast("string")).alias("cell"),
        "product",
    )
    rows, failed = [], [files.faulty.select("file_name", "product", F.lit(None).cast("int").alias("sheet_row"), F.col("error").alias("reason"))]
    for product in PRODUCTS:
        load = load_cells(sheets.where((F.col("product") == product) & ~is_aggregate_label("state_name")), product)
        name, of = F.col("source_file").alias("file_name"), F.lit(product).alias("product")
        row = F.col("line_no").alias("sheet_row")
        rows.append(load.rows.select(name, of, row, "period_month", "state_name", F.col(load.measure).alias("volume")))
        failed.append(load.failed_files.select(name, of, row, "reason"))
    return DeliveredVolumes(reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, failed))


def merge_files(load: DeliveredVolumes, releases: DataFrame, dim_state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The monthly fact of all loaded files, and the refused files with their reason.

    Per state and month each volume comes from the file of its product that
    was published last among those holding the pair, even if it is NULL there;
    of files published together the greatest name counts. A file that holds a
    month and area twice is refused like one that failed.
    """
    counted = load.rows.groupBy("file_name", "product", "period_month", "state_name").agg(
        F.count(F.lit(1)).alias("times"), F.first("volume").alias("volume")
    )
    counted = written(counted, "file-volumes")
    repeated = counted.where("times > 1").groupBy("file_name", "product").agg(
        F.concat(F.lit("repeats a month and area: "), F.min(F.concat_ws(" ", "period_month", "state_name"))).alias("reason")
    )
    refused = load.failed_files.select("file_name", "product", "reason").unionByName(repeated)
    good = counted.join(repeated.select("file_name"), "file_name", "left_anti").join(releases.select("file_name", "published_at"), "file_name")
    last = lambda product: F.max(F.when(F.col("product") == product, F.struct("published_at", "file_name", "volume")))["volume"]
    fact = lookup_state(good, dim_state).groupBy("state_id", "period_month").agg(
        *[last(product).alias(spec["measure"]) for product, spec in PRODUCTS.items()]
    )
    return fact, refused


def _release() -> Column:
    """A file's name without its extension."""
    return F.regexp_replace("file_name", r"\.[^.]*$", "").alias("release_name")


def compare_deliveries(
    workbooks: DataFrame, workbook_volumes: DeliveredVolumes, documents: DataFrame, csv_volumes: DeliveredVolumes
) -> DataFrame:
    """Every month and area in which a release's workbook and CSV file differ.

    A side that is absent, failed or repeats a (month, area) cannot be
    compared; its release has one row for each such side and no others. Both
    sides are stacked and grouped once, which finds the repeats too.
    """
    sides = {"workbook": (workbooks, workbook_volumes), "csv": (documents, csv_volumes)}
    keys = ["release_name", "period_month", "state_name"]
    stacked = reduce(DataFrame.unionByName, [
        volumes.rows.select(_release(), "product", F.lit(side).alias("side"), "period_month", "state_name", "volume")
        for side, (_, volumes) in sides.items()
    ])
    on = lambda side: F.col("side") == side
    merged = stacked.groupBy(*keys).agg(
        F.max("product").alias("product"),
        *[F.count_if(on(side)).alias(side) for side in sides],
        *[F.max(F.when(on(side), F.col("volume"))).alias(f"{side}_volume") for side in sides],
    )
    states = []
    for side, (files, volumes) in sides.items():
        states.append(files.select(_release(), "product", F.lit(side).alias("side"), F.lit(True).alias("good")))
        states.append(volumes.failed_files.select(_release(), "product", F.lit(side).alias("side"), F.lit(False).alias("good")))
        states.append(merged.where(F.col(side) > 1).select("release_name", "product", F.lit(side).alias("side"), F.lit(False).alias("good")))
    usable = reduce(DataFrame.unionByName, states).groupBy("release_name").agg(
        F.max("product").alias("product"),
        *[F.coalesce(F.min(F.when(on(side), F.col("good"))), F.lit(False)).alias(side) for side in sides],
    )
    broken = usable.where("NOT (workbook AND csv)")
    no = F.lit(None)
    unusable = broken.select(
        "release_name", "product",
        F.explode(F.filter(F.array(*[F.when(~F.col(s), F.lit(f"{s}_failed")) for s in sides]), lambda x: x.isNotNull())).alias("difference"),
        no.cast("date").alias("period_month"), no.cast("string").alias("state_name"),
        no.cast("double").alias("workbook_volume"), no.cast("double").alias("csv_volume"),
    )
    difference = (
        F.when(F.col("csv") == 0, "workbook_only").when(F.col("workbook") == 0, "csv_only")
        .when(~F.col("workbook_volume").eqNullSafe(F.col("csv_volume")), "volume")
    )
    found = merged.join(broken.select("release_name"), "release_name", "left_anti").select(
        "release_name", "product", difference.alias("difference"), "period_month", "state_name", "workbook_volume", "csv_volume"
    )
    return found.where("difference IS NOT NULL").unionByName(unusable)
