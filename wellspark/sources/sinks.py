"""Writers for the snapshots and deliverables, and readers that load them back."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.operators.keys import assign_surrogate_keys
from wellspark.session import scratch_path


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a snapshot as Parquet into a new folder (never over an existing one)."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, so its plan is not evaluated again."""
    path = scratch_path(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted_csv(df: DataFrame, path: str, order_by) -> None:
    """Write one CSV file with a header, rows in ``order_by`` order.

    Meant for small deliverables (one row per county): the rows are moved to
    one partition, sorted there and written as a single file. Fields holding
    a comma, quote or line break are quoted with inner quotes doubled; an
    empty string is written as an empty field.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files in a folder, numbered 1, 2, ... in file order."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_ws_file"), F.monotonically_increasing_id().alias("_ws_order"), "value"
    )
    numbered = assign_surrogate_keys(raw, ["_ws_file", "_ws_order"], "line_no")
    return numbered.select(F.col("line_no").cast("int").alias("line_no"), F.col("value").alias("line"))


def write_geojson_features(features: DataFrame, path: str, column: str = "feature") -> None:
    """Write GeoJSON features one per line (each line a complete Feature), in parallel.

    The files are compressed with gzip: features repeat all property names and
    take ten times the space otherwise.
    """
    features.select(F.col(column).alias("value")).write.mode("errorifexists").option("compression", "gzip").text(path)


def _write_document_in_one_task(features: DataFrame, path: str, column: str) -> None:
    """Spark makes the features in parallel and a single task streams their text out, spilling what does not fit in memory."""
    spark = features.sparkSession
    frame = spark.createDataFrame(
        [(0, '{"type":"FeatureCollection","features":['), (2, "]}")], "place int, value string"
    )
    lines = features.select(F.lit(1).alias("place"), F.col(column).alias("value")).unionByName(frame)
    at = F.monotonically_increasing_id()  # 0, 1, ... in the one partition; the first feature is at 1
    numbered = lines.repartition(1).sortWithinPartitions("place").select("place", "value", at.alias("at"))
    comma = F.when((F.col("place") == 1) & (F.col("at") > 1), F.lit(",")).otherwise(F.lit(""))
    numbered.select(F.concat(comma, "value").alias("value")).write.mode("errorifexists").text(path)


_OPENING, _CLOSING = b'{"type":"FeatureCollection","features":[', b"\n]}\n"
_BLOCK = 1_000_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features joined to pieces of a document of about a megabyte, each feature after a comma."""
    lines = (b",\n" + line for batch in batches for line in batch.column(0).cast(pa.binary()).to_pylist())
    block = bytearray()
    for line in lines:
        block += line
        if len(block) >= _BLOCK:
            yield pa.RecordBatch.from_pydict({"text": [bytes(block)]})
            block.clear()
    if block:
        yield pa.RecordBatch.from_pydict({"text": [bytes(block)]})


def write_geojson_document(features: DataFrame, path: str, column: str = "feature") -> None:
    """Write all features as one FeatureCollection in a single text file, one feature per line.

    In a shared folder all tasks write to the file together: the sizes of the
    pieces tell where each one goes. Other file systems allow one writer per file.
    """
    spark = features.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() != "file":
        return _write_document_in_one_task(features, path, column)
    pieces = features.select(F.col(column).alias("value")).mapInArrow(_blocks, "text binary")
    pieces = written(pieces.withColumn("piece", F.monotonically_increasing_id()), "geojson-pieces")
    # One short row per megabyte of text.
    sizes = pieces.select("piece", F.octet_length("text").cast("long").alias("size"))
    end = F.sum("size").over(Window.orderBy("piece"))
    starts = written(sizes.select("piece", (end - F.col("size") + len(_OPENING)).alias("start"), "size"), "geojson-starts")
    file = f"{folder.toUri().getPath()}/features.geojson"

    def write(rows: Iterator[Row]) -> None:
        with open(file, "r+b") as out:
            for row in rows:
                out.seek(row.start)
                out.write(row.text)

    os.makedirs(os.path.dirname(file))
    with open(file, "xb") as out:
        out.write(_OPENING)
    pieces.join(F.broadcast(starts), "piece").select("start", "text").foreachPartition(write)
    size = starts.agg(F.sum("size")).first()[0] or 0
    with open(file, "r+b") as out:
        if size:
            out.seek(len(_OPENING))
            out.write(b" ")  # no comma before the first feature
        out.seek(len(_OPENING) + size)
        out.write(_CLOSING)


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Parse written features back: well number, coordinates, geometry type and property count."""
    text = spark.read.text(path)
    coords = F.from_json(F.get_json_object("value", "$.geometry.coordinates"), "array<double>")
    return text.select(
        F.get_json_object("value", "$.properties.source_well_id").alias("source_well_id"),
        coords[0].alias("longitude"),
        coords[1].alias("latitude"),
        F.get_json_object("value", "$.geometry.type").alias("geometry_type"),
        F.size(F.json_object_keys(F.get_json_object("value", "$.properties"))).cast("int").alias("property_count"),
    )
