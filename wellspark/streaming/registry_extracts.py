"""Maintain the well dimension while registry extract lines arrive as a stream.

Per well number the dimension keeps the first valid line in file order
(extract time, file, line). That choice is a minimum, which Structured
Streaming keeps in its state store as a streaming aggregate: arrival order
does not matter, a line delivered twice changes nothing, and a restarted
query resumes from its checkpoint. Each micro-batch appends the changed wells
to the output folder under its batch id; readers take each well's latest
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.plans import wells as wl
from wellspark.schemas import DEFAULT_REGISTRY_STATE
from wellspark.session import scratch_path
from wellspark.sources.tables import landing_place

WELL_VALUES = [
    "well_name",
    "county_name",
    "operator_name",
    "status_desc",
    "latitude",
    "longitude",
    "spud_date",
    "last_updated",
]


_MEMBER_NAMES = ("county_name", "operator_name", "status_desc")


def first_valid_lines(lines: DataFrame, registry_state: str = DEFAULT_REGISTRY_STATE) -> DataFrame:
    """Per well number, the first line that has a key and passes the coordinate checks.

    Works on batch and streaming DataFrames alike.
    """
    cleaned = wl.clean_lines(lines, registry_state)
    accepted, _ = wl.check_constraints(wl.filter_natural_key(cleaned))
    best = F.min(F.struct(F.col("line_order").alias("o"), F.struct(*WELL_VALUES).alias("v")))
    return accepted.groupBy("source_well_id").agg(best.alias("_ws_best"))


def start(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
          registry_state: str = DEFAULT_REGISTRY_STATE, available_now: bool = True,
          file_pattern: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet files landing in the folder ``source``.

    ``file_pattern`` restricts the stream to matching file names;
    ``files_per_batch`` limits the new files that a batch takes (default: all).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    lines = reader.parquet(source)
    best = first_valid_lines(lines, registry_state)

    def land(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same rows again under its batch id; readers collapse them.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)

    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(land)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_wells(spark: SparkSession, output: str) -> DataFrame:
    """The well dimension as of the latest batch: each well's most recent change."""
    changes = spark.read.parquet(output)
    latest = changes.groupBy("source_well_id").agg(F.max(F.struct("batch_id", "_ws_best")).alias("_ws_latest"))
    return _named(latest)


def current_wells_of(best: DataFrame) -> DataFrame:
    """The same columns from a batch run of ``first_valid_lines``."""
    return _named(best.select("source_well_id", F.struct(F.lit(0).alias("batch_id"), "_ws_best").alias("_ws_latest")))


def _named(latest: DataFrame) -> DataFrame:
    values = []
    for c in WELL_VALUES:
        v = F.col(f"_ws_latest._ws_best.v.{c}")
        # Dimension members are never empty, so an empty name has no id and reads as NULL.
        values.append((F.when(F.length(v) > 0, v) if c in _MEMBER_NAMES else v).alias(c))
    return latest.select("source_well_id", *values)


def stream_registry_extracts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the registry table through the well-dimension stream and return the result."""
    schema = spark.read.parquet(f"{root.rstrip('/')}/well_registry.parquet").schema
    base = scratch_path(spark, "registry-stream")
    folder, pattern = landing_place(spark, root, "well_registry")
    query = start(spark, folder, schema, f"{base}/wells", f"{base}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return current_wells(spark, f"{base}/wells")
