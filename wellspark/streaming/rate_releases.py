"""Keep the production fact current as rate files land, in any landing order.

Both sheet tables are read as streams and turned into long cells (line x kept
area) by the same code the batch load uses. Each micro-batch:

1. appends its cells to a landing folder under its batch id;
2. re-evaluates every release the batch touched, from all of that release's
   landed cells (a release's files may land in different batches), with the
   batch rules: failed files and repeated keys reject the release;
3. appends the re-evaluated releases' accepted rows as a new version of each
   release, and the rejected releases with their reasons;
4. gives new (state, month) pairs the next fact ids; ids are never changed.

The fact is then the last accepted release per pair in publication order,
so a release that lands late never overwrites a later publication. Every
write is keyed by batch id and read back deduplicated, so a batch replayed
after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.operators.keys import assign_surrogate_keys
from wellspark.plans import production as prod
from wellspark.schemas import PRODUCTS, SOURCE_NAME
from wellspark.session import scratch_path
from wellspark.sources.rate_sheets import sheet_layout
from wellspark.sources.tables import landing_place, read_table

_CELL_KEY = ["product", "row_id", "state_name"]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class ReleaseStream:
    """Folders of one running release stream, under ``state``."""

    def __init__(self, spark: SparkSession, state: str, dim_state: DataFrame):
        self.spark = spark
        self.state = state.rstrip("/")
        self.dim_state = dim_state

    def path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        batch.select("*", tag).write.mode("append").parquet(self.path("landing"))
        affected = batch.select("release_id").distinct()
        cells = (
            spark.read.parquet(self.path("landing"))
            .join(affected, "release_id", "left_semi")
            .dropDuplicates(_CELL_KEY)
        )
        loads = {
            product: prod.load_cells(cells.where(F.col("product") == product).drop("product", "batch_id"), product)
            for product in PRODUCTS
        }
        production = prod.merge_releases(loads["crude_oil"], loads["natural_gas"])
        keyed = prod.lookup_state(production.rows, self.dim_state)
        keyed.select("release_id", "published_at", "state_id", "state_name", "period_month", "oil_bbl", "gas_mcf", tag) \
            .write.mode("append").parquet(self.path("releases"))
        affected.select("release_id", tag).write.mode("append").parquet(self.path("release_versions"))
        production.rejected_releases.select("*", tag).write.mode("append").parquet(self.path("rejected"))
        self._extend_ids(keyed, batch_id)

    def _extend_ids(self, keyed: DataFrame, batch_id: int) -> None:
        ids = _read(self.spark, self.path("ids"))
        pairs = prod.collapse_releases(keyed).select("state_id", "period_month", "insert_order")
        start = 0
        if ids is not None:
            pairs = pairs.join(ids.select("state_id", "period_month"), ["state_id", "period_month"], "left_anti")
            start = int(ids.agg(F.coalesce(F.max("prod_id"), F.lit(0))).first()[0])
        new = assign_surrogate_keys(pairs, ["insert_order"], "prod_id", start)
        new.select("prod_id", "state_id", "period_month", F.lit(batch_id).cast("long").alias("batch_id")) \
            .write.mode("append").parquet(self.path("ids"))

    def accepted_rows(self) -> DataFrame:
        """Rows of each release's latest evaluation."""
        versions = self.spark.read.parquet(self.path("release_versions")).groupBy("release_id").agg(
            F.max("batch_id").alias("batch_id")
        )
        rows = self.spark.read.parquet(self.path("releases")).dropDuplicates(["release_id", "batch_id", "state_id", "period_month"])
        return rows.join(versions, ["release_id", "batch_id"])

    def rejected_releases(self) -> DataFrame:
        """Releases whose latest evaluation rejected them, one row per reason."""
        versions = self.spark.read.parquet(self.path("release_versions")).groupBy("release_id").agg(
            F.max("batch_id").alias("batch_id")
        )
        rejected = self.spark.read.parquet(self.path("rejected")).distinct()
        return rejected.join(versions, ["release_id", "batch_id"]).drop("batch_id")

    def fact(self) -> DataFrame:
        """The current fact: last accepted release per (state, month), with its stable id."""
        collapsed = prod.collapse_releases(self.accepted_rows())
        ids = self.spark.read.parquet(self.path("ids")).dropDuplicates(["state_id", "period_month"])
        return collapsed.join(ids.select("prod_id", "state_id", "period_month"), ["state_id", "period_month"]).select(
            "prod_id", "state_id", "period_month", "oil_bbl", "gas_mcf", F.lit(SOURCE_NAME).alias("source")
        )


def start(spark: SparkSession, sources: dict[str, tuple[str, str | None]], headers: DataFrame, dim_state: DataFrame,
          state: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> tuple[StreamingQuery, ReleaseStream]:
    """Start the release stream.

    ``sources`` maps each product to (folder where its sheet files land,
    optional file-name pattern within it). ``files_per_batch`` limits the new
    files of one table that a batch takes; by default it takes all there are.
    """
    streams = []
    for product in PRODUCTS:
        folder, pattern = sources[product]
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema if pattern else spark.read.parquet(folder).schema
        lines = reader.schema(schema).parquet(folder)
        cells = prod.sheet_cells(lines, headers, product, layout=sheet_layout(headers, product))
        streams.append(cells.withColumn("product", F.lit(product)))
    cells = streams[0].unionByName(streams[1])
    sink = ReleaseStream(spark, state, dim_state)
    writer = cells.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink.process)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink


def stream_rate_releases_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream both rate tables through the release stream; the resulting fact."""
    headers = read_table(spark, root, "rate_sheet_headers")
    dim_state = prod.seed_dimension(read_table(spark, root, "state_seed"))
    base = scratch_path(spark, "release-stream")
    sources = {product: landing_place(spark, root, spec["table"]) for product, spec in PRODUCTS.items()}
    query, sink = start(spark, sources, headers, dim_state, f"{base}/state", f"{base}/checkpoint")
    query.awaitTermination()
    return sink.fact().select("state_id", "period_month", "oil_bbl", "gas_mcf", "source")
