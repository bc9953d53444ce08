"""Shared helpers of the text operators: tables, written intermediates, Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wellspark.session import scratch_path

_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps see the same rows even when executors are lost, and the plan
    before the write is not evaluated again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_text(
    df: DataFrame,
    text: str,
    keep: list[str],
    added: str,
    make: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Columns ``keep`` of ``df`` and the ``added`` columns (DDL) computed from a text column.

    ``make`` runs once per task and returns a function from an Arrow array of
    texts (as UTF-8 bytes, NULL as None) to one array or list per added
    column. An added column replaces a kept column of the same name.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in keep if c.lower() not in taken]
    source = df.select(*[df[c].alias(f"k{i}") for i, c in enumerate(kept)], df[text].cast("string").alias("body"))
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in kept] + list(new))
    arrow = _arrow_types(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for at in range(0, len(batch), _ROWS):  # texts are long: a few at a time
                part = batch.slice(at, _ROWS)
                results = compute(part.column(len(kept)).cast(pa.binary()))
                columns = [r if isinstance(r, pa.Array) else pa.array(r, t) for r, t in zip(results, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], names=schema.names)

    return source.mapInArrow(run, schema)


def _arrow_types(schema: T.StructType) -> list[pa.DataType]:
    plain = {
        "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
        "boolean": pa.bool_(), "binary": pa.binary(),
    }
    return [
        pa.list_(plain[f.dataType.elementType.simpleString()])
        if isinstance(f.dataType, T.ArrayType)
        else plain[f.dataType.simpleString()]
        for f in schema
    ]
