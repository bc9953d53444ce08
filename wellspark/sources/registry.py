"""Well registry extracts: delivered lines with every field as text, in file order."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspark.operators.keys import assign_surrogate_keys
from wellspark.schemas import REGISTRY_FIELDS
from wellspark.sources.rate_sheets import MissingColumnsError
from wellspark.sources.sinks import written

LINE_KEY = ("extract_file", "line_no")
#: Hashes of repeated lines that every task may hold: at most some 200 MB.
SHARED_REPEATS = 4_000_000


def require_registry_fields(registry: DataFrame, table: str = "well_registry") -> None:
    """Fail naming every one of the nine registry fields that is absent (exact names)."""
    missing = [c for c in REGISTRY_FIELDS if c not in registry.columns]
    if missing:
        raise MissingColumnsError(table, missing)


def missing_registry_fields(spark: SparkSession, registry: DataFrame, table: str = "well_registry") -> DataFrame:
    """The absent registry fields as rows (table_name, missing_column)."""
    missing = [(table, c) for c in REGISTRY_FIELDS if c not in registry.columns]
    return spark.createDataFrame(missing, "table_name string, missing_column string")


def line_order() -> Column:
    """File order of registry lines: extract time, then file name, then line number."""
    return F.struct("extracted_at", "extract_file", "line_no")


def distinct_lines(registry: DataFrame) -> DataFrame:
    """One row per delivered line; a line delivered twice is identical, so either copy serves.

    ``dropDuplicates`` is a hash aggregate with a map-side pass, so a line
    copied many times is reduced before the shuffle.
    """
    require_registry_fields(registry)
    return registry.dropDuplicates(list(LINE_KEY))


def separate_repeats(registry: DataFrame, shared_repeats: int = SHARED_REPEATS) -> DataFrame:
    """As ``distinct_lines``, for results that are written: few lines are repeated, and only those are moved.

    Hashes of the line keys are counted first. Lines with a hash of their own
    stay where they are. With more repeats than ``shared_repeats`` all lines move.
    """
    require_registry_fields(registry)
    marked = registry.withColumn("_ws_mark", F.xxhash64(*LINE_KEY))
    counts = marked.groupBy("_ws_mark").agg(F.count(F.lit(1)).alias("n"))
    repeated = written(counts.where("n > 1").select("_ws_mark"), "repeated-lines")
    if repeated.count() > shared_repeats:
        return distinct_lines(registry)
    single = marked.join(F.broadcast(repeated), "_ws_mark", "left_anti")
    copies = marked.join(F.broadcast(repeated), "_ws_mark", "left_semi")
    return single.unionByName(distinct_lines(copies)).drop("_ws_mark")


def scan_registry(registry: DataFrame) -> DataFrame:
    """Distinct lines with ``row_ord``: 1, 2, ... in file order, dense.

    Returns row_ord, extract_file, line_no and the nine registry fields as
    delivered (no trimming, no casting).
    """
    lines = distinct_lines(registry).select("extracted_at", *LINE_KEY, *REGISTRY_FIELDS)
    ordered = assign_surrogate_keys(lines, ["extracted_at", "extract_file", "line_no"], "row_ord")
    return ordered.select("row_ord", *LINE_KEY, *REGISTRY_FIELDS)


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header lines of the files under ``path``, each with the files that start with it."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), "value"
    )
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    files: dict[str, list[str]] = {}
    for row in first.collect():  # one short row per file
        files.setdefault(row.header, []).append(row.file)
    return files


@dataclass
class RegistryFiles:
    """Lines read from registry CSV files; malformed ones are kept apart, with their text."""

    lines: DataFrame  # the landed layout: extract_file, extracted_at, line_no and the files' columns
    malformed: DataFrame  # extract_file, line_no, line


_BAD = "_ws_malformed"


def read_registry_files(spark: SparkSession, path: str, multi_line: bool = False) -> RegistryFiles:
    """Read delivered registry CSV extracts into the landed layout, every field as text.

    Columns are matched by name, so files may order them differently. Padding
    is kept (the cleaner strips it), doubled quotes are read as one quote. A
    record with more or fewer fields than its file's header is never shifted
    into other columns: it is listed as malformed. With ``multi_line`` quoted
    fields may hold line breaks; such files cannot be split among tasks.

    Files may carry extract_file, extracted_at and line_no as columns. Without
    them, the file's name and modification time are used and its records are
    numbered from 2 (the header is line 1).
    """
    parts = []
    for header, files in _headers(spark, path).items():
        names = next(csv.reader([header.lstrip("\ufeff")]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, _BAD]])
        part = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("columnNameOfCorruptRecord", _BAD)
            .option("escape", '"')
            .option("multiLine", str(multi_line).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(files)
        )
        require_registry_fields(part, path)
        parts.append(part.select("*", "_metadata"))
    if not parts:
        raise MissingColumnsError(path, list(REGISTRY_FIELDS))
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for c in raw.columns if c not in ("_metadata", _BAD, "extracted_at", *LINE_KEY)]
    if set(LINE_KEY) <= set(raw.columns):
        extracted = F.col("extracted_at").cast("timestamp") if "extracted_at" in raw.columns else F.col("_metadata.file_modification_time")
        numbered = raw.select("extract_file", extracted.alias("extracted_at"), F.col("line_no").cast("long").alias("line_no"), *names, _BAD)
    else:
        tagged = raw.select(
            *names, _BAD,
            F.col("_metadata.file_name").alias("extract_file"),
            F.col("_metadata.file_modification_time").alias("extracted_at"),
            F.monotonically_increasing_id().alias("_ws_order"),
        )
        numbered = assign_surrogate_keys(tagged, ["extract_file", "_ws_order"], "_ws_seq")
        first = numbered.groupBy("extract_file").agg(F.min("_ws_seq").alias("_ws_first"))
        numbered = numbered.join(first, "extract_file").select(
            "extract_file", "extracted_at", (F.col("_ws_seq") - F.col("_ws_first") + 2).alias("line_no"), *names, _BAD
        )
    return RegistryFiles(
        numbered.where(F.col(_BAD).isNull()).drop(_BAD),
        numbered.where(F.col(_BAD).isNotNull()).select(*LINE_KEY, F.col(_BAD).alias("line")),
    )


def read_registry_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The well-formed lines of delivered registry CSV extracts (see ``read_registry_files``)."""
    return read_registry_files(spark, path, multi_line).lines


def split_plain_lines(lines: DataFrame, fields: list[str], line: str = "line") -> DataFrame:
    """Registry lines without quoting, cut at every comma into the named ``fields``.

    Adds ``field_count`` and ``problem``: ``too_few_fields``, where the absent
    fields are NULL, or ``too_many_fields``, where a value holds a comma and
    no field can be trusted, so all are NULL.
    """
    cut = lines.withColumn("_ws_fields", F.split(line, ",", -1))
    count = F.size("_ws_fields")
    problem = F.when(count > len(fields), "too_many_fields").when(count < len(fields), "too_few_fields")
    whole = count <= len(fields)
    return cut.select(
        *lines.columns, count.alias("field_count"), problem.alias("problem"),
        *[F.when(whole, F.get("_ws_fields", F.lit(i))).alias(name) for i, name in enumerate(fields)],
    )
