"""Wide rate sheets: header-driven layouts, long cell views and CSV ingest.

A landed rate sheet table holds one row per line of a delivered CSV file and
one text column per area (``area_01``...). The delivered header text of each
column lives in a separate header table, one row per column. Headers are
schema: they are read on the driver (one row per column) to build the plan, so
only the columns a load needs are ever scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspark.functions.text import strip
from wellspark.operators.keys import assign_surrogate_keys
from wellspark.schemas import AGGREGATE_LABELS


class MissingColumnsError(ValueError):
    """An input lacks required columns; the message names every one of them."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table} lacks required column(s): {', '.join(self.missing)}")


def state_label(header: Column | str) -> Column:
    """The area name of a rate column header.

    Strips the header, removes whitespace followed by ``Crude Oil`` and
    everything after it, then the same for ``Natural Gas``, then strips again.
    Case-sensitive; a header with neither phrase is only stripped.
    """
    h = F.col(header) if isinstance(header, str) else header
    cut = F.regexp_replace(strip(h), r"\s*Crude Oil.*$", "")
    cut = F.regexp_replace(cut, r"\s*Natural Gas.*$", "")
    return strip(cut)


def is_aggregate_label(label: Column | str) -> Column:
    """True exactly when the label is one of the aggregate areas (exact, case-sensitive)."""
    c = F.col(label) if isinstance(label, str) else label
    return c.isin(*AGGREGATE_LABELS)


def header_table(headers: DataFrame, product: str | None = None) -> DataFrame:
    """Distinct delivered headers with their stripped text, area label and aggregate flag."""
    h = headers.dropDuplicates(["product", "column_name"])
    if product is not None:
        h = h.where(F.col("product") == product)
    return h.select(
        "product",
        "column_name",
        "position",
        "header",
        strip("header").alias("clean_header"),
        state_label("header").alias("state_name"),
    ).withColumn("excluded", is_aggregate_label("state_name"))


@dataclass(frozen=True)
class AreaColumn:
    column_name: str
    header: str
    state_name: str
    excluded: bool


@dataclass(frozen=True)
class SheetLayout:
    """The columns of one product's landed sheet table, in file order."""

    product: str
    month_column: str | None
    areas: tuple[AreaColumn, ...]

    def kept_areas(self, include_states=None) -> tuple[AreaColumn, ...]:
        """Area columns a load keeps: aggregates dropped, then the optional allow-list."""
        keep = set(include_states) if include_states else None
        return tuple(
            a for a in self.areas if not a.excluded and (keep is None or a.state_name in keep)
        )


def sheet_layout(headers: DataFrame, product: str) -> SheetLayout:
    """Read one product's header rows (one per column) into a layout for plan building.

    The header table has one row per delivered column, so it is read on the
    driver as it is; copies of a row are dropped there.
    """
    labelled = headers.where(F.col("product") == product).select(
        "column_name",
        "position",
        "header",
        strip("header").alias("clean_header"),
        state_label("header").alias("state_name"),
        is_aggregate_label(state_label("header")).alias("excluded"),
    )
    unique = {r.column_name: r for r in labelled.collect()}
    rows = sorted(unique.values(), key=lambda r: r.position)
    month = [r.column_name for r in rows if r.clean_header == "Month"]
    areas = tuple(
        AreaColumn(r.column_name, r.header, r.state_name, bool(r.excluded))
        for r in rows
        if r.clean_header != "Month"
    )
    return SheetLayout(product, month[0] if month else None, areas)


def require_month(layout: SheetLayout, table: str) -> None:
    """Reject a rate table without a column whose stripped header is ``Month``."""
    if layout.month_column is None:
        raise MissingColumnsError(table, ["Month"])


def scan_wide_cells(sheets: DataFrame, layout: SheetLayout) -> DataFrame:
    """Every cell of every landed line as text: row_id, source_file, line_no, header, cell.

    The Month column appears under its own header; nothing is cast or dropped.
    """
    columns = ([layout.month_column] if layout.month_column else []) + [a.column_name for a in layout.areas]
    headers = {a.column_name: a.header for a in layout.areas}
    if layout.month_column:
        headers[layout.month_column] = "Month"
    long = sheets.unpivot(
        ["row_id", "source_file", "line_no"], columns, "column_name", "cell"
    )
    header_of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(headers[c]))])
    return long.select("row_id", "source_file", "line_no", header_of[F.col("column_name")].alias("header"), "cell")


def unpivot_series(sheets: DataFrame, layout: SheetLayout, value_name: str) -> DataFrame:
    """Wide lines to one row per line and area column, missing cells kept.

    Returns row_id, Month (text as delivered), state_col (the stripped header)
    and the cell text under ``value_name``.
    """
    require_month(layout, layout.product)
    columns = [a.column_name for a in layout.areas]
    clean = {a.column_name: a.header.strip() for a in layout.areas}
    long = sheets.select("row_id", F.col(layout.month_column).alias("Month"), *columns).unpivot(
        ["row_id", "Month"], columns, "column_name", value_name
    )
    header_of = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(clean[c]))])
    return long.select("row_id", "Month", header_of[F.col("column_name")].alias("state_col"), value_name)


def read_rate_csv(spark: SparkSession, path: str, product: str, release_id: int, published_at) -> tuple[DataFrame, DataFrame]:
    """Read one delivered wide CSV rate file into the landed layout.

    Returns ``(sheets, headers)``: the lines with ``area_NN`` text columns and
    the header table for them. Every value stays text; the header comes from
    the file itself. Line numbers follow file order (the header is line 1).
    """
    raw = spark.read.option("header", "false").option("escape", '"').option("multiLine", "false").csv(path)
    first = raw.first()
    if first is None:
        raise MissingColumnsError(path, ["Month"])
    delivered = list(first)
    names = []
    area_no = 0
    for text in delivered:
        if text is not None and text.strip() == "Month":
            names.append("Month")
        else:
            area_no += 1
            names.append(f"area_{area_no:02d}")
    headers = spark.createDataFrame(
        [(product, n, i + 1, delivered[i] or "") for i, n in enumerate(names)],
        "product string, column_name string, position int, header string",
    )
    lines = raw.select(
        *[F.col(c).alias(n) for c, n in zip(raw.columns, names)],
        F.col("_metadata.file_name").alias("_ws_file"),
        F.monotonically_increasing_id().alias("_ws_order"),
    )
    numbered = assign_surrogate_keys(lines, ["_ws_order"], "_ws_line")
    sheets = numbered.where(F.col("_ws_line") > 1).select(
        (F.lit(release_id * 1_000_000) + F.col("_ws_line")).cast("long").alias("row_id"),
        F.lit(release_id).cast("long").alias("release_id"),
        F.col("_ws_file").alias("source_file"),
        F.lit(published_at).cast(T.TimestampType()).alias("published_at"),
        F.col("_ws_line").cast("int").alias("line_no"),
        *[F.col(n) for n in names],
    )
    return sheets, headers
