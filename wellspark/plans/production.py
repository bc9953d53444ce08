"""Production loading: wide daily-rate files to long monthly volumes, releases to the fact.

Pipeline, per product (crude oil, natural gas):

1. The header table gives each area column's label; aggregates and areas
   outside the optional allow-list are never scanned.
2. Each line's Month is parsed and each kept cell is read as a number. A
   file with any unparseable Month or non-numeric kept cell fails as a whole
   and is reported with the first failing line and its reason.
3. Lines of good files are unpivoted to one row per line and area, and the
   daily rate becomes a monthly volume (rate x 1000 x days in the month).

A release pairs an oil file and an optional gas file. It is rejected if
either file failed or either side repeats a (month, area); accepted releases
are fully outer-joined on (month, area). The fact keeps, per state and month,
the values of the last accepted release in publication order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wellspark.functions.dates import month_start, rate_to_monthly_volume
from wellspark.functions.numbers import is_decimal_text
from wellspark.functions.text import strip
from wellspark.operators.dimensions import merge_fact
from wellspark.schemas import PRODUCTS, SOURCE_NAME
from wellspark.sources.rate_sheets import SheetLayout, require_month, sheet_layout
from wellspark.sources.sinks import written

log = logging.getLogger(__name__)

_LINE_COLUMNS = ("row_id", "release_id", "source_file", "published_at", "line_no")


@dataclass
class SeriesLoad:
    """The result of loading one product: long rows of good files and the failed files."""

    rows: DataFrame  # release_id, source_file, line_no, row_id, published_at, period_month, state_name, <rate>, <measure>
    failed_files: DataFrame  # product, release_id, source_file, line_no, reason, state_name, value
    measure: str
    rate: str

    def output_rows(self) -> DataFrame:
        return self.rows.select("release_id", "source_file", "line_no", "period_month", "state_name", self.measure)


#: What a rate cell may hold instead of a number, once stripped.
MISSING_RATES = ("", "NULL", "NA")


def _rate_cell(text: Column) -> tuple[Column, Column]:
    """(value, is_bad) for one stripped rate cell: a missing one gives NULL, other non-numbers are bad."""
    missing = text.isNull() | text.isin(*MISSING_RATES)
    value = F.when(~missing & is_decimal_text(text), text.cast("double"))
    bad = ~missing & ~is_decimal_text(text)
    return value, bad


def sheet_cells(sheets: DataFrame, headers: DataFrame, product: str, include_states=None, layout: SheetLayout | None = None) -> DataFrame:
    """One row per landed line and kept area: the line's ids, its Month as text and date, the area label and the cell text.

    Only the kept area columns (aggregates dropped, allow-list applied) are
    read from the sheets, so other columns' junk is never touched.
    """
    spec = PRODUCTS[product]
    layout = layout or sheet_layout(headers, product)
    require_month(layout, spec["table"])
    kept = layout.kept_areas(include_states)
    month = F.col(layout.month_column)
    ids = [*_LINE_COLUMNS, "Month", "period_month"]  # the month is read once per line, not once per cell
    base = sheets.select(*_LINE_COLUMNS, month.alias("Month"), month_start(month).alias("period_month"), *[a.column_name for a in kept])
    if not kept:
        return base.select(*ids, F.lit(None).cast("string").alias("area"),
                           F.lit(None).cast("string").alias("state_name"), F.lit(None).cast("string").alias("cell")).where(F.lit(False))
    label_of = F.create_map(*[x for a in kept for x in (F.lit(a.column_name), F.lit(a.state_name))])
    long = base.unpivot(ids, [a.column_name for a in kept], "_ws_column", "cell")
    return long.select(*ids, F.col("_ws_column").alias("area"),
                       label_of[F.col("_ws_column")].alias("state_name"), "cell")


def _fault(reason: str, state_name: Column, value: Column) -> Column:
    return F.struct(F.lit(reason).alias("reason"), state_name.alias("state_name"), value.alias("value"))


def load_cells(cells: DataFrame, product: str) -> SeriesLoad:
    """Parse long cells into monthly volumes; a file with any bad Month or kept cell fails whole.

    The parsed cells are written once, and bad ones are counted on the way.
    Only if there are any are the files looked through for their first failure
    (a partial aggregate, so a large file is combined before the shuffle).
    """
    spec = PRODUCTS[product]
    measure, rate = spec["measure"], spec["rate"]
    value, bad = _rate_cell(F.col("_ws_cell"))
    parsed = cells.select("*", strip("cell").alias("_ws_cell")).select(
        *_LINE_COLUMNS, "period_month", "state_name", value.alias(rate),
        F.when(F.col("period_month").isNull(), _fault("bad_month", F.lit(None).cast("string"), F.col("Month")))
        .when(bad, _fault("bad_rate", F.col("state_name"), F.col("cell")))
        .alias("_ws_fault"),
        "area",
    )
    seen = Observation()
    parsed = written(parsed.observe(seen, F.count("_ws_fault").alias("faults")), f"{product}-cells")
    first_failure = F.min(F.struct("line_no", "row_id", "area", "_ws_fault"))
    failed_files = (
        parsed.where(F.col("_ws_fault").isNotNull()).groupBy("release_id", "source_file").agg(first_failure.alias("_ws_fail"))
        .select(F.lit(product).alias("product"), "release_id", "source_file", F.col("_ws_fail.line_no").alias("line_no"), "_ws_fail._ws_fault.*")
    )
    faults = seen.get["faults"]
    good = parsed.join(failed_files.select("source_file"), "source_file", "left_anti") if faults else parsed
    rows = good.select(
        *_LINE_COLUMNS, "period_month", "state_name", rate,
        rate_to_monthly_volume(F.col(rate), F.col("period_month")).alias(measure),
    )
    return SeriesLoad(rows=rows, failed_files=failed_files, measure=measure, rate=rate)


def load_series(sheets: DataFrame, headers: DataFrame, product: str, include_states=None, layout: SheetLayout | None = None) -> SeriesLoad:
    """Load one product's landed sheets into long monthly volumes, failing bad files whole."""
    return load_cells(sheet_cells(sheets, headers, product, include_states, layout), product)


def load_crude_oil(sheets: DataFrame, headers: DataFrame, include_states=None) -> SeriesLoad:
    """Crude oil files to monthly barrels per area (``oil_bbl``)."""
    return load_series(sheets, headers, "crude_oil", include_states)


def load_natural_gas(sheets: DataFrame, headers: DataFrame, include_states=None) -> SeriesLoad:
    """Natural gas files to monthly thousand cubic feet per area (``gas_mcf``)."""
    return load_series(sheets, headers, "natural_gas", include_states)


def repeated_keys(oil: SeriesLoad, gas: SeriesLoad) -> DataFrame:
    """(release_id, side, period_month, state_name) occurring more than once in a good file."""

    def dups(load: SeriesLoad, side: str) -> DataFrame:
        return (
            load.rows.groupBy("release_id", "period_month", "state_name")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select("release_id", F.lit(side).alias("side"), "period_month", "state_name", "occurrences")
        )

    return dups(oil, "oil").unionByName(dups(gas, "gas"))


@dataclass
class ProductionLoad:
    """Merged production of accepted releases, with what was rejected and why."""

    rows: DataFrame  # release_id, published_at, period_month, state_name, oil_bbl, gas_mcf
    rejected_releases: DataFrame  # one row per reason: release_id, side, reason, source_file, period_month, state_name, occurrences
    repeated: DataFrame
    oil: SeriesLoad
    gas: SeriesLoad

    def output_rows(self) -> DataFrame:
        return self.rows.select("release_id", "period_month", "state_name", "oil_bbl", "gas_mcf")


def merge_series(oil_rows: DataFrame, gas_rows: DataFrame) -> DataFrame:
    """Full outer join of long oil and gas rows on (release_id, period_month, state_name)."""
    keys = ["release_id", "period_month", "state_name"]
    o = oil_rows.select(*keys, F.col("published_at").alias("_ws_pub_o"), "oil_bbl")
    g = gas_rows.select(*keys, F.col("published_at").alias("_ws_pub_g"), "gas_mcf")
    return o.join(g, keys, "full").select(
        *keys[:1],
        F.coalesce("_ws_pub_o", "_ws_pub_g").alias("published_at"),
        *keys[1:],
        "oil_bbl",
        "gas_mcf",
    )


def load_production(oil_sheets: DataFrame, gas_sheets: DataFrame, headers: DataFrame, include_states=None) -> ProductionLoad:
    """Per release: oil and gas volumes merged, or the release rejected with its reason."""
    oil = load_crude_oil(oil_sheets, headers, include_states)
    gas = load_natural_gas(gas_sheets, headers, include_states)
    return merge_releases(oil, gas)


def merge_releases(oil: SeriesLoad, gas: SeriesLoad) -> ProductionLoad:
    """Reject releases with a failed file or a repeated (month, area); merge the rest.

    Both sides are stacked and grouped once. The groups hold the merged
    values, and their counts show which keys a side repeats.
    """
    keys = ["release_id", "period_month", "state_name"]
    none = F.lit(None).cast("double")
    sides = oil.rows.select(*keys, "published_at", "oil_bbl", none.alias("gas_mcf"), F.lit(1).alias("oil"), F.lit(0).alias("gas"))
    sides = sides.unionByName(
        gas.rows.select(*keys, "published_at", none.alias("oil_bbl"), "gas_mcf", F.lit(0).alias("oil"), F.lit(1).alias("gas"))
    )
    merged = sides.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in ("published_at", "oil_bbl", "gas_mcf")], *[F.sum(c).alias(c) for c in ("oil", "gas")]
    )
    repeated = (
        merged.where("oil > 1 OR gas > 1")
        .select("*", F.expr("stack(2, 'oil', oil, 'gas', gas) AS (side, occurrences)"))
        .where("occurrences > 1")
        .select("release_id", "side", "period_month", "state_name", "occurrences")
    )
    failed = oil.failed_files.withColumn("side", F.lit("oil")).unionByName(gas.failed_files.withColumn("side", F.lit("gas")))
    rejected = failed.select("release_id", "side", F.lit("failed_file").alias("reason"), "source_file").unionByName(
        repeated.withColumn("reason", F.lit("repeated_key")), allowMissingColumns=True
    )
    accepted = merged.join(rejected.select("release_id").distinct(), "release_id", "left_anti")
    rows = accepted.select("release_id", "published_at", "period_month", "state_name", "oil_bbl", "gas_mcf")
    return ProductionLoad(rows=rows, rejected_releases=rejected, repeated=repeated, oil=oil, gas=gas)


def seed_dimension(state_seed: DataFrame) -> DataFrame:
    """The state dimension from the seed list: state_id is the seed position."""
    return state_seed.select(
        F.col("seed_order").cast("long").alias("state_id"), "state_code", "state_name"
    )


def lookup_state(rows: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Attach state_id by exact state_name; rows naming no state are dropped.

    The state dimension is the fixed seed list, so it is broadcast.
    """
    return rows.join(F.broadcast(dim_state.select("state_id", "state_name")), "state_name", "inner")


def unmapped_labels(rows: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Distinct non-NULL area labels of loaded production that match no state."""
    return (
        rows.where(F.col("state_name").isNotNull())
        .join(F.broadcast(dim_state.select("state_name")), "state_name", "left_anti")
        .select("state_name")
        .distinct()
    )


def warn_unmapped(labels: DataFrame) -> list[str]:
    """Log a warning naming the unmapped labels (a handful of distinct values) and return them."""
    names = sorted(r.state_name for r in labels.collect())
    if names:
        log.warning("dropping area labels that match no state: %s", names)
    return names


def stamp_constants(rows: DataFrame, load_ts: Column) -> DataFrame:
    """Add source = 'EIA' and the batch's one load time."""
    return rows.withColumns({"source": F.lit(SOURCE_NAME), "load_ts": load_ts})


def collapse_releases(keyed: DataFrame) -> DataFrame:
    """Per (state_id, period_month): values of the last release in publication order.

    Releases apply in order of (published_at, release_id). The row also keeps
    the pair's first insertion (release order, then state_name and month),
    which orders new surrogate keys. Both are partial aggregates.
    """
    release_order = F.struct("published_at", "release_id")
    last = F.max(F.struct(release_order.alias("o"), F.struct("oil_bbl", "gas_mcf").alias("v")))
    first = F.min(F.struct("published_at", "release_id", "state_name", "period_month"))
    return keyed.groupBy("state_id", "period_month").agg(last.alias("_ws_last"), first.alias("_ws_first")).select(
        "state_id",
        "period_month",
        F.col("_ws_last.v.oil_bbl").alias("oil_bbl"),
        F.col("_ws_last.v.gas_mcf").alias("gas_mcf"),
        F.col("_ws_first").alias("insert_order"),
        "_ws_last.o.*",
    )


def load_ts_literal(load_ts: str) -> Column:
    """A load time (``yyyy-MM-dd HH:mm:ss``) as a timestamp without time zone."""
    return F.lit(load_ts).cast("timestamp_ntz")


_FACT_KEY = ["state_id", "period_month"]


def upsert_fact(
    existing_fact: DataFrame, production: DataFrame, dim_state: DataFrame, load_ts: str, applied: DataFrame | None = None
) -> DataFrame:
    """Apply accepted releases to the fact: matches are overwritten (even with NULL), ids kept.

    ``applied`` tells which release each row of the fact comes from (see
    ``applied_releases``). With it, a release that arrives late fills gaps but
    never replaces volumes of one published after it.
    """
    batch = collapse_releases(lookup_state(production, dim_state))
    if applied is not None:
        release = F.struct("published_at", "release_id")
        held = applied.select(*_FACT_KEY, release.alias("_ws_held"))
        batch = batch.join(held, _FACT_KEY, "left").where(F.col("_ws_held").isNull() | (release >= F.col("_ws_held")))
    return merge_fact(existing_fact, batch, load_ts_literal(load_ts), SOURCE_NAME)


def applied_releases(applied: DataFrame | None, production: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Per (state_id, period_month), the last published release that holds it: published_at and release_id."""
    rows = lookup_state(production, dim_state).select(*_FACT_KEY, "published_at", "release_id")
    rows = rows if applied is None else rows.unionByName(applied)
    return rows.groupBy(*_FACT_KEY).agg(F.max(F.struct("published_at", "release_id")).alias("last")).select(*_FACT_KEY, "last.*")


def production_snapshot(fact: DataFrame, production: DataFrame, dim_state: DataFrame) -> DataFrame:
    """This run's (period_month, state_name) pairs with the fact's values, known states only."""
    pairs = lookup_state(production, dim_state).select("state_id", "period_month").distinct()
    return (
        fact.join(pairs, ["state_id", "period_month"], "left_semi")
        .join(F.broadcast(dim_state.select("state_id", "state_name")), "state_id")
        .select("period_month", "state_name", "oil_bbl", "gas_mcf")
    )
