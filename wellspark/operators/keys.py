"""Dense, repeatable integer keys and positions, computed without a single-task sort.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned by their order, sorted within
each partition and checkpointed; each partition's row count gives its offset,
and a row's key is the offset plus its place in the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.session import reliable_checkpoint

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def start_after(existing: DataFrame, key: str) -> DataFrame:
    """A one-row frame holding the largest ``key`` of ``existing`` (0 when empty), as ``_ws_start``."""
    return existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_ws_start"))


def assign_surrogate_keys(df: DataFrame, order_by, key: str, start: int | DataFrame = 0) -> DataFrame:
    """Add ``key`` = start + 1, start + 2, ... in the order of ``order_by``.

    ``order_by`` must be a total order over the rows (ties would make the
    numbering depend on the partitioning). The keys are dense and the same on
    every run over the same rows. ``start`` is a number or a one-row frame
    from ``start_after``, which keeps the lookup of the existing maximum
    inside the same plan.
    """
    order = _cols(order_by)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_ws_pos", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col("_ws_pos"), _POSITION_BITS)
    index = F.col("_ws_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per partition: small by construction, so the window and broadcast are bounded.
    counts = ordered.groupBy(part.alias("_ws_part")).agg(F.count(F.lit(1)).alias("_ws_n"))
    offsets = counts.select(
        "_ws_part",
        F.coalesce(
            F.sum("_ws_n").over(Window.orderBy("_ws_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_ws_offset"),
    )
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(start)
    else:
        offsets = offsets.withColumn("_ws_start", F.lit(start).cast("long"))
    keyed = ordered.join(F.broadcast(offsets), part == F.col("_ws_part"))
    return keyed.withColumn(key, (F.col("_ws_start") + F.col("_ws_offset") + index + 1).cast("long")).drop(
        "_ws_pos", "_ws_part", "_ws_offset", "_ws_start"
    )


def number_within_groups(df: DataFrame, group_by, order_by, position: str = "position") -> DataFrame:
    """Add ``position`` = 1, 2, ... within each group, in the order of ``order_by``.

    Works for groups of any size: the rows are numbered globally by
    (group, order) and each group's first number is subtracted, so a hot group
    is spread over many tasks instead of being sorted by one.
    """
    group_names = [group_by] if isinstance(group_by, str) else list(group_by)
    numbered = assign_surrogate_keys(df, [*group_names, *_cols(order_by)], "_ws_global")
    # One row per group after a partial aggregate; the join back is an equi-join on the group.
    firsts = numbered.groupBy(*group_names).agg(F.min("_ws_global").alias("_ws_first"))
    out = numbered.join(firsts, group_names)
    return out.withColumn(position, (F.col("_ws_global") - F.col("_ws_first") + 1).cast("int")).drop(
        "_ws_global", "_ws_first"
    )


def rank_first(df: DataFrame, order_by, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in the order of ``order_by``, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k; only k rows are then numbered.
    """
    order = _cols(order_by)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_per_key(df: DataFrame, key, order_by, columns: list[str]) -> DataFrame:
    """Per ``key``, the row with the smallest ``order_by``; returns key and ``columns``.

    Written as ``min(struct(order, row))`` so the choice is a partial
    aggregate: a key holding a large share of the rows is reduced on the map
    side before the shuffle. A column that gives the order travels once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = [c for c in columns if c not in keys]
    place = {c: "o" if c in [o for o in order_by if isinstance(o, str)] else "p" for c in wanted}
    parts = [F.struct(*_cols(order_by)).alias("o")]
    if "p" in place.values():
        parts.append(F.struct(*[F.col(c) for c in wanted if place[c] == "p"]).alias("p"))
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_ws_best"))
    return picked.select(*keys, *[F.col(f"_ws_best.{place[c]}.{c}").alias(c) for c in wanted])
