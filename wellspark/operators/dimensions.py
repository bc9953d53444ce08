"""Re-runnable dimension and fact maintenance: insert-if-absent, upsert, first-wins.

Every operator is a pure function ``(existing table, batch) -> new table``.
Existing rows keep their surrogate keys; new rows get the next integers in a
stated order, so loading the same input twice changes nothing but load times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import nonblank
from wellspark.operators.keys import assign_surrogate_keys, first_per_key, start_after
from wellspark.session import reliable_checkpoint


def distinct_members(lines: DataFrame, value: str, order: str | list) -> DataFrame:
    """Distinct non-NULL, non-empty values of ``value`` with their first ``order``.

    Returns ``value`` and ``first_seen`` (the smallest order among its rows).
    The minimum is a partial aggregate, so a value carried by many rows is
    combined before the shuffle.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    first = F.min(F.struct(*order_cols)) if len(order_cols) > 1 else F.min(order_cols[0])
    return lines.where(nonblank(value)).groupBy(value).agg(first.alias("first_seen"))


def extend_dimension(
    existing: DataFrame,
    members: DataFrame,
    key_columns: list[str],
    id_column: str,
    order_column: str = "first_seen",
    only_new: bool = False,
) -> DataFrame:
    """Insert members whose natural key is absent; existing ids never change.

    Returns the whole dimension or, with ``only_new``, the added rows alone.

    New members get ``max(existing id) + 1, + 2, ...`` in order of
    ``order_column`` (ties broken by the key), so ids stay dense and unique.
    """
    new = members.join(existing.select(*key_columns), key_columns, "left_anti")
    keyed = assign_surrogate_keys(new, [order_column, *key_columns], id_column, start_after(existing, id_column))
    added = keyed.select(*existing.columns)
    return added if only_new else existing.unionByName(added)


def merge_fact(existing: DataFrame, batch: DataFrame, load_ts: Column, source: str) -> DataFrame:
    """Upsert ``batch`` into the fact on (state_id, period_month).

    A matched row takes the batch's oil, gas, source and load time even when
    they are NULL, and keeps its prod_id; unmatched existing rows stay as they
    are; new pairs get the next prod_ids in the batch's ``insert_order``.
    """
    keys = ["state_id", "period_month"]
    b = batch.select(*keys, "oil_bbl", "gas_mcf", "insert_order").withColumn("_ws_in_batch", F.lit(True))
    e = existing.select(*keys, "prod_id", F.col("oil_bbl").alias("_ws_oil"), F.col("gas_mcf").alias("_ws_gas"),
                        F.col("source").alias("_ws_source"), F.col("load_ts").alias("_ws_ts"))
    joined = e.join(b, keys, "full")
    in_batch = F.col("_ws_in_batch").isNotNull()
    merged = joined.select(
        "prod_id",
        *keys,
        F.when(in_batch, F.col("oil_bbl")).otherwise(F.col("_ws_oil")).alias("oil_bbl"),
        F.when(in_batch, F.col("gas_mcf")).otherwise(F.col("_ws_gas")).alias("gas_mcf"),
        F.when(in_batch, F.lit(source)).otherwise(F.col("_ws_source")).alias("source"),
        F.when(in_batch, load_ts).otherwise(F.col("_ws_ts")).alias("load_ts"),
        "insert_order",
    )
    # Kept and new rows both come from the outer join: materialise it once instead of joining twice.
    merged = reliable_checkpoint(merged)
    kept = merged.where(F.col("prod_id").isNotNull()).drop("insert_order")
    new = merged.where(F.col("prod_id").isNull()).drop("prod_id")
    new_keyed = assign_surrogate_keys(new, ["insert_order"], "prod_id", start_after(existing, "prod_id")).drop("insert_order")
    columns = ["prod_id", "state_id", "period_month", "oil_bbl", "gas_mcf", "source", "load_ts"]
    return kept.select(*columns).unionByName(new_keyed.select(*columns))


def insert_first_wins(
    existing: DataFrame, candidates: DataFrame, key: str, order, id_column: str, columns: list[str], only_new: bool = False
) -> DataFrame:
    """Insert the first candidate row per natural key that is not yet present; never update.

    Returns the whole table or, with ``only_new``, the added rows alone.

    ``columns`` are the table's columns other than the id. New rows get the
    next ids in order of their winning row's ``order``.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    fresh = candidates.where(F.col(key).isNotNull()).join(existing.select(key), key, "left_anti")
    winners = first_per_key(fresh.withColumn("_ws_order", F.struct(*order_cols)), key, ["_ws_order"], [*columns, "_ws_order"])
    keyed = assign_surrogate_keys(winners, ["_ws_order"], id_column, start_after(existing, id_column))
    added = keyed.select(*existing.columns)
    return added if only_new else existing.unionByName(added)
