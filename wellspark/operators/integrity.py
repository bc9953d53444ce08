"""Integrity checks and deletes over warehouse tables, as Spark jobs.

Checks return their offending rows, so callers can report or fail on them.
Keys with a NULL part never collide; NULL foreign keys are never violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.schemas import FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS


class ReferencedRowError(RuntimeError):
    """A delete was refused because other rows still refer to the keys."""

    def __init__(self, table: str, keys: list):
        self.table = table
        self.keys = list(keys)
        super().__init__(f"cannot delete from {table}: still referenced: {self.keys}")


def duplicate_keys(df: DataFrame, table_name: str, key_columns: tuple[str, ...]) -> DataFrame:
    """Key values occurring more than once: table_name, key_columns, key_value, occurrences."""
    cols = list(key_columns)
    complete = df.where(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
    counted = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(cols)).alias("key_columns"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


def check_unique_keys(tables: dict[str, DataFrame], extra_keys: dict[str, list[tuple[str, ...]]] | None = None) -> DataFrame:
    """Every declared primary and natural key of the given tables, checked for repeats."""
    keys = {name: list(UNIQUE_KEYS.get(name, [])) for name in tables}
    for name, more in (extra_keys or {}).items():
        keys.setdefault(name, []).extend(more)
    parts = [duplicate_keys(tables[name], name, key) for name in tables for key in keys.get(name, [])]
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent: table_name, column_name, child_id, missing_id."""
    parts = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        pk = PRIMARY_KEYS[child]
        parents = tables[parent].select(F.col(parent_key).alias("_ws_parent"))
        orphans = (
            tables[child]
            .where(F.col(column).isNotNull())
            .join(parents, F.col(column) == F.col("_ws_parent"), "left_anti")
        )
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(pk).cast("long").alias("child_id"),
                F.col(column).cast("long").alias("missing_id"),
            )
        )
    return _union(parts)


def referenced_keys(parent_key_values: DataFrame, references: list[tuple[DataFrame, str]], key: str) -> DataFrame:
    """The requested parent keys that some child row still refers to."""
    used = None
    for child, column in references:
        refs = child.where(F.col(column).isNotNull()).select(F.col(column).alias(key)).distinct()
        used = refs if used is None else used.unionByName(refs)
    return parent_key_values.join(used.distinct(), key, "left_semi")


def delete_restrict(parent: DataFrame, requested: DataFrame, references: list[tuple[DataFrame, str]], key: str) -> tuple[DataFrame, DataFrame]:
    """Delete requested parent rows that nothing refers to; referenced ones are refused.

    Returns ``(remaining parent rows, outcome)``; the outcome has one row per
    requested key with ``deleted`` true when the row was removed.
    """
    requested = requested.select(key).distinct()
    blocked = referenced_keys(requested, references, key).withColumn("_ws_blocked", F.lit(True))
    outcome = requested.join(blocked, key, "left").select(key, F.col("_ws_blocked").isNull().alias("deleted"))
    removed = outcome.where("deleted").select(key)
    remaining = parent.join(removed, key, "left_anti")
    return remaining, outcome


def delete_restrict_or_raise(parent: DataFrame, requested: DataFrame, references: list[tuple[DataFrame, str]], key: str, table: str) -> DataFrame:
    """As ``delete_restrict``, but any refused request raises ``ReferencedRowError`` and nothing is deleted."""
    blocked = referenced_keys(requested.select(key).distinct(), references, key)
    refused = [r[key] for r in blocked.collect()]
    if refused:
        raise ReferencedRowError(table, refused)
    return parent.join(requested.select(key), key, "left_anti")


def raise_refused(table: str, key_value) -> None:
    """The error of one refused delete request."""
    raise ReferencedRowError(table, [key_value])


def missing_values(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """Rows without a required value: table_name, column_name, key_value (the row's primary key)."""
    parts = [
        df.where(F.col(column).isNull()).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(PRIMARY_KEYS[name]).cast("string").alias("key_value"),
        )
        for name, df in tables.items()
        for column in required[name]
    ]
    return _union(parts)


def delete_set_null(parent: DataFrame, deleted: DataFrame, child: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows and set the children's reference to NULL; no child row is removed.

    Returns ``(remaining parent rows, updated children)``.
    """
    gone = deleted.select(key).distinct().withColumn("_ws_gone", F.lit(True))
    remaining = parent.join(gone.select(key), key, "left_anti")
    children = child.join(gone, key, "left").withColumn(key, F.when(F.col("_ws_gone").isNull(), F.col(key))).drop("_ws_gone")
    return remaining, children.select(*child.columns)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
