"""Resolving versioned change extracts into current state.

A natural key can appear in several versions; the newest ``LastModifiedDate``
wins, with fixed tie rules so the result depends only on the *set* of rows.
That makes the merge associative and idempotent: merging increments one
after another, in any order, gives the table a single full merge gives.

The current version is taken with one grouped ``max`` over a struct whose
leading fields are the ordering and whose trailing fields carry the row. Such
a ``max`` sorts its input, so the rows are dealt out by key first: a task then
sorts one small partition, however large a part of a file it would read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffscope.sources.schemas import NATURAL_KEYS


def _assignment_order(df: DataFrame) -> list[Column]:
    # Latest change; then latest EndDate with NULL (ongoing) latest; then the
    # greatest PositionTitle, NULL lowest.
    return [
        F.col("LastModifiedDate"),
        F.col("EndDate").isNull(),
        F.col("EndDate"),
        F.col("PositionTitle").isNotNull(),
        F.col("PositionTitle"),
    ]


def _enrollment_order(df: DataFrame) -> list[Column]:
    return [
        F.col("LastModifiedDate"),
        F.col("ExitWithdrawDate").isNull(),
        F.col("ExitWithdrawDate"),
        F.col("EntryGradeLevelDescriptorId").isNotNull(),
        F.col("EntryGradeLevelDescriptorId"),
    ]


def _position_order(df: DataFrame) -> list[Column]:
    # A removal recorded at the same instant as an open version wins.
    return [
        F.col("LastModifiedDate"),
        F.col("DatePostingRemoved").isNotNull(),
        F.col("DatePostingRemoved"),
        F.col("PositionTitle").isNotNull(),
        F.col("PositionTitle"),
    ]


ORDERINGS: dict[str, Callable[[DataFrame], list[Column]]] = {
    "staff_assignment": _assignment_order,
    "enrollment": _enrollment_order,
    "open_position": _position_order,
}


def latest_by_key(df: DataFrame, key: list[str], order: list[Column], together: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Remaining columns break any tie, so equal-order rows resolve the same way
    whatever their arrival order. Rows equal in ``together``, some columns of
    ``key``, end up in one partition, so later steps over them need no shuffle.
    """
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in rest],
    )
    return (
        df.repartition(*(together or key)).groupBy(*key)
        .agg(F.max(packed).alias("__v"))
        .select(*[F.col(c) if c in key else F.col(f"__v.{c}").alias(c) for c in df.columns])
    )


def current_versions(df: DataFrame, table: str, together: list[str] | None = None) -> DataFrame:
    """Current row of each natural key of ``table`` (one of the fact extracts)."""
    return latest_by_key(df, NATURAL_KEYS[table], ORDERINGS[table](df), together)


def version_history(df: DataFrame, table: str) -> DataFrame:
    """Every distinct version with its validity span and position.

    Adds VersionNo (1 = oldest), ValidFrom, ValidTo (next version's change
    time, NULL for the last) and IsCurrent.
    """
    key = NATURAL_KEYS[table]
    rows = df.distinct()
    order = ORDERINGS[table](rows)
    rest = [c for c in rows.columns if c not in key]
    w = Window.partitionBy(*key).orderBy(*order, *[F.col(c) for c in rest])
    last = Window.partitionBy(*key)
    return (
        rows.withColumn("VersionNo", F.row_number().over(w))
        .withColumn("ValidFrom", F.col("LastModifiedDate"))
        .withColumn("ValidTo", F.lead("LastModifiedDate").over(w))
        .withColumn("IsCurrent", F.col("VersionNo") == F.count(F.lit(1)).over(last))
    )


def merge_versions(current: DataFrame | None, incoming: DataFrame, table: str) -> DataFrame:
    """Merge ``incoming`` versions into a ``current`` table by the upsert rule."""
    combined = incoming if current is None else current.unionByName(incoming)
    return current_versions(combined, table)
