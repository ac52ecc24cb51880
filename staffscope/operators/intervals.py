"""Interval operators: merging overlapping spans and finding islands of years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Stands in for an open end while ordering and comparing span ends.
_FAR_FUTURE = "9999-12-31"


def merge_spans(df: DataFrame, keys: list[str], start: str, end: str, gap_days: int = 1) -> DataFrame:
    """Merge each key's closed date ranges that overlap or lie within ``gap_days`` of each other.

    A NULL end is unbounded. Returns keys, SpanStart, SpanEnd (NULL when any
    member is unbounded) and Members. Ranges are sorted by start within the
    key; a range opens a new span when it starts more than ``gap_days``
    after every earlier range of the key has ended.
    """
    far = F.to_date(F.lit(_FAR_FUTURE))
    open_end = F.coalesce(F.col(end), far)
    w = Window.partitionBy(*keys).orderBy(F.col(start), open_end)
    prior_end = F.max(open_end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn(
        "__new", F.when(prior_end.isNull() | (F.col(start) > F.date_add(prior_end, gap_days)), 1).otherwise(0))
    numbered = flagged.withColumn("__span", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)))
    return (numbered.groupBy(*keys, "__span")
            .agg(F.min(start).alias("SpanStart"),
                 F.max(open_end).alias("__end"),
                 F.count(F.lit(1)).cast("int").alias("Members"))
            .select(*keys, "SpanStart",
                    F.when(F.col("__end") == far, F.lit(None).cast("date")).otherwise(F.col("__end")).alias("SpanEnd"),
                    "Members"))
