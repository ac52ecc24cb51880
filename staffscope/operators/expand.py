"""Expanding validity intervals into periodic snapshots.

A range join of intervals against a calendar of periods is written as
``explode(sequence(lo, hi))``: each row generates its own periods inside the
task that reads it, with no join, no shuffle and no broadcast calendar.
``sequence`` counts *down* when its start exceeds its stop, so every
expansion is guarded by ``lo <= hi``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_range(df: DataFrame, lo: Column, hi: Column, name: str) -> DataFrame:
    """One row per integer ``name`` from ``lo`` to ``hi``; none when lo > hi or either is NULL."""
    return df.where(lo <= hi).withColumn(name, F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))


def expand_years(
    df: DataFrame,
    first: Column,
    last: Column,
    max_offset: int,
    min_year: int | None = None,
    name: str = "SchoolYearStart",
) -> DataFrame:
    """Years ``first`` .. ``min(last, first + max_offset)``, keeping years >= ``min_year``.

    The cap is measured from the true first year, and the lower bound is
    raised before the explode so years dropped by a lookback are never
    generated.
    """
    hi = F.least(last, first + F.lit(max_offset))
    lo = first if min_year is None else F.greatest(first, F.lit(min_year))
    return expand_range(df, lo, hi, name)
