"""Projection and set operators that combine populations and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_tagged(df: DataFrame, columns: dict[str, str], tag_col: str, tag: str) -> DataFrame:
    """Select ``columns`` (output name -> input column) and add a constant population tag."""
    return df.select(*[F.col(src).alias(out) for out, src in columns.items()], F.lit(tag).alias(tag_col))


def distinct_roster(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows over ``cols`` (NULLs compare equal)."""
    return df.select(*cols).distinct()


def union_populations(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union of two rosters with the same column names; the first side's column order wins."""
    return first.unionByName(second.select(*first.columns))


def union_vacancy_months(open_rows: DataFrame, closed_rows: DataFrame) -> DataFrame:
    """Bag union of the disjoint open-posting and closed-posting month rows."""
    return open_rows.unionByName(closed_rows)
