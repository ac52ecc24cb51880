"""Row filters of the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_enrollment_filter(df: DataFrame, exit_col: str = "ExitWithdrawDate") -> DataFrame:
    """Enrollments with no exit date."""
    return df.where(F.col(exit_col).isNull())
