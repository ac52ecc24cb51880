"""Campus demographics fit to be published: small counts withheld, and safe from being worked out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.plans.context import Context
from staffscope.plans.student_reports import build_demographics_counts_by_campus
from staffscope.sources.views import publish_table

GROUP = ["Campus", "District", "SchoolYear", "TypeOf"]


def withhold_small_counts(counts: DataFrame, min_size: int = 10) -> DataFrame:
    """``counts`` with small ``People`` values withheld, and further ones that would give them away.

    In a group with a value below ``min_size``, values are withheld from the smallest on
    until two or more are, and these sum to ``min_size`` or more. The group's total stays
    public, so a single withheld value would be the total less the others. A group holds
    one row per race label at most.
    """
    group = Window.partitionBy(*GROUP)
    before = group.orderBy("People", "RaceEthnic").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("People").over(group)
    hidden_enough = (F.count(F.lit(1)).over(before) >= 2) & (F.coalesce(F.sum("People").over(before), F.lit(0)) >= min_size)
    withheld = (F.min("People").over(group) < min_size) & ((F.col("People") < min_size) | ~hidden_enough)
    return (counts.withColumn("Withheld", withheld).withColumn("GroupTotal", F.when(total >= min_size, total))
            .select(*GROUP, "RaceEthnic", F.when(~F.col("Withheld"), F.col("People")).alias("People"), "Withheld", "GroupTotal"))


def public_demographics_release(spark: SparkSession, sf_dir: str, as_of: date | None = None, min_size: int = 10,
                                target: str | None = None) -> DataFrame:
    """Headcounts per campus and race label for the public, published as table public_demographics_release."""
    counts = build_demographics_counts_by_campus(Context(spark, sf_dir, as_of))
    return publish_table(withhold_small_counts(counts, min_size), "public_demographics_release", sf_dir, target)
