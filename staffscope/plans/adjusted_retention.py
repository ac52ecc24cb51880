"""Staff that schools kept, compared with what schools usually keep of such staff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.retention import best_status_rank
from staffscope.plans.context import Context
from staffscope.plans.expansions import build_classified_years


def adjusted_retention_by_campus(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Staff who stayed per organization and past school year, and how many were to be expected.

    People are of one kind if they share the school year, classification (the smallest id
    of several), and whether they were new or near retirement. Each is expected to stay with
    the share of their kind that stayed at all organizations. An index over 1 means that
    the school kept more than that.
    """
    ctx = Context(spark, sf_dir, as_of)
    campus, kind = ["EducationOrganizationId", "SchoolYearStart"], ["SchoolYearStart", "Classification", "New", "Retiring"]
    people = (build_classified_years(ctx).where(F.col("SchoolYearStart") < ctx.current_school_year).groupBy(*campus, "StaffUSI")
              .agg((F.min(best_status_rank("RetentionStatus")) == 0).cast("int").alias("Stayed"), F.max("NewHire").alias("New"),
                   F.min("StaffClassificationDescriptorId").alias("Classification"), F.max("NearRetirement").alias("Retiring")))
    # Only counts of each kind at each organization meet the usual rates.
    counts = people.groupBy("EducationOrganizationId", *kind).agg(F.count(F.lit(1)).alias("Staff"), F.sum("Stayed").alias("Stayed"))
    usual = counts.groupBy(*kind).agg((F.sum("Stayed") / F.sum("Staff")).alias("rate"))
    return (counts.join(usual, kind).groupBy(*campus)
            .agg(F.sum("Staff").alias("Staff"), F.sum("Stayed").alias("Stayed"), F.sum(F.col("Staff") * F.col("rate")).alias("ExpectedStayed"))
            .withColumn("RetentionIndex", F.when(F.col("ExpectedStayed") > 0, F.col("Stayed") / F.col("ExpectedStayed"))))
