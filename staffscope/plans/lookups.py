"""Dimension jobs: flattened organizations and collapsed race labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators import dimensions
from staffscope.plans.context import Context


def org_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per organization: campus, district (parent, else itself), segments, address count."""
    ctx = Context(spark, sf_dir)
    return ctx.org_dim.select("EducationOrganizationId", "OrganizationKind", "Campus", "LEAId",
                              "District", "Segments", "AddressCount")


def staff_race_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One race label per staff member: the code, 'Multiple' or 'None'."""
    ctx = Context(spark, sf_dir)
    return dimensions.staff_race_labels(ctx.table("staff"), ctx.distinct("staff_race"), ctx.table("descriptor"))


def student_race_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One race label per student and the organization it was recorded against."""
    ctx = Context(spark, sf_dir)
    return dimensions.student_race_labels(ctx.distinct("student_race"), ctx.table("descriptor"))
