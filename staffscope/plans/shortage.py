"""Subjects that districts are short of teachers in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year
from staffscope.operators.dimensions import codes
from staffscope.plans.context import Context
from staffscope.plans.equity import credentialed_years, teaching_years
from staffscope.plans.expansions import POSTING_KEY

MAKESHIFT = ["Provisional", "Temporary", "Emergency"]


def teacher_shortage_areas(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Positions left unfilled or held on makeshift credentials, per district, subject and school year.

    A teacher counts as makeshift without any other credential in force during the year. A
    posting counts as unfilled while it is open or if it ended 'Not Filled'.
    """
    ctx = Context(spark, sf_dir, as_of)
    desc = ctx.table("descriptor")
    area = ["LEAId", "Subject", "SchoolYearStart"]
    subjects = codes(desc, "CodeValue", "Subject")
    districts = ctx.org_dim.select("EducationOrganizationId", "LEAId")
    makeshift = desc.where(F.col("CodeValue").isin(MAKESHIFT)).select(F.col("DescriptorId").alias("TeachingCredentialDescriptorId"))
    lasting = credentialed_years(ctx, ctx.table("staff_credential").join(makeshift, "TeachingCredentialDescriptorId", "left_anti")).withColumn("lasting", F.lit(1))
    taught = (ctx.table("staff_subject").join(subjects, F.col("AcademicSubjectDescriptorId") == F.col("DescriptorId"))
              .select("StaffUSI", F.col("SchoolId").alias("EducationOrganizationId"), "Subject").distinct())
    teachers = (teaching_years(ctx).join(taught, ["StaffUSI", "EducationOrganizationId"]).join(districts, "EducationOrganizationId")
                .select(*area, "StaffUSI").distinct().join(lasting, ["StaffUSI", "SchoolYearStart"], "left")
                .groupBy(*area).agg(F.count(F.lit(1)).alias("Teachers"), F.count(F.when(F.col("lasting").isNull(), 1)).alias("Makeshift")))

    def coded(value: str, column: str) -> DataFrame:
        return desc.where(F.col("CodeValue") == value).select(F.col("DescriptorId").alias(column))

    today = F.lit(ctx.as_of)
    ended = coded("Not Filled", "PostingResultDescriptorId").withColumn("unfilled", F.lit(True))
    unfilled = (ctx.current("open_position").where(F.col("DatePosted") <= today)
                .join(coded("Teacher", "StaffClassificationDescriptorId"), "StaffClassificationDescriptorId", "left_semi")
                .join(ended, "PostingResultDescriptorId", "left")
                .where(F.col("unfilled") | F.col("DatePostingRemoved").isNull() | (F.col("DatePostingRemoved") > today))
                .select(*POSTING_KEY, academic_year("DatePosted", ctx.settings.hiring_year_month).alias("SchoolYearStart"),
                        F.explode("AcademicSubjectDescriptorIds").alias("DescriptorId"))
                .where(F.col("SchoolYearStart") >= ctx.min_year).join(subjects, "DescriptorId").drop("DescriptorId").distinct()
                .join(districts, "EducationOrganizationId").groupBy(*area).agg(F.count(F.lit(1)).alias("Unfilled")))
    return (teachers.join(unfilled, area, "full").na.fill(0, ["Teachers", "Makeshift", "Unfilled"])
            .withColumn("ShortageShare", (F.col("Makeshift") + F.col("Unfilled")) / (F.col("Teachers") + F.col("Unfilled"))))
