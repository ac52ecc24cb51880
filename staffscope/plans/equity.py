"""How evenly students of different races meet experienced, qualified teachers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.expand import expand_range
from staffscope.functions.calendar import academic_year
from staffscope.plans.context import Context
from staffscope.plans.expansions import build_staff_assignment_years
from staffscope.plans.staff_reports import labelled_student_years


def credentialed_years(ctx: Context, credentials: DataFrame) -> DataFrame:
    """Distinct (StaffUSI, SchoolYearStart) with a credential in force on some day of the school year.

    Only the years that the snapshots keep are expanded.
    """
    month = ctx.settings.school_year_month
    first = F.greatest(academic_year("IssuanceDate", month), F.lit(ctx.min_year))
    last = F.least(F.coalesce(academic_year("ExpirationDate", month), F.lit(ctx.current_school_year)), F.lit(ctx.current_school_year))
    held = credentials.where("ExpirationDate is null or ExpirationDate >= IssuanceDate")
    return expand_range(held, first, last, "SchoolYearStart").select("StaffUSI", "SchoolYearStart").distinct()


def teaching_years(ctx: Context) -> DataFrame:
    """One row per teacher, organization and school year, with whether the person was hired that year."""
    teacher = ctx.table("descriptor").where("CodeValue = 'Teacher'").select(F.col("DescriptorId").alias("StaffClassificationDescriptorId"))
    return (build_staff_assignment_years(ctx).join(teacher, "StaffClassificationDescriptorId", "left_semi")
            .groupBy("StaffUSI", "EducationOrganizationId", "SchoolYearStart").agg(F.max("NewHire").alias("NewHire")))


def equitable_access_report(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Share of new and of uncredentialed teachers at the schools that students of each race attend.

    Per district, school year and race label, averaged over the students; a student at
    two schools counts at both. Schools without teachers that year are left out.
    """
    ctx = Context(spark, sf_dir, as_of)
    held = credentialed_years(ctx, ctx.table("staff_credential")).withColumn("Held", F.lit(1))
    schools = (teaching_years(ctx).join(held, ["StaffUSI", "SchoolYearStart"], "left")
               .groupBy(F.col("EducationOrganizationId").alias("SchoolId"), "SchoolYearStart")
               .agg(F.avg(F.col("NewHire").cast("int")).alias("New"), F.avg(F.col("Held").isNull().cast("int")).alias("Uncredentialed")))
    # Students are counted per school and race first, so only these counts meet the schools.
    students = labelled_student_years(ctx).groupBy("SchoolId", "SchoolYearStart", "Race").agg(F.count(F.lit(1)).alias("Students"))
    districts = ctx.org_dim.select(F.col("EducationOrganizationId").alias("SchoolId"), "LEAId")

    def exposure(share: str) -> F.Column:
        return (F.sum(F.col("Students") * F.col(share)) / F.sum("Students")).alias(f"{share}Exposure")

    return (students.join(schools, ["SchoolId", "SchoolYearStart"]).join(districts, "SchoolId")
            .groupBy("LEAId", "SchoolYearStart", "Race")
            .agg(F.sum("Students").alias("Students"), exposure("New").alias("NewTeacherExposure"), exposure("Uncredentialed")))
