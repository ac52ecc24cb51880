"""Student reports built on the yearly enrollment expansion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.dimensions import codes
from staffscope.operators.retention import next_year_places
from staffscope.plans.context import Context
from staffscope.plans.expansions import ENROLLMENT_KEY, build_student_enrollment_years
from staffscope.plans.snapshots import build_population_demographics
from staffscope.plans.staff_reports import build_staff_headcount_by_campus_year


def build_student_headcount_by_campus_year(ctx: Context) -> DataFrame:
    """Distinct students per school and year, and how many are still enrolled."""
    def build():
        per_student = (build_student_enrollment_years(ctx)
                       .groupBy("SchoolId", "SchoolYearStart", "StudentUSI")
                       .agg(F.max("IsOpen").alias("__open")))
        counts = per_student.groupBy("SchoolId", "SchoolYearStart").agg(
            F.count(F.lit(1)).alias("Students"), F.count(F.when(F.col("__open"), True)).alias("StillEnrolled"))
        names = ctx.table("edorg").select(F.col("EducationOrganizationId").alias("SchoolId"),
                                          F.col("NameOfInstitution").alias("Campus"))
        return counts.join(names, "SchoolId", "left").select(
            "SchoolId", "SchoolYearStart", "Campus", "Students", "StillEnrolled")
    return ctx.memo("student_headcount_by_campus_year", build)


def build_student_staff_ratio(ctx: Context) -> DataFrame:
    """Students per staff member for each organization and school year."""
    students = build_student_headcount_by_campus_year(ctx).select(
        F.col("SchoolId").alias("EducationOrganizationId"), "SchoolYearStart", "Students")
    staff = build_staff_headcount_by_campus_year(ctx).select("EducationOrganizationId", "SchoolYearStart", "Staff")
    both = students.join(staff, ["EducationOrganizationId", "SchoolYearStart"], "full")
    return both.select(
        "EducationOrganizationId", "SchoolYearStart",
        F.coalesce("Students", F.lit(0)).alias("Students"), F.coalesce("Staff", F.lit(0)).alias("Staff"),
        F.when(F.coalesce("Staff", F.lit(0)) > 0,
               F.coalesce("Students", F.lit(0)) / F.col("Staff")).cast("double").alias("Ratio"))


def build_enrollment_by_entry_grade(ctx: Context) -> DataFrame:
    """Distinct students per school, year and entry grade."""
    grades = ctx.current("enrollment").select(*ENROLLMENT_KEY, "EntryGradeLevelDescriptorId")
    rows = build_student_enrollment_years(ctx).join(grades, ENROLLMENT_KEY, "inner")
    decoded = rows.join(codes(ctx.table("descriptor"), "CodeValue", "__grade"),
                        F.col("EntryGradeLevelDescriptorId") == F.col("DescriptorId"), "left")
    return (decoded.select("SchoolId", "SchoolYearStart", F.coalesce("__grade", F.lit("Unknown")).alias("EntryGrade"),
                           "StudentUSI").distinct()
            .groupBy("SchoolId", "SchoolYearStart", "EntryGrade").agg(F.count(F.lit(1)).alias("Students")))


def build_student_mobility(ctx: Context) -> DataFrame:
    """Students enrolled at more than one school within a school year."""
    schools = (build_student_enrollment_years(ctx).select("StudentUSI", "SchoolYearStart", "SchoolId").distinct()
               .groupBy("StudentUSI", "SchoolYearStart")
               .agg(F.count(F.lit(1)).cast("int").alias("Schools"),
                    F.array_sort(F.collect_list("SchoolId")).alias("SchoolIds")))
    return schools.where(F.col("Schools") > 1)


def build_demographics_counts_by_campus(ctx: Context) -> DataFrame:
    """Distinct people per campus, district, school year, race label and population."""
    keys = ["Campus", "District", "SchoolYear", "RaceEthnic", "TypeOf"]
    return (build_population_demographics(ctx).select(*keys, "ID").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("People")))


def build_approx_student_headcount_by_campus(ctx: Context, lg_buckets: int = 14) -> DataFrame:
    """Approximate distinct students per school and year; sketches of small groups stay small."""
    return (build_student_enrollment_years(ctx).groupBy("SchoolId", "SchoolYearStart")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("StudentUSI", lg_buckets)).alias("ApproxStudents")))


def build_student_retention_by_school(ctx: Context) -> DataFrame:
    """Per school and school year, where its students are enrolled the following school year.

    Each student counts once per school and year, by the best place found the
    next year: enrolled at the same school, at another school of the same
    district, in another district, or not enrolled. Schools and districts are
    compared by id; a school's district is its parent, or itself when it has
    none. Years up to the one before the current school year are reported,
    since the current year has no following year yet. The next-year places
    are one grouped set per (student, year), bounded by the schools a student
    attends in a year, left-joined back; no rows are paired.
    """
    leas = ctx.org_dim.select(F.col("EducationOrganizationId").alias("SchoolId"), "LEAId")
    rows = (build_student_enrollment_years(ctx).select("StudentUSI", "SchoolId", "SchoolYearStart").distinct()
            .join(leas, "SchoolId", "left"))
    places = next_year_places(rows, "StudentUSI", "SchoolYearStart", "SchoolId", "LEAId")
    current_year = ctx.current_school_year
    ranked = (rows.where(F.col("SchoolYearStart") < current_year)
              .join(places, ["StudentUSI", "SchoolYearStart"], "left")
              .select("SchoolId", "SchoolYearStart",
                      F.when(F.coalesce(F.array_contains("__next_campuses", F.col("SchoolId")), F.lit(False)), 0)
                      .when(F.coalesce(F.array_contains("__next_districts", F.col("LEAId")), F.lit(False)), 1)
                      .when(F.col("__next_rows").isNotNull(), 2)
                      .otherwise(3).alias("__rank")))
    r = F.col("__rank")
    return (ranked.groupBy("SchoolId", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Students"),
                 F.count(F.when(r == 0, True)).alias("SameSchool"),
                 F.count(F.when(r == 1, True)).alias("SameDistrict"),
                 F.count(F.when(r == 2, True)).alias("OtherDistrict"),
                 F.count(F.when(r == 3, True)).alias("NotEnrolled"))
            .withColumn("ReturnRate", (F.col("SameSchool") / F.col("Students")).cast("double")))


def _job(builder):
    def job(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
        return builder(Context(spark, sf_dir, as_of))
    job.__name__ = builder.__name__.removeprefix("build_")
    job.__doc__ = builder.__doc__
    return job


student_headcount_by_campus_year = _job(build_student_headcount_by_campus_year)
student_staff_ratio = _job(build_student_staff_ratio)
enrollment_by_entry_grade = _job(build_enrollment_by_entry_grade)
student_mobility = _job(build_student_mobility)
demographics_counts_by_campus = _job(build_demographics_counts_by_campus)
approx_student_headcount_by_campus = _job(build_approx_student_headcount_by_campus)
student_retention_by_school = _job(build_student_retention_by_school)
