"""Current facts expanded into the periods they cover.

* staff_assignment_years: each current assignment, one row per school year.
* student_enrollment_years: each current enrollment, one row per school year.
* posting_months: each current posting, one row per academic month vacant.
* staff_year_retention: each assignment year classified by the next year.

These are the building blocks of every staff, student and vacancy report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_month_number, academic_year, age_on, calendar_month_of, month_name
from staffscope.functions.labels import effective_end, last_academic_year
from staffscope.operators.expand import expand_range, expand_years
from staffscope.operators.retention import retention_status
from staffscope.plans.context import Context

ASSIGNMENT_KEY = ["StaffUSI", "EducationOrganizationId", "StaffClassificationDescriptorId", "BeginDate"]
ENROLLMENT_KEY = ["StudentUSI", "SchoolId", "EntryDate"]
POSTING_KEY = ["EducationOrganizationId", "RequisitionNumber"]


def staff_year_bounds(df: DataFrame, ctx: Context, begin: str = "BeginDate", end: str = "EndDate") -> DataFrame:
    """Adds __first and __last: the first and last school year of a staff interval.

    The first year turns over in June, so summer hires count for the coming
    year; the end is capped at as_of (NULL meaning still ongoing) and its
    year turns over in July.
    """
    s = ctx.settings
    clamped = effective_end(end, ctx.as_of, clamp=True)
    return (df.withColumn("__first", academic_year(begin, s.staff_first_year_month))
              .withColumn("__last", academic_year(clamped, s.school_year_month)))


def student_year_bounds(df: DataFrame, ctx: Context, entry: str = "EntryDate",
                        exit_: str = "ExitWithdrawDate") -> DataFrame:
    """Adds __first and __last for an enrollment; future exits are not capped."""
    s = ctx.settings
    return (df.withColumn("__first", academic_year(entry, s.school_year_month))
              .withColumn("__last", last_academic_year(exit_, ctx.as_of, s)))


def build_staff_assignment_years(ctx: Context) -> DataFrame:
    def build():
        s = ctx.settings
        staff = ctx.table("staff").select("StaffUSI", "BirthDate")
        cur = ctx.current("staff_assignment").select(*ASSIGNMENT_KEY, "EndDate")
        bounded = staff_year_bounds(cur.join(staff, "StaffUSI", "left"), ctx)
        years = expand_years(bounded, F.col("__first"), F.col("__last"), s.staff_max_offset, ctx.min_year)
        y = F.col("SchoolYearStart")
        return years.select(
            *ASSIGNMENT_KEY,
            "EndDate",
            "SchoolYearStart",
            (F.col("EndDate").isNotNull()
             & (academic_year("EndDate", s.school_year_month) == y)).alias("ExitsThisYear"),
            (academic_year("BeginDate", s.school_year_month) == y).alias("NewHire"),
            F.coalesce(age_on("BirthDate", F.make_date(y + 1, F.lit(7), F.lit(1))) >= s.retirement_age,
                       F.lit(False)).alias("NearRetirement"),
        )
    return ctx.memo("staff_assignment_years", build)


def build_student_enrollment_years(ctx: Context) -> DataFrame:
    def build():
        s = ctx.settings
        cur = ctx.current("enrollment").select(*ENROLLMENT_KEY, "ExitWithdrawDate")
        years = expand_years(student_year_bounds(cur, ctx), F.col("__first"), F.col("__last"),
                             s.student_max_offset, ctx.min_year)
        return years.select(*ENROLLMENT_KEY, "ExitWithdrawDate", "SchoolYearStart",
                            F.col("ExitWithdrawDate").isNull().alias("IsOpen"))
    return ctx.memo("student_enrollment_years", build)


def posting_month_range(df: DataFrame, hiring_month: int = 8) -> DataFrame:
    """Adds __m_lo/__m_hi: the academic months a posting counts as vacant.

    Open postings run from their posting month to July; closed ones to their
    removal month, ignoring the removal year. A missing posting date counts
    from August.
    """
    p = F.coalesce(academic_month_number("DatePosted", hiring_month), F.lit(0))
    removed = academic_month_number("DatePostingRemoved", hiring_month)
    hi = F.when(F.col("DatePostingRemoved").isNull(), F.lit(12)).otherwise(removed)
    return df.withColumn("__m_lo", F.greatest(p, F.lit(1))).withColumn("__m_hi", hi)


def expand_open_months(df: DataFrame, hiring_month: int = 8) -> DataFrame:
    """Month rows of open postings only: posting month through July."""
    return expand_posting_months(df.where(F.col("DatePostingRemoved").isNull()), hiring_month)


def expand_closed_months(df: DataFrame, hiring_month: int = 8) -> DataFrame:
    """Month rows of closed postings only: posting month through removal month, year ignored."""
    return expand_posting_months(df.where(F.col("DatePostingRemoved").isNotNull()), hiring_month)


def expand_posting_months(df: DataFrame, hiring_month: int = 8) -> DataFrame:
    """One row per academic month (``MonthNumber``) a posting counts as vacant, with ``Session``.

    Open and closed postings are expanded in one pass; the result equals
    ``union_vacancy_months(expand_open_months(df), expand_closed_months(df))``.
    """
    ranged = posting_month_range(df, hiring_month)
    months = expand_range(ranged, F.col("__m_lo"), F.col("__m_hi"), "MonthNumber")
    return (months.withColumn("Session", month_name(calendar_month_of("MonthNumber", hiring_month)))
                  .drop("__m_lo", "__m_hi"))


def build_posting_months(ctx: Context) -> DataFrame:
    def build():
        s = ctx.settings
        cur = ctx.current("open_position").select(*POSTING_KEY, "DatePosted", "DatePostingRemoved")
        months = expand_posting_months(cur, s.hiring_year_month)
        return months.select(
            *POSTING_KEY, "MonthNumber", "Session",
            academic_year("DatePosted", s.hiring_year_month).alias("SchoolYearStart"),
            F.col("DatePostingRemoved").isNull().alias("IsOpen"),
        )
    return ctx.memo("posting_months", build)


def build_classified_years(ctx: Context) -> DataFrame:
    """Assignment years with all their flags, Campus, District and RetentionStatus."""
    def build():
        say = build_staff_assignment_years(ctx)
        orgs = ctx.org_dim.select("EducationOrganizationId", "Campus", "District")
        rows = say.join(orgs, "EducationOrganizationId", "left")
        return retention_status(rows, "StaffUSI", "SchoolYearStart", "Campus", "District", "ExitsThisYear")
    return ctx.memo("classified_years", build)


def build_staff_year_retention(ctx: Context) -> DataFrame:
    return build_classified_years(ctx).select(
        *ASSIGNMENT_KEY, "SchoolYearStart", "Campus", "District", "RetentionStatus")


# Jobs over one extract folder -------------------------------------------------

def staff_assignment_years(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Each current staff assignment per school year, with exit, new-hire and retirement flags."""
    return build_staff_assignment_years(Context(spark, sf_dir, as_of))


def student_enrollment_years(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Each current enrollment per school year, with whether it is still open."""
    return build_student_enrollment_years(Context(spark, sf_dir, as_of))


def posting_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current posting per academic month it counts as vacant."""
    return build_posting_months(Context(spark, sf_dir))


def staff_year_retention(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Each assignment year classified by where the person is the following school year."""
    return build_staff_year_retention(Context(spark, sf_dir, as_of))
