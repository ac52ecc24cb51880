"""Point-in-time and calendar views of the current facts.

Daily and monthly counts are computed from interval boundaries, not by
materializing one row per person per day: each person's intervals are first
merged into disjoint spans, each span contributes +1 on its first day and -1
the day after its last, and a running sum over each school's days gives the
count. Work grows with the number of spans and school-days, not with
enrollments times days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year_of
from staffscope.operators.dimensions import codes
from staffscope.operators.intervals import merge_spans
from staffscope.plans.context import Context
from staffscope.plans.expansions import ASSIGNMENT_KEY


def build_staff_roster_on_date(ctx: Context, on_date: date | None = None) -> DataFrame:
    """Every current assignment in force on ``on_date`` with names, campus and classification."""
    d = F.lit(on_date or ctx.as_of)
    cur = ctx.current("staff_assignment").where(
        (F.col("BeginDate") <= d) & (F.col("EndDate").isNull() | (F.col("EndDate") >= d)))
    people = ctx.table("staff").select("StaffUSI", "FirstName", "LastSurname")
    names = ctx.org_dim.select("EducationOrganizationId", "Campus", "District")
    return (cur.join(people, "StaffUSI", "left").join(names, "EducationOrganizationId", "left")
            .join(codes(ctx.table("descriptor"), "CodeValue", "AssignmentType"),
                  F.col("StaffClassificationDescriptorId") == F.col("DescriptorId"), "left")
            .select(*ASSIGNMENT_KEY, "FirstName", "LastSurname", "Campus", "District", "AssignmentType"))


def build_enrollment_on_date(ctx: Context, on_date: date | None = None) -> DataFrame:
    """Distinct students enrolled at each school on ``on_date`` (the exit day counts)."""
    d = F.lit(on_date or ctx.as_of)
    cur = ctx.current("enrollment").where(
        (F.col("EntryDate") <= d) & (F.col("ExitWithdrawDate").isNull() | (F.col("ExitWithdrawDate") >= d)))
    names = ctx.table("edorg").select(F.col("EducationOrganizationId").alias("SchoolId"),
                                      F.col("NameOfInstitution").alias("Campus"))
    return (cur.select("SchoolId", "StudentUSI").distinct().groupBy("SchoolId")
            .agg(F.count(F.lit(1)).alias("Students"))
            .join(names, "SchoolId", "left").select("SchoolId", "Campus", "Students"))


def _school_year_start(ctx: Context) -> date:
    return date(academic_year_of(ctx.as_of, ctx.settings.school_year_month), ctx.settings.school_year_month, 1)


def build_daily_enrollment_counts(ctx: Context, from_date: date | None = None,
                                  to_date: date | None = None) -> DataFrame:
    """Distinct students enrolled per school and day from ``from_date`` to ``to_date``.

    Defaults: from the first day of the school year holding the as-of date
    to the as-of date.
    """
    lo = from_date or _school_year_start(ctx)
    hi = to_date or ctx.as_of
    spans = merge_spans(
        ctx.current("enrollment").where(F.col("ExitWithdrawDate").isNull()
                                        | (F.col("ExitWithdrawDate") >= F.col("EntryDate"))),
        ["StudentUSI", "SchoolId"], "EntryDate", "ExitWithdrawDate", gap_days=0)
    clipped = (spans.select("SchoolId",
                            F.greatest(F.col("SpanStart"), F.lit(lo)).alias("__s"),
                            F.least(F.coalesce(F.col("SpanEnd"), F.lit(hi)), F.lit(hi)).alias("__e"))
               .where(F.col("__s") <= F.col("__e")))
    deltas = (clipped.select("SchoolId", F.col("__s").alias("Day"), F.lit(1).alias("__d"))
              .unionByName(clipped.select("SchoolId", F.date_add("__e", 1).alias("Day"), F.lit(-1).alias("__d")))
              .groupBy("SchoolId", "Day").agg(F.sum("__d").alias("__d")))
    days = (clipped.select("SchoolId").distinct()
            .withColumn("Day", F.explode(F.sequence(F.lit(lo), F.lit(hi)))))
    w = Window.partitionBy("SchoolId").orderBy("Day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(deltas, ["SchoolId", "Day"], "left")
            .withColumn("Students", F.sum(F.coalesce("__d", F.lit(0))).over(w).cast("bigint"))
            .where(F.col("Students") > 0)
            .select("SchoolId", "Day", "Students"))


def build_monthly_staff_counts(ctx: Context, from_month: date | None = None,
                               to_month: date | None = None) -> DataFrame:
    """Distinct staff in force per organization and calendar month in a range of months.

    Defaults: the months of the school year holding the as-of date, up to
    the as-of month.
    """
    lo = (from_month or _school_year_start(ctx)).replace(day=1)
    hi = (to_month or ctx.as_of).replace(day=1)
    cur = ctx.current("staff_assignment").where(
        F.col("EndDate").isNull() | (F.col("EndDate") >= F.col("BeginDate")))
    first = F.greatest(F.trunc("BeginDate", "month"), F.lit(lo))
    last = F.least(F.coalesce(F.trunc("EndDate", "month"), F.lit(hi)), F.lit(hi))
    months = (cur.select("EducationOrganizationId", "StaffUSI", first.alias("__f"), last.alias("__l"))
              .where(F.col("__f") <= F.col("__l"))
              .select("EducationOrganizationId", "StaffUSI",
                      F.explode(F.sequence("__f", "__l", F.expr("INTERVAL 1 MONTH"))).alias("Month")))
    return (months.distinct().groupBy("EducationOrganizationId", "Month")
            .agg(F.count(F.lit(1)).alias("Staff")))


def build_enrollment_churn_by_month(ctx: Context) -> DataFrame:
    """Entries and exits of current enrollments per school and calendar month."""
    cur = ctx.current("enrollment")
    entries = (cur.groupBy("SchoolId", F.trunc("EntryDate", "month").alias("Month"))
               .agg(F.count(F.lit(1)).alias("Entries")))
    exits = (cur.where(F.col("ExitWithdrawDate").isNotNull())
             .groupBy("SchoolId", F.trunc("ExitWithdrawDate", "month").alias("Month"))
             .agg(F.count(F.lit(1)).alias("Exits")))
    return (entries.join(exits, ["SchoolId", "Month"], "full")
            .select("SchoolId", "Month", F.coalesce("Entries", F.lit(0)).alias("Entries"),
                    F.coalesce("Exits", F.lit(0)).alias("Exits")))


# Jobs over one extract folder -------------------------------------------------

def staff_roster_on_date(spark: SparkSession, sf_dir: str, on_date: date | None = None) -> DataFrame:
    """Every current assignment in force on ``on_date`` (default: the extract's as-of date)."""
    return build_staff_roster_on_date(Context(spark, sf_dir), on_date)


def enrollment_on_date(spark: SparkSession, sf_dir: str, on_date: date | None = None) -> DataFrame:
    """Distinct students per school on ``on_date`` (default: the extract's as-of date)."""
    return build_enrollment_on_date(Context(spark, sf_dir), on_date)


def daily_enrollment_counts(spark: SparkSession, sf_dir: str, from_date: date | None = None,
                            to_date: date | None = None) -> DataFrame:
    """Daily distinct students per school over a date range."""
    return build_daily_enrollment_counts(Context(spark, sf_dir), from_date, to_date)


def monthly_staff_counts(spark: SparkSession, sf_dir: str, from_month: date | None = None,
                         to_month: date | None = None) -> DataFrame:
    """Distinct staff in force per organization and calendar month."""
    return build_monthly_staff_counts(Context(spark, sf_dir), from_month, to_month)


def enrollment_churn_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entries and exits per school and calendar month."""
    return build_enrollment_churn_by_month(Context(spark, sf_dir))
