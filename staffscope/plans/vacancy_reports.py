"""Vacancy reports built on the monthly posting expansion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.functions.calendar import MONTH_NAMES, academic_year
from staffscope.operators.dimensions import codes
from staffscope.plans.context import Context
from staffscope.plans.expansions import POSTING_KEY, build_posting_months

# Academic months in order, August first.
ACADEMIC_MONTHS = MONTH_NAMES[7:] + MONTH_NAMES[:7]


def district_month_counts(months: DataFrame, org_dim: DataFrame) -> DataFrame:
    """Distinct and still-open postings per (LEAId, year, month) from posting-month rows."""
    leas = org_dim.select("EducationOrganizationId", "LEAId", "District")
    rows = months.join(leas, "EducationOrganizationId", "left")
    per_posting = (rows.groupBy("LEAId", "District", "SchoolYearStart", "MonthNumber", "Session",
                                "EducationOrganizationId", "RequisitionNumber")
                   .agg(F.max("IsOpen").alias("__open")))
    return (per_posting.groupBy("LEAId", "District", "SchoolYearStart", "MonthNumber", "Session")
            .agg(F.count(F.lit(1)).alias("VacantPositions"),
                 F.count(F.when(F.col("__open"), True)).alias("OpenNow"))
            .select("LEAId", "District", "SchoolYearStart", "MonthNumber", "Session", "VacantPositions", "OpenNow"))


def build_vacancy_counts_by_district_month(ctx: Context) -> DataFrame:
    """Distinct vacant positions per district, school year and academic month."""
    return ctx.memo("vacancy_counts_by_district_month",
                    lambda: district_month_counts(build_posting_months(ctx), ctx.org_dim))


def build_vacancy_counts_by_subject_month(ctx: Context) -> DataFrame:
    """Distinct vacant positions per academic subject, school year and month."""
    s = ctx.settings
    subjects = (ctx.current("open_position")
                .select(*POSTING_KEY, F.explode_outer(F.array_distinct("AcademicSubjectDescriptorIds")).alias("__sid"))
                .join(codes(ctx.table("descriptor"), "CodeValue", "__subject"),
                      F.col("__sid") == F.col("DescriptorId"), "left")
                .select(*POSTING_KEY, F.coalesce("__subject", F.lit(s.no_label)).alias("Subject")).distinct())
    rows = build_posting_months(ctx).join(subjects, POSTING_KEY, "inner")
    return (rows.select("Subject", "SchoolYearStart", "MonthNumber", *POSTING_KEY).distinct()
            .groupBy("Subject", "SchoolYearStart", "MonthNumber").agg(F.count(F.lit(1)).alias("VacantPositions")))


def build_vacancy_pivot_by_month(ctx: Context) -> DataFrame:
    """Vacant positions per district and school year, one column per academic month."""
    counts = build_vacancy_counts_by_district_month(ctx)
    pivoted = (counts.groupBy("LEAId", "District", "SchoolYearStart")
               .pivot("Session", ACADEMIC_MONTHS).agg(F.sum("VacantPositions")))
    return pivoted.select("LEAId", "District", "SchoolYearStart",
                          *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in ACADEMIC_MONTHS])


def _closed_durations(ctx: Context) -> DataFrame:
    s = ctx.settings
    cur = ctx.current("open_position").where(
        F.col("DatePosted").isNotNull() & F.col("DatePostingRemoved").isNotNull()
        & (F.col("DatePostingRemoved") >= F.col("DatePosted")))
    leas = ctx.org_dim.select("EducationOrganizationId", "LEAId")
    return (cur.join(leas, "EducationOrganizationId", "left")
            .withColumn("__d", F.datediff("DatePostingRemoved", "DatePosted"))
            .withColumn("SchoolYearStart", academic_year("DatePosted", s.hiring_year_month)))


def build_vacancy_duration_stats(ctx: Context) -> DataFrame:
    """Days from posting to removal of closed positions per district, classification and year."""
    rows = _closed_durations(ctx).join(codes(ctx.table("descriptor"), "CodeValue", "AssignmentType"),
                                       F.col("StaffClassificationDescriptorId") == F.col("DescriptorId"), "left")
    return (rows.groupBy("LEAId", "AssignmentType", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Postings"), F.avg("__d").cast("double").alias("MeanDays"),
                 F.min("__d").cast("int").alias("MinDays"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __d)").cast("int").alias("MedianDays"),
                 F.max("__d").cast("int").alias("MaxDays")))


def build_approx_vacancy_duration_quantiles(ctx: Context, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days posted per district and year."""
    q = F.percentile_approx("__d", [0.5, 0.9], accuracy)
    return (_closed_durations(ctx).groupBy("LEAId", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Postings"), q.alias("__q"))
            .select("LEAId", "SchoolYearStart", "Postings",
                    F.col("__q")[0].cast("int").alias("P50Days"), F.col("__q")[1].cast("int").alias("P90Days")))


def build_open_positions_as_of(ctx: Context, on_date: date | None = None) -> DataFrame:
    """Positions open on ``on_date`` (default: the as-of date) with days posted."""
    d = F.lit(on_date or ctx.as_of)
    cur = ctx.current("open_position").where(
        F.col("DatePosted").isNotNull() & (F.col("DatePosted") <= d)
        & (F.col("DatePostingRemoved").isNull() | (F.col("DatePostingRemoved") > d)))
    names = ctx.org_dim.select("EducationOrganizationId", "Campus", "District")
    return (cur.join(names, "EducationOrganizationId", "left")
            .join(codes(ctx.table("descriptor"), "CodeValue", "AssignmentType"),
                  F.col("StaffClassificationDescriptorId") == F.col("DescriptorId"), "left")
            .select(*POSTING_KEY, "Campus", "District", "AssignmentType", "DatePosted",
                    F.datediff(d, F.col("DatePosted")).alias("DaysOpen")))


def filled_postings(ctx: Context) -> DataFrame:
    """Current postings with both dates that ended filled."""
    filled = (ctx.table("descriptor").where(F.col("CodeValue") == "Filled")
              .select(F.col("DescriptorId").alias("__fid")))
    return (ctx.current("open_position")
            .where(F.col("DatePosted").isNotNull() & F.col("DatePostingRemoved").isNotNull())
            .join(filled, F.col("PostingResultDescriptorId") == F.col("__fid"), "inner")
            .select("EducationOrganizationId", "StaffClassificationDescriptorId", "RequisitionNumber",
                    "DatePosted", "DatePostingRemoved"))


def _fill_matches(ctx: Context, grace_days: int) -> DataFrame:
    """Each filled posting matched to the first assignment that began at its organization and
    classification between posting and removal plus ``grace_days``.

    Both sides are first reduced to one row per (organization, classification,
    day): assignments to the smallest StaffUSI starting that day (a partial
    aggregation before the shuffle), postings to their distinct posting days.
    These per-day rows are merged into one date-ordered stream per
    (organization, classification); walking it from the latest day back, a
    running minimum of (BeginDate, StaffUSI) gives each posting day the
    earliest assignment on or after it, without pairing postings with
    candidates. A window group thus holds at most one row per calendar day
    and kind, however many rows share the organization and classification.
    Postings are then joined back on their posting day, and a match holds
    when that assignment begins by the removal date plus the grace period.
    """
    group = ["EducationOrganizationId", "StaffClassificationDescriptorId"]
    postings = filled_postings(ctx)
    posting_days = postings.select(*group, F.col("DatePosted").alias("__at")).distinct().select(
        *group, "__at", F.lit(1).alias("__kind"),
        F.lit(None).cast("struct<BeginDate:date,StaffUSI:bigint>").alias("__cand"))
    start_days = (ctx.current("staff_assignment")
                  .join(postings.select(*group).distinct(), group, "left_semi")
                  .groupBy(*group, F.col("BeginDate").alias("__at"))
                  .agg(F.min("StaffUSI").alias("__staff"))
                  .select(*group, "__at", F.lit(0).alias("__kind"),
                          F.struct(F.col("__at").alias("BeginDate"), F.col("__staff").alias("StaffUSI"))
                          .alias("__cand")))
    w = (Window.partitionBy(*group).orderBy(F.col("__at").desc(), F.col("__kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = (posting_days.unionByName(start_days)
                  .withColumn("__next", F.min("__cand").over(w))
                  .where(F.col("__kind") == 1)
                  .select(*group, F.col("__at").alias("DatePosted"), "__next"))
    matched = postings.join(next_start, [*group, "DatePosted"], "left")
    ok = F.col("__next.BeginDate") <= F.date_add("DatePostingRemoved", grace_days)
    return matched.select(
        "EducationOrganizationId", "RequisitionNumber", "DatePosted", "DatePostingRemoved",
        F.when(ok, F.col("__next.StaffUSI")).alias("StaffUSI"),
        F.when(ok, F.col("__next.BeginDate")).alias("BeginDate"),
        F.when(ok, F.datediff("__next.BeginDate", "DatePosted")).alias("DaysToStart"),
        "StaffClassificationDescriptorId")


def build_vacancy_fill_match(ctx: Context, grace_days: int = 60) -> DataFrame:
    """Each filled posting matched to the first assignment that began at its organization and
    classification between posting and removal plus ``grace_days``."""
    return _fill_matches(ctx, grace_days).drop("StaffClassificationDescriptorId")


def build_hiring_lead_time(ctx: Context, grace_days: int = 60) -> DataFrame:
    """Days from posting to the start of the filling assignment, per district, classification
    and hiring year of the posting.

    Built on the filled-posting matches: FilledPostings counts filled
    postings, MatchedPostings those with a matching assignment start, and the
    day statistics are over the matched ones. The median is exact; its
    aggregation buffer holds one count per distinct day value, which the
    calendar bounds, not one entry per posting.
    """
    s = ctx.settings
    leas = ctx.org_dim.select("EducationOrganizationId", "LEAId", "District")
    rows = (_fill_matches(ctx, grace_days)
            .join(leas, "EducationOrganizationId", "left")
            .join(codes(ctx.table("descriptor"), "CodeValue", "AssignmentType"),
                  F.col("StaffClassificationDescriptorId") == F.col("DescriptorId"), "left")
            .withColumn("SchoolYearStart", academic_year("DatePosted", s.hiring_year_month)))
    return (rows.groupBy("LEAId", "District", "AssignmentType", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("FilledPostings"),
                 F.count("DaysToStart").alias("MatchedPostings"),
                 F.avg("DaysToStart").cast("double").alias("MeanDaysToStart"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY DaysToStart)").cast("int")
                 .alias("MedianDaysToStart"),
                 F.max("DaysToStart").cast("int").alias("MaxDaysToStart")))


def build_vacancy_fill_rate_by_subject(ctx: Context) -> DataFrame:
    """Per academic subject and hiring year: postings, how many ended filled, and their days open.

    Postings with a posting date count in the hiring year (August to July)
    they were posted in, once under each distinct subject they list ('None'
    when they list none or only unknown codes). Filled postings are those
    whose result code is 'Filled'; their days open run from posting to
    removal, where the removal is recorded and not before the posting.
    """
    s = ctx.settings
    desc = ctx.table("descriptor")
    result = codes(desc, "CodeValue", "__result").withColumnRenamed("DescriptorId", "__rid")
    postings = (ctx.current("open_position").where(F.col("DatePosted").isNotNull())
                .join(result, F.col("PostingResultDescriptorId") == F.col("__rid"), "left")
                .select(*POSTING_KEY, "DatePosted", "DatePostingRemoved",
                        F.coalesce(F.col("__result") == "Filled", F.lit(False)).alias("__filled"),
                        F.explode_outer(F.array_distinct("AcademicSubjectDescriptorIds")).alias("__sid")))
    rows = (postings.join(codes(desc, "CodeValue", "__subject"), F.col("__sid") == F.col("DescriptorId"), "left")
            .select(*POSTING_KEY, "DatePosted", "DatePostingRemoved", "__filled",
                    F.coalesce("__subject", F.lit(s.no_label)).alias("Subject"))
            .distinct())
    days = F.when(F.col("__filled") & (F.col("DatePostingRemoved") >= F.col("DatePosted")),
                  F.datediff("DatePostingRemoved", "DatePosted"))
    return (rows.groupBy("Subject", academic_year("DatePosted", s.hiring_year_month).alias("SchoolYearStart"))
            .agg(F.count(F.lit(1)).alias("Postings"),
                 F.count(F.when(F.col("__filled"), True)).alias("Filled"),
                 F.avg(days).cast("double").alias("MeanDaysOpenFilled"))
            .withColumn("FillRate", (F.col("Filled") / F.col("Postings")).cast("double"))
            .select("Subject", "SchoolYearStart", "Postings", "Filled", "FillRate", "MeanDaysOpenFilled"))


def _week_ending(d: Column | str) -> Column:
    """The Sunday on or after ``d``: the end of the Monday-to-Sunday week holding ``d``."""
    return F.next_day(F.date_sub(d if isinstance(d, Column) else F.col(d), 1), "Sun")


def build_vacancy_backlog_by_week(ctx: Context) -> DataFrame:
    """Postings open at the end of each week (Sunday), per district.

    A current posting is open at the end of day D when it was posted on or
    before D and not removed by D (removal date after D, or none). Each
    posting adds +1 at the first week end it is open and -1 at the first
    week end on or after its removal; the events are summed per district and
    week (a partial aggregation, so a district with very many postings is
    reduced map-side), every week from the district's first open week to the
    last week end on or before the as-of date is filled in, and a running
    sum over each district's weeks gives the count. A window group holds one
    row per calendar week, however many postings a district has.
    """
    s = ctx.settings
    last_week = _week_ending(F.date_sub(F.lit(ctx.as_of), 6))
    posted = F.col("DatePosted")
    removed = F.col("DatePostingRemoved")
    first_open = _week_ending(posted)
    closes = _week_ending(removed)
    postings = (ctx.current("open_position")
                .where(posted.isNotNull() & (removed.isNull() | (closes > first_open)))
                .select("EducationOrganizationId", first_open.alias("__open"), closes.alias("__close")))
    leas = ctx.org_dim.select("EducationOrganizationId", "LEAId", "District")
    located = postings.join(leas, "EducationOrganizationId", "left").where(F.col("__open") <= last_week)
    events = (located.select("LEAId", "District", F.col("__open").alias("WeekEnding"), F.lit(1).alias("__d"))
              .unionByName(located.where(F.col("__close") <= last_week)
                           .select("LEAId", "District", F.col("__close").alias("WeekEnding"),
                                   F.lit(-1).alias("__d"))))
    weeks = (located.groupBy("LEAId", "District").agg(F.min("__open").alias("__first"))
             .select("LEAId", "District",
                     F.explode(F.sequence("__first", last_week, F.expr("INTERVAL 7 DAYS"))).alias("WeekEnding"),
                     F.lit(0).alias("__d")))
    per_week = events.unionByName(weeks).groupBy("LEAId", "District", "WeekEnding").agg(F.sum("__d").alias("__d"))
    w = (Window.partitionBy("LEAId", "District").orderBy("WeekEnding")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_week.select(
        "LEAId", "District",
        academic_year("WeekEnding", s.hiring_year_month).alias("SchoolYearStart"),
        "WeekEnding",
        F.sum("__d").over(w).cast("bigint").alias("OpenPositions"))


def _job(builder):
    def job(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
        return builder(Context(spark, sf_dir, as_of))
    job.__name__ = builder.__name__.removeprefix("build_")
    job.__doc__ = builder.__doc__
    return job


vacancy_counts_by_district_month = _job(build_vacancy_counts_by_district_month)
vacancy_counts_by_subject_month = _job(build_vacancy_counts_by_subject_month)
vacancy_pivot_by_month = _job(build_vacancy_pivot_by_month)
vacancy_duration_stats = _job(build_vacancy_duration_stats)
approx_vacancy_duration_quantiles = _job(build_approx_vacancy_duration_quantiles)
vacancy_fill_match = _job(build_vacancy_fill_match)
vacancy_backlog_by_week = _job(build_vacancy_backlog_by_week)
hiring_lead_time = _job(build_hiring_lead_time)
vacancy_fill_rate_by_subject = _job(build_vacancy_fill_rate_by_subject)


def open_positions_as_of(spark: SparkSession, sf_dir: str, on_date: date | None = None) -> DataFrame:
    """Positions open on ``on_date`` (default: the extract's as-of date) with days posted."""
    return build_open_positions_as_of(Context(spark, sf_dir), on_date)

