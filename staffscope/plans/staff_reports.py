"""Staff reports built on the yearly assignment expansion.

Every report starts from ``staff_assignment_years`` (current assignments per
school year) or ``staff_year_retention``, first reduced to the distinct
(person, group) rows it counts, so duplicate rows collapse map-side before any
shuffle and each distinct count is a plain count over distinct keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year, age_on
from staffscope.operators.dimensions import codes, collapse_race, staff_race_labels
from staffscope.operators.retention import best_status_rank
from staffscope.plans.context import Context
from staffscope.plans.expansions import (
    ASSIGNMENT_KEY,
    build_classified_years,
    build_posting_months,
    build_staff_assignment_years,
    build_staff_year_retention,
    build_student_enrollment_years,
)


# Shared pieces ------------------------------------------------------------------

def say_with_org(ctx: Context) -> DataFrame:
    """Assignment years with LEAId, Campus, District and OrganizationKind (NULL when unknown)."""
    def build():
        orgs = ctx.org_dim.select("EducationOrganizationId", "LEAId", "Campus", "District", "OrganizationKind")
        return build_staff_assignment_years(ctx).join(orgs, "EducationOrganizationId", "left")
    return ctx.memo("say_with_org", build)


def _birth(ctx: Context) -> DataFrame:
    return ctx.table("staff").select("StaffUSI", "BirthDate")


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def _count_distinct(df: DataFrame, keys: list[str], person: str, out: str) -> DataFrame:
    return df.select(*keys, person).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def _best_status(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, person): the rank of the best retention status among their rows."""
    return (rows.withColumn("__rank", best_status_rank("RetentionStatus"))
            .groupBy(*keys, "StaffUSI").agg(F.min("__rank").alias("__rank")))


# Headcounts -------------------------------------------------------------------

def build_staff_headcount_by_campus_year(ctx: Context) -> DataFrame:
    """Distinct staff and teachers per organization and school year."""
    teacher_ids = (ctx.table("descriptor").where(F.col("CodeValue") == "Teacher")
                   .select(F.col("DescriptorId").alias("__tid")))
    rows = (build_staff_assignment_years(ctx)
            .join(teacher_ids, F.col("StaffClassificationDescriptorId") == F.col("__tid"), "left")
            .select("EducationOrganizationId", "SchoolYearStart", "StaffUSI",
                    F.col("__tid").isNotNull().alias("__teacher"))
            .groupBy("EducationOrganizationId", "SchoolYearStart", "StaffUSI")
            .agg(F.max("__teacher").alias("__teacher")))
    counts = rows.groupBy("EducationOrganizationId", "SchoolYearStart").agg(
        F.count(F.lit(1)).alias("Staff"),
        F.count(F.when(F.col("__teacher"), True)).alias("Teachers"))
    names = ctx.org_dim.select("EducationOrganizationId", "Campus", "District")
    return counts.join(names, "EducationOrganizationId", "left").select(
        "EducationOrganizationId", "SchoolYearStart", "Campus", "District", "Staff", "Teachers")


def build_staff_headcount_rollup(ctx: Context) -> DataFrame:
    """Distinct staff per school year at campus, district and system level."""
    people = say_with_org(ctx).select("LEAId", "EducationOrganizationId", "SchoolYearStart", "StaffUSI").distinct()
    grouped = (people.rollup("SchoolYearStart", "LEAId", "EducationOrganizationId")
               .agg(F.countDistinct("StaffUSI").alias("Staff"), F.grouping_id().alias("__g")))
    level = (F.when(F.col("__g") == 0, "campus").when(F.col("__g") == 1, "district")
             .when(F.col("__g") == 3, "all"))
    return (grouped.where(F.col("__g").isin(0, 1, 3))
            .select(level.alias("Level"), "LEAId", "EducationOrganizationId", "SchoolYearStart", "Staff"))


def build_new_hires_by_campus_year(ctx: Context) -> DataFrame:
    """Distinct staff counted as new hires per organization and school year."""
    hires = build_staff_assignment_years(ctx).where("NewHire")
    return _count_distinct(hires, ["EducationOrganizationId", "SchoolYearStart"], "StaffUSI", "NewHires")


def build_near_retirement_by_district(ctx: Context) -> DataFrame:
    """Staff at or above retirement age per district and school year, and their share."""
    people = (say_with_org(ctx).groupBy("LEAId", "SchoolYearStart", "StaffUSI")
              .agg(F.max("NearRetirement").alias("__near")))
    return (people.groupBy("LEAId", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Staff"),
                 F.count(F.when(F.col("__near"), True)).alias("NearRetirement"))
            .withColumn("Share", _ratio("NearRetirement", "Staff")))


def build_classification_mix_by_district(ctx: Context) -> DataFrame:
    """Distinct staff per district, school year and staff classification, with shares."""
    rows = say_with_org(ctx)
    typed = rows.join(codes(ctx.table("descriptor"), "CodeValue", "AssignmentType"),
                      F.col("StaffClassificationDescriptorId") == F.col("DescriptorId"), "left")
    per_type = _count_distinct(typed, ["LEAId", "SchoolYearStart", "AssignmentType"], "StaffUSI", "Staff")
    totals = (_count_distinct(rows, ["LEAId", "SchoolYearStart"], "StaffUSI", "__total")
              .withColumnRenamed("LEAId", "__lea").withColumnRenamed("SchoolYearStart", "__y"))
    joined = per_type.join(totals, F.col("LEAId").eqNullSafe(F.col("__lea"))
                           & (F.col("SchoolYearStart") == F.col("__y")), "inner")
    return joined.select("LEAId", "SchoolYearStart", "AssignmentType", "Staff",
                         (F.col("Staff") / F.col("__total")).cast("double").alias("Share"))


def build_age_band_distribution(ctx: Context) -> DataFrame:
    """Distinct staff per district, school year and age band."""
    people = say_with_org(ctx).select("LEAId", "SchoolYearStart", "StaffUSI").distinct()
    age = age_on("BirthDate", F.make_date(F.col("SchoolYearStart") + 1, F.lit(7), F.lit(1)))
    band = (F.when(F.col("BirthDate").isNull(), "unknown")
            .when(age < 30, "under 30").when(age < 40, "30-39").when(age < 50, "40-49")
            .when(age < 56, "50-55").otherwise("56 and over"))
    return (people.join(_birth(ctx), "StaffUSI", "left")
            .withColumn("AgeBand", band)
            .groupBy("LEAId", "SchoolYearStart", "AgeBand").agg(F.count(F.lit(1)).alias("Staff")))


def build_experience_profile_by_campus(ctx: Context) -> DataFrame:
    """Prior teaching experience of the staff of each organization and school year."""
    people = build_staff_assignment_years(ctx).select("EducationOrganizationId", "SchoolYearStart", "StaffUSI").distinct()
    exp = ctx.table("staff").select("StaffUSI", "YearsOfPriorTeachingExperience")
    return (people.join(exp, "StaffUSI", "left")
            .groupBy("EducationOrganizationId", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Staff"),
                 F.count("YearsOfPriorTeachingExperience").alias("Reported"),
                 F.avg(F.col("YearsOfPriorTeachingExperience").cast("double")).alias("MeanExperience"),
                 F.min("YearsOfPriorTeachingExperience").alias("MinExperience"),
                 F.max("YearsOfPriorTeachingExperience").alias("MaxExperience")))


def build_credential_mix_by_campus(ctx: Context) -> DataFrame:
    """Distinct staff per organization, school year and teaching-credential type."""
    s = ctx.settings
    people = build_staff_assignment_years(ctx).select("EducationOrganizationId", "SchoolYearStart", "StaffUSI").distinct()
    types = (ctx.distinct("staff_credential")
             .join(codes(ctx.table("descriptor"), "ShortDescription", "__type"),
                   F.col("TeachingCredentialDescriptorId") == F.col("DescriptorId"), "left")
             .select("StaffUSI", F.coalesce("__type", F.lit(s.no_label)).alias("CredentialType")).distinct())
    return (people.join(types, "StaffUSI", "left")
            .withColumn("CredentialType", F.coalesce("CredentialType", F.lit(s.no_label)))
            .groupBy("EducationOrganizationId", "SchoolYearStart", "CredentialType")
            .agg(F.count(F.lit(1)).alias("Staff")))


# Retention ----------------------------------------------------------------------

def build_retention_rates_by_campus(ctx: Context) -> DataFrame:
    """Staff per organization and year by where they were the following year."""
    best = _best_status(build_staff_year_retention(ctx), ["EducationOrganizationId", "SchoolYearStart"])
    r = F.col("__rank")
    return (best.groupBy("EducationOrganizationId", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Staff"),
                 F.count(F.when(r == 0, True)).alias("SameSchool"),
                 F.count(F.when(r == 1, True)).alias("SameDistrict"),
                 F.count(F.when(r == 2, True)).alias("OtherDistrict"),
                 F.count(F.when(r == 3, True)).alias("LeftCounty"),
                 F.count(F.when(r == 4, True)).alias("Errors"))
            .withColumn("RetentionRate", _ratio("SameSchool", "Staff")))


def build_retention_rates_by_district(ctx: Context) -> DataFrame:
    """Share of each district's staff who stayed in the district the following year."""
    def build():
        leas = ctx.org_dim.select("EducationOrganizationId", "LEAId")
        rows = build_staff_year_retention(ctx).join(leas, "EducationOrganizationId", "inner")
        best = _best_status(rows, ["LEAId", "SchoolYearStart"])
        r = F.col("__rank")
        return (best.groupBy("LEAId", "SchoolYearStart")
                .agg(F.count(F.lit(1)).alias("Staff"),
                     F.count(F.when(r <= 1, True)).alias("StayedInDistrict"),
                     F.count(F.when(r == 2, True)).alias("LeftDistrict"),
                     F.count(F.when(r == 3, True)).alias("LeftCounty"),
                     F.count(F.when(r == 4, True)).alias("Errors"))
                .withColumn("RetentionRate", _ratio("StayedInDistrict", "Staff")))
    return ctx.memo("retention_rates_by_district", build)


def build_top_turnover_schools(ctx: Context, top: int = 5) -> DataFrame:
    """The schools of each district and year that lost the most staff."""
    orgs = ctx.org_dim.where(F.col("OrganizationKind") == "School").select("EducationOrganizationId", "LEAId")
    rates = build_retention_rates_by_campus(ctx).join(orgs, "EducationOrganizationId", "inner") \
        .withColumn("Leavers", F.col("Staff") - F.col("SameSchool"))
    w = Window.partitionBy("LEAId", "SchoolYearStart").orderBy(F.col("Leavers").desc(), "EducationOrganizationId")
    return (rates.withColumn("Rank", F.row_number().over(w))
            .where((F.col("Rank") <= top) & (F.col("Leavers") > 0))
            .select("LEAId", "SchoolYearStart", "Rank", "EducationOrganizationId", "Leavers", "Staff"))


# Flows ------------------------------------------------------------------------

def _person_districts(ctx: Context) -> DataFrame:
    return (say_with_org(ctx).where(F.col("LEAId").isNotNull())
            .select("StaffUSI", "SchoolYearStart", "LEAId").distinct())


def build_staff_mobility_matrix(ctx: Context) -> DataFrame:
    """Year-to-year staff flows between districts, including leaving the data."""
    y0 = ctx.current_school_year
    pd_ = _person_districts(ctx)
    src = pd_.where(F.col("SchoolYearStart") < y0).select(
        "StaffUSI", "SchoolYearStart", F.col("LEAId").alias("FromLEAId"))
    nxt = pd_.select("StaffUSI", (F.col("SchoolYearStart") - 1).alias("SchoolYearStart"),
                     F.col("LEAId").alias("ToLEAId"))
    pairs = src.join(nxt, ["StaffUSI", "SchoolYearStart"], "inner").withColumn("Left", F.lit(False))
    gone = (src.join(nxt.select("StaffUSI", "SchoolYearStart").distinct(), ["StaffUSI", "SchoolYearStart"], "left_anti")
            .withColumn("ToLEAId", F.lit(None).cast("bigint")).withColumn("Left", F.lit(True)))
    flows = pairs.unionByName(gone)
    return (flows.groupBy("SchoolYearStart", "FromLEAId", "ToLEAId", "Left")
            .agg(F.countDistinct("StaffUSI").alias("Staff"))
            .select("SchoolYearStart", "FromLEAId", "ToLEAId", "Left", "Staff"))


def build_school_transfer_flows(ctx: Context) -> DataFrame:
    """Staff who moved from one school to another between consecutive years."""
    at_school = (say_with_org(ctx).where(F.col("OrganizationKind") == "School")
                 .select("StaffUSI", "SchoolYearStart", "EducationOrganizationId").distinct())
    a = at_school.select("StaffUSI", "SchoolYearStart", F.col("EducationOrganizationId").alias("FromSchoolId"))
    b = at_school.select("StaffUSI", (F.col("SchoolYearStart") - 1).alias("SchoolYearStart"),
                         F.col("EducationOrganizationId").alias("ToSchoolId"))
    stayed = b.select("StaffUSI", "SchoolYearStart", F.col("ToSchoolId").alias("FromSchoolId"))
    moves = (a.join(stayed, ["StaffUSI", "SchoolYearStart", "FromSchoolId"], "left_anti")
             .join(b, ["StaffUSI", "SchoolYearStart"], "inner")
             .where(F.col("FromSchoolId") != F.col("ToSchoolId")))
    leas = ctx.org_dim.select("EducationOrganizationId", "LEAId")
    counts = moves.groupBy("SchoolYearStart", "FromSchoolId", "ToSchoolId").agg(
        F.countDistinct("StaffUSI").alias("Staff"))
    fa = leas.select(F.col("EducationOrganizationId").alias("__fa"), F.col("LEAId").alias("__la"))
    fb = leas.select(F.col("EducationOrganizationId").alias("__fb"), F.col("LEAId").alias("__lb"))
    return (counts.join(fa, F.col("FromSchoolId") == F.col("__fa"), "left")
            .join(fb, F.col("ToSchoolId") == F.col("__fb"), "left")
            .select("SchoolYearStart", "FromSchoolId", "ToSchoolId",
                    F.coalesce(F.col("__la") == F.col("__lb"), F.lit(False)).alias("SameDistrict"), "Staff"))


def build_cohort_survival(ctx: Context, horizon: int = 5) -> DataFrame:
    """Of each year's new hires, how many are still employed one to five years later."""
    y0 = ctx.current_school_year
    say = build_staff_assignment_years(ctx)
    person_years = say.select("StaffUSI", "SchoolYearStart").distinct()
    prior = person_years.select("StaffUSI", (F.col("SchoolYearStart") + 1).alias("SchoolYearStart"))
    cohort = (say.where("NewHire").select("StaffUSI", "SchoolYearStart").distinct()
              .join(prior, ["StaffUSI", "SchoolYearStart"], "left_anti")
              .withColumnRenamed("SchoolYearStart", "CohortYear"))
    later = (cohort.withColumn("YearsLater", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
             .where(F.col("CohortYear") + F.col("YearsLater") <= y0))
    present = person_years.select("StaffUSI", F.col("SchoolYearStart").alias("__y"), F.lit(True).alias("__present"))
    tracked = later.join(present, (later.StaffUSI == present.StaffUSI)
                         & (F.col("CohortYear") + F.col("YearsLater") == F.col("__y")), "left")
    sizes = cohort.groupBy("CohortYear").agg(F.count(F.lit(1)).alias("CohortSize"))
    return (tracked.groupBy("CohortYear", "YearsLater")
            .agg(F.count(F.when(F.col("__present"), True)).alias("StillEmployed"))
            .join(sizes, "CohortYear")
            .select("CohortYear", "YearsLater", "CohortSize", "StillEmployed",
                    (F.col("StillEmployed") / F.col("CohortSize")).cast("double").alias("SurvivalRate")))


def build_staff_tenure_spans(ctx: Context) -> DataFrame:
    """Maximal runs of consecutive school years a person spent at one organization."""
    years = (build_staff_assignment_years(ctx)
             .groupBy("StaffUSI", "EducationOrganizationId", "SchoolYearStart")
             .agg(F.max(F.col("EndDate").isNull()).alias("__open")))
    w = Window.partitionBy("StaffUSI", "EducationOrganizationId").orderBy("SchoolYearStart")
    islands = years.withColumn("__grp", F.col("SchoolYearStart") - F.row_number().over(w))
    return (islands.groupBy("StaffUSI", "EducationOrganizationId", "__grp")
            .agg(F.min("SchoolYearStart").alias("FirstYear"), F.max("SchoolYearStart").alias("LastYear"),
                 F.max("__open").alias("Ongoing"))
            .select("StaffUSI", "EducationOrganizationId", "FirstYear", "LastYear",
                    (F.col("LastYear") - F.col("FirstYear") + 1).cast("int").alias("Years"), "Ongoing"))


def build_staff_history(ctx: Context) -> DataFrame:
    """One row per staff member summarizing their years and organizations."""
    say = build_staff_assignment_years(ctx)
    return (say.groupBy("StaffUSI")
            .agg(F.min("SchoolYearStart").alias("FirstYear"), F.max("SchoolYearStart").alias("LastYear"),
                 F.array_sort(F.collect_set("SchoolYearStart")).alias("Years"),
                 F.array_sort(F.collect_set("EducationOrganizationId")).alias("Organizations"),
                 F.countDistinct(*ASSIGNMENT_KEY).cast("int").alias("Assignments")))


def build_retirement_wave_forecast(ctx: Context, horizon: int = 5) -> DataFrame:
    """Current staff of each district reaching retirement age in each of the next years."""
    s = ctx.settings
    y0 = ctx.current_school_year
    current = (_person_districts(ctx).where(F.col("SchoolYearStart") == y0)
               .select("LEAId", "StaffUSI").distinct()
               .join(_birth(ctx), "StaffUSI", "left"))
    ahead = current.withColumn("YearsAhead", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    eligible = F.coalesce(
        age_on("BirthDate", F.make_date(F.lit(y0 + 1) + F.col("YearsAhead"), F.lit(7), F.lit(1))) >= s.retirement_age,
        F.lit(False))
    return (ahead.groupBy("LEAId", "YearsAhead")
            .agg(F.count(F.lit(1)).alias("CurrentStaff"), F.count(F.when(eligible, True)).alias("Eligible"))
            .select("LEAId", F.col("YearsAhead").cast("int"),
                    (F.lit(y0) + F.col("YearsAhead")).cast("int").alias("SchoolYearStart"),
                    "CurrentStaff", "Eligible"))


def build_credential_expiry_by_district(ctx: Context, horizon: int = 5) -> DataFrame:
    """Current staff of each district whose teaching credential expires in each of the next years.

    Current staff are those with an assignment in the current school year (as
    in the retirement forecast). A credential counts when it expires on or
    after the as-of date and within the current school year or one of the
    ``horizon`` that follow (July to June); it is counted in the school year
    of its expiration date. Staff holds the distinct people per district,
    credential type and year, Credentials their credential rows.
    """
    s = ctx.settings
    y0 = ctx.current_school_year
    current = _person_districts(ctx).where(F.col("SchoolYearStart") == y0).select("LEAId", "StaffUSI").distinct()
    expiry_year = academic_year("ExpirationDate", s.school_year_month)
    credentials = (ctx.distinct("staff_credential")
                   .where((F.col("ExpirationDate") >= F.lit(ctx.as_of)) & (expiry_year <= y0 + horizon))
                   .join(codes(ctx.table("descriptor"), "ShortDescription", "__type"),
                         F.col("TeachingCredentialDescriptorId") == F.col("DescriptorId"), "left")
                   .select("StaffUSI", F.coalesce("__type", F.lit(s.no_label)).alias("CredentialType"),
                           expiry_year.alias("SchoolYearStart")))
    return (current.join(credentials, "StaffUSI", "inner")
            .groupBy("LEAId", "CredentialType", "SchoolYearStart")
            .agg(F.countDistinct("StaffUSI").alias("Staff"), F.count(F.lit(1)).alias("Credentials"))
            .select("LEAId", "CredentialType", F.col("SchoolYearStart").cast("int"),
                    (F.col("SchoolYearStart") - y0).cast("int").alias("YearsAhead"), "Staff", "Credentials"))


# Approximate ------------------------------------------------------------------

def build_approx_distinct_staff_by_district_year(ctx: Context, lg_buckets: int = 14) -> DataFrame:
    """Approximate distinct staff per district and school year; sketches of small groups stay small."""
    return (say_with_org(ctx).groupBy("LEAId", "SchoolYearStart")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("StaffUSI", lg_buckets)).alias("ApproxStaff")))


def build_approx_experience_quantiles(ctx: Context, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of prior teaching experience per district and year."""
    people = (say_with_org(ctx).where(F.col("LEAId").isNotNull())
              .select("LEAId", "SchoolYearStart", "StaffUSI").distinct()
              .join(ctx.table("staff").select("StaffUSI", "YearsOfPriorTeachingExperience"), "StaffUSI", "inner")
              .where(F.col("YearsOfPriorTeachingExperience").isNotNull())
              .withColumn("__x", F.col("YearsOfPriorTeachingExperience").cast("double")))
    q = F.percentile_approx("__x", [0.25, 0.5, 0.75], accuracy)
    return (people.groupBy("LEAId", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Reported"), q.alias("__q"))
            .select("LEAId", "SchoolYearStart", "Reported",
                    F.col("__q")[0].alias("P25"), F.col("__q")[1].alias("P50"), F.col("__q")[2].alias("P75")))


# System-wide and district views -----------------------------------------------

def build_school_year_summary(ctx: Context) -> DataFrame:
    """Staff, hires, exits, students and vacant positions per school year."""
    say = build_staff_assignment_years(ctx)
    staff = (say.groupBy("SchoolYearStart", "StaffUSI")
             .agg(F.max("NewHire").alias("__h"), F.max("ExitsThisYear").alias("__e"))
             .groupBy("SchoolYearStart")
             .agg(F.count(F.lit(1)).alias("Staff"), F.count(F.when(F.col("__h"), True)).alias("NewHires"),
                  F.count(F.when(F.col("__e"), True)).alias("Exits")))
    students = _count_distinct(build_student_enrollment_years(ctx), ["SchoolYearStart"], "StudentUSI", "Students")
    postings = (build_posting_months(ctx).where(F.col("SchoolYearStart").isNotNull())
                .select("SchoolYearStart", "EducationOrganizationId", "RequisitionNumber").distinct()
                .groupBy("SchoolYearStart").agg(F.count(F.lit(1)).alias("VacantPositions")))
    out = staff.join(students, "SchoolYearStart", "full").join(postings, "SchoolYearStart", "full")
    return out.select("SchoolYearStart", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                           ["Staff", "NewHires", "Exits", "Students", "VacantPositions"]])


def build_district_scorecard(ctx: Context) -> DataFrame:
    """Staff, students, retention, retirement exposure and vacancies per district and year."""
    leas = ctx.org_dim.select("EducationOrganizationId", "LEAId")
    keys = ["LEAId", "SchoolYearStart"]
    # One row per district, year and person yields both the retention and the retirement figures.
    people = (build_classified_years(ctx).join(leas, "EducationOrganizationId", "inner").groupBy(*keys, "StaffUSI")
              .agg(F.min(best_status_rank("RetentionStatus")).alias("__rank"), F.max("NearRetirement").alias("__near")))
    staff = (people.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("Staff"), F.count(F.when(F.col("__rank") <= 1, True)).alias("__stayed"),
                  F.count(F.when(F.col("__near"), True)).alias("__retiring"))
             .select(*keys, "Staff", _ratio("__stayed", "Staff").alias("RetentionRate"),
                     F.when(F.col("LEAId").isNotNull(), _ratio("__retiring", "Staff")).alias("NearRetirementShare")))
    students = _count_distinct(
        build_student_enrollment_years(ctx).join(leas, F.col("SchoolId") == F.col("EducationOrganizationId"), "inner"),
        ["LEAId", "SchoolYearStart"], "StudentUSI", "Students")
    vacancies = (build_posting_months(ctx).where(F.col("SchoolYearStart").isNotNull())
                 .join(leas, "EducationOrganizationId", "inner")
                 .select("LEAId", "SchoolYearStart", "EducationOrganizationId", "RequisitionNumber").distinct()
                 .groupBy("LEAId", "SchoolYearStart").agg(F.count(F.lit(1)).alias("VacantPositions")))
    out = staff.join(students, keys, "full").join(vacancies, keys, "full")
    names = ctx.org_dim.select(F.col("EducationOrganizationId").alias("LEAId"), "District")
    return (out.join(names, "LEAId", "left")
            .select("LEAId", "District", "SchoolYearStart",
                    F.coalesce("Staff", F.lit(0)).alias("Staff"), F.coalesce("Students", F.lit(0)).alias("Students"),
                    "RetentionRate", "NearRetirementShare",
                    F.coalesce("VacantPositions", F.lit(0)).alias("VacantPositions")))


def labelled_student_years(ctx: Context) -> DataFrame:
    """(SchoolId, SchoolYearStart, Race), one row per student, school and school year.

    The label is the CodeValue of the student's race recorded against the school's district.
    """
    s = ctx.settings
    parents = ctx.table("edorg").select(F.col("EducationOrganizationId").alias("SchoolId"),
                                        F.col("LocalEducationAgencyId").alias("__lea"))
    people = (build_student_enrollment_years(ctx).select("SchoolId", "SchoolYearStart", "StudentUSI").distinct()
              .join(parents, "SchoolId", "left"))
    labels = collapse_race(ctx.distinct("student_race"), ["StudentUSI", "EducationOrganizationId"], ctx.table("descriptor"),
                           "CodeValue", s).select("StudentUSI", F.col("EducationOrganizationId").alias("__lea"), "RaceEthnic")
    return (people.join(labels, ["StudentUSI", "__lea"], "left")
            .select("SchoolId", "SchoolYearStart", F.coalesce("RaceEthnic", F.lit(s.no_label)).alias("Race")))


def build_race_representation_gap(ctx: Context) -> DataFrame:
    """Race mix of staff against that of enrolled students per organization and year."""
    s = ctx.settings
    desc = ctx.table("descriptor")
    staff_people = build_staff_assignment_years(ctx).select("EducationOrganizationId", "SchoolYearStart", "StaffUSI").distinct()
    staff_labels = staff_race_labels(ctx.table("staff"), ctx.distinct("staff_race"), desc, s).select("StaffUSI", "RaceEthnic")
    staff_rows = (staff_people.join(staff_labels, "StaffUSI", "left")
                  .select(F.col("EducationOrganizationId").alias("__org"), "SchoolYearStart",
                          F.coalesce("RaceEthnic", F.lit(s.no_label)).alias("Race")))
    student_rows = labelled_student_years(ctx).withColumnRenamed("SchoolId", "__org")
    keys = ["__org", "SchoolYearStart"]
    st = staff_rows.groupBy(*keys, "Race").agg(F.count(F.lit(1)).alias("__sn"))
    su = student_rows.groupBy(*keys, "Race").agg(F.count(F.lit(1)).alias("__un"))
    st_tot = st.groupBy(*keys).agg(F.sum("__sn").alias("__st"))
    su_tot = su.groupBy(*keys).agg(F.sum("__un").alias("__ut"))
    both = st_tot.join(su_tot, keys, "inner")
    mix = st.join(su, [*keys, "Race"], "full").join(both, keys, "inner")
    staff_share = (F.coalesce("__sn", F.lit(0)) / F.col("__st")).cast("double")
    student_share = (F.coalesce("__un", F.lit(0)) / F.col("__ut")).cast("double")
    return mix.select(F.col("__org").alias("EducationOrganizationId"), "SchoolYearStart", "Race",
                      staff_share.alias("StaffShare"), student_share.alias("StudentShare"),
                      (staff_share - student_share).alias("Gap"))


def build_subject_coverage_gap(ctx: Context) -> DataFrame:
    """Staff teaching a subject against positions posted for it, per school and year."""
    subject_codes = codes(ctx.table("descriptor"), "CodeValue", "Subject")
    teaching = (ctx.distinct("staff_subject")
                .join(subject_codes, F.col("AcademicSubjectDescriptorId") == F.col("DescriptorId"), "inner")
                .select("StaffUSI", "SchoolId", "Subject").distinct())
    staff_years = build_staff_assignment_years(ctx).select(
        "StaffUSI", F.col("EducationOrganizationId").alias("SchoolId"), "SchoolYearStart").distinct()
    staff_counts = _count_distinct(teaching.join(staff_years, ["StaffUSI", "SchoolId"], "inner"),
                                   ["SchoolId", "Subject", "SchoolYearStart"], "StaffUSI", "StaffCount")
    posting_years = (build_posting_months(ctx).where(F.col("SchoolYearStart").isNotNull())
                     .select("EducationOrganizationId", "RequisitionNumber", "SchoolYearStart").distinct())
    posted = (ctx.current("open_position")
              .select("EducationOrganizationId", "RequisitionNumber",
                      F.explode("AcademicSubjectDescriptorIds").alias("__sid"))
              .join(subject_codes, F.col("__sid") == F.col("DescriptorId"), "inner")
              .select("EducationOrganizationId", "RequisitionNumber", "Subject").distinct()
              .join(posting_years, ["EducationOrganizationId", "RequisitionNumber"], "inner")
              .select(F.col("EducationOrganizationId").alias("SchoolId"), "RequisitionNumber", "Subject",
                      "SchoolYearStart"))
    posting_counts = (posted.groupBy("SchoolId", "Subject", "SchoolYearStart")
                      .agg(F.count(F.lit(1)).alias("Postings")))
    keys = ["SchoolId", "Subject", "SchoolYearStart"]
    return (staff_counts.join(posting_counts, keys, "full")
            .select(*keys, F.coalesce("StaffCount", F.lit(0)).alias("StaffCount"),
                    F.coalesce("Postings", F.lit(0)).alias("Postings")))


# Jobs over one extract folder -------------------------------------------------

def _job(builder):
    def job(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
        return builder(Context(spark, sf_dir, as_of))
    job.__name__ = builder.__name__.removeprefix("build_")
    job.__doc__ = builder.__doc__
    return job


staff_headcount_by_campus_year = _job(build_staff_headcount_by_campus_year)
staff_headcount_rollup = _job(build_staff_headcount_rollup)
new_hires_by_campus_year = _job(build_new_hires_by_campus_year)
near_retirement_by_district = _job(build_near_retirement_by_district)
classification_mix_by_district = _job(build_classification_mix_by_district)
age_band_distribution = _job(build_age_band_distribution)
experience_profile_by_campus = _job(build_experience_profile_by_campus)
credential_mix_by_campus = _job(build_credential_mix_by_campus)
retention_rates_by_campus = _job(build_retention_rates_by_campus)
retention_rates_by_district = _job(build_retention_rates_by_district)
top_turnover_schools = _job(build_top_turnover_schools)
staff_mobility_matrix = _job(build_staff_mobility_matrix)
school_transfer_flows = _job(build_school_transfer_flows)
cohort_survival = _job(build_cohort_survival)
staff_tenure_spans = _job(build_staff_tenure_spans)
staff_history = _job(build_staff_history)
retirement_wave_forecast = _job(build_retirement_wave_forecast)
credential_expiry_by_district = _job(build_credential_expiry_by_district)
approx_distinct_staff_by_district_year = _job(build_approx_distinct_staff_by_district_year)
approx_experience_quantiles = _job(build_approx_experience_quantiles)
school_year_summary = _job(build_school_year_summary)
district_scorecard = _job(build_district_scorecard)
race_representation_gap = _job(build_race_representation_gap)
subject_coverage_gap = _job(build_subject_coverage_gap)
