"""The four dashboard snapshots.

* staff_years: one row per current assignment per school year (30 columns),
  enriched with person, race, subject, credential, organization, location and
  school-category attributes, and a retention status.
* student_years: one row per current enrollment per school year (14 columns).
* vacancy_months: one row per current posting, subject, school category and
  academic month vacant (15 columns).
* population_demographics: distinct roster of open-enrollment students and
  all staff per campus, district, school year and race label.

Plan shape. The row multiplications the snapshots define (the join-back of
intervals that start on the same day, bridge tables) are applied at the
interval level, before the yearly or monthly explode, so shuffles move
intervals rather than interval-years. Per-person attributes are joined on the
person key; organization attributes come from one small organization profile,
broadcast when adaptive execution measures it under the broadcast threshold.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year, school_year_label
from staffscope.functions.labels import (
    default_label,
    district_fallback,
    exit_year,
    near_retirement_flag,
    new_hire_flag,
    open_position_key,
)
from staffscope.operators.dimensions import codes, collapse_staff_race, collapse_student_race, decode_descriptor
from staffscope.operators.expand import expand_years
from staffscope.operators.filters import active_enrollment_filter
from staffscope.operators.retention import places_by_year, status_of
from staffscope.operators.sets import distinct_roster, project_tagged, union_populations
from staffscope.plans.context import Context
from staffscope.plans.expansions import (
    expand_posting_months,
    staff_year_bounds,
    student_year_bounds,
)
from staffscope.sources.views import publish_table

STAFF_YEARS_COLUMNS = [
    "TeacherID", "SchoolYear", "SchoolYearStart", "SchoolYearEnd", "RetainedSchoolYear",
    "RetainedSchoolYearStart", "BeginDate", "EducationOrganizationId", "EndDate", "nonRetentionYear",
    "StaffAssignmentType", "AssignmentSubjectCategory", "CredentialType", "Campus", "SchoolId",
    "SchoolLat", "SchoolLong", "SchoolSegment", "District", "LEAId", "LeaLat", "LeaLong",
    "RaceEthnic", "FirstName", "LastSurname", "YearsOfPriorTeachingExperience", "BirthDate",
    "NewHire", "NearRetirement", "RetentionStatus",
]

STUDENT_YEARS_COLUMNS = [
    "StudentID", "SchoolYear", "SchoolYearStart", "SchoolYearEnd", "StudentUSI", "FirstName",
    "LastSurname", "EntryDate", "ExitWithdrawDate", "Campus", "SchoolId", "District", "LEAId",
    "RaceEthnic",
]

VACANCY_MONTHS_COLUMNS = [
    "EducationOrganizationId", "DatePosted", "DatePostingRemoved", "RequisitionNumber",
    "isPositionOpen", "AssignmentCategory", "Segment", "AssignmentType", "Campus", "SchoolId",
    "District", "LEAId", "SchoolYear", "Session", "LastRefreshed",
]

DEMOGRAPHICS_COLUMNS = ["ID", "Campus", "District", "SchoolYear", "RaceEthnic", "TypeOf"]


# Organization attributes ------------------------------------------------------

def org_names(ctx: Context) -> DataFrame:
    """Per organization: campus, school id, district with and without fallback, category ids."""
    def build():
        return ctx.org_dim.select(
            "EducationOrganizationId",
            F.col("Campus"),
            F.col("EducationOrganizationId").alias("SchoolId"),
            "District", "LEAId", "ParentDistrict", "ParentLEAId", "LocalEducationAgencyId",
        ).join(ctx.table("edorg").select("EducationOrganizationId", "SchoolCategoryDescriptorIds"),
               "EducationOrganizationId", "left")
    return ctx.memo("org_names", build)


def staff_org_profile(ctx: Context) -> DataFrame:
    """Organization rows for the staff snapshot: one per segment x own address x
    parent address x own address, each factor at least one (NULLs when absent).

    Keyed by every organization id found in edorg or edorg_address.
    """
    def build():
        s = ctx.settings
        addr = ctx.distinct("edorg_address").select("EducationOrganizationId", "Latitude", "Longitude")
        names = org_names(ctx)
        ids = (ctx.table("edorg").select("EducationOrganizationId")
               .unionByName(addr.select("EducationOrganizationId")).distinct())
        base = ids.join(names, "EducationOrganizationId", "left")
        seg = codes(ctx.table("descriptor"), "CodeValue", "__seg").withColumnRenamed("DescriptorId", "__segid")
        with_seg = (base.withColumn("__cat", F.explode_outer("SchoolCategoryDescriptorIds"))
                    .join(seg, F.col("__cat") == F.col("__segid"), "left")
                    .withColumn("SchoolSegment", F.coalesce("__seg", F.lit(s.district_segment))))
        own = addr.select(F.col("EducationOrganizationId").alias("__o1"),
                          F.col("Latitude").alias("SchoolLat"), F.col("Longitude").alias("SchoolLong"))
        parent = addr.select(F.col("EducationOrganizationId").alias("__p"),
                             F.col("Latitude").alias("__plat"), F.col("Longitude").alias("__plong"))
        own2 = addr.select(F.col("EducationOrganizationId").alias("__o2"),
                           F.col("Latitude").alias("__olat"), F.col("Longitude").alias("__olong"))
        return (
            with_seg
            .join(own, F.col("EducationOrganizationId") == F.col("__o1"), "left")
            .join(parent, F.col("LocalEducationAgencyId") == F.col("__p"), "left")
            .join(own2, F.col("SchoolId") == F.col("__o2"), "left")
            .select(
                "EducationOrganizationId", "Campus", "SchoolId", "SchoolLat", "SchoolLong",
                "SchoolSegment", "District", "LEAId",
                district_fallback("__plat", "__olat").alias("LeaLat"),
                district_fallback("__plong", "__olong").alias("LeaLong"),
            )
        )
    return ctx.memo("staff_org_profile", build)


# Staff ------------------------------------------------------------------------

def _staff_pairs(ctx: Context) -> DataFrame:
    """Current assignments joined back to every current assignment of the same
    person starting the same day; the year bounds come from the first side,
    the details from the second."""
    cur = ctx.current("staff_assignment")
    bounds = staff_year_bounds(cur.select("StaffUSI", "BeginDate", "EndDate"), ctx).drop("EndDate")
    details = cur.select("StaffUSI", "BeginDate", "EducationOrganizationId",
                         "StaffClassificationDescriptorId", "EndDate")
    return bounds.join(details, ["StaffUSI", "BeginDate"], "inner")


def _staff_race(ctx: Context) -> DataFrame:
    return collapse_staff_race(ctx.distinct("staff_race"), ctx.table("descriptor"),
                               ctx.settings).select("StaffUSI", "RaceEthnic")


def _expand_staff(ctx: Context, df: DataFrame) -> DataFrame:
    s = ctx.settings
    return expand_years(df, F.col("__first"), F.col("__last"), s.staff_max_offset, ctx.min_year)


def build_staff_years(ctx: Context, strict: bool = False) -> DataFrame:
    """Staff snapshot rows; ``strict`` fails on an exit with several rows the next year."""
    def build():
        s = ctx.settings
        desc = ctx.table("descriptor")
        staff = ctx.table("staff").select(
            "StaffUSI", "FirstName", "LastSurname", "YearsOfPriorTeachingExperience", "BirthDate",
            F.col("StaffUSI").alias("__staff_id"))
        # Subjects grouped per (staff, school): one row per join key, so the
        # join reuses the grouping's partitioning; rows multiply after the join.
        subjects = (ctx.table("staff_subject")
                    .groupBy(F.col("StaffUSI").alias("__sub_staff"), F.col("SchoolId").alias("__sub_school"))
                    .agg(F.collect_set("AcademicSubjectDescriptorId").alias("__subject_ids")))
        credentials = (ctx.distinct("staff_credential")
                       .join(codes(desc, "ShortDescription", "CredentialType"),
                             F.col("TeachingCredentialDescriptorId") == F.col("DescriptorId"), "left")
                       .select(F.col("StaffUSI").alias("__cred_staff"), "CredentialType"))
        # Next-year places come from the lean person-organization-year rows,
        # not from the bridge-multiplied ones.
        places = places_by_year(_staff_lean_years(ctx), "StaffUSI", "SchoolYearStart", "Campus", "District")
        # All joins run on intervals; expanding them into years is the last step.
        pairs = (
            _staff_pairs(ctx)
            .join(staff_org_profile(ctx), "EducationOrganizationId", "left")
            .join(staff, "StaffUSI", "left")
            .join(_staff_race(ctx), "StaffUSI", "left")
            .join(places, "StaffUSI", "left")
            .join(subjects, (F.col("StaffUSI") == F.col("__sub_staff"))
                  & (F.col("EducationOrganizationId") == F.col("__sub_school")), "left")
            .withColumn("__subject_id", F.explode_outer("__subject_ids"))
            .join(codes(desc, "CodeValue", "AssignmentSubjectCategory").withColumnRenamed("DescriptorId", "__sid"),
                  F.col("__subject_id") == F.col("__sid"), "left")
            .join(credentials, F.col("__staff_id") == F.col("__cred_staff"), "left")
        )
        pairs = decode_assignment_type(pairs, desc)
        years = _expand_staff(ctx, pairs)
        y = F.col("SchoolYearStart")
        rows = years.select(
            F.col("StaffUSI").alias("TeacherID"),
            school_year_label(y).alias("SchoolYear"),
            y,
            (y + 1).alias("SchoolYearEnd"),
            school_year_label(y + 1).alias("RetainedSchoolYear"),
            (y + 1).alias("RetainedSchoolYearStart"),
            "BeginDate", "EducationOrganizationId", "EndDate",
            exit_year("EndDate", y, s).alias("nonRetentionYear"),
            "StaffAssignmentType",
            default_label("AssignmentSubjectCategory", s.no_label).alias("AssignmentSubjectCategory"),
            default_label("CredentialType", s.no_label).alias("CredentialType"),
            "Campus", "SchoolId", "SchoolLat", "SchoolLong",
            default_label("SchoolSegment", s.district_segment).alias("SchoolSegment"),
            "District", "LEAId", "LeaLat", "LeaLong",
            default_label("RaceEthnic", s.no_label).alias("RaceEthnic"),
            "FirstName", "LastSurname", "YearsOfPriorTeachingExperience", "BirthDate",
            new_hire_flag("BeginDate", y, s).alias("NewHire"),
            near_retirement_flag("BirthDate", y, s).alias("NearRetirement"),
            F.try_element_at("__places", y).alias("__following"),
        )
        following = F.col("__following")
        status = status_of(following["__next_campuses"], following["__next_districts"], following["__next_rows"],
                           "TeacherID", "Campus", "District", "__exits", strict)
        classified = rows.withColumn("__exits", F.col("nonRetentionYear").isNotNull()).withColumn("RetentionStatus", status)
        return classified.select(*STAFF_YEARS_COLUMNS)
    return ctx.memo(f"staff_years:{strict}", build)


def decode_assignment_type(df: DataFrame, desc: DataFrame) -> DataFrame:
    """Adds StaffAssignmentType, the classification's CodeValue (NULL when unknown)."""
    return decode_descriptor(df, desc, "StaffClassificationDescriptorId", "StaffAssignmentType")


def _staff_lean_years(ctx: Context) -> DataFrame:
    """Distinct (StaffUSI, organization, year) of staff_years with campus, district and race.

    Bridge joins only repeat rows, so this is built from the join-back, the
    race label and organization names alone.
    """
    def build():
        s = ctx.settings
        names = org_names(ctx).select("EducationOrganizationId", "Campus", "District")
        pairs = _staff_pairs(ctx).select("StaffUSI", "EducationOrganizationId", "__first", "__last").distinct()
        years = _expand_staff(ctx, pairs).select("StaffUSI", "EducationOrganizationId", "SchoolYearStart").distinct()
        return (years.join(names, "EducationOrganizationId", "left")
                .join(_staff_race(ctx), "StaffUSI", "left")
                .withColumn("RaceEthnic", F.coalesce("RaceEthnic", F.lit(s.no_label))))
    return ctx.memo("staff_lean_years", build)


def staff_roster_rows(ctx: Context) -> DataFrame:
    """(ID, Campus, District, SchoolYear, RaceEthnic, TypeOf) rows of staff_years."""
    rows = _staff_lean_years(ctx).withColumn("SchoolYear", school_year_label("SchoolYearStart"))
    return project_tagged(rows, {"ID": "StaffUSI", "Campus": "Campus", "District": "District",
                                 "SchoolYear": "SchoolYear", "RaceEthnic": "RaceEthnic"}, "TypeOf", "Staff")


# Students -----------------------------------------------------------------------

def _student_pairs(ctx: Context) -> DataFrame:
    cur = ctx.current("enrollment")
    bounds = student_year_bounds(cur.select("StudentUSI", "EntryDate", "ExitWithdrawDate"), ctx) \
        .drop("ExitWithdrawDate")
    details = cur.select("StudentUSI", "EntryDate", "SchoolId", "ExitWithdrawDate")
    return bounds.join(details, ["StudentUSI", "EntryDate"], "inner")


def _student_orgs(ctx: Context) -> DataFrame:
    """Per school id: campus and the parent district without fallback."""
    return org_names(ctx).select(
        F.col("EducationOrganizationId").alias("__school"),
        "Campus", F.col("SchoolId").alias("__school_id"),
        F.col("ParentDistrict").alias("District"), F.col("ParentLEAId").alias("LEAId"))


def _student_race(ctx: Context) -> DataFrame:
    return collapse_student_race(ctx.distinct("student_race"), ctx.table("descriptor"), ctx.settings) \
        .select(F.col("StudentUSI").alias("__race_student"),
                F.col("EducationOrganizationId").alias("__race_org"), "RaceEthnic")


def _student_enriched_pairs(ctx: Context) -> DataFrame:
    race = _student_race(ctx)
    return (_student_pairs(ctx)
            .join(_student_orgs(ctx), F.col("SchoolId") == F.col("__school"), "left")
            .join(race, (F.col("StudentUSI") == F.col("__race_student"))
                  & (F.col("LEAId") == F.col("__race_org")), "left"))


def build_student_years(ctx: Context) -> DataFrame:
    def build():
        s = ctx.settings
        student = ctx.table("student").select(F.col("StudentUSI").alias("__stud"),
                                              F.col("StudentUSI").alias("StudentUSI_"),
                                              "FirstName", "LastSurname")
        pairs = _student_enriched_pairs(ctx).join(student, F.col("StudentUSI") == F.col("__stud"), "left")
        years = expand_years(pairs, F.col("__first"), F.col("__last"), s.student_max_offset, ctx.min_year)
        y = F.col("SchoolYearStart")
        return years.select(
            F.col("StudentUSI").alias("StudentID"),
            school_year_label(y).alias("SchoolYear"), y, (y + 1).alias("SchoolYearEnd"),
            F.col("StudentUSI_").alias("StudentUSI"), "FirstName", "LastSurname",
            "EntryDate", "ExitWithdrawDate",
            "Campus", F.col("__school_id").alias("SchoolId"), "District", "LEAId",
            F.coalesce("RaceEthnic", F.lit(s.no_label)).alias("RaceEthnic"),
        )
    return ctx.memo("student_years", build)


def student_roster_rows(ctx: Context) -> DataFrame:
    """Distinct roster rows of open-enrollment students from student_years."""
    s = ctx.settings
    pairs = active_enrollment_filter(_student_enriched_pairs(ctx))
    years = (expand_years(pairs, F.col("__first"), F.col("__last"), s.student_max_offset, ctx.min_year)
             .withColumn("SchoolYear", school_year_label("SchoolYearStart"))
             .withColumn("RaceEthnic", default_label("RaceEthnic", s.no_label)))
    return project_tagged(years, {"ID": "StudentUSI", "Campus": "Campus", "District": "District",
                                  "SchoolYear": "SchoolYear", "RaceEthnic": "RaceEthnic"}, "TypeOf", "Student")


def build_population_demographics(ctx: Context) -> DataFrame:
    return ctx.memo("population_demographics", lambda: distinct_roster(
        union_populations(student_roster_rows(ctx), staff_roster_rows(ctx)), DEMOGRAPHICS_COLUMNS))


# Vacancies ----------------------------------------------------------------------

def build_vacancy_months(ctx: Context) -> DataFrame:
    def build():
        s = ctx.settings
        desc = ctx.table("descriptor")
        names = org_names(ctx).select(
            F.col("EducationOrganizationId").alias("__org"), "Campus", "SchoolId", "District", "LEAId",
            F.col("SchoolCategoryDescriptorIds").alias("__cats"))
        cur = ctx.current("open_position")
        postings = (
            cur.join(names, F.col("EducationOrganizationId") == F.col("__org"), "left")
            .withColumn("__subject", F.explode_outer("AcademicSubjectDescriptorIds"))
            .withColumn("__cat", F.explode_outer("__cats"))
        )
        postings = decode_assignment_type(postings, desc).withColumnRenamed("StaffAssignmentType", "AssignmentType")
        subj = codes(desc, "CodeValue", "AssignmentCategory").withColumnRenamed("DescriptorId", "__sid")
        seg = codes(desc, "CodeValue", "Segment").withColumnRenamed("DescriptorId", "__gid")
        postings = (postings.join(subj, F.col("__subject") == F.col("__sid"), "left")
                    .join(seg, F.col("__cat") == F.col("__gid"), "left"))
        months = expand_posting_months(postings, s.hiring_year_month)
        return months.select(
            "EducationOrganizationId", "DatePosted", "DatePostingRemoved", "RequisitionNumber",
            open_position_key("DatePostingRemoved", "RequisitionNumber").alias("isPositionOpen"),
            default_label("AssignmentCategory", s.no_label).alias("AssignmentCategory"),
            default_label("Segment", s.district_segment).alias("Segment"),
            "AssignmentType", "Campus", "SchoolId",
            district_fallback("District", "Campus").alias("District"),
            district_fallback("LEAId", "SchoolId").alias("LEAId"),
            school_year_label(academic_year("DatePosted", s.hiring_year_month)).alias("SchoolYear"),
            "Session",
            F.col("LastModifiedDate").alias("LastRefreshed"),
        )
    return ctx.memo("vacancy_months", build)


# Jobs over one extract folder -------------------------------------------------

def staff_years(spark: SparkSession, sf_dir: str, as_of: date | None = None, strict: bool = False) -> DataFrame:
    """Staff snapshot: one row per current assignment per school year, 30 columns."""
    return build_staff_years(Context(spark, sf_dir, as_of), strict)


def student_years(spark: SparkSession, sf_dir: str, as_of: date | None = None, target: str | None = None) -> DataFrame:
    """Enrollment snapshot, published as table student_years: one row per current enrollment per school year."""
    return publish_table(build_student_years(Context(spark, sf_dir, as_of)), "student_years", sf_dir, target)


def vacancy_months(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Vacancy snapshot, published as table vacancy_months: one row per posting, subject, category and month vacant."""
    return publish_table(build_vacancy_months(Context(spark, sf_dir)), "vacancy_months", sf_dir, target)


def population_demographics(spark: SparkSession, sf_dir: str, as_of: date | None = None,
                            target: str | None = None) -> DataFrame:
    """Distinct roster of open-enrollment students and all staff, published as table population_demographics."""
    return publish_table(build_population_demographics(Context(spark, sf_dir, as_of)), "population_demographics", sf_dir, target)
