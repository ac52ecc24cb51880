"""Data-quality audits of the raw extracts.

Each audit states one rule family over whole tables: invalid date ranges,
ids pointing nowhere, codes from the wrong family, overlapping or repeated
assignments, probable duplicate people, late changes and version histories.
Checks over many columns are unioned into one long table first, so a
single join and a single aggregation serve them all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year
from staffscope.functions.text import normalize_name
from staffscope.operators.graph import connected_components
from staffscope.operators.intervals import merge_spans
from staffscope.operators.versions import current_versions, version_history
from staffscope.plans.context import Context
from staffscope.plans.expansions import ASSIGNMENT_KEY, ENROLLMENT_KEY, POSTING_KEY
from staffscope.sources.schemas import FACT_TABLES
from staffscope.sources.views import publish_table

# Columns holding person, organization and code ids, with the id set they must point into.
REFERENCE_CHECKS = [
    ("staff_race", "StaffUSI", "staff"),
    ("staff_assignment", "StaffUSI", "staff"),
    ("staff_subject", "StaffUSI", "staff"),
    ("staff_credential", "StaffUSI", "staff"),
    ("enrollment", "StudentUSI", "student"),
    ("student_race", "StudentUSI", "student"),
    ("edorg", "LocalEducationAgencyId", "edorg"),
    ("staff_assignment", "EducationOrganizationId", "edorg"),
    ("staff_subject", "SchoolId", "edorg"),
    ("enrollment", "SchoolId", "edorg"),
    ("student_race", "EducationOrganizationId", "edorg"),
    ("open_position", "EducationOrganizationId", "edorg"),
    ("staff_race", "RaceDescriptorId", "descriptor"),
    ("staff_assignment", "StaffClassificationDescriptorId", "descriptor"),
    ("staff_subject", "AcademicSubjectDescriptorId", "descriptor"),
    ("staff_credential", "TeachingCredentialDescriptorId", "descriptor"),
    ("enrollment", "EntryGradeLevelDescriptorId", "descriptor"),
    ("student_race", "RaceDescriptorId", "descriptor"),
    ("open_position", "StaffClassificationDescriptorId", "descriptor"),
    ("open_position", "PostingResultDescriptorId", "descriptor"),
]

TARGET_IDS = {"staff": "StaffUSI", "student": "StudentUSI", "edorg": "EducationOrganizationId",
              "descriptor": "DescriptorId"}

# Coded columns and the code family (Namespace suffix without 'Descriptor') each must use.
CODE_FAMILIES = [
    ("edorg", "SchoolCategoryDescriptorIds", "SchoolCategory", True),
    ("edorg_address", "AddressTypeDescriptorId", "AddressType", False),
    ("staff_race", "RaceDescriptorId", "Race", False),
    ("staff_assignment", "StaffClassificationDescriptorId", "StaffClassification", False),
    ("staff_subject", "AcademicSubjectDescriptorId", "AcademicSubject", False),
    ("staff_credential", "TeachingCredentialDescriptorId", "TeachingCredential", False),
    ("enrollment", "EntryGradeLevelDescriptorId", "GradeLevel", False),
    ("student_race", "RaceDescriptorId", "Race", False),
    ("open_position", "StaffClassificationDescriptorId", "StaffClassification", False),
    ("open_position", "PostingResultDescriptorId", "PostingResult", False),
    ("open_position", "AcademicSubjectDescriptorIds", "AcademicSubject", True),
]


def _rows(ctx: Context, table: str) -> DataFrame:
    """Fact tables as current rows, the others as distinct rows."""
    return ctx.current(table) if table in FACT_TABLES else ctx.distinct(table)


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def build_quarantine_invalid_rows(ctx: Context) -> DataFrame:
    """Current fact rows breaking a validity rule, one row per row and rule."""
    def rule(df, table, key, begin, end, name, cond, begin_value=True):
        return df.where(cond).select(
            F.lit(table).alias("source_table"), _key_text(key).alias("row_key"), F.lit(name).alias("rule"),
            (F.col(begin) if begin_value else F.lit(None).cast("date")).alias("begin_value"),
            F.col(end).alias("end_value"))
    a = ctx.current("staff_assignment")
    e = ctx.current("enrollment")
    p = ctx.current("open_position")
    parts = [
        rule(a, "staff_assignment", ASSIGNMENT_KEY, "BeginDate", "EndDate", "end_before_begin",
             F.col("EndDate") < F.col("BeginDate")),
        rule(e, "enrollment", ENROLLMENT_KEY, "EntryDate", "ExitWithdrawDate", "end_before_begin",
             F.col("ExitWithdrawDate") < F.col("EntryDate")),
        rule(p, "open_position", POSTING_KEY, "DatePosted", "DatePostingRemoved", "end_before_begin",
             F.col("DatePostingRemoved") < F.col("DatePosted")),
        rule(p, "open_position", POSTING_KEY, "DatePosted", "DatePostingRemoved", "missing_posted_date",
             F.col("DatePosted").isNull(), begin_value=False),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _checked_values(ctx: Context, checks: list[tuple], value) -> DataFrame:
    """One long table of (table_name, column_name, tag, value) over all checked columns.

    ``checks`` holds (table, column, tag, ...) entries. Each table is read
    once: its checked columns become an array of structs that is exploded in
    the scanning task, so a table with several checked columns costs one scan
    and one current-version shuffle, not one per column.
    """
    by_table: dict[str, list[tuple]] = {}
    for check in checks:
        by_table.setdefault(check[0], []).append(check)
    parts = []
    for table, table_checks in by_table.items():
        cells = [F.struct(F.lit(column).alias("column_name"), F.lit(tag).alias("__tag"),
                          value(column, *rest).alias("__values"))
                 for _, column, tag, *rest in table_checks]
        parts.append(_rows(ctx, table)
                     .select(F.lit(table).alias("table_name"), F.inline(F.array(*cells)))
                     .select("table_name", "column_name", "__tag", F.explode("__values").alias("__id")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_referential_integrity_report(ctx: Context) -> DataFrame:
    """Per table and id column: rows checked, orphan rows and orphan values."""
    checks = (_checked_values(ctx, REFERENCE_CHECKS, lambda column: F.array(F.col(column).cast("bigint")))
              .where(F.col("__id").isNotNull())
              .withColumnRenamed("__tag", "__target"))
    known = None
    for target, column in TARGET_IDS.items():
        part = ctx.table(target).select(F.lit(target).alias("__target"), F.col(column).alias("__id"),
                                        F.lit(True).alias("__known")).distinct()
        known = part if known is None else known.unionByName(part)
    # Counted before the join: a code that most rows use is one row from here on.
    counted = checks.groupBy("table_name", "column_name", "__target", "__id").agg(F.count(F.lit(1)).alias("__rows"))
    flagged = counted.join(known, ["__target", "__id"], "left")
    orphan = F.col("__known").isNull()
    result = (flagged.groupBy("table_name", "column_name")
              .agg(F.sum("__rows").alias("rows_checked"),
                   F.sum(F.when(orphan, F.col("__rows"))).alias("orphan_rows"),
                   F.count(F.when(orphan, True)).alias("orphan_values")))
    # Columns with no non-NULL value still get a row.
    every = ctx.spark.createDataFrame([(t, c) for t, c, _ in REFERENCE_CHECKS], "table_name string, column_name string")
    return (every.join(result, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["rows_checked", "orphan_rows", "orphan_values"]]))


def build_descriptor_decode_audit(ctx: Context) -> DataFrame:
    """Coded values missing from the code dictionary or from another code family."""
    uses = (_checked_values(ctx, CODE_FAMILIES,
                            lambda column, is_list: F.col(column) if is_list else F.array(F.col(column)))
            .where(F.col("__id").isNotNull())
            .select("table_name", "column_name", F.col("__tag").alias("__family"),
                    F.col("__id").cast("bigint").alias("DescriptorId")))
    namespaces = ctx.table("descriptor").select("DescriptorId", "Namespace")
    checked = uses.join(namespaces, "DescriptorId", "left")
    fits = F.col("Namespace").isNotNull() & F.col("Namespace").endswith(F.concat(F.col("__family"), F.lit("Descriptor")))
    return (checked.where(~fits)
            .withColumn("problem", F.when(F.col("Namespace").isNull(), "unknown").otherwise("wrong_family"))
            .groupBy("table_name", "column_name", "DescriptorId", "problem")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("table_name", "column_name", "DescriptorId", "problem", "row_count"))


def build_overlapping_assignments(ctx: Context) -> DataFrame:
    """Pairs of a person's current assignments at different organizations with overlapping dates.

    Two ranges overlap exactly when the one beginning later begins inside the
    other, so every pair is found once, on the day the overlap starts. Each
    assignment is offered as the later side only in the calendar year it
    begins, and as the earlier side in every year from its begin to its end
    (an open end stops at the person's latest begin, after which no partner
    can start). Joining on (person, year) compares an assignment only with
    the assignments of that person running in the year it begins, instead of
    with every assignment of the person, so a person with a long history does
    not produce a quadratic candidate list.
    """
    far = F.to_date(F.lit("9999-12-31"))
    cur = (ctx.current("staff_assignment")
           .where(F.col("EndDate").isNull() | (F.col("EndDate") >= F.col("BeginDate")))
           .select("StaffUSI", "EducationOrganizationId", "StaffClassificationDescriptorId", "BeginDate", "EndDate"))
    last_begin = cur.groupBy("StaffUSI").agg(F.max("BeginDate").alias("__last_begin"))
    earlier = (cur.join(last_begin, "StaffUSI")
               .select("StaffUSI", F.col("EducationOrganizationId").alias("__org_e"),
                       F.col("StaffClassificationDescriptorId").alias("__class_e"),
                       F.col("BeginDate").alias("__begin_e"), F.col("EndDate").alias("__end_e"),
                       F.explode(F.sequence(
                           F.year("BeginDate"),
                           F.year(F.least(F.coalesce("EndDate", far), F.col("__last_begin"))))).alias("__year")))
    later = cur.select("StaffUSI", F.col("EducationOrganizationId").alias("__org_l"),
                       F.col("StaffClassificationDescriptorId").alias("__class_l"),
                       F.col("BeginDate").alias("__begin_l"), F.col("EndDate").alias("__end_l"),
                       F.year("BeginDate").alias("__year"))
    e_key = F.struct("__org_e", "__class_e")
    l_key = F.struct("__org_l", "__class_l")
    cond = ((F.col("__org_e") != F.col("__org_l"))
            & (F.col("__begin_l") <= F.coalesce("__end_e", far))
            & ((F.col("__begin_e") < F.col("__begin_l"))
               | ((F.col("__begin_e") == F.col("__begin_l")) & (e_key < l_key))))
    pairs = later.join(earlier, ["StaffUSI", "__year"]).where(cond)
    e_first = F.struct("__org_e", "__class_e", "__begin_e") < F.struct("__org_l", "__class_l", "__begin_l")

    def side(e_col, l_col):
        return F.when(e_first, F.col(e_col)).otherwise(F.col(l_col))

    end = F.least(F.coalesce("__end_e", far), F.coalesce("__end_l", far))
    return pairs.select(
        "StaffUSI",
        side("__org_e", "__org_l").alias("OrgA"), side("__class_e", "__class_l").alias("ClassA"),
        side("__begin_e", "__begin_l").alias("BeginA"),
        side("__org_l", "__org_e").alias("OrgB"), side("__class_l", "__class_e").alias("ClassB"),
        side("__begin_l", "__begin_e").alias("BeginB"),
        F.col("__begin_l").alias("OverlapStart"),
        F.when(end == far, F.lit(None).cast("date")).otherwise(end).alias("OverlapEnd"))


def build_repeated_assignment_starts(ctx: Context) -> DataFrame:
    """People with several current assignments beginning on the same day."""
    return (ctx.current("staff_assignment").groupBy("StaffUSI", "BeginDate")
            .agg(F.count(F.lit(1)).cast("int").alias("AssignmentCount"),
                 F.array_sort(F.collect_set("EducationOrganizationId")).alias("Organizations"))
            .where(F.col("AssignmentCount") > 1)
            .withColumn("SnapshotRowsPerYear", (F.col("AssignmentCount") * F.col("AssignmentCount")).cast("int")))


def _normalized_staff(ctx: Context) -> DataFrame:
    return ctx.memo("normalized_staff", lambda: ctx.table("staff").where(F.col("BirthDate").isNotNull()).select(
        "StaffUSI", normalize_name("FirstName").alias("NormFirst"),
        normalize_name("LastSurname").alias("NormLast"), "BirthDate"))


def build_staff_duplicate_candidates(ctx: Context) -> DataFrame:
    """Pairs of staff records with equal normalized names and equal birth dates."""
    people = _normalized_staff(ctx)
    other = people.select(F.col("StaffUSI").alias("StaffUSI_b"), "NormFirst", "NormLast", "BirthDate")
    return (people.withColumnRenamed("StaffUSI", "StaffUSI_a")
            .join(other, ["NormFirst", "NormLast", "BirthDate"], "inner")
            .where(F.col("StaffUSI_a") < F.col("StaffUSI_b"))
            .select("StaffUSI_a", "StaffUSI_b", "NormFirst", "NormLast", "BirthDate"))


def build_staff_identity_clusters(ctx: Context) -> DataFrame:
    """Clusters of staff ids linked by duplicate-name matches or shared credential identifiers.

    Every group of equal normalized names and birth date, and every shared
    credential identifier, links each member to the group's smallest id (a
    star). That connects the same records as linking every pair, with edges
    linear in the group size, so a very large group never turns into a
    quadratic pair list.
    """
    def star(members: DataFrame, group: list[str]) -> DataFrame:
        hubs = members.groupBy(*group).agg(F.min("StaffUSI").alias("__hub"))
        return (members.join(hubs, group).where(F.col("StaffUSI") != F.col("__hub"))
                .select(F.col("__hub").alias("src"), F.col("StaffUSI").alias("dst")))

    names = star(_normalized_staff(ctx), ["NormFirst", "NormLast", "BirthDate"])
    creds = ctx.distinct("staff_credential").select("CredentialIdentifier", "StaffUSI").distinct()
    shared = star(creds.where(F.col("CredentialIdentifier").isNotNull()), ["CredentialIdentifier"])
    edges = names.unionByName(shared).distinct()
    labels = connected_components(edges, "src", "dst")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("ClusterSize"))
    return (labels.join(sizes, "component").where(F.col("ClusterSize") >= 2)
            .select(F.col("vertex").alias("StaffUSI"), F.col("component").alias("ClusterId"), "ClusterSize"))


def build_late_change_audit(ctx: Context) -> DataFrame:
    """Changes recorded after the school year they concern had ended, per table and year."""
    s = ctx.settings

    def part(table, start, end):
        rows = ctx.distinct(table)
        event = F.coalesce(F.col(end), F.col(start))
        y = academic_year(event, s.school_year_month)
        year_end = F.make_date(y + 1, F.lit(6), F.lit(30))
        delay = F.datediff(F.to_date("LastModifiedDate"), year_end)
        return rows.select(F.lit(table).alias("source_table"), y.alias("SchoolYearStart"), delay.alias("__delay"))

    rows = part("staff_assignment", "BeginDate", "EndDate").unionByName(
        part("enrollment", "EntryDate", "ExitWithdrawDate"))
    late = F.col("__delay") > 0
    return (rows.groupBy("source_table", "SchoolYearStart")
            .agg(F.count(F.lit(1)).alias("Rows"), F.count(F.when(late, True)).alias("LateRows"),
                 F.max(F.when(late, F.col("__delay"))).cast("int").alias("MaxDelayDays")))


def build_assignment_change_history(ctx: Context) -> DataFrame:
    """Every distinct assignment version with the span during which it was current."""
    hist = version_history(ctx.table("staff_assignment"), "staff_assignment")
    return hist.select(*ASSIGNMENT_KEY, F.col("VersionNo").cast("int"), "EndDate", "PositionTitle",
                       "ValidFrom", "ValidTo", "IsCurrent")


def build_enrollment_spans_merged(ctx: Context) -> DataFrame:
    """Each student's overlapping or back-to-back enrollments at one school merged into spans."""
    cur = current_versions(ctx.table("enrollment"), "enrollment", together=["StudentUSI", "SchoolId"]).where(
        F.col("ExitWithdrawDate").isNull() | (F.col("ExitWithdrawDate") >= F.col("EntryDate")))
    return (merge_spans(cur, ["StudentUSI", "SchoolId"], "EntryDate", "ExitWithdrawDate", gap_days=1)
            .withColumnRenamed("Members", "Enrollments"))


def _job(builder):
    def job(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
        return builder(Context(spark, sf_dir, as_of))
    job.__name__ = builder.__name__.removeprefix("build_")
    job.__doc__ = builder.__doc__
    return job


def quarantine_invalid_rows(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Current fact rows breaking a validity rule, written as table quarantine_invalid_rows."""
    return publish_table(build_quarantine_invalid_rows(Context(spark, sf_dir)), "quarantine_invalid_rows", sf_dir, target)


def assignment_change_history(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Every assignment version with the span during which it was current, written as table assignment_change_history."""
    return publish_table(build_assignment_change_history(Context(spark, sf_dir)), "assignment_change_history", sf_dir, target)


referential_integrity_report = _job(build_referential_integrity_report)
descriptor_decode_audit = _job(build_descriptor_decode_audit)
overlapping_assignments = _job(build_overlapping_assignments)
repeated_assignment_starts = _job(build_repeated_assignment_starts)
staff_duplicate_candidates = _job(build_staff_duplicate_candidates)
staff_identity_clusters = _job(build_staff_identity_clusters)
late_change_audit = _job(build_late_change_audit)
enrollment_spans_merged = _job(build_enrollment_spans_merged)
