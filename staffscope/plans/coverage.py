"""Days on which teaching was not covered: by a credential, or by anyone at all.

Both reports work on intervals, never on single days: what a person or a school
holds is reduced to its distinct dates, one ordered window finds the free spans
between them, and only these are compared or counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.plans.context import Context
from staffscope.plans.expansions import ASSIGNMENT_KEY

FOREVER = date(9999, 12, 31)


def _teaching(ctx: Context) -> DataFrame:
    """Current assignments as teacher, without those that end before they begin."""
    teacher = ctx.table("descriptor").where("CodeValue = 'Teacher'").select(
        F.col("DescriptorId").alias("StaffClassificationDescriptorId"))
    return (ctx.current("staff_assignment").where("EndDate is null or EndDate >= BeginDate")
            .join(teacher, "StaffClassificationDescriptorId", "left_semi").select(*ASSIGNMENT_KEY, "EndDate"))


def _spans_without_credential(credentials: DataFrame) -> DataFrame:
    """(StaffUSI, FreeFrom, FreeTo) of everyone with a credential row; a null FreeFrom means since ever."""
    held = credentials.select("StaffUSI", "IssuanceDate", F.coalesce("ExpirationDate", F.lit(FOREVER)).alias("Until"))
    last = credentials.select("StaffUSI", F.lit(FOREVER).alias("IssuanceDate"), F.lit(FOREVER).alias("Until"))
    earlier = Window.partitionBy("StaffUSI").orderBy("IssuanceDate", "Until").rowsBetween(Window.unboundedPreceding, -1)
    return (held.where("Until >= IssuanceDate").unionByName(last).distinct()
            .select("StaffUSI", F.date_add(F.max("Until").over(earlier), 1).alias("FreeFrom"),
                    F.date_sub("IssuanceDate", 1).alias("FreeTo"))
            .where("FreeFrom is null or FreeFrom <= FreeTo"))


def credential_coverage_gaps(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Periods in which a teacher was assigned without any credential in force.

    An assignment covers the days from its begin to its end, or to ``as_of`` if
    that is earlier. One row per longest run of such days without a credential;
    ``HasCredential`` tells whether the person has any credential on record.
    """
    ctx = Context(spark, sf_dir, as_of)
    taught = (_teaching(ctx).withColumn("__until", F.least("EndDate", F.lit(ctx.as_of)))
              .where("BeginDate <= __until"))
    gaps = taught.join(_spans_without_credential(ctx.table("staff_credential")), "StaffUSI", "left")
    return (gaps.select(*ASSIGNMENT_KEY, F.greatest("BeginDate", "FreeFrom").alias("GapStart"),
                        F.least("__until", "FreeTo").alias("GapEnd"), F.col("FreeTo").isNotNull().alias("HasCredential"))
            .where("GapStart <= GapEnd")
            .select(*ASSIGNMENT_KEY, "GapStart", "GapEnd",
                    (F.datediff("GapEnd", "GapStart") + 1).alias("GapDays"), "HasCredential"))


def substitute_coverage_by_school(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Days per school and month on which a teacher had left and no other had begun since.

    A gap lasts from the day after an assignment's end to the day before the next
    begin at the school, or to ``as_of``. Days in several gaps count once.
    """
    ctx = Context(spark, sf_dir, as_of)
    schools = ctx.table("edorg").where("OrganizationKind = 'School'").select("EducationOrganizationId")
    taught = _teaching(ctx).join(schools, "EducationOrganizationId", "left_semi")
    begins = taught.select("EducationOrganizationId", F.col("BeginDate").alias("day"), F.lit(1).alias("begins"),
                           F.coalesce(F.col("EndDate") == F.col("BeginDate"), F.lit(False)).cast("int").alias("one_day"))
    ends = taught.where("EndDate is not null").select(
        "EducationOrganizationId", F.col("EndDate").alias("day"), F.lit(0).alias("begins"), F.lit(0).alias("one_day"))
    days = (begins.unionByName(ends).groupBy(F.col("EducationOrganizationId").alias("SchoolId"), "day")
            .agg(F.sum("begins").alias("begins"), F.sum("one_day").alias("one_day")))
    # A begin fills the gap of every other assignment that ends on its day, but not that of its own.
    opens = "begins = 0 or (begins = 1 and one_day = 1)"
    order = Window.partitionBy("SchoolId").orderBy("day")
    following = F.lead(F.when(F.col("begins") > 0, F.date_sub("day", 1)).otherwise(F.col("day"))).over(order)
    gaps = (days.withColumn("last", F.least(following, F.lit(ctx.as_of))).where(opens)
            .select("SchoolId", F.date_add("day", 1).alias("first"), "last").where("first <= last"))
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    covered = F.datediff(F.least("last", F.last_day("Month")), F.greatest("first", "Month")) + 1
    return (gaps.withColumn("Month", month).groupBy("SchoolId", "Month")
            .agg(F.sum(covered).cast("int").alias("UncoveredDays")))
