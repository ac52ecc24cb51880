"""How long postings stay open, counting those that are open today correctly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.operators.dimensions import decode_descriptor
from staffscope.plans.context import Context


def survival_curve(durations: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, Days, AtRisk, Ended, StillOpenShare) by the product-limit estimate.

    ``durations`` has ``Days`` and whether the observation ``HasEnded`` then or was only
    followed that far. One row per group and number of days after which something ended.
    Observations are counted per day first, so a group's window holds one row per day.
    """
    days = durations.groupBy(*keys, "Days").agg(F.count(F.lit(1)).alias("Seen"), F.count(F.when(F.col("HasEnded"), 1)).alias("Ended"))
    group = Window.partitionBy(*keys)
    at_risk = days.withColumn("AtRisk", F.sum("Seen").over(group.orderBy(F.desc("Days")))).where("Ended > 0")
    share = F.product(1 - F.col("Ended") / F.col("AtRisk")).over(group.orderBy("Days"))
    return at_risk.select(*keys, "Days", "AtRisk", "Ended", share.alias("StillOpenShare"))


def vacancy_survival_curves(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Share of postings still open after each number of days, per district and kind of job.

    Postings open on the as-of day count for as long as they have been open, but never as
    ended. Those of unknown organizations or classifications form groups of their own.
    """
    ctx = Context(spark, sf_dir, as_of)
    districts = ctx.org_dim.select("EducationOrganizationId", "LEAId")
    posted = (ctx.current("open_position").where(F.col("DatePosted") <= F.lit(ctx.as_of))
              .where("DatePostingRemoved is null or DatePostingRemoved >= DatePosted")
              .join(districts, "EducationOrganizationId", "left"))
    posted = decode_descriptor(posted, ctx.table("descriptor"), "StaffClassificationDescriptorId", "AssignmentType")
    ended = F.coalesce(F.col("DatePostingRemoved") <= F.lit(ctx.as_of), F.lit(False))
    last = F.when(ended, F.col("DatePostingRemoved")).otherwise(F.lit(ctx.as_of))
    return survival_curve(posted.select("LEAId", "AssignmentType", F.datediff(last, "DatePosted").alias("Days"), ended.alias("HasEnded")),
                          ["LEAId", "AssignmentType"])
