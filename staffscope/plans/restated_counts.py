"""Staff counts as they were known at the time, against what is known now.

Two time axes meet here: when an assignment was in force, and when that was recorded.
Each change of the log is the known state from its recording to the next change of the
same assignment. Cut with the assignment's own dates, this gives one span of days, and
only the month ends inside it are expanded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.plans.expansions import ASSIGNMENT_KEY

MONTHS_SHOWN = 24


def _at_month_ends(rows: DataFrame, first: Column, last: Column, from_month: date, to_month: date) -> DataFrame:
    """``rows`` once per ``Month`` whose last day lies from ``first`` to ``last``."""
    begin = F.greatest(F.trunc(first, "month"), F.lit(from_month))
    end = F.least(F.trunc(F.date_add(last, 1), "month") - F.expr("interval 1 month"), F.lit(to_month)).cast("date")
    spans = rows.select("*", begin.alias("__begin"), end.alias("__end")).where("__begin <= __end")
    return spans.withColumn("Month", F.explode(F.expr("sequence(__begin, __end, interval 1 month)"))).drop("__begin", "__end")


def restated_counts(log: DataFrame, from_month: date, to_month: date) -> DataFrame:
    """Per organization and month: staff in force on its last day by the states then and now."""
    order = Window.partitionBy(*ASSIGNMENT_KEY).orderBy("RecordedAt", "ChangeId")
    far = F.lit(date(9000, 1, 1))
    states = (log.withColumn("Replaced", F.to_date(F.lead("RecordedAt").over(order))).where("ChangeKind != 'Deleted'")
              .select("EducationOrganizationId", "StaffUSI", "BeginDate", F.coalesce("EndDate", far).alias("EndDate"),
                      F.to_date("RecordedAt").alias("Recorded"), "Replaced"))
    then = _at_month_ends(states, F.greatest("BeginDate", "Recorded"), F.least("EndDate", F.date_sub(F.coalesce("Replaced", far), 1)), from_month, to_month)
    now = _at_month_ends(states.where("Replaced is null"), F.col("BeginDate"), F.col("EndDate"), from_month, to_month)
    people = (then.withColumn("Then", F.lit(1)).withColumn("Now", F.lit(0)).unionByName(now.withColumn("Then", F.lit(0)).withColumn("Now", F.lit(1)))
              .groupBy("EducationOrganizationId", "Month", "StaffUSI").agg(F.max("Then").alias("Then"), F.max("Now").alias("Now")))
    return people.groupBy("EducationOrganizationId", "Month").agg(
        F.sum("Then").alias("ThenKnown"), F.sum("Now").alias("NowKnown"),
        F.count(F.when(F.col("Now") > F.col("Then"), 1)).alias("AddedLater"), F.count(F.when(F.col("Now") < F.col("Then"), 1)).alias("RemovedLater"))


def staff_counts_as_then_known(spark: SparkSession, sf_dir: str, from_month: date | None = None, to_month: date | None = None) -> DataFrame:
    """Staff per organization at each month's end, by what was recorded then and by what is recorded now.

    Months are named by their first days. By default the last one is the latest month that
    had ended when the log was last written to, and the first one lies 23 months before it.
    """
    log = spark.read.parquet(f"{sf_dir}/staff_assignment_log.parquet")
    if to_month is None:
        latest = log.agg(F.add_months(F.trunc(F.date_add(F.to_date(F.max("RecordedAt")), 1), "month"), -1).alias("month")).first().month
        to_month = latest or date.today().replace(day=1)
    if from_month is None:
        months = to_month.year * 12 + to_month.month - MONTHS_SHOWN
        from_month = date(months // 12, months % 12 + 1, 1)
    return restated_counts(log, from_month, to_month)
