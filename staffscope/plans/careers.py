"""The sequences of jobs that staff pass through."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.operators.dimensions import codes
from staffscope.plans.context import Context


def career_paths(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """How many staff followed each sequence of classifications in full, and the days it took.

    A person's assignments are taken in the order of their begin; equal neighbours are one
    step. The days run from the first begin to that of the last step. An assignment that
    ends before it begins is left out.
    """
    ctx = Context(spark, sf_dir, as_of)
    held = (ctx.current("staff_assignment").where(F.col("BeginDate") <= F.lit(ctx.as_of)).where("EndDate is null or EndDate >= BeginDate")
            .select("StaffUSI", "BeginDate", F.col("StaffClassificationDescriptorId").alias("DescriptorId")).distinct()
            .join(codes(ctx.table("descriptor"), "CodeValue", "job"), "DescriptorId", "left")
            .withColumn("job", F.coalesce("job", F.lit("Unknown"))))
    order = Window.partitionBy("StaffUSI").orderBy("BeginDate", "DescriptorId")
    steps = held.withColumn("before", F.lag("job").over(order)).where("before is null or before != job")

    def by_order(value: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("BeginDate", "DescriptorId", "job"))), lambda step: step[value])

    careers = (steps.groupBy("StaffUSI").agg(by_order("job").alias("Path"), F.datediff(F.max("BeginDate"), F.min("BeginDate")).alias("days")))
    return careers.groupBy("Path").agg(F.count(F.lit(1)).alias("Staff"),
                                       F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("MedianDays"))
