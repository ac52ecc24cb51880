"""Staff that districts have in common, from stored yearly summaries.

A summary is a Theta sketch of the people who worked for a district in a school year.
Sketches can be united and intersected, so any range of years is answered from a table of
one row per district and year, and the assignment history is read once per refresh.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.plans.context import Context
from staffscope.plans.expansions import build_staff_assignment_years
from staffscope.sources.store import TableStore, default_store_root

# Sketches keep up to 2^14 people as they are, and estimate more with a standard error of 0.8%.
SKETCH_SIZE = 14
SUMMARIES = "staff_of_district_years"


def summarize_district_years(spark: SparkSession, sf_dir: str, as_of: date | None = None, target: str | None = None) -> DataFrame:
    """Write and return the summaries: LEAId, SchoolYearStart, Staff (a sketch).

    They become the next version of the table ``staff_of_district_years`` in ``target``.
    """
    ctx = Context(spark, sf_dir, as_of)
    districts = ctx.org_dim.select("EducationOrganizationId", "LEAId")
    store = TableStore(spark, target or default_store_root(spark, sf_dir, "summaries"))
    years = build_staff_assignment_years(ctx).select("EducationOrganizationId", "SchoolYearStart", "StaffUSI")
    path = store.write(SUMMARIES, years.join(districts, "EducationOrganizationId").groupBy("LEAId", "SchoolYearStart")
                       .agg(F.theta_sketch_agg("StaffUSI", SKETCH_SIZE).alias("Staff")))
    return spark.read.parquet(path)


def staff_overlap(summaries: DataFrame, from_year: int | None = None, to_year: int | None = None) -> DataFrame:
    """Estimated staff of every two districts and of both, over school years ``from_year`` to ``to_year``.

    Years left out mean no bound. Every two districts with staff in these years give a row,
    the smaller LEAId first.
    """
    year = F.col("SchoolYearStart")
    chosen = summaries.where((year >= from_year if from_year is not None else F.lit(True)) & (year <= to_year if to_year is not None else F.lit(True)))
    staff = chosen.groupBy("LEAId").agg(F.theta_union_agg("Staff", SKETCH_SIZE).alias("Staff"))
    # Each district meets the ids of those after it, eight bytes each, and then their sketches.
    ids = chosen.agg(F.collect_set("LEAId").alias("ids")).first().ids
    others = F.explode(F.filter(F.from_json(F.lit(json.dumps(ids)), "array<bigint>"), lambda other: other > F.col("LEAId")))
    return (staff.select(F.col("LEAId").alias("LEAId_a"), F.col("Staff").alias("a"), others.alias("LEAId_b"))
            .join(staff.select(F.col("LEAId").alias("LEAId_b"), F.col("Staff").alias("b")), "LEAId_b")
            .select("LEAId_a", "LEAId_b", F.theta_sketch_estimate("a").alias("ApproxStaff_a"), F.theta_sketch_estimate("b").alias("ApproxStaff_b"),
                    F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("ApproxBoth")))


def district_staff_overlap(spark: SparkSession, sf_dir: str, as_of: date | None = None, from_year: int | None = None,
                           to_year: int | None = None, target: str | None = None) -> DataFrame:
    """Refresh the yearly summaries and estimate how many staff any two districts had in common."""
    return staff_overlap(summarize_district_years(spark, sf_dir, as_of, target), from_year, to_year)
