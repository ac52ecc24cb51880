"""The nearest schools with teachers of the subjects that open postings ask for.

Places are points on the unit sphere, put into cubes at several sizes, each half as wide
as the one before. For every place, the smallest cube around it that holds more than k
schools with the subject bounds the distance of the k-th nearest. All schools within that
bound lie in the next larger cube or its neighbours, and only those are compared.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffscope.operators.dimensions import codes
from staffscope.plans.context import Context
from staffscope.plans.expansions import POSTING_KEY
from staffscope.plans.point_in_time import build_staff_roster_on_date
from staffscope.plans.vacancy_reports import build_open_positions_as_of

EARTH_KM = 6371.0
# Cubes are 2 / 2^level wide on a sphere of radius 1; the smallest measure about 0.8 km.
LEVELS = 14
DECIMAL = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"


def places(addresses: DataFrame, descriptor: DataFrame) -> DataFrame:
    """(OrganizationId, x, y, z) of physical addresses with valid coordinates."""
    def degrees(name: str) -> Column:
        return F.regexp_extract(name, DECIMAL, 1).try_cast("double")

    lat, lon = F.radians("lat"), F.radians("lon")
    return (addresses.join(codes(descriptor, "CodeValue", "kind").where("kind = 'Physical'"),
                           F.col("AddressTypeDescriptorId") == F.col("DescriptorId"), "left_semi")
            .select(F.col("EducationOrganizationId").alias("OrganizationId"), degrees("Latitude").alias("lat"), degrees("Longitude").alias("lon"))
            .where("lat between -90 and 90 and lon between -180 and 180")
            .select("OrganizationId", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
            .distinct())


def _cube(level: Column, *moves: Column) -> list[Column]:
    """The cube of (x, y, z) at a level, moved by whole cubes."""
    moves = moves or (F.lit(0),) * 3
    return [(F.floor(F.col(axis) * F.pow(F.lit(2.0), level - 1)) + move).alias(f"c{axis}") for axis, move in zip("xyz", moves, strict=True)]


def nearest_schools(wanted: DataFrame, staffed: DataFrame, located: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest ``staffed`` (SchoolId, Subject, Teachers) of each ``wanted`` (OrganizationId, Subject).

    Distances run between the closest of the ``located`` places of both; an organization is
    not its own neighbour. Returns OrganizationId, Subject, Rank, SchoolId, Teachers, DistanceKm.
    """
    cube = ["Subject", "level", "cx", "cy", "cz"]
    at_levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    schools = (staffed.join(located.withColumnRenamed("OrganizationId", "SchoolId"), "SchoolId")
               .select("*", at_levels).select("*", *_cube(F.col("level"))))
    seekers = wanted.join(located, "OrganizationId")
    # A school counts once per level, at one of its places, so the counts never exceed the schools there.
    crowded = (schools.groupBy("Subject", "level", "SchoolId").agg(F.min(F.struct("cx", "cy", "cz")).alias("c"))
               .groupBy("Subject", "level", "c.cx", "c.cy", "c.cz").agg(F.count(F.lit(1)).alias("schools")).where(F.col("schools") > k))
    place = ["OrganizationId", "Subject", "x", "y", "z"]
    reach = (seekers.select("*", at_levels).select("*", *_cube(F.col("level"))).join(crowded, cube, "left")
             .groupBy(*place).agg(F.greatest(F.max(F.when(F.col("schools").isNotNull(), F.col("level"))) - 1, F.lit(0)).alias("level")))
    for axis in "xyz":
        reach = reach.withColumn(f"d{axis}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    reach = reach.select(*place, "level", *_cube(F.col("level"), F.col("dx"), F.col("dy"), F.col("dz")))
    there = schools.select(*cube, "SchoolId", "Teachers", *[F.col(axis).alias(f"to_{axis}") for axis in "xyz"])
    chord = F.sqrt(sum(((F.col(axis) - F.col(f"to_{axis}")) ** 2 for axis in "xyz"), F.lit(0.0)))
    pairs = (reach.join(there, cube).where("SchoolId != OrganizationId")
             .groupBy("OrganizationId", "Subject", "SchoolId", "Teachers").agg(F.min(chord).alias("chord"))
             .withColumn("DistanceKm", F.round(2 * EARTH_KM * F.asin(F.least(F.col("chord") / 2, F.lit(1.0))), 3)))
    nearest = Window.partitionBy("OrganizationId", "Subject").orderBy("DistanceKm", "SchoolId")
    return (pairs.withColumn("Rank", F.row_number().over(nearest)).where(F.col("Rank") <= k)
            .select("OrganizationId", "Subject", "Rank", "SchoolId", "Teachers", "DistanceKm"))


def nearest_staffed_schools(spark: SparkSession, sf_dir: str, on_date: date | None = None, k: int = 5) -> DataFrame:
    """For every open posting and subject it lists, the k nearest schools with teachers of the subject.

    Postings of one organization share a search. Organizations without a valid place are
    left out on both sides.
    """
    ctx = Context(spark, sf_dir)
    subjects = codes(ctx.table("descriptor"), "CodeValue", "Subject")
    postings = (build_open_positions_as_of(ctx, on_date).select(*POSTING_KEY)
                .join(ctx.current("open_position").select(*POSTING_KEY, F.explode("AcademicSubjectDescriptorIds").alias("DescriptorId")), POSTING_KEY)
                .join(subjects, "DescriptorId").select(F.col("EducationOrganizationId").alias("OrganizationId"), "RequisitionNumber", "Subject").distinct())
    schools = ctx.table("edorg").where("OrganizationKind = 'School'").select(F.col("EducationOrganizationId").alias("SchoolId"))
    present = build_staff_roster_on_date(ctx, on_date).select("StaffUSI", F.col("EducationOrganizationId").alias("SchoolId")).distinct()
    staffed = (ctx.table("staff_subject").join(subjects, F.col("AcademicSubjectDescriptorId") == F.col("DescriptorId"))
               .select("StaffUSI", "SchoolId", "Subject").distinct().join(present, ["StaffUSI", "SchoolId"]).join(schools, "SchoolId", "left_semi")
               .groupBy("SchoolId", "Subject").agg(F.count(F.lit(1)).alias("Teachers")))
    found = nearest_schools(postings.select("OrganizationId", "Subject").distinct(), staffed, places(ctx.table("edorg_address"), ctx.table("descriptor")), k)
    return postings.join(found, ["OrganizationId", "Subject"]).select(
        F.col("OrganizationId").alias("EducationOrganizationId"), "RequisitionNumber", "Subject", "Rank", "SchoolId", "Teachers", "DistanceKm")
