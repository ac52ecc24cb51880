"""Dimensions: organizations, code decoding and race labels.

No join here carries a broadcast hint. The code dictionary is a fixed list
(tens of rows) and the organization dimension grows with the data; both are
left to Catalyst and adaptive execution, which broadcast a side only when its
size (from file statistics, then measured at run time) is under
``spark.sql.autoBroadcastJoinThreshold`` and fall back to a shuffle join
beyond that. The small dictionary is broadcast in practice, behind that check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.settings import DEFAULT, Settings


def codes(descriptor: DataFrame, field: str = "CodeValue", alias: str = "Label") -> DataFrame:
    """(DescriptorId, label) of the code dictionary, for a lookup join.

    Descriptor ids are unique, so the lookup never multiplies rows. The
    planner broadcasts it when its size is under the broadcast threshold.
    """
    return descriptor.select("DescriptorId", F.col(field).alias(alias))


def decode_descriptor(df: DataFrame, descriptor: DataFrame, id_col: str, out: str,
                      field: str = "CodeValue", default: str | None = None) -> DataFrame:
    """Left lookup of a code's text into column ``out``; unknown codes give ``default``."""
    lookup = codes(descriptor, field, out).withColumnRenamed("DescriptorId", f"__id_{out}")
    joined = df.join(lookup, F.col(id_col) == F.col(f"__id_{out}"), "left").drop(f"__id_{out}")
    if default is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(default)))
    return joined


def org_dimension(edorg: DataFrame, edorg_address: DataFrame, descriptor: DataFrame) -> DataFrame:
    """One row per organization with campus, district fallback, segments and address count.

    District and LEAId are the parent's (the organization that
    ``LocalEducationAgencyId`` names) when that parent exists, else the
    organization's own. ``ParentLEAId`` and ``ParentDistrict`` keep the
    parent without fallback (NULL when absent) for snapshots that must not
    fall back.
    """
    orgs = edorg.select(
        "EducationOrganizationId", "NameOfInstitution", "OrganizationKind",
        "LocalEducationAgencyId", "SchoolCategoryDescriptorIds",
    )
    parents = edorg.select(
        F.col("EducationOrganizationId").alias("__pid"),
        F.col("NameOfInstitution").alias("__pname"),
    )
    seg_codes = codes(descriptor, "CodeValue", "__seg")
    segments = (
        orgs.select("EducationOrganizationId", F.explode("SchoolCategoryDescriptorIds").alias("__cat"))
        .join(seg_codes, F.col("__cat") == F.col("DescriptorId"), "inner")
        .groupBy("EducationOrganizationId")
        .agg(F.array_sort(F.collect_set("__seg")).alias("Segments"))
    )
    addresses = (
        edorg_address
        .groupBy("EducationOrganizationId")
        .agg(F.count(F.lit(1)).cast("int").alias("AddressCount"))
    )
    return (
        orgs.join(parents, F.col("LocalEducationAgencyId") == F.col("__pid"), "left")
        .join(segments, "EducationOrganizationId", "left")
        .join(addresses, "EducationOrganizationId", "left")
        .select(
            "EducationOrganizationId",
            "OrganizationKind",
            F.col("NameOfInstitution").alias("Campus"),
            F.coalesce("__pid", "EducationOrganizationId").alias("LEAId"),
            F.when(F.col("__pid").isNotNull(), F.col("__pname"))
            .otherwise(F.col("NameOfInstitution")).alias("District"),
            F.coalesce("Segments", F.array().cast("array<string>")).alias("Segments"),
            F.coalesce("AddressCount", F.lit(0)).alias("AddressCount"),
            F.col("__pid").alias("ParentLEAId"),
            F.col("__pname").alias("ParentDistrict"),
            F.col("LocalEducationAgencyId"),
        )
    )


def race_label(count: Column, label: Column, settings: Settings = DEFAULT) -> Column:
    """'None' without codes, 'Multiple' with several, else the label ('None' if unknown)."""
    return (
        F.when(count.isNull() | (count == 0), F.lit(settings.no_label))
        .when(count > 1, F.lit(settings.multiple_race_label))
        .otherwise(F.coalesce(label, F.lit(settings.no_label)))
    )


def collapse_race(race_rows: DataFrame, keys: list[str], descriptor: DataFrame,
                  field: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per ``keys``: the number of distinct race codes and the collapsed label."""
    # One grouped pass: the set of a key's codes is bounded by the code list.
    per_key = (
        race_rows.groupBy(*keys)
        .agg(F.collect_set("RaceDescriptorId").alias("__codes"))
        .select(*keys, F.size("__codes").cast("int").alias("RaceCount"), F.array_min("__codes").alias("__code"))
    )
    decoded = per_key.join(codes(descriptor, field, "__label"),
                           F.col("__code") == F.col("DescriptorId"), "left")
    return decoded.select(*keys, "RaceCount",
                          race_label(F.col("RaceCount"), F.col("__label"), settings).alias("RaceEthnic"))


def collapse_staff_race(staff_race: DataFrame, descriptor: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per staff member: count of distinct race codes and the label (CodeValue, 'Multiple', 'None')."""
    return collapse_race(staff_race, ["StaffUSI"], descriptor, "CodeValue", settings)


def collapse_student_race(student_race: DataFrame, descriptor: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per (student, organization): count of distinct race codes and the label (ShortDescription)."""
    return collapse_race(student_race, ["StudentUSI", "EducationOrganizationId"], descriptor,
                         "ShortDescription", settings)


def staff_race_labels(staff: DataFrame, staff_race: DataFrame, descriptor: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """One row per staff id found in staff or staff_race, with its race label (CodeValue)."""
    collapsed = collapse_race(staff_race, ["StaffUSI"], descriptor, "CodeValue", settings)
    people = staff.select("StaffUSI").unionByName(staff_race.select("StaffUSI")).distinct()
    return people.join(collapsed, "StaffUSI", "left").select(
        "StaffUSI",
        F.coalesce("RaceCount", F.lit(0)).alias("RaceCount"),
        F.coalesce("RaceEthnic", F.lit(settings.no_label)).alias("RaceEthnic"),
    )


def student_race_labels(student_race: DataFrame, descriptor: DataFrame,
                        field: str = "ShortDescription", settings: Settings = DEFAULT) -> DataFrame:
    """One row per (student, organization) recorded in student_race, with its label."""
    return collapse_race(student_race, ["StudentUSI", "EducationOrganizationId"], descriptor, field, settings)
