"""One master record per person, with all of the person's facts moved to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.versions import current_versions
from staffscope.plans.audits import build_staff_identity_clusters
from staffscope.plans.context import Context
from staffscope.sources.scratch import stored
from staffscope.sources.store import TableStore, default_store_root

PERSON_FIELDS = ["FirstName", "MiddleName", "LastSurname", "BirthDate", "YearsOfPriorTeachingExperience"]
FACTS = ["staff_assignment", "staff_race", "staff_subject", "staff_credential"]


def merged_people(staff: DataFrame) -> DataFrame:
    """One row per StaffUSI: each field from the latest changed row that has it, and the number of rows.

    Of rows changed at the same time the one with the smallest ``RecordId`` counts.
    """
    def latest(field: str) -> F.Column:
        order = F.when(F.col(field).isNotNull(), F.struct("LastModifiedDate", -F.col("RecordId")))
        return F.max_by(field, order).alias(field)

    return staff.groupBy("StaffUSI").agg(*map(latest, PERSON_FIELDS), F.count(F.lit(1)).cast("int").alias("StaffRecords"))


def staff_master_merge(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Merge the records of one person into a master record; returns the merged staff with their fact counts.

    Records in one identity cluster are one person, known by the cluster's smallest id.
    Writes six tables under ``target``, all visible at once: ``staff``, the four fact
    tables with master ids (assignments again one per key, the others without repeated
    rows), and ``replaced_ids``, the ids that are gone with their master ids.
    """
    ctx = Context(spark, sf_dir)
    replaced = stored(build_staff_identity_clusters(ctx).where("StaffUSI != ClusterId")
                      .select("StaffUSI", F.col("ClusterId").alias("MasterId")), "replaced-ids")

    def with_master_ids(table: str) -> DataFrame:
        rows = ctx.table(table)
        joined = rows.withColumn("RecordId", F.col("StaffUSI")).join(replaced, "StaffUSI", "left")
        return joined.withColumn("StaffUSI", F.coalesce("MasterId", "StaffUSI")).select(*rows.columns, "RecordId")

    facts = {table: with_master_ids(table).drop("RecordId") for table in FACTS}
    tables = {table: current_versions(rows, table) if table == "staff_assignment" else rows.distinct() for table, rows in facts.items()}
    store = TableStore(spark, target or default_store_root(spark, sf_dir, "staff-master"))
    store.write_many("master", {"staff": merged_people(with_master_ids("staff")), "replaced_ids": replaced, **tables})

    def per_person(table: str, name: str) -> DataFrame:
        return store.read_part("master", table).groupBy("StaffUSI").agg(F.count(F.lit(1)).alias(name))

    return (store.read_part("master", "staff")
            .join(per_person("staff_assignment", "Assignments"), "StaffUSI", "left")
            .join(per_person("staff_credential", "Credentials"), "StaffUSI", "left")
            .select("StaffUSI", *PERSON_FIELDS, "StaffRecords", F.coalesce("Assignments", F.lit(0)).alias("Assignments"),
                    F.coalesce("Credentials", F.lit(0)).alias("Credentials")))
