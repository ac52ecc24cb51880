"""Structured Streaming jobs over change extracts.

Each job reads an extract folder as a file stream and applies every
micro-batch with ``foreachBatch``:

1. the batch's versions are merged into the persisted current table by the
   upsert rule, which depends only on the set of rows seen, so copies, any
   batching and late older versions give the same table;
2. the served result is recomputed only for the groups the batch touched
   (schools, districts) and swapped in for their old rows;
3. current table and result are written as one version of the job's state,
   committed together, so a restart never sees one without the other.

Progress is checkpointed by Structured Streaming; a batch replayed after a
failure is merged again into state that may already contain it, which
changes nothing, so rows are neither lost nor counted twice. Progress belongs to
the extract, not to its path: a replaced extract is read from the beginning.

The state is rewritten per batch; on a cluster with a transactional table
format (Delta Lake, Apache Iceberg) the same merge would be a MERGE INTO of
the touched keys only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.operators.dimensions import org_dimension
from staffscope.operators.versions import current_versions, merge_versions
from staffscope.functions.calendar import academic_year
from staffscope.plans.expansions import POSTING_KEY, expand_posting_months
from staffscope.plans.vacancy_reports import district_month_counts
from staffscope.sources.schemas import schema_of
from staffscope.sources.store import TableStore, default_store_root


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file (streamed as its
    folder filtered to that file name)."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run(stream: DataFrame, apply_batch, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _source_identity(spark: SparkSession, source: str) -> str:
    """``source`` with its oldest file, which stays while files are added and goes when the extract is replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = [f for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
             if f.isFile() and f.getPath().getName()[0] not in "._"]
    oldest = min(((f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files), default=())
    return "|".join(map(str, (source, *oldest)))


def _locations(spark: SparkSession, source: str, name: str, target: str | None) -> tuple[TableStore, str]:
    root = target or default_store_root(spark, _source_identity(spark, source), f"streams/{name}")
    return TableStore(spark, f"{root}/state"), f"{root}/checkpoint"


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(table))


# Current assignments -------------------------------------------------------------

def apply_assignment_changes(store: TableStore, batch: DataFrame) -> None:
    current = store.read_part("state", "current")
    merged = merge_versions(current, batch, "staff_assignment")
    store.write_many("state", {"current": merged})


def assignment_change_stream(spark: SparkSession, sf_dir: str, target: str | None = None,
                             source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Apply streamed staff assignment changes to the current assignment table; returns it."""
    path = source or os.path.join(sf_dir, "staff_assignment.parquet")
    store, checkpoint = _locations(spark, path, "assignment_change_stream", target)
    _run(_source(spark, path, "staff_assignment", max_files),
         lambda df, _: apply_assignment_changes(store, df), checkpoint, "assignment_changes")
    current = store.read_part("state", "current")
    return _empty(spark, "staff_assignment") if current is None else current


# Enrollment counts -----------------------------------------------------------------

def school_enrollment_counts(current: DataFrame) -> DataFrame:
    """Per school: current enrollments, open ones, and distinct students among the open ones."""
    is_open = F.col("ExitWithdrawDate").isNull()
    return (current.groupBy("SchoolId")
            .agg(F.count(F.lit(1)).alias("Enrollments"),
                 F.count(F.when(is_open, True)).alias("OpenEnrollments"),
                 F.countDistinct(F.when(is_open, F.col("StudentUSI"))).alias("Students")))


def apply_enrollment_changes(store: TableStore, batch: DataFrame) -> None:
    current = store.read_part("state", "current")
    result = store.read_part("state", "result")
    touched = batch.select("SchoolId").distinct()
    if current is None:
        merged = current_versions(batch, "enrollment")
        fresh = school_enrollment_counts(merged)
    else:
        merged = merge_versions(current, batch, "enrollment")
        fresh = school_enrollment_counts(merged.join(touched, "SchoolId", "left_semi"))
        fresh = result.join(touched, "SchoolId", "left_anti").unionByName(fresh)
    store.write_many("state", {"current": merged, "result": fresh})


def enrollment_event_stream(spark: SparkSession, sf_dir: str, target: str | None = None,
                            source: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-school counts of current and open enrollments, maintained from a change stream."""
    path = source or os.path.join(sf_dir, "enrollment.parquet")
    store, checkpoint = _locations(spark, path, "enrollment_event_stream", target)
    _run(_source(spark, path, "enrollment", max_files),
         lambda df, _: apply_enrollment_changes(store, df), checkpoint, "enrollment_events")
    result = store.read_part("state", "result")
    if result is None:
        return spark.createDataFrame([], "SchoolId bigint, Enrollments bigint, OpenEnrollments bigint, Students bigint")
    return result


# Vacancy counts --------------------------------------------------------------------

def posting_month_rows(current: DataFrame, hiring_month: int = 8) -> DataFrame:
    months = expand_posting_months(current.select(*POSTING_KEY, "DatePosted", "DatePostingRemoved"), hiring_month)
    return months.select(*POSTING_KEY, "MonthNumber", "Session",
                         academic_year("DatePosted", hiring_month).alias("SchoolYearStart"),
                         F.col("DatePostingRemoved").isNull().alias("IsOpen"))


def apply_posting_changes(store: TableStore, batch: DataFrame, orgs: DataFrame) -> None:
    current = store.read_part("state", "current")
    result = store.read_part("state", "result")
    merged = merge_versions(current, batch, "open_position")
    leas = orgs.select("EducationOrganizationId", "LEAId")
    if current is None:
        fresh = district_month_counts(posting_month_rows(merged), orgs)
    else:
        touched = (batch.select("EducationOrganizationId").distinct()
                   .join(leas, "EducationOrganizationId", "left")
                   .select(F.col("LEAId").alias("__lea")).distinct())
        in_touched = (merged.join(leas, "EducationOrganizationId", "left")
                      .join(touched, F.col("LEAId").eqNullSafe(F.col("__lea")), "left_semi")
                      .drop("LEAId"))
        recomputed = district_month_counts(posting_month_rows(in_touched), orgs)
        kept = result.join(touched, F.col("LEAId").eqNullSafe(F.col("__lea")), "left_anti")
        fresh = kept.unionByName(recomputed)
    store.write_many("state", {"current": merged, "result": fresh})


def vacancy_stream(spark: SparkSession, sf_dir: str, target: str | None = None,
                   source: str | None = None, max_files: int | None = None) -> DataFrame:
    """District-by-month vacancy counts kept up to date from a stream of posting changes."""
    path = source or os.path.join(sf_dir, "open_position.parquet")
    store, checkpoint = _locations(spark, path, "vacancy_stream", target)
    orgs = org_dimension(spark.read.parquet(os.path.join(sf_dir, "edorg.parquet")),
                         spark.read.parquet(os.path.join(sf_dir, "edorg_address.parquet")),
                         spark.read.parquet(os.path.join(sf_dir, "descriptor.parquet")))
    _run(_source(spark, path, "open_position", max_files),
         lambda df, _: apply_posting_changes(store, df, orgs), checkpoint, "posting_changes")
    result = store.read_part("state", "result")
    if result is None:
        return spark.createDataFrame([], "LEAId bigint, District string, SchoolYearStart int, MonthNumber int, "
                                         "Session string, VacantPositions bigint, OpenNow bigint")
    return result
