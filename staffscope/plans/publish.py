"""Publishing jobs: curated ingest of the raw extracts and snapshot refresh.

Both write through :class:`~staffscope.sources.store.TableStore`, so every
table is replaced atomically (readers see the old or the new version, never
a mix) and a run stopped at any point can simply be started again: it writes
fresh versions with the same content, and half-written versions stay
invisible.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.plans.audits import build_quarantine_invalid_rows
from staffscope.plans.context import Context
from staffscope.plans.snapshots import (
    DEMOGRAPHICS_COLUMNS,
    build_staff_years,
    build_student_years,
    build_vacancy_months,
)
from staffscope.sources.extracts import Extracts
from staffscope.sources.schemas import FACT_TABLES, TABLES
from staffscope.operators.filters import active_enrollment_filter
from staffscope.operators.sets import distinct_roster, project_tagged, union_populations
from staffscope.sources.store import TableStore, default_store_root
from staffscope.sources.views import publish_view, scan_view


# What tells two rows of staff_years apart; its other columns follow from the dimensions.
STAFF_YEAR_KEY = ["TeacherID", "EducationOrganizationId", "BeginDate", "EndDate", "SchoolYear"]


def stacked_roster(spark: SparkSession) -> DataFrame:
    """The combined roster, built from the published student and staff datasets."""
    def population(rows: DataFrame, person: str, kind: str) -> DataFrame:
        columns = {"ID": person} | {c: c for c in DEMOGRAPHICS_COLUMNS if c not in ("ID", "TypeOf")}
        return project_tagged(rows, columns, "TypeOf", kind)

    students = population(active_enrollment_filter(scan_view(spark, "student_years")), "StudentID", "Student")
    staff = population(scan_view(spark, "staff_years"), "TeacherID", "Staff")
    return distinct_roster(union_populations(students, staff), DEMOGRAPHICS_COLUMNS)


def register_snapshot_views(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> list[str]:
    """Register the four snapshots as session views so they answer ``spark.sql``; nothing is written."""
    ctx = Context(spark, sf_dir, as_of)
    publish_view(build_staff_years(ctx), "staff_years")
    publish_view(build_student_years(ctx), "student_years")
    publish_view(build_vacancy_months(ctx), "vacancy_months")
    publish_view(stacked_roster(spark), "population_demographics")
    return ["staff_years", "student_years", "vacancy_months", "population_demographics"]


def refresh_datasets(ctx: Context, store: TableStore) -> dict[str, DataFrame]:
    """Write the four datasets partitioned by school year, and register each under its name.

    The roster is stacked on the staff and student datasets just published, so it costs
    no second pass over the extracts and always agrees with them.
    """
    published = {}

    def publish(name: str, df: DataFrame) -> None:
        # Each task writes its rows of a year to one file, so the wide rows are not shuffled again.
        path = store.write(name, df, partition_by=["SchoolYear"])
        published[name] = publish_view(ctx.spark.read.schema(df.schema).parquet(path).select(*df.columns), name)

    publish("staff_years", build_staff_years(ctx))
    publish("student_years", build_student_years(ctx))
    publish("vacancy_months", build_vacancy_months(ctx))
    publish("population_demographics", stacked_roster(ctx.spark))
    return published


def publish_snapshots(spark: SparkSession, sf_dir: str, as_of: date | None = None,
                      target: str | None = None) -> DataFrame:
    """Refresh the four snapshots for one as-of date as tables partitioned by school year.

    Returns one row per (dataset, SchoolYear) written, with its row count,
    read back from the published tables.
    """
    store = TableStore(spark, target or default_store_root(spark, sf_dir, "snapshots"))
    published = refresh_datasets(Context(spark, sf_dir, as_of), store)
    return reduce(DataFrame.unionByName, [
        df.groupBy("SchoolYear").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "SchoolYear", "row_count")
        for name, df in published.items()])


def row_changes(before: DataFrame, after: DataFrame, once: bool = False) -> DataFrame:
    """Per SchoolYear: rows before and after, and how many whole rows came and went.

    Both sides are bags: a row that is there twice more counts as two added. With
    ``once``, copies within a side count as one row. Rows are told apart by 128 bits
    of hash over all columns, so wide rows are not shuffled.
    """
    # Hash functions skip NULLs, so each column comes with a mark of whether it is one.
    cells = [x for c in before.columns for x in (F.col(c), F.col(c).isNull())]
    digest = [F.xxhash64(*cells).alias("__low"), F.xxhash64(F.lit(1), *cells).alias("__high")]
    rows = before.select("SchoolYear", *digest, F.lit(1).alias("Was"), F.lit(0).alias("Is")).unionByName(
        after.select(*before.columns).select("SchoolYear", *digest, F.lit(0).alias("Was"), F.lit(1).alias("Is")))
    total = F.max if once else F.sum
    copies = rows.groupBy("SchoolYear", "__low", "__high").agg(total("Was").alias("Was"), total("Is").alias("Is"))
    more = F.col("Is") - F.col("Was")
    return copies.groupBy("SchoolYear").agg(
        F.sum("Was").alias("RowsBefore"), F.sum("Is").alias("RowsAfter"),
        F.sum(F.greatest(more, F.lit(0))).alias("RowsAdded"), F.sum(F.greatest(-more, F.lit(0))).alias("RowsRemoved"))


def published_dataset_changes(spark: SparkSession, sf_dir: str, from_date: date | None = None, to_date: date | None = None,
                              target: str | None = None) -> DataFrame:
    """Refresh all datasets as of two dates and count what changed per dataset and school year.

    Each refresh reads only what was recorded by its date. ``to_date`` is by default the
    day of the latest recorded change, ``from_date`` thirty days before. The refresh of
    ``to_date`` stays published.
    """
    to_date = Context(spark, sf_dir, to_date).as_of
    from_date = from_date or to_date - timedelta(days=30)
    store = TableStore(spark, target or default_store_root(spark, sf_dir, "snapshots"))
    before, after = (refresh_datasets(Context(spark, sf_dir, day, extracts=Extracts(spark, sf_dir, recorded_until=day)), store)
                     for day in (from_date, to_date))
    for refresh in (before, after):
        refresh["staff_years"] = refresh["staff_years"].select(*STAFF_YEAR_KEY)
    return reduce(DataFrame.unionByName, [
        row_changes(before[name], after[name], once=name == "staff_years").select(F.lit(name).alias("dataset"), "SchoolYear", "RowsBefore", "RowsAfter", "RowsAdded", "RowsRemoved")
        for name in after])


def ingest_raw_extracts(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Validate the twelve extracts against their schemas and write curated current-state tables.

    Curated content: distinct rows, and for the versioned facts only the
    current version of each natural key. Also writes the quarantine of
    invalid curated fact rows. Returns one load-summary row per table.
    """
    ex = Extracts(spark, sf_dir, check_schema=True)
    for table in TABLES:
        ex.table(table)  # fails fast on a schema mismatch, before anything is written
    store = TableStore(spark, target or default_store_root(spark, sf_dir, "curated"))
    curated_paths = {}
    for table in TABLES:
        curated = ex.current(table) if table in FACT_TABLES else ex.distinct(table)
        curated_paths[table] = store.write(table, curated)
    ctx = Context(spark, sf_dir, extracts=ex)
    quarantine_path = store.write("quarantine", build_quarantine_invalid_rows(ctx))
    return _load_summary(spark, ex, curated_paths, spark.read.parquet(quarantine_path))


SUMMARY_COLUMNS = ["rows_read", "rows_distinct", "rows_current", "rows_invalid"]


def _load_summary(spark: SparkSession, ex: Extracts, curated_paths: dict[str, str],
                  quarantine: DataFrame) -> DataFrame:
    """One row per table: rows read, distinct rows, curated rows and invalid rows.

    A lazy, distributed count: every table contributes tagged count rows to
    one union summed per table. Raw rows are grouped once on all columns, so
    the read and distinct counts come from one scan and one partially
    aggregated shuffle per table.
    """
    def tagged(df: DataFrame, table, **values) -> DataFrame:
        return df.select(table.alias("table_name"),
                         *[(values[c] if c in values else F.lit(0)).cast("bigint").alias(c)
                           for c in SUMMARY_COLUMNS])

    parts = [tagged(spark.createDataFrame([(t,) for t in TABLES], "table_name string"), F.col("table_name"))]
    for table in TABLES:
        raw = ex.table(table)
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(tagged(copies, F.lit(table), rows_read=F.col("__n"), rows_distinct=F.lit(1)))
        parts.append(tagged(spark.read.parquet(curated_paths[table]), F.lit(table), rows_current=F.lit(1)))
    invalid = quarantine.select("source_table", "row_key").distinct()
    parts.append(tagged(invalid, F.col("source_table"), rows_invalid=F.lit(1)))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (union.groupBy("table_name")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMMARY_COLUMNS])
            .select("table_name", *SUMMARY_COLUMNS))
