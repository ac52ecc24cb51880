"""Current-state tables of the versioned fact extracts.

``assignment_upsert``, ``enrollment_upsert`` and ``position_upsert`` merge an
extract's versions into a persistent current table (one row per natural key,
newest change wins, fixed tie rules). The merge depends only on the set of
rows, so merging a rerun, a late batch or the whole extract again leaves the
table unchanged, and a rerun after a stop writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.operators.versions import merge_versions
from staffscope.sources.extracts import Extracts
from staffscope.sources.schemas import schema_of
from staffscope.sources.store import TableStore, default_store_root


def merge_into(store: TableStore, table: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` versions into ``store``'s current ``table``; returns the new table."""
    columns = [f.name for f in schema_of(table).fields]
    current = store.read(table)
    merged = merge_versions(None if current is None else current.select(*columns),
                            incoming.select(*columns), table)
    path = store.write(table, merged)
    return store.spark.read.parquet(path)


def _upsert(spark: SparkSession, sf_dir: str, table: str, target: str | None) -> DataFrame:
    incoming = Extracts(spark, sf_dir).table(table)
    store = TableStore(spark, target or default_store_root(spark, sf_dir, "current"))
    return merge_into(store, table, incoming)


def assignment_upsert(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Merge staff assignment versions into the current assignment table under ``target``."""
    return _upsert(spark, sf_dir, "staff_assignment", target)


def enrollment_upsert(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Merge enrollment versions into the current enrollment table under ``target``."""
    return _upsert(spark, sf_dir, "enrollment", target)


def position_upsert(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Merge job-posting versions into the current posting table under ``target``."""
    return _upsert(spark, sf_dir, "open_position", target)
