"""Reading the raw extracts.

``Extracts`` binds a SparkSession to a folder holding one Parquet file (or
folder) per table. Every read is checked against the declared schema, so a
changed extract fails fast instead of producing silently wrong snapshots.
Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffscope.sources.schemas import FACT_TABLES, UNIQUE_ROW_TABLES, schema_of


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from the declared schema."""


def _same_fields(actual: StructType, declared: StructType) -> bool:
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a == d


class Extracts:
    """The raw tables of one extract folder.

    With ``recorded_until``, changes recorded after that day are left out of the
    versioned facts, so they read as they did then.
    """

    def __init__(self, spark: SparkSession, base_dir: str, check_schema: bool = True, recorded_until: date | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.check_schema = check_schema
        self.recorded_until = recorded_until
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return os.path.join(self.base_dir, f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """The raw extract, every version and copy included."""
        if table not in self._frames:
            declared = schema_of(table)
            df = self.spark.read.parquet(self.path(table))
            if self.check_schema and not _same_fields(df.schema, declared):
                raise SchemaMismatch(
                    f"{self.path(table)}: expected {declared.simpleString()}, "
                    f"found {df.schema.simpleString()}"
                )
            if self.recorded_until is not None and table in FACT_TABLES:
                df = df.where(F.col("LastModifiedDate") < F.expr(f"timestamp_ntz'{self.recorded_until + timedelta(days=1)}'"))
            self._frames[table] = df
        return self._frames[table]

    def distinct(self, table: str) -> DataFrame:
        """Distinct rows: exact copies count once (no work for extracts guaranteed copy-free).

        Rows are dealt out first, so a task holds those of one small partition and not of a whole file part.
        """
        rows = self.table(table)
        return rows if table in UNIQUE_ROW_TABLES else rows.repartition(*rows.columns).distinct()

    def current(self, table: str) -> DataFrame:
        """Current version of each natural key of a versioned fact extract."""
        from staffscope.operators.versions import current_versions

        if table not in FACT_TABLES:
            raise ValueError(f"{table} is not a versioned fact table")
        return current_versions(self.table(table), table)

    def resolve_as_of(self, as_of: date | None) -> date:
        """``as_of`` itself, or the day of the latest recorded change.

        Pinning snapshots to the extract's cut-off makes reruns on the same
        extract reproducible, whatever the wall clock says.
        """
        if as_of is not None:
            return as_of
        changes = reduce(DataFrame.unionByName, [self.table(t).select("LastModifiedDate") for t in FACT_TABLES])
        latest = changes.agg(F.to_date(F.max("LastModifiedDate")).alias("day")).first()["day"]
        return latest or date.today()
