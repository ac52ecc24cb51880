"""Builds a small extract folder from rows written in the test."""

from __future__ import annotations

import os

from staffscope.sources.schemas import TABLES, schema_of


def write_extract(spark, folder: str, **tables) -> str:
    """Write one Parquet file per table; tables not given are written empty."""
    for name in TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
