"""Naming datasets so Spark SQL can query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.sources.store import TableStore, default_store_root


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` (replacing an older one) and return it."""
    df.createOrReplaceTempView(name)
    return df


def scan_view(spark: SparkSession, name: str) -> DataFrame:
    """A published view as a DataFrame, to feed one dataset into another."""
    return spark.table(name)


def publish_table(df: DataFrame, name: str, source_dir: str, target: str | None = None) -> DataFrame:
    """Write ``df`` as the new content of table ``name`` and register it under that name.

    Tables lie in ``target``, by default a folder for ``source_dir`` in the
    session's shared folder; a rerun replaces the content at once.
    """
    spark = df.sparkSession
    path = TableStore(spark, target or default_store_root(spark, source_dir, "published")).write(name, df)
    return publish_view(spark.read.schema(df.schema).parquet(path), name)
