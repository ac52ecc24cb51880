"""Helpers shared by the corpus operators inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.sources.scratch import stored

SLICE_BYTES = 8 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> None:
    """Let Spark hand texts to Python in batches of about ``most_bytes``.

    By default a batch may hold 64 MB, and each running task holds it several times
    over. The limit stays set in the session, as Spark reads it when a job runs.
    """
    spark.conf.set(BATCH_LIMIT, most_bytes)


def slices(batches: Iterator[pa.RecordBatch], most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, so a task's temporaries stay bounded.

    Arrow's pool keeps the memory of past batches; it is given back after each one.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * most_bytes / max(batch.nbytes, 1)))
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)
        pa.default_memory_pool().release_unused()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def without_dropped(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``decisions`` keeps, one for each id.

    Rows without a doc_id stay. Of rows that repeat a kept doc_id one stays; only
    these rows are compared, so texts are moved for them alone.
    """
    decisions = decisions.select("doc_id", "kept").where("doc_id is not null")
    counts = stored(decisions.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept"))
                    .where("not kept or rows > 1"), "decisions")
    rest = docs.join(counts.select("doc_id"), "doc_id", "left_anti")
    repeated = counts.where("kept")
    if not repeated.isEmpty():
        rest = rest.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return rest.select(*[F.col(f"`{c}`") for c in docs.columns])
