"""From raw documents to token ids for training: five stages over a whole corpus.

Each stage takes the documents that the one before it kept, writes its result as
Parquet in the shared folder and hands it on, so a failed run loses one stage at
most. All stages but the last return the columns of ``documents``.

1. toxicity: documents that the classifier predicts toxic go;
2. exact duplicates: of equal texts one document stays;
3. near duplicates: of each group of near copies one document stays;
4. source mixing: documents are repeated or left out until sources have their weights;
5. encoding: every remaining document becomes SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffscope.llm.exact_duplicates import exact_duplicates
from staffscope.llm.near_duplicates import near_duplicates
from staffscope.llm.piece_codec import encode_pieces
from staffscope.llm.source_mixing import mix_sources
from staffscope.llm.tasks import without_dropped
from staffscope.llm.toxicity import without_toxic
from staffscope.sources.scratch import stored

# Near copies share this percentage of their five-word shingles.
NEAR_PERCENT = 80


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic; the classifier learns from the labelled ones."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_dropped(docs, exact_duplicates(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_dropped(docs, near_duplicates(docs, NEAR_PERCENT))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come closer to equal size."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("source mixing", balance_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
