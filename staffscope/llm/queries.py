"""Corpus jobs over an extract folder, each one operator with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm import (
    exact_duplicates,
    filter_audit,
    near_duplicates,
    phrase_mining,
    piece_codec,
    secret_scan,
    similar_lines,
    source_mixing,
    token_counts,
    token_files,
    top_matches,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the proof that they decode to its text."""
    return piece_codec.encode_pieces(_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches.top_matches(_table(spark, sf_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether it overruns a context of 1,024."""
    return token_counts.token_counts(_table(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with its sources brought closer to equal size, in random order."""
    return source_mixing.mix_sources(_table(spark, sf_dir, "documents"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token files and index them from the files."""
    return token_files.write_and_index_tokens(_table(spark, sf_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The row that stays for each document among those with the same text."""
    return exact_duplicates.exact_duplicates(_table(spark, sf_dir, "documents"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity.toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document that occur earlier in the corpus, exactly or nearly."""
    return similar_lines.similar_lines(_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets and random strings in every document, with a digest of the known forms to compare runs by."""
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"].isin(secret_scan.KNOWN_KINDS))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secret_scan.KNOWN_KINDS), F.sha2(places(known), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return filter_audit.quality_filter_audit(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return phrase_mining.phrase_collocations(_table(spark, sf_dir, "documents"))
