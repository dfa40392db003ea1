"""Ready-to-run jobs over a folder of corpus tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (
    bit_slices,
    codes,
    filters,
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    search,
    secrets,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search.nearest(spark, vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the rules' agreement."""
    return quality.score_quality(spark, _documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because they repeat, and a digest of what is left."""
    cleaned = repeats.remove_repeats(spark, _documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it stays."""
    return near_duplicates.near_duplicates(spark, _documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens."""
    return packing.pack(spark, _documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like string in the documents, judged, with only its first letters shown."""
    found = secrets.find_secrets(spark, _documents(spark, data_dir))
    return found.select(
        "doc_id", "at", F.left("candidate", F.lit(4)).alias("begins"), F.length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("sha256"), "likelihood", "secret",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that have one."""
    docs = _documents(spark, data_dir)
    known = language.profiles(docs.where(~language.held_out()))
    return language.identify(docs, known).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest whole-number inner products of every row whose id is divisible by 20, exactly."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return bit_slices.top_products(spark, vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error and that of its label."""
    return codes.compress(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order, and what is lost by it."""
    return filters.audit_filters(spark, _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
