"""Jobs over the stored text tables: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sintonia.llm import (
    exact, filters, language, licences, lines, middle, mixing, neighbours, passages, quality, shards, simhash, tokens,
)
from sintonia.session import new_output_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    docs = documents(spark, root).select("doc_id", "text")
    return exact.mark_duplicates(docs).select("doc_id", *exact.ADDED)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify(documents(spark, root))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.mix(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    return digests(documents(spark, root), ranks or rank_path())


def digests(docs: DataFrame, ranks: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    spark = docs.sparkSession
    ids = docs.select("doc_id", tokens.encoder(spark, ranks)(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), tokens.ids_digest(F.col("ids")).alias("ids_sha256"),
                      F.sha2(tokens.decoder(spark, ranks)(F.col("ids")), 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a document that repeats an earlier line of any document."""
    return lines.repeated_lines(documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Writes the documents in shards to a new folder; returns the shard of every document there."""
    path = new_output_dir(spark, "shards")
    docs = documents(spark, root)
    shards.write(docs, path)
    return shards.contents(spark.read.schema(docs.drop("shard").schema.add("shard", "string")).parquet(path))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The known licences that documents are or carry."""
    return licences.scan(documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a document that repeats an earlier one of any document."""
    return passages.repeated_passages(documents(spark, root))


def filled_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged for filling in its middle, with digests of the result and
    of the text restored from it."""
    made = middle.rearrange(documents(spark, root).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, its host considered."""
    docs = quality.judge(documents(spark, root))
    return docs.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "kept", "source", "n_lines", "host_documents", "host_rate")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """For every language and every order of five filters, what each step removes."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filters.audit(filters.failures(documents(spark, root), labels))
