"""The operators of this package over a folder of tables, one function each.

Tables are read as ``<folder>/<name>.parquet``.  Each function runs its
operator over the whole table and returns one row per document or vector, or
one per piece or finding where a document has several.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.leaks import leaked_items
from ratingflow.llm.licenses import PHRASE_RANK, license_statements
from ratingflow.llm.main_text import extracted_texts
from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.near_vectors import near_vectors
from ratingflow.llm.packing import packed_documents
from ratingflow.llm.passages import shared_passages
from ratingflow.llm.sharding import shuffled_shards
from ratingflow.llm.text_scores import text_scores
from ratingflow.llm.token_counts import token_counts
from ratingflow.llm.toxicity import toxicity_scores

#: Tokens that a training sequence holds.
CAPACITY = 1024
#: Longest text, in tokens, that is not over the limit.
TOKEN_LIMIT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, n: int) -> Column:
    """One of n folds of the rows, by the CRC-32 of an id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, with the document that keeps each."""
    return shared_passages(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents on 4-word shingles at similarity 0.8."""
    return near_duplicates(table(spark, folder, "documents"), width=4, percent=80)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context window."""
    return (token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = toxicity_scores(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and its place."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document: places of the fixed phrases, and all labels."""
    found = license_statements(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda s: s["rank"] == PHRASE_RANK)
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    firsts = F.transform(base, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(firsts).cast("long").alias("first_word"), F.array_max(firsts).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["sure"])), F.lit(0.0)).alias("score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return packed_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, CAPACITY)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by an attention model.

    A tenth of the documents is held out from all learning.
    """
    held_out = fold("doc_id", 10) == 0
    return (text_scores(table(spark, folder, "documents"), ~held_out, tokenizer_file("byte_bpe_50k.json"), 50256)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extracted_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
