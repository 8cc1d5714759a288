"""Corpus preparation in stages, from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is written as a
table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.leaks import leaked_items
from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.packing import packed_documents
from ratingflow.llm.passages import shared_passages, without_repeats
from ratingflow.llm.queries import CAPACITY, fold, table, tokenizer_file
from ratingflow.llm.tables import settled, stored
from ratingflow.llm.toxicity import toxicity_scores


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text ``chosen`` lists (doc_id, text_hash); repeated rows once."""
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), "text_hash").distinct()
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    same = (keyed.text_hash == chosen.text_hash) & keyed.doc_id.eqNullSafe(F.col("chosen_id"))
    return keyed.join(chosen, same, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    return toxicity_scores(docs, labels).where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = settled(lambda: near_duplicates(docs).where("kept").select("doc_id", "text_hash"), "kept-documents")
    return _keep(docs, kept).dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passages that a document of lower id holds cut out."""
    return without_repeats(docs, settled(lambda: shared_passages(docs), "passages"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = leaked_items(docs, table(spark, folder, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leaked_id"), "text_hash").distinct()
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    same = (keyed.text_hash == leaks.text_hash) & keyed.doc_id.eqNullSafe(F.col("leaked_id"))
    return keyed.join(leaks, same, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into training sequences.

    Earlier stages change texts, so the ids can't be had from the raw documents.
    """
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, CAPACITY, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
