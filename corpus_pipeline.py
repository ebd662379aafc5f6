"""Prepares a document table for training: identified, deduplicated, decontaminated, tokenised.

Each stage is a function of (spark, docs, tables_dir); its result is written as Parquet and
read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import benchmark_overlap, byte_pairs, language_mixture, near_duplicates, repeated_passages
from quayside.llm.shared_windows import keyed_texts
from quayside.session import work_dir

#: Equal words from which a benchmark passage counts as contamination.
LEAST_EQUAL_WORDS = 5


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without any language: NULL texts and texts without a letter."""
    model = language_mixture.learn_languages(docs)
    found = language_mixture.identify_languages(docs.select(F.struct(*docs.columns).alias("carried"), "text"), model, ["carried"])
    return found.where(F.col("lang_pred") != language_mixture.UNDETERMINED).select("carried.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    texts = keyed_texts(docs, "doc_id", "text", docs.columns)
    kept = near_duplicates.near_duplicate_groups(texts).where("first").select("place", "twin").distinct()
    one = texts.select("place", "twin", "carried").join(kept, ["place", "twin"])
    return one.groupBy("place", "twin").agg(F.first("carried").alias("carried")).select("carried.*")


def remove_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages that occur elsewhere out of the texts; other texts stay as they are."""
    found = repeated_passages.remove_repeated_passages(docs, carried=docs.columns)
    text = F.when(F.size("removed") == 0, F.col("carried.text")).otherwise(F.col("kept").cast("string"))
    changed = found.select("carried.*", text.alias("_kept_text")).withColumn("text", F.col("_kept_text")).drop("_kept_text")
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark with at least LEAST_EQUAL_WORDS of its words.

    Shorter items, such as an answer of one word, also occur in clean documents.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = benchmark_overlap.find_overlaps(docs, benchmark)
    return found.where(~F.exists("overlaps", lambda o: o["equal"] >= LEAST_EQUAL_WORDS)).select("carried.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    encoded = byte_pairs.encode_texts(docs, ranks, ["doc_id", "lang", "source"], check=True)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "decodes")


STAGES = [
    ("identify_language", keep_identified),
    ("drop_near_duplicates", keep_one_of_near_duplicates),
    ("remove_shared_passages", remove_shared_passages),
    ("drop_contaminated", drop_contaminated),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; every stage's output stays in the shared work folder."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
