"""The corpus operators applied to whole exported tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    abuse_grammar,
    benchmark_overlap,
    byte_pairs,
    context_mixing,
    exact_whitening,
    language_mixture,
    main_text,
    near_duplicates,
    paragraph_sketch,
    periodic_runs,
    preference_ranking,
    repeated_bytes,
    repeated_passages,
)
from quayside.llm.shared_windows import key_of, keyed_texts


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold, a fixed function of its id; fold 2 is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def hex_digest(column: Column) -> Column:
    return F.sha2(column, 256)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 2 of 4."""
    docs = table(spark, tables_dir, "documents")
    model = language_mixture.learn_languages(docs.where(fold(4) != 2))
    found = language_mixture.identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of what they decode to."""
    ranks = byte_pairs.read_ranks(byte_pairs.tokenizer_file())
    encoded = byte_pairs.encode_texts(table(spark, tables_dir, "documents"), ranks, ["doc_id"])
    return byte_pairs.decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hex_digest(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        hex_digest(F.col("decoded")).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(table(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside fold 2 of 4."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(4) != 2)
    model = abuse_grammar.learn_toxicity(docs, labels, ["doc_id"])
    scored = abuse_grammar.score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint against that of an edited version and that of the next document.

    The edited version has the last third of its characters replaced by the beginning of the
    next document, in descending order of id.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = paragraph_sketch.with_next(docs, "doc_id", "text").withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left(F.col("text"), F.col("n_chars").cast("int") - cut), F.left(F.col("next_text"), cut))
    found = paragraph_sketch.compare_fingerprints(pairs.withColumn("edited_text", edited), "text", {"edited": "edited_text", "next": "next_text"})
    return found.select("doc_id", "n_chars", hex_digest(F.col("edited_text")).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _removed_units() -> Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    found = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return found.select(key_of(F.col("place")).alias("doc_id"), F.col("n_units").alias("n_words"), _removed_units().alias("n_removed"), hex_digest(F.col("kept")).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    found = repeated_bytes.remove_repeated_bytes(table(spark, tables_dir, "documents"))
    return found.select(
        key_of(F.col("place")).alias("doc_id"),
        F.col("n_units").alias("n_bytes"),
        _removed_units().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        hex_digest(F.col("kept")).alias("kept_sha256"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from those outside fold 2 of 7."""
    docs = table(spark, tables_dir, "documents")
    scored = context_mixing.score_texts(docs, docs.where(F.coalesce(fold(7) != 2, F.lit(True))))
    return scored.withColumn("held_out", F.coalesce(fold(7) == 2, F.lit(False)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and the one document kept of each."""
    texts = keyed_texts(table(spark, tables_dir, "documents"), "doc_id", "text")
    found = near_duplicates.near_duplicate_groups(texts, size=4)
    return found.select(key_of(F.col("place")).alias("doc_id"), "n_shingles", key_of(F.col("component")).alias("component_id"), (F.col("place") == F.col("component")).alias("kept"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: which item, where, and how many words are equal."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlaps(docs, table(spark, tables_dir, "benchmark"))
    return found.select("carried.doc_id", F.explode("overlaps").alias("o")).select(
        "doc_id", "o.item_id", F.col("o.start").alias("first_word"), (F.col("o.end") - F.col("o.start")).alias("n_words"), F.col("o.equal").alias("n_equal")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside fold 2 of 4."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(fold(4) != 2)
    model = preference_ranking.learn_ranking(docs, labels, ["doc_id"])
    scored = preference_ranking.score_quality(docs, model, ["doc_id"])
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened coordinates of every usable embedding, one row each, with the quality of the fit."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", exact_whitening.integer_entries("embedding", 256).alias("entries"))
    fitted = exact_whitening.fit_whitening(vectors)
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return (
        exact_whitening.whiten(vectors, fitted)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .withColumns({"component": F.col("at") + 1, "n": F.lit(fitted.n).cast("long"), "explained": F.get(explained, F.col("at")), "identity_error": F.lit(fitted.identity_error)})
        .select(*columns)
    )


def text_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest periodic run, and digests of all its runs and of its text without their repeats."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("slow"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.slow")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.slow")).alias("exponent_milli"),
        hex_digest(F.concat_ws("", listed)).alias("runs_sha256"),
        hex_digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
