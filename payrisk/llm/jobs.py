"""Runs the text and embedding operators over a folder of stored tables.

Each job takes (spark, folder) and returns a DataFrame. ``documents`` holds
doc_id, text, lang, source and n_chars; ``labels`` doc_id and toxic;
``embeddings`` vec_id, embedding and label.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import embeddings, language, language_model, licenses, lines, mixing, quality, repeats, simhash, tokenizer, toxicity


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone, so that a document never changes sides."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _read(spark, folder, "labels"), _fold(5) != 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    return quality.judge_repetition(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out."""
    docs = _read(spark, folder, "documents")
    model = language.fit_languages(docs, _fold(5) != 0)
    return language.predict_languages(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that an earlier one holds.

    The checksum is that of the kept words joined by one space.
    """
    kept = repeats.remove_repeats(_read(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.find_licenses(_read(spark, folder, "documents"))


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out."""
    scores = language_model.score_texts(_read(spark, folder, "documents"), _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_ids(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them.

    ``ranks_path`` names the vocabulary's rank file; by default it is
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = tokenizer.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokenizer.encode(_read(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = _read(spark, folder, "documents")
    return mixing.taken_words(docs, mixing.mix_plan(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash.near_groups(_read(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector."""
    return embeddings.near_vectors(_read(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that an earlier one holds."""
    return lines.drop_repeated_lines(_read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
