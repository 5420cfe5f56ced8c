"""Prepares a document collection for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
what a stage returns to the shared checkpoint folder and gives the next stage
the written table, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import language, mixing, repeats, simhash, tokenizer
from payrisk.session import shared_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, which are in no language, and name the language where it was missing.

    An uncertain prediction is no ground to drop a text: it may mix languages.
    """
    model = language.fit_languages(docs, F.lit(True))
    found = language.predict_languages(docs, model, ("lang", "source", "n_chars"))
    return found.where((F.col("lang_pred") != language.UNKNOWN) | F.lit(not model.languages)).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = simhash.near_groups(docs, shingle=3, max_bits=3).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; documents of which nothing is left go."""
    kept = repeats.remove_repeats(docs, carry=("lang", "source"))
    return kept.where("n_removed = 0 or n_removed < n_words").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources by their target weights; a document drawn twice is two rows."""
    return mixing.draw_mix(docs.select(*COLUMNS), mixing.mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids): the token ids of each text as little-endian 32-bit integers."""
    return tokenizer.encode(docs, tokenizer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored in ``sf_dir``."""
    out = shared_folder(spark, f"corpus-{uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
