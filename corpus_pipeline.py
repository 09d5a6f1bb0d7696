"""Prepare a training corpus: English texts, no copies, no benchmark text, tokenised.

Each stage takes the documents that its predecessor kept and returns those it keeps, in
the columns of the documents table; the last one adds token ids.  Stages are written to
the session's shared work folder and read again, so a lost executor costs one stage at
most.  Null texts have no letter and go with the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pointwatch.llm import byte_bpe, decontamination, exact_copies, jaccard_join, language_id
from pointwatch.llm.tables import read_table
from pointwatch.session import job_dir, materialize


# The languages that the corpus is for, and how sure their prediction must be.
LANGUAGES = ("en",)
MIN_SCORE = 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_known(docs, LANGUAGES, MIN_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)))


STAGES = [
    ("language", keep_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of `sf_dir`; returns the tokenised corpus."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
