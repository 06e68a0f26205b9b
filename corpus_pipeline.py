"""From raw documents to clean, encoded training text, in five stages.

Each stage gets what its predecessor kept and returns a DataFrame, which is
written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.decontamination import without_leaks
from marketlens.llm.languages import accepted_languages, identify_languages, learn_languages
from marketlens.llm.near_dups import one_per_group
from marketlens.llm.pieces import encode_documents
from marketlens.llm.secrets import redact_secrets
from marketlens.llm.tables import keep, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones are in."""
    found = identify_languages(docs, learn_languages(docs))
    return accepted_languages(found).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return one_per_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, access keys and the like in the texts."""
    return redact_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_texts),
    ("decontamination", no_benchmark),
    ("secrets", no_secrets),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the whole ``documents`` table through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
