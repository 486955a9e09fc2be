"""The training corpus from crawled documents, stage by stage.

Each stage works on all documents that the stage before it kept.  Stages
exchange Parquet tables with the columns of ``documents``; the last one gives
the places and token ids of all pieces in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citaflow.llm.exact_dedup import drop_exact_duplicates
from citaflow.llm.language import keep_known_languages
from citaflow.llm.near_dedup import drop_near_duplicates
from citaflow.llm.packing import pack_documents
from citaflow.llm.personal_data import redact_personal_data
from citaflow.llm.storage import documents, work_dir
from citaflow.llm.tokens import vocabulary_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the corpus."""
    return keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return drop_exact_duplicates(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, packed into sequences of 2,048."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_languages),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_content),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = work_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
