"""From raw documents to token ids: the stages of corpus preparation, each starting from the files of the one before."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.bpe import encode_texts, read_ranks
from tillwright.llm.decontaminate import without_leaks
from tillwright.llm.language import fit_language_model, in_known_language
from tillwright.llm.neardup import one_of_each
from tillwright.llm.pii import fit_personal_data_model, redact
from tillwright.llm.stages import saved


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any recognisable language."""
    return in_known_language(docs, fit_language_model(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs, fit_personal_data_model(docs)).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; `decoded` is what the ids stand for."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
