"""The corpus pipeline: from raw documents to files of token ids.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a lost executor costs one stage's running
tasks, and any stage can be inspected or resumed from.

    from corpus_pipeline import run
    run(spark, "/data/corpus")  # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelake.llm.decontamination import without_leaks
from usagelake.llm.mixing import mixed_documents
from usagelake.llm.near_duplicates import without_near_duplicates
from usagelake.llm.quality_rules import without_repetitive
from usagelake.llm.staging import stage
from usagelake.llm.token_files import encode_documents
from usagelake.sources.tables import read_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return without_repetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take as much of every source as its weight asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files; returns where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
