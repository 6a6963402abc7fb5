"""Turn raw documents into training files: filter, deduplicate, mix and encode.

``STAGES`` lists the steps in order. Each takes the documents that its
predecessor kept and the folder of tables, and returns the documents it keeps;
the last one returns a description of the files it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontaminate import drop_contaminated
from ledgerline.llm.mixing import sample_mixture
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.token_files import encode_documents
from ledgerline.llm.toxicity import drop_toxic
from ledgerline.session import scratch_dir
from ledgerline.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, as learned from the labels."""
    return drop_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word sequences."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares."""
    return sample_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and describe each one's ids."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``; each stage's output is written before the next."""
    path = table_path(sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept = stage(spark, spark.read.parquet(path), sf_dir)
        path = scratch_dir(spark, f"corpus-stage-{number}")
        kept.write.parquet(path)
    return spark.read.parquet(path)
