"""From raw documents to packed training sequences.

Each stage works on the documents that the one before it left.  ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, lines, packing, quality, simhash
from marquee.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short or repetitive, and those of hosts full of them."""
    return quality.good_documents(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that several documents share from all but one of them."""
    return lines.deduplicated(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def sequence_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of each piece of a document, and its place in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer_file(), with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables))
    return docs
