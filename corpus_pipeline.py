"""From raw documents to sharded training data.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept; all but the last return rows of the documents table.  Every
step's result is stored and read again, so a later step never repeats an
earlier one and a stopped run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwell.llm import decontaminate, mixture, quality_rules, shards, similarity_join
from askwell.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return similarity_join.one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or its question."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), question_only=True)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents, rare kinds repeatedly, so that sources, languages and topics meet their target shares."""
    return mixture.mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of near-equal bytes."""
    return shards.shard_documents(docs, shards=24)


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("mixture", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs, path = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
