"""End-to-end jobs over a data folder with ``documents``, ``labels`` and ``benchmark`` tables.

Each job applies one operator to all documents with its usual parameters and
returns a compact row per document (counts, scores, digests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.llm import (
    decontaminate, language_id, language_model, lexical_search, mixture, personal_data, phrases, quality_model, quality_rules, secret_scan, shards,
    similarity_join, token_files,
)
from askwell.llm.texts import id_remainder
from askwell.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text, learned from the labelled documents outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(docs, labels.where(id_remainder("doc_id", 5) != 0))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: counts per kind, a digest and all spans."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text: counts per kind, a digest and all spans."""
    return secret_scan.find_secrets(table(spark, data_dir, "documents"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements of every text and whether the cascade keeps it."""
    return quality_rules.judge(table(spark, data_dir, "documents"), with_counts=True)


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    docs, path = table(spark, data_dir, "documents"), work_dir(spark, "tokens")
    token_files.write_token_files(docs, path)
    found = token_files.read_token_files(spark, path, docs.schema["doc_id"].dataType.simpleString())
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of near-equal bytes and number the rows of each."""
    dealt = shards.shard_documents(table(spark, data_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or its question, one row per document and item."""
    return decontaminate.find_test_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), question_only=True)


def weigh_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected copies in the target mixture, and how often it is drawn."""
    weighed = mixture.sampling_probabilities(table(spark, data_dir, "documents"))
    times = mixture.times_drawn(F.col("doc.doc_id"), F.col("copies"))
    return weighed.select(
        "doc.doc_id", "source", "lang", "topic", "tokens", "probability", (times > 0).alias("sampled"), "copies", times.alias("times_drawn")
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text under a model of the documents outside the held-out seventh."""
    held_out = id_remainder("doc_id", 7) == 2
    scored = language_model.score(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its class of near duplicates."""
    return similarity_join.similar_classes(table(spark, data_dir, "documents"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, from all documents."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from the documents outside the held-out quarter."""
    docs, held_out = table(spark, data_dir, "documents"), id_remainder("doc_id", 4) == 2
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
