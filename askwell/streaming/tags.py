"""Live tag counts from a question stream, correcting edited questions.

Per question id, a log keeps the current version's activity time, title and
tag list.  When a later version arrives, the question leaves the counts of its
old tags and enters those of its new ones; a repeated delivery or an older
version changes nothing.  The sink
adds each batch's changes to the count table, committed as one version per
batch, so a replayed batch after a restart is not counted twice.  A version
rewrites only the parts of the table that hold a changed tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.functions.tags import tag_list
from askwell.sources.versioned import KeyedTable, VersionedTable
from askwell.streaming.counts import count_current
from askwell.streaming.feeds import read_feed, run_available

COUNTS_SCHEMA = "tag string, question_count bigint"


def question_versions(questions: DataFrame) -> DataFrame:
    """``id, version``: what decides which row of a question is current, and its tags.

    Later activity wins; equal activity falls back to the greater title, then
    the greater tag string, as the batch reduction does.
    """
    tags = F.coalesce(tag_list(F.col("tags")), F.array().cast("array<string>"))
    return questions.select(
        "id",
        F.struct(
            F.unix_micros("last_activity_date").alias("activity"),
            "title",
            F.array_join(tags, "|").alias("tags"),
        ).alias("version"),
    )


def counts_table(spark: SparkSession, store_root: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_root.rstrip('/')}/counts", ["tag"], COUNTS_SCHEMA)


def stream_tag_counts(
    spark: SparkSession,
    feed_path: str,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the tag-count stream over what the feed holds now; return the counts."""
    counts = counts_table(spark, store_root)

    log = VersionedTable(spark, f"{store_root.rstrip('/')}/versions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        count_current(counts, log, batch, lambda v: F.transform(tag_list(v["tags"]), lambda t: F.struct(t.alias("tag"))), "question_count", batch_id)

    versions = question_versions(read_feed(spark, feed_path, "questions", files_per_batch))
    run_available(versions.writeStream.foreachBatch(sink), checkpoint)
    return counts.read()
