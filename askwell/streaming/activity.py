"""Answers and distinct answerers per day, from an answer stream.

Per answer id, a log keeps the current version's order key, day of creation
and owner.  A later version moves the answer's contribution
(-1 from the old day and owner, +1 to the new); repeats and older versions
change nothing; a late row, however late, lands in its own day.  The sink
keeps a count per (day, owner) table, committed as one version per batch
that rewrites only the parts with a changed count, from which both daily figures follow: answers is the sum of counts, and
answerers the number of non-null owners with a positive count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.operators.tags import utc_date
from askwell.sources.versioned import KeyedTable, VersionedTable
from askwell.streaming.counts import count_current
from askwell.streaming.feeds import read_feed, run_available

COUNTS_SCHEMA = "day int, owner string, n bigint"


def answer_versions(answers: DataFrame) -> DataFrame:
    """``id, version``: what decides which row of an answer is current, and its day and owner.

    Latest edit (or creation), then latest arrival, as the batch reduction;
    equal keys fall back to the greater owner and creation time.
    """
    return answers.select(
        "id",
        F.struct(
            F.unix_micros(F.coalesce("last_edit_date", "creation_date")).alias("event"),
            F.unix_micros("ingested_at").alias("arrived"),
            # A missing owner sorts before all others.
            F.col("owner_user_id").cast("string").alias("owner"),
            F.unix_micros("creation_date").alias("created"),
            F.unix_date(utc_date(F.col("creation_date"))).alias("day"),
        ).alias("version"),
    )


def daily_counts(counts: DataFrame) -> DataFrame:
    """``day, answers, answerers`` from the (day, owner, n) table."""
    return (
        counts.where(F.col("n") > 0)
        .groupBy("day")
        .agg(
            F.sum("n").cast("bigint").alias("answers"),
            F.count("owner").cast("bigint").alias("answerers"),
        )
        .select(F.date_from_unix_date("day").alias("day"), "answers", "answerers")
    )


def stream_daily_answer_counts(
    spark: SparkSession,
    feed_path: str,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the activity stream over what the feed holds now; return the daily table."""
    counts = KeyedTable(spark, f"{store_root.rstrip('/')}/day_owner", ["day", "owner"], COUNTS_SCHEMA)

    log = VersionedTable(spark, f"{store_root.rstrip('/')}/versions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        count_current(counts, log, batch, lambda v: F.array(F.struct(v["day"].alias("day"), v["owner"].alias("owner"))), "n", batch_id)

    versions = answer_versions(read_feed(spark, feed_path, "answers", files_per_batch))
    run_available(versions.writeStream.foreachBatch(sink), checkpoint)
    return daily_counts(counts.read())
