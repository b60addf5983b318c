"""Keeping the python title index current from an answer stream.

Every batch is merged into an index store (``plans.maintain``): the batch's
answer ids get their current version, their index rows are rebuilt, and
vote normalisation is redone over all pairs.  Batch ``n`` commits version
``n`` of the store; readers always see the last committed version, and a
replayed batch finds its version committed and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwell.plans import maintain
from askwell.streaming.feeds import read_feed, run_available


def stream_answers_to_index(
    spark: SparkSession,
    data_dir: str,
    feed_path: str,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the index-maintenance stream over what the feed holds now; return the index.

    Questions, word vectors and reference lists are read from ``data_dir``.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            maintain.merge_answers(spark, data_dir, store_root, batch, version=batch_id)
        finally:
            batch.unpersist()

    feed = read_feed(spark, feed_path, "answers", files_per_batch)
    run_available(feed.writeStream.foreachBatch(sink), checkpoint)
    return maintain.latest_index(spark, store_root)
