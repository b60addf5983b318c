"""Count tables that streams keep: each batch adds its changes to the keys that it touches.

Posts are counted by their current version.  A log keeps the versions that
were current after some batch; a batch appends those that it brings and reads
the log for what they replace.  All of it is joins and aggregations, with no
Python call per post.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askwell.sources.versioned import KeyedTable, VersionedTable


def add_changes(counts: KeyedTable, changes: DataFrame, count_col: str, version: int) -> None:
    """Add the ``delta`` of each key to its count as ``version``; keys that reach zero leave the table.

    Only the parts of the table that hold a changed key are written anew.
    A version that is committed already is not added again.
    """
    if counts.has(version):
        return

    def merge(stored: DataFrame, changed: DataFrame) -> DataFrame:
        both = stored.withColumnRenamed(count_col, "delta").unionByName(changed)
        return both.groupBy(*counts.key).agg(F.sum("delta").cast("bigint").alias(count_col)).where(F.col(count_col) != 0)

    # Read twice: for the parts that it touches, and for the merge.
    summed = changes.groupBy(*counts.key).agg(F.sum("delta").cast("bigint").alias("delta")).where("delta <> 0").persist()
    try:
        counts.update(summed, merge, version)
    finally:
        summed.unpersist()


def count_current(
    counts: KeyedTable, log: VersionedTable, batch: DataFrame, keys_of: Callable[[Column], Column], count_col: str, batch_id: int
) -> None:
    """Count the current version of each ``id`` under the keys that it has.

    ``batch`` holds ``id`` and ``version``, a struct whose greatest value is
    the current one; ``keys_of(version)`` is an array of structs with the key
    columns of ``counts``.  Repeats and older versions change nothing.  The
    counts are committed before the log, so a replayed batch still finds what
    it replaced.
    """
    if log.has(batch_id):
        return
    moved = batch.groupBy("id").agg(F.max("version").alias("version"))
    known = log.read_all()
    if known is None:
        moved = moved.withColumn("before", F.when(F.lit(False), F.col("version")))
    else:
        before = known.join(moved.select("id"), "id", "left_semi").groupBy("id").agg(F.max("version").alias("before"))
        moved = moved.join(before, "id", "left").where("before is null or version > before")
    # Read twice: for the counts, and for the log.
    moved = moved.persist()
    try:
        changes = [
            moved.where(F.col(side).isNotNull()).select(F.explode(keys_of(F.col(side))).alias("_key"), F.lit(delta).cast("long").alias("delta"))
            for side, delta in (("before", -1), ("version", 1))
        ]
        add_changes(counts, changes[0].unionByName(changes[1]).select("_key.*", "delta"), count_col, batch_id)
        log.commit(moved.select("id", "version"), batch_id)
    finally:
        moved.unpersist()
