"""Global ranks and running sums without funnelling a table through one task.

``Window.orderBy`` with no partition sends every row to a single task.  For
tables whose size is not bounded (all tags of a site, all ranks of a
coverage curve) the helpers here range-partition the rows by the order,
number and sum them inside each range, and add the totals of the earlier
ranges, which form a table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askwell.session import ensure_checkpoint_dir


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    sum_of: str | None = None,
    running_col: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based gapless ``rank_col`` (and optionally a running sum).

    ``order`` must be a total order (break ties with a unique column).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(*order)
    ranged = ranged.withColumn("_local_rank", F.row_number().over(local))
    part_aggs = [F.count(F.lit(1)).alias("_n")]
    if sum_of is not None:
        running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranged = ranged.withColumn("_local_sum", F.sum(sum_of).over(running))
        part_aggs.append(F.sum(sum_of).alias("_s"))
    # Both uses below must see the same ranges, and each run of a range
    # partitioning may sample other bounds.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    # One row per range partition: the counts (and sums) of all earlier ranges.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(*part_aggs)
    offsets = offsets.withColumn("_n_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if sum_of is not None:
        offsets = offsets.withColumn("_s_before", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    out = ranged.join(F.broadcast(offsets.drop("_n", "_s")), "_part")
    out = out.withColumn(rank_col, (F.col("_n_before") + F.col("_local_rank")).cast("int"))
    if sum_of is not None:
        out = out.withColumn(running_col, F.col("_s_before") + F.col("_local_sum"))
    return out.drop("_part", "_local_rank", "_local_sum", "_n_before", "_s_before")
