"""Shards of near-equal size by k-d tree partitioning.

The documents are points in a space of metadata (length, language).
The tree cuts every node at a weighted median along the dimension in which it
is widest, until each leaf has its share of the bytes; the leaves are the
shards, so each holds documents of similar kind.  Rows that are equal in that
dimension are ordered by their text's checksum and then by a hash of the id,
so copies of a text stay together unless a cut must run through them.

All medians of a level are found together from sums by value: no row is
sorted globally and no node is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from askwell.session import work_dir

ROWS_PER_NUMBERING = 100_000


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cut(rows: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """``node`` and, per key, the value at which the wanted weight is reached in the order of ``keys``.

    Only rows equal to the cut in the earlier keys count for the next one.
    ``nodes`` has a row per node, so it fits every task.
    """
    cuts, tied = nodes.select("node", "want"), rows
    for i, key in enumerate(keys):
        order = Window.partitionBy("node").orderBy(key)
        sums = (
            tied.join(F.broadcast(cuts), "node")
            .groupBy("node", "want", *[f"cut_{k}" for k in keys[:i]], key)
            .agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(order))
            # The last value whose middle lies before the wanted weight; the first one if none does.
            .withColumn("fits", F.col("upto") - F.col("size") / (2 if i == len(keys) - 1 else 1) <= F.col("want"))
        )
        best = Window.partitionBy("node").orderBy(F.desc("fits"), F.when(F.col("fits"), -F.col("upto")).otherwise(F.col("upto")))
        found = sums.withColumn("place", F.row_number().over(best)).where("place = 1")
        # What is still wanted from the rows tied at this value.
        want = F.col("want") - F.col("upto") + F.col("size")
        cuts = found.select("node", want.alias("want"), *[f"cut_{k}" for k in keys[:i]], F.col(key).alias(f"cut_{key}"), F.col("fits"))
        cuts = _stored(cuts, work_dir(rows.sparkSession, "shards"))
        tied = tied.join(F.broadcast(cuts.select("node", f"cut_{key}")), "node").where(F.col(key) == F.col(f"cut_{key}")).drop(f"cut_{key}")
        cuts = cuts if i == len(keys) - 1 else cuts.drop("fits")
    return cuts.drop("want")


def split_evenly(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to rows of (id, size, checksum, dimensions).

    ``rows`` must be cheap to read again, such as a stored table.
    """
    spark = rows.sparkSession
    whole = rows.agg(*[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).first()
    state = rows.select(
        "*", F.lit(0).alias("node"), F.lit(shards).alias("leaves"),
        F.floor(F.col("text_crc32") / 65536).alias("copy"), F.pmod(F.xxhash64("doc_id"), 65536).cast("int").alias("spread"),
    )
    keys = ["value", "copy", "spread"]
    names = [*rows.columns, "copy", "spread", "node", "leaves"]
    while shards > 1:
        widths = [((F.max(d) - F.min(d)) / float(whole[d] or 1)).alias(f"w_{d}") for d in dimensions]
        nodes = state.where("leaves > 1").groupBy("node", "leaves").agg(F.sum("size").alias("total"), *widths)
        widest = F.greatest(*[F.col(f"w_{d}") for d in dimensions], F.lit(0.0))
        axis = F.coalesce(*[F.when(F.col(f"w_{d}") == widest, F.lit(i)) for i, d in enumerate(dimensions)], F.lit(0))
        half = F.floor(F.col("leaves") / 2).cast("int")
        nodes = _stored(nodes.select("node", axis.alias("axis"), (F.col("total") * half / F.col("leaves")).alias("want")), work_dir(spark, "shards"))
        value = reduce(lambda found, i: F.when(F.col("axis") == i, F.col(dimensions[i])).otherwise(found), range(len(dimensions)), F.lit(0))
        placed = state.join(F.broadcast(nodes.select("node", "axis")), "node", "left").withColumn("value", value.cast("bigint"))
        cuts = _cut(placed.where("leaves > 1"), nodes, keys)
        left, tied = F.lit(False), F.lit(True)
        for k in keys:
            left = left | (tied & (F.col(k) < F.col(f"cut_{k}")))
            tied = tied & (F.col(k) == F.col(f"cut_{k}"))
        left = left | (tied & F.col("fits"))
        moved = placed.join(F.broadcast(cuts), "node", "left").withColumn("left", left).select(
            *names[:-2],
            F.when((F.col("leaves") == 1) | F.col("left"), F.col("node")).otherwise(F.col("node") + half).alias("node"),
            F.when(F.col("leaves") == 1, 1).when(F.col("left"), half).otherwise(F.col("leaves") - half).alias("leaves"),
        )
        state = _stored(moved, work_dir(spark, "shards"))  # ids and numbers only; keeps every level's plan short
        shards = -(-shards // 2)
    return state.select(*rows.columns, F.col("node").alias("shard"))


def number_rows(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard, counted in many small parts."""
    parts = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.ceil(F.col("held") / ROWS_PER_NUMBERING)))
    counts = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("held"))
    dealt = rows.join(F.broadcast(counts), "shard").withColumn("part", parts)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order)) - 1
    numbered = dealt.withColumn("place", place).join(offsets.select("shard", "part", "before"), ["shard", "part"])
    return numbered.select(*rows.columns, (F.col("before") + F.col("place")).cast("bigint").alias("slot"))


def metadata(docs: DataFrame) -> DataFrame:
    """Id, size (UTF-8 bytes of the text plus 8), checksum and numeric metadata of each document.

    Length counts in steps of an eighth of a doubling.  The language becomes a
    number by checksum, which keeps equal values together; a missing column or
    value counts as empty.  Copies of a text agree in both.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.floor(F.log2(F.octet_length(text) + F.lit(1)) * 8).alias("length"),
        F.crc32(language).alias("language"),
    )


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document, with near-equal bytes per shard.

    Without ``shards`` there are as many as ``target_bytes`` asks for.  Null
    texts weigh 8 bytes; repeated rows count each; an empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    stored = _stored(metadata(docs), work_dir(spark, "shards"))
    if shards is None:
        shards = max(1, -(-(stored.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    sharded = split_evenly(stored, ["length", "language"], shards)
    return number_rows(sharded, [F.col("doc_id"), F.col("text_crc32")]).select("doc_id", "size", "text_crc32", "shard", "slot")
