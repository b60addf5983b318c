"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.session import ensure_checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """``u, low``: the smallest of each node ``u`` and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the smallest node id reachable from every node that has an edge.

    Alternates two steps.  The large star links each node's larger neighbours
    to the smallest node near it, the small star its smaller neighbours and
    the node itself.  Both keep the components and flatten them, so a chain of
    n nodes needs about log(n) rounds.  The loop ends when a round changes
    nothing; then every node points at its component's smallest.  Edges with
    a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = lambda df: df.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    down = lambda df: df.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = down(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    before = state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = down(large).checkpoint()
        low = _nearest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = down(small.unionByName(low.select("u", F.col("low").alias("v")))).checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
