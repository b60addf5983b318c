"""Exact k-nearest-neighbour scoring in blocks.

Exact top-k retrieval must score every (query, item) combination, but it
should not *materialise* them as rows, nor send copies of either side to many
places.  The items are written once to the shared folder.  The queries are
dealt over the tasks, and each task reads the items there, a bounded block at
a time, computes the scores with matrix products and keeps only each query's
best ``k``.  So what is shuffled and written grows with the tables, and only
the arithmetic with their product.

With many items, similar vectors are put together in blocks, and a bound on
the scores between two blocks tells which pairs need not meet.

Score of a (query, item) pair::

    cos(q, item) + bonus(item)     NULL when dot(q, item) == 0

Rows are ranked by score descending, NULLs last, then by the item's tie
columns ascending.
"""

from __future__ import annotations

import sys

import math
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askwell.functions.vectors import cosine, is_zero
from askwell.operators.scoring import QUERIES_AT_A_PASS, nearest_leaders, score_stored
from askwell.operators.scoring import score_blocks as _score_blocks
from askwell.session import ensure_checkpoint_dir, work_dir


@dataclass(frozen=True)
class KnnSpec:
    # Best items kept per query; None keeps every valid pair (all-pairs tables).
    k: int | None
    # Keep pairs whose dot product is 0 as NULL-scored candidates (ranked
    # last) instead of skipping them.
    keep_null: bool = True
    # Only keep pairs with cosine strictly greater than this (None: no bound).
    min_cosine: float | None = None
    # Only keep pairs with cosine at least this (None: no bound).
    cosine_at_least: float | None = None
    # Skip pairs where the query key equals the item's first tie column.
    exclude_self: bool = False
    # Item rows per block and query rows per block.
    item_block_rows: int = 131_072
    query_block_rows: int = 2048


# From so many item blocks on, bounds decide which blocks a query block meets.
BLOCKS_TO_BOUND = 8
# Leaders around which items are grouped, per item block.
LEADERS_PER_BLOCK = 2
# Distinct vectors that tell whether bounds can leave out anything.
VECTORS_TO_TRY = 2048
# Tasks that share the work, if there is enough of it.
TASKS_TO_FILL = 48
# Pairs of blocks that a task scores, if there are many.
PAIRS_PER_TASK = 64
# Tasks that divide the items among them get at least so many each.
LEAST_ITEM_ROWS = 32_768
# Rounding room in a bound on cosines.
BOUND_SLACK = 1e-6


def block_top_k(
    queries: DataFrame,
    items: DataFrame,
    spec: KnnSpec,
    tie_cols: list[str],
    query_key: str = "query_id",
    query_vec: str = "qvec",
    item_vec: str = "features",
    bonus_col: str | None = None,
) -> DataFrame:
    """Each query's best ``spec.k`` items: query_id, tie cols, dot, cosine, score, rank.

    With ``spec.k`` None every valid pair is returned, without rank.

    ``tie_cols`` are long columns identifying an item, in tie-break order;
    ``bonus_col`` is an optional double added to the cosine.
    """
    asked = queries.select(F.col(query_key).alias("query_id"), F.col(query_vec).alias("vec"))
    path = _stored(items, tie_cols, item_vec, bonus_col)
    placed = items.sparkSession.read.parquet(path)
    ni_blocks = math.ceil(placed.count() / spec.item_block_rows)
    ranked_or_cut = spec.k is not None or spec.cosine_at_least is not None
    if ranked_or_cut and ni_blocks >= BLOCKS_TO_BOUND:
        leaders = _leaders(placed, ni_blocks)
        if leaders is not None:
            return rank_partial(_near_blocks(asked, placed, leaders, spec, tie_cols), spec, tie_cols)
    return rank_partial(_all_items(asked, path, spec, tie_cols), spec, tie_cols)


def _stored(items: DataFrame, keys: list[str], item_vec: str, bonus_col: str | None) -> str:
    """Write ``keys, vec, bonus`` of the items to the shared folder, where every task can read them."""
    path = work_dir(items.sparkSession, "scored_items")
    bonus = F.coalesce(F.col(bonus_col).cast("double"), F.lit(0.0)) if bonus_col else F.lit(0.0)
    items.select(*[F.col(c).cast("long").alias(c) for c in keys], F.col(item_vec).alias("vec"), bonus.alias("bonus")).write.parquet(path)
    return path


def _all_items(queries: DataFrame, path: str, spec: KnnSpec, tie_cols: list[str], lists_path: str | None = None, n_probe: int | None = None) -> DataFrame:
    """Scores of every query (``query_id, vec``) with the items stored at ``path``.

    Queries are shuffled once and items not at all: each task reads them from
    the shared folder.  Few queries are sent to several tasks, each of which
    reads its share of the files.
    """
    items = queries.sparkSession.read.parquet(path)
    nq = queries.count()
    tasks = max(1, min(TASKS_TO_FILL, math.ceil(nq / spec.query_block_rows)), math.ceil(nq / QUERIES_AT_A_PASS))
    shares = max(1, min(TASKS_TO_FILL // tasks, items.count() // LEAST_ITEM_ROWS, len(items.inputFiles())))
    sent = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"), F.col("query_id").cast("long").alias("query_id"), "vec")
    if shares == 1:
        sent = sent.repartition(tasks)
    else:
        sent = sent.repartition(2 * shares * tasks, "share", F.pmod(F.xxhash64("query_id"), F.lit(tasks)))
    return sent.mapInArrow(score_stored(spec, tie_cols, path, shares, lists_path, n_probe), _out_schema(tie_cols))


def _around_leaders(rows: DataFrame, leaders: DataFrame) -> DataFrame:
    """``rows`` with ``leader``, the nearest one (NULL for zero vectors), and ``near``, the cosine to it.

    Leaders are few, so each task reads them and no row is shuffled.
    """
    added = [T.StructField("leader", T.LongType()), T.StructField("near", T.DoubleType())]
    return rows.mapInArrow(nearest_leaders(_stored(leaders, ["leader"], "centre", None)), T.StructType([*rows.schema.fields, *added]))


def _leader_blocks(rows: DataFrame, key: list[str], per_block: int) -> DataFrame:
    """``rows`` with ``block``: at most about ``per_block`` rows of one leader, told apart by the hash of ``key``.

    Rows without a leader are left out.  Of two leaders in the same direction,
    rounding decides which is nearer, and that may turn out otherwise when the
    rows are counted, so a leader without a count keeps its rows.
    """
    sizes = rows.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / per_block).alias("_subs"))
    placed = rows.where(F.col("leader").isNotNull()).join(F.broadcast(sizes), "leader", "left")
    return placed.withColumn("block", F.xxhash64("leader", F.pmod(F.xxhash64(*key), F.coalesce("_subs", F.lit(1))))).drop("_subs")


def block_bounds(query_blocks: DataFrame, item_blocks: DataFrame, leaders: DataFrame) -> DataFrame:
    """``qb, ib, cosine_bound, bound``: no pair of the two blocks has a higher cosine or score.

    An angle between two vectors is at least that between their leaders, less
    the angles to these leaders.
    """
    asked = leaders.select(F.col("leader").alias("query_id"), F.col("centre").alias("vec"))
    between = _all_items(asked, _stored(leaders, ["leader"], "centre", None), KnnSpec(k=None), ["leader"])
    # Dot products of 0 have no cosine; such leaders stand at a right angle.
    between = between.select(F.col("query_id").alias("q_leader"), "leader", F.nanvl("cosine", F.lit(0.0)).alias("cosine"))
    angle = lambda c: F.acos(F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))
    pairs = query_blocks.select("qb", F.col("leader").alias("q_leader"), F.col("near").alias("q_near")).join(between, "q_leader")
    pairs = pairs.join(item_blocks.select("ib", "leader", "near", "bonus"), "leader")
    gap = angle(F.col("cosine")) - angle(F.col("q_near")) - angle(F.col("near"))
    best = F.cos(F.greatest(gap, F.lit(0.0))) + BOUND_SLACK
    return pairs.select("qb", "ib", "cosine", best.alias("cosine_bound"), (best + F.col("bonus")).alias("bound"))


def worthwhile(bounds: DataFrame, spec: KnnSpec) -> DataFrame:
    """Pairs of blocks that can hold a cosine within the limits of ``spec``."""
    limits = [c for c in (spec.min_cosine, spec.cosine_at_least) if c is not None]
    return bounds.where(F.col("cosine_bound") >= max(limits)) if limits else bounds


def _leaders(items: DataFrame, ni_blocks: int) -> DataFrame | None:
    """Some distinct vectors, chosen by hash; None where they lie too close together for bounds.

    Two groups can only be told apart if their leaders lie further from each
    other than their members from both leaders.  Where that does not hold for
    usual vectors, nearly all blocks have to meet anyway.
    """
    ensure_checkpoint_dir(items.sparkSession)
    vectors = items.where(~is_zero(F.col("vec"))).select(F.xxhash64("vec").alias("leader"), F.col("vec").alias("centre")).dropDuplicates(["leader"])
    n = vectors.count()
    chosen = lambda rows: F.pmod("leader", F.lit(max(1, n // rows))) == 0
    leaders = vectors.where(chosen(LEADERS_PER_BLOCK * ni_blocks)).checkpoint()
    tried = _around_leaders(vectors.where(chosen(VECTORS_TO_TRY)).join(leaders, "leader", "left_anti").select(F.col("centre").alias("vec")), leaders)
    apart = leaders.select(F.col("leader").alias("_other"), F.col("centre").alias("vec")).crossJoin(leaders).where("leader <> _other")
    near = tried.agg(F.median("near")).first()[0]
    far = apart.agg(F.median(F.coalesce(cosine(F.col("vec"), F.col("centre")), F.lit(0.0)))).first()[0]
    if near is None or far is None:
        return None
    angle = lambda c: math.acos(max(-1.0, min(1.0, c)))
    return leaders if angle(far) > 2 * angle(near) else None


def _near_blocks(queries: DataFrame, items: DataFrame, leaders: DataFrame, spec: KnnSpec, tie_cols: list[str]) -> DataFrame:
    """The same best scores as from all blocks, without the pairs of blocks that cannot hold one.

    Both sides are grouped around leaders, chosen among the items by hash.
    Every query block first meets the item block that promises most.  The
    worst ``k``-th score found there is what another block's bound has to
    reach.  Queries that find fewer than ``k`` scores make their block meet
    all others; zero vectors score NULL with everything, so the first items
    answer them.
    """
    i_path, placed = _stored_blocks(_leader_blocks(_around_leaders(items, leaders), tie_cols, spec.item_block_rows))
    i_blocks = placed.groupBy(F.col("block").alias("ib"), "leader").agg(F.min("near").alias("near"), F.max("bonus").alias("bonus"))
    q_path, asked = _stored_blocks(_leader_blocks(_around_leaders(queries, leaders), ["query_id"], spec.query_block_rows))
    asked = asked.withColumnRenamed("block", "qb")
    q_blocks = asked.groupBy("qb", "leader").agg(F.min("near").alias("near"))

    def scored(meetings: DataFrame) -> DataFrame:
        # Only the blocks' numbers are sent; pairs with the same items follow each other.
        n = bounds.count()
        tasks = max(1, min(4 * TASKS_TO_FILL, n // 4), n // PAIRS_PER_TASK)
        work = meetings.repartitionByRange(tasks, "ib", "qb").sortWithinPartitions("ib", "qb")
        work = work.select("qb", "ib", F.lit(q_path).alias("q_path"), F.lit(i_path).alias("i_path"))
        return work.mapInPandas(_score_blocks(spec, tie_cols), _out_schema(tie_cols))

    bounds = worthwhile(block_bounds(q_blocks, i_blocks, leaders), spec).checkpoint()
    if spec.k is None:
        return scored(bounds.select("qb", "ib"))
    first = bounds.groupBy("qb").agg(F.max_by("ib", F.struct("bound", "cosine", "ib")).alias("ib"))
    found = scored(first).checkpoint()
    kth = found.where(~F.isnan("score")).groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("kth")).where(F.col("n") == spec.k)
    needed = asked.select("qb", "query_id").join(kth, "query_id", "left")
    needed = needed.groupBy("qb").agg(F.min(F.coalesce("kth", F.lit(-math.inf))).alias("needed"))
    rest = bounds.join(needed, "qb").where(F.col("bound") >= F.col("needed")).join(first, ["qb", "ib"], "left_anti")
    found = found.unionByName(scored(rest.select("qb", "ib")))
    if not spec.keep_null:
        return found
    # NULL scores: zero items for queries that lack k scores, and the first items for zero queries.
    short = asked.select("query_id").join(kth, "query_id", "left_anti")
    nothing = [F.lit(0.0).alias("dot"), *(F.lit(math.nan).alias(c) for c in ("cosine", "score"))]
    zero_items = _first_items(items.where(is_zero(F.col("vec"))), tie_cols, spec.k)
    first_items = _first_items(items, tie_cols, spec.k)
    zero_queries = queries.where(is_zero(F.col("vec"))).select("query_id")
    for some, those in ((short, zero_items), (zero_queries, first_items)):
        found = found.unionByName(some.select("query_id", F.explode(those.scalar()).alias("item")).select("query_id", "item.*", *nothing))
    return found


def _stored_blocks(rows: DataFrame) -> tuple[str, DataFrame]:
    """Write ``rows`` to the shared folder, each ``block`` into a folder of its own, and read them back."""
    path = work_dir(rows.sparkSession, "scored_blocks")
    rows.repartition("block").write.partitionBy("block").parquet(path)
    schema = T.StructType([f for f in rows.schema if f.name != "block"] + [T.StructField("block", T.LongType())])
    return path, rows.sparkSession.read.schema(schema).parquet(path)


def _first_items(items: DataFrame, tie_cols: list[str], k: int) -> DataFrame:
    """One row with the list of the first ``k`` items in tie order."""
    first = items.select(*[F.col(c).cast("long").alias(c) for c in tie_cols]).orderBy(*tie_cols).limit(k)
    return first.agg(F.collect_list(F.struct(*tie_cols)))


def _out_schema(tie_cols: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("query_id", T.LongType())]
        + [T.StructField(c, T.LongType()) for c in tie_cols]
        + [
            T.StructField("dot", T.DoubleType()),
            T.StructField("cosine", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
        ]
    )


def rank_partial(partial: DataFrame, spec: KnnSpec, tie_cols: list[str]) -> DataFrame:
    """Final ranking of the per-block survivors: at most k rows per query."""
    w = Window.partitionBy("query_id").orderBy(
        F.col("score").desc_nulls_last(), *[F.col(c).asc() for c in tie_cols]
    )
    # NaN must become NULL before ranking: NaN sorts first in a descending order.
    partial = partial.withColumn(
        "score", F.nanvl(F.col("score"), F.lit(None).cast("double"))
    ).withColumn("cosine", F.nanvl(F.col("cosine"), F.lit(None).cast("double")))
    if spec.k is None:
        return partial
    return partial.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= spec.k
    )


def listed_top_k(
    queries: DataFrame, items: DataFrame, leaders: DataFrame, n_probe: int, spec: KnnSpec, tie_cols: list[str], bonus_col: str | None = None
) -> DataFrame:
    """Like ``block_top_k``, but a query only meets the items of its ``n_probe`` nearest lists.

    ``leaders`` has a row per list: ``list_id, features, bonus``.  It is about as
    long as the square root of the items, so every task reads all of it and
    finds the lists that its queries visit by itself.  A query is sent to one
    task, not to its lists, and a list that holds a third of all items is
    searched by all tasks.
    """
    asked = queries.select("query_id", F.col("qvec").alias("vec"))
    paths = _stored(items, [*tie_cols, "list_id"], "features", bonus_col), _stored(leaders, ["list_id"], "features", "bonus")
    return rank_partial(_all_items(asked, paths[0], spec, tie_cols, paths[1], n_probe), spec, tie_cols)


# Functions run inside Python tasks are shipped by value, so executors need
# numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
