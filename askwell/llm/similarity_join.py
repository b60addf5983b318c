"""Jaccard similarity join of texts on word shingles, as classes of near duplicates.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join finds every link that matters for the
classes, in four steps:

1. Shingle hashes are dealt by range and counted where they meet.  A text can
   only have a partner if 80% of its shingles occur elsewhere too, so most
   texts end here.  Equal sets are one from here on.
2. Two linked texts share one of their rarest shingles (all but the 80% that
   they must have in common, rarest first).  Texts connected through these
   form a cluster; links never leave it.
3. A large cluster, such as thousands of edited copies, is compared with a
   central text and some of its partners.  All texts linked to these are one
   class, so no pair among them has to be looked at.
4. The others, and all texts of small clusters, find their partners by a
   T-occurrence search over inverted lists: short lists are merged by a heap,
   long ones are only probed for the candidates found (DivideSkip).  A large
   cluster is cut into blocks, and each pair of blocks is searched once, by
   itself.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askwell.llm.packing import mixed, pack, ranges, ranges_for, unpack
from askwell.llm.texts import WordHashes, lowered, text_batches
from askwell.operators.components import connected_components
from askwell.session import work_dir

WIDTH = 5  # words in a shingle
PERCENT = 80  # least similarity
BITS = 48  # of a shingle's hash
SHINGLES_PER_BLOCK = 1_000_000
DOCS_PER_BLOCK = 65_000
LARGE = 256  # texts in a cluster that is searched at once, and in a block of a larger one
CENTRES = 16  # partners of the central text that large clusters are compared with


def shingles(raw: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, one without words has none."""
    words = lowered(raw).split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WIDTH, len(each))
    if not width:
        return each
    total = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        total = mixed(total + each[i : len(each) - width + 1 + i])
    return np.unique(total >> np.uint64(64 - BITS))


def needed(n: int) -> int:
    """Shingles that a set of n must share with any partner."""
    return -(-PERCENT * n // 100)


def similar(n: int, m: int, shared: int) -> bool:
    return 100 * shared >= PERCENT * (n + m - shared)


def shared_sets(docs: DataFrame, path: str) -> DataFrame:
    """Store ``id, n, digest, keys, rare, weight`` per document of (id, text).

    ``n`` is the size of its shingle set and ``digest`` identifies the set.
    Where a partner is possible, ``keys`` holds the shingles that occur in
    other documents too, ``rare`` those of which any partner shares one, and
    ``weight`` how common the text's shingles are on average.
    """
    spark = docs.sparkSession
    id_type, parts = docs.schema["id"].dataType.simpleString(), ranges_for(docs)
    listed = f"ids array<{id_type}>, sizes array<int>, digests array<binary>"
    dealt = f"part int, block bigint, keys binary, owners binary, counts binary, {listed}"
    found = f"id {id_type}, n int, digest binary, keys array<bigint>, rare array<bigint>, weight double"
    dealt_arrow, found_arrow = (to_arrow_schema(StructType.fromDDL(x)) for x in (dealt, found))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, made = WordHashes(), TaskContext.get().partitionId() << 32
        ids, sets, size = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, sets, size, made
            made += 1
            sizes = [len(s) for s in sets]
            keys, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype="<u2"), sizes)
            order = np.argsort(keys, kind="stable")
            keys, owners = keys[order], owners[order]
            cuts = ranges(keys, BITS, parts)
            rows = [
                {"part": int(p), "block": made, "keys": pack(keys[cuts[p] : cuts[p + 1]]), "owners": pack(owners[cuts[p] : cuts[p + 1]])}
                for p in np.flatnonzero(np.diff(cuts))
            ]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            rows.append({"part": made % parts, "block": made, "ids": ids, "sizes": sizes, "digests": digests})
            ids, sets, size = [], [], 0
            return pa.RecordBatch.from_pylist(rows, dealt_arrow)

        for some, texts in text_batches(batches):
            for one, raw in zip(some, texts, strict=True):
                ids.append(one)
                sets.append(shingles(raw, hashes))
                size += len(sets[-1])
                if size >= SHINGLES_PER_BLOCK or len(ids) >= DOCS_PER_BLOCK:
                    yield flush()
        if ids:
            yield flush()

    def count(table: pa.Table) -> pa.Table:
        """Each block's shingles that other documents hold too, with the number of documents."""
        rows = table.to_pylist()
        asked = [r for r in rows if r["keys"] is not None]
        if asked:
            keys = [unpack(r["keys"], "<u8") for r in asked]
            _, places, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            of = np.split(counts[places], np.cumsum([len(k) for k in keys])[:-1])
            for r, k, n in zip(asked, keys, of, strict=True):
                common = n > 1
                r |= {"keys": pack(k[common]), "owners": pack(unpack(r["owners"], "<u2")[common]), "counts": pack(n[common].astype("<u4"))}
        return pa.Table.from_pylist(rows, dealt_arrow)

    def choose(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        docs = next(r for r in rows if r["ids"] is not None)
        asked = [r for r in rows if r["ids"] is None]
        keys, owners, counts = (
            np.concatenate([np.empty(0, t), *(unpack(r[c], t) for r in asked)]) for c, t in (("keys", "<u8"), ("owners", "<u2"), ("counts", "<u4"))
        )
        order = np.lexsort((keys, counts, owners))
        keys, counts = keys[order], counts[order]
        ends = np.cumsum(np.bincount(owners, minlength=len(docs["ids"])))
        out, start = [], 0
        for one, n, digest, end in zip(docs["ids"], docs["sizes"], docs["digests"], ends, strict=True):
            own, least = keys[start:end], needed(n)
            row = {"id": one, "n": n, "digest": digest}
            if n and len(own) >= least:
                own = own.astype(np.int64)
                row |= {"keys": own, "rare": own[: len(own) - least + 1], "weight": float(counts[start:end].sum() / n)}
            out.append(row)
            start = end
        return pa.Table.from_pylist(out, found_arrow)

    counted = docs.select("id", "text").mapInArrow(deal, dealt).groupBy("part").applyInArrow(count, dealt)
    counted.groupBy("block").applyInArrow(choose, found).write.parquet(path)
    return spark.read.schema(found).parquet(path)


def search(sets: list[list[int]], sizes: list[int], sides: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of opposite sides, by T-occurrence search with DivideSkip.

    Sides are 1 and -1; sets of side 0 are compared with each other.
    ``sizes`` counts whole sets; ``sets`` may leave out what no other holds.
    Sets already connected are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: sizes[i])  # a partner met so far is no larger
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    held: dict[int, dict[int, list[int]]] = {-1: {}, 0: {}, 1: {}}
    for q, at in enumerate(order):
        lists = held[-sides[at]]
        own = sorted((lists[k] for k in sets[at] if k in lists), key=len, reverse=True)
        least = needed(sizes[at])
        if len(own) >= least:
            n_long = min(least - 1, int(least / (0.01 * math.log2(len(own[0]) + 1) + 1)))
            for r, same in groupby(heapq.merge(*own[n_long:])):
                shared = sum(1 for _ in same)
                if shared >= least - n_long and find(r) != find(q):
                    for long in own[:n_long]:
                        place = bisect_left(long, r)
                        shared += place < len(long) and long[place] == r
                    if similar(sizes[at], sizes[order[r]], shared):
                        root[find(r)] = find(q)
                        yield at, order[r]
        for k in sets[at]:
            held[sides[at]].setdefault(k, []).append(q)


def clusters(sets: DataFrame) -> DataFrame:
    """``node, component``: texts connected through shared rare shingles."""
    each = sets.select("id", F.explode("rare").alias("key"))
    first = each.groupBy("key").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("held")).where("held > 1")
    return connected_components(each.join(first, "key").where("id <> low").select("id", "low"), "id", "low")


def _near(members: DataFrame, centres: DataFrame) -> DataFrame:
    """``cluster, id, centre`` of the members similar to a centre of their cluster."""
    shared = F.size(F.array_intersect("keys", "centre_keys"))
    alike = 100 * shared >= PERCENT * (F.col("n") + F.col("centre_n") - shared)
    named = centres.select("cluster", F.col("id").alias("centre"), F.col("n").alias("centre_n"), F.col("keys").alias("centre_keys"))
    return members.join(named, "cluster").where(alike).select("cluster", "id", "centre")


def block_pairs(members: DataFrame, known: DataFrame) -> DataFrame:
    """``cluster, low, high, side, id, n, keys``: the texts of each pair of blocks to compare.

    Texts linked to a centre (``known``) and the others lie in separate blocks
    of about ``LARGE`` texts.  The others meet every block of their cluster
    once, their own included; known texts do not meet each other.
    """
    counts = known.groupBy("cluster").agg(F.count_distinct("id").alias("linked"))
    linked = F.coalesce("linked", F.lit(0))
    open_blocks, known_blocks = (F.ceil(n / LARGE).cast("int") for n in (F.col("held") - linked, linked))
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.greatest(blocks, F.lit(1))).cast("int")
    is_open = F.col("centre").isNull()
    own = F.when(is_open, place(open_blocks)).otherwise(open_blocks + place(known_blocks))
    met = F.when(is_open, open_blocks + known_blocks).otherwise(open_blocks)
    joined = members.join(known, ["cluster", "id"], "left").join(counts, "cluster", "left")
    dealt = joined.select("cluster", "id", "n", "keys", own.alias("own"), F.explode(F.when(met > 0, F.sequence(F.lit(0), met - 1))).alias("other"))
    side = F.signum(F.col("other") - F.col("own")).cast("int")
    return dealt.select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), side.alias("side"), "id", "n", "keys")


def links(sets: DataFrame, path: str) -> DataFrame:
    """``src, dst``: links that connect every class of similar sets."""
    spark = sets.sparkSession
    found = clusters(sets).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    counts = found.groupBy("cluster").agg(F.count(F.lit(1)).alias("held"))
    sets.join(found.join(counts, "cluster"), "id").drop("rare", "digest").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    # In a large cluster, what is similar to the most central text, or to one of its partners, needs no search.
    large = members.where(F.col("held") > LARGE)
    top = large.groupBy("cluster").agg(F.max_by(F.struct("id", "n", "keys"), "weight").alias("top")).select("cluster", "top.*")
    first = _near(large, top)
    first.write.parquet(f"{path}/first")
    first = spark.read.schema(first.schema).parquet(f"{path}/first")
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("weight"), "id"))
    partners = large.join(first, ["cluster", "id"], "left_semi").withColumn("rank", rank).where(F.col("rank") <= CENTRES)
    second = _near(large.join(first, ["cluster", "id"], "left_anti"), partners).groupBy("cluster", "id").agg(F.min("centre").alias("centre"))
    second.write.parquet(f"{path}/second")
    known = first.unionByName(spark.read.schema(second.schema).parquet(f"{path}/second"))

    fields = f"src {sets.schema['id'].dataType.simpleString()}, dst {sets.schema['id'].dataType.simpleString()}"
    arrow = to_arrow_schema(StructType.fromDDL(fields))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        pairs = search(*(table[c].to_pylist() for c in ("keys", "n", "side")))
        return pa.Table.from_pylist([{"src": ids[a], "dst": ids[b]} for a, b in pairs], arrow)

    searched = block_pairs(members, known).groupBy("cluster", "low", "high").applyInArrow(compare, fields)
    return searched.unionByName(known.select(F.col("id").alias("src"), F.col("centre").alias("dst")))


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` per document: its set's size and the smallest id reachable by links.

    A text without words has no shingles and no links.  Equal texts are
    linked.  Rows that share an id count as one document's.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "similarity-join")
    stored = shared_sets(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), f"{path}/sets")
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("id")))
    distinct = stored.where("keys is not null").withColumn("place", first).where("place = 1").drop("place")
    distinct.write.parquet(f"{path}/distinct")
    distinct = spark.read.schema(stored.schema).parquet(f"{path}/distinct")
    classes = connected_components(links(distinct, path))
    lowest = distinct.select("digest", F.col("id").alias("node")).join(classes, "node", "left")
    lowest = lowest.select("digest", F.coalesce("component", "node").alias("lowest"))
    return stored.select("id", "n", "digest").join(lowest, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id")
    )


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their class; repeated rows of an id and text count once."""
    classes = similar_classes(docs, id_col, text_col)
    path = work_dir(docs.sparkSession, "similarity-join")
    classes.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id")).write.parquet(path)
    kept = docs.sparkSession.read.schema(f"kept_id {docs.schema[id_col].dataType.simpleString()}").parquet(path)
    # Both sides are large for any corpus worth the join, so the plan is the same for all.
    rows = docs.join(kept.hint("merge"), F.col(id_col).eqNullSafe(F.col("kept_id")), "left_semi")
    if kept.groupBy("kept_id").count().where("count > 1").isEmpty():
        return rows
    return rows.dropDuplicates([id_col, text_col])
