"""Ranked lexical search: the best documents for each of a set of query texts.

Only words of the queries matter, so each document shrinks to a vector of
those.  A task keeps its vectors in trees: words in order of frequency make a
path, documents with the same first words share it, and every node knows the
largest count of each word and the smallest length factor below it.  These
bound the score of any document under the node, so a query goes down the most
promising branches first and leaves out those that cannot reach its best
results so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from askwell.llm.texts import text_batches
from askwell.session import work_dir

DOCS_PER_TREE = 16_384
DOCS_PER_LEAF = 32
QUERY_BYTES = 500_000  # query text searched at a time; bounds the words that a task has to know
_SIGNS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_CLEAN = bytes.maketrans(_SIGNS + bytes(range(65, 91)), b" " * len(_SIGNS) + bytes(range(97, 123)))


def terms_of(raw: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; A-Z in lower case."""
    return raw.translate(_CLEAN).split()


def word_value(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a word that occurs ``count`` times in a document adds per unit of weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * length)


def _vectors(docs: DataFrame, terms: dict[bytes, int], path: str) -> DataFrame:
    """Store ``id, n, terms, counts``: each document's number of terms, and how often it holds those of the queries."""
    schema = StructType([docs.schema["id"], *StructType.fromDDL("n bigint, terms array<int>, counts array<int>").fields])

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for ids, texts in text_batches(batches):
            sizes, found = [], []
            for raw in texts:
                words = terms_of(raw)
                sizes.append(len(words))
                found.append(np.unique(np.fromiter((t for t in map(terms.get, words) if t is not None), np.int32), return_counts=True))
            ends = np.cumsum([0, *(len(t) for t, _ in found)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(c).astype(np.int32)) for c in zip(*found, strict=True)]
            yield pa.record_batch([pa.array(ids, arrow.field(0).type), pa.array(sizes, pa.int64()), *(a.cast(f.type) for a, f in zip(lists, list(arrow)[2:], strict=True))], schema=arrow)

    docs.mapInArrow(shrink, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


class Tree:
    """Documents by their words in order of frequency, with bounds at every node.

    ``order`` gives each term's place in that order.  Documents are numbered
    anew so that every node holds a range of them.
    """

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], length: np.ndarray, order: np.ndarray):
        sorts = [np.argsort(order[t]) for t in terms]
        paths = [order[t[s]].astype(">u4").tobytes() for t, s in zip(terms, sorts, strict=True)]
        self.docs = np.array(sorted(range(len(terms)), key=paths.__getitem__), np.int64)
        paths = [paths[d] for d in self.docs]
        sizes = np.array([len(terms[d]) for d in self.docs], np.int64)
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = np.concatenate([terms[d] for d in self.docs])
        held, self.length = np.concatenate([counts[d] for d in self.docs]).astype(np.int64), length[self.docs]
        self.values = word_value(held, np.repeat(self.length, sizes))
        # Nodes as ranges of documents; a path that all documents of a node share is one step.
        self.ranges, self.children, at = [(0, len(paths))], {}, 0
        while at < len(self.ranges):
            start, end = self.ranges[at]
            if end - start > DOCS_PER_LEAF and paths[start] != paths[end - 1]:
                shared = next(k for k in range(0, len(paths[end - 1]), 4) if paths[start][k : k + 4] != paths[end - 1][k : k + 4])
                step = [p[shared : shared + 4] for p in paths[start:end]]
                cuts = [start, *(start + k for k in range(1, len(step)) if step[k] != step[k - 1]), end]
                self.children[at] = slice(len(self.ranges), len(self.ranges) + len(cuts) - 1)
                self.ranges += zip(cuts, cuts[1:])
            at += 1
        most = np.zeros((len(self.ranges), len(order)), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            if node in self.children:
                most[node] = most[self.children[node]].max(axis=0)
            else:
                own = slice(*self.ends[list(self.ranges[node])])
                np.maximum.at(most[node], self.terms[own], held[own])
        least = np.array([self.length[a:b].min() for a, b in self.ranges])
        self.bounds = word_value(most, least[:, None]).astype(np.int32)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, precedence: np.ndarray) -> list[tuple[int, int]]:
        """The ``k`` highest (score, document) above 0; equal scores by lowest precedence."""
        weight = np.zeros(self.bounds.shape[1], np.int64)
        weight[terms] = weights
        best: list[tuple[int, int, int]] = []  # a heap with the worst result first
        waiting = [(int(self.bounds[0, terms] @ weights), 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound <= 0 or (len(best) == k and bound < best[0][0]):
                continue
            if node in self.children:
                below = self.children[node]
                bounds = self.bounds[below][:, terms] @ weights
                waiting += [(int(bounds[c]), below.start + int(c)) for c in np.argsort(bounds)]  # the best is taken next
                continue
            start, end = self.ranges[node]
            sums = np.concatenate([[0], np.cumsum(weight[self.terms[self.ends[start] : self.ends[end]]] * self.values[self.ends[start] : self.ends[end]])])
            scores = np.diff(sums[self.ends[start : end + 1] - self.ends[start]])
            for d in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                doc = int(self.docs[start + d])
                one = int(scores[d]), -int(precedence[doc]), doc
                if len(best) < k:
                    heapq.heappush(best, one)
                elif one > best[0]:
                    heapq.heapreplace(best, one)
        return [(score, doc) for score, _, doc in best]


def _search(docs: DataFrame, queries: list[tuple[object, str]], k: int, query_type: str, path: str) -> DataFrame:
    """``item_id, doc_id, score`` of the best documents of every task, for a bounded set of queries."""
    words = [Counter(terms_of(text.encode())) for _, text in queries]
    terms = {t: i for i, t in enumerate(sorted(set().union(*words)))}
    vectors = _vectors(docs, terms, path).where("n > 0")
    n_docs, n_words = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    order = np.argsort(np.argsort(held, kind="stable"))
    asked = []
    for (item, _), counts in zip(queries, words, strict=True):
        own = np.array([terms[t] for t in counts], np.int64)
        asked.append((item, own, weight[own] * np.array(list(counts.values()), np.int64)))
    schema = StructType.fromDDL(f"item_id {query_type}, doc_id {docs.schema['id'].dataType.simpleString()}, score bigint")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        waiting, held = [], 0

        def search() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            ids = table.column(0).to_pylist()
            length = 75 + 25 * table.column(1).to_numpy() * n_docs // n_words
            lists = []
            for column in table.columns[2:]:
                flat = column.combine_chunks()
                lists.append(np.split(flat.flatten().to_numpy(), np.cumsum(flat.value_lengths().to_numpy())[:-1]))
            tree = Tree(*lists, length, order)
            precedence = np.empty(len(ids), np.int64)
            precedence[sorted(range(len(ids)), key=lambda d: (ids[d] is not None, ids[d]))] = np.arange(len(ids))
            rows = [(item, ids[d], score) for item, own, weights in asked if len(own) for score, d in tree.best(own, weights, k, precedence)]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_PER_TREE):
                waiting.append(batch.slice(at, DOCS_PER_TREE))
                held += waiting[-1].num_rows
                if held >= DOCS_PER_TREE:
                    yield search()
                    waiting, held = [], 0
        if waiting:
            yield search()

    return vectors.mapInArrow(rank, schema)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query, from all documents.

    A document's score sums the weights of the query's words that it holds,
    repeats in the query included; rare words weigh more, and words count for
    more in short documents.  Only scores above 0 give rows.  Equal scores
    rank by ascending id, null ids first.  A null text has no words; repeated
    documents and repeated queries each keep their own place.  Queries are
    searched in parts of bounded size, each against all documents.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "lexical-search")
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id).alias("item_id"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    parts = max(1, -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    query_type = queries.schema[query_id].dataType.simpleString()
    found = []
    for part in range(parts):
        rows = [(r.item_id, r.text) for r in asked.where(F.col("part") == part).collect()]
        numbered = [({"item": item, "copy": n}, text) for n, (item, text) in enumerate(sorted(rows, key=repr))]
        found.append(_search(named, numbered, k, f"struct<item: {query_type}, copy: int>", f"{path}/{part}"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("item_id.item").alias(query_id), "rank", F.col("doc_id").alias(id_col), "score")
