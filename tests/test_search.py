"""Search and nearest-neighbour ranking checked against brute force in Python."""

from __future__ import annotations

import math
import random

import pytest

from askwell.operators import index as idx
from askwell.operators.embedding import word_table
from askwell.operators.knn import KnnSpec, block_top_k
from askwell.plans.inputs import Inputs
from askwell.plans.search import given_vector_index


def _cos(a, b):
    d = sum(x * y for x, y in zip(a, b))
    if d == 0:
        return d, None
    return d, d / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))


def _rank_key(score, ties):
    return (0 if score is not None else 1, -(score or 0.0), *ties)


def brute_top_k(queries, items, k, keep_null=True, min_cosine=None, exclude_self=False):
    out = {}
    for qid, qv in queries:
        rows = []
        for iid, iv, bonus in items:
            d, c = _cos(qv, iv)
            if not keep_null and c is None:
                continue
            if min_cosine is not None and not (c is not None and c > min_cosine):
                continue
            if exclude_self and iid == qid:
                continue
            score = None if c is None else c + bonus
            rows.append((iid, score))
        rows.sort(key=lambda r: _rank_key(r[1], (r[0],)))
        out[qid] = rows if k is None else rows[:k]
    return out


@pytest.mark.parametrize(
    "spec",
    [
        KnnSpec(k=3, query_block_rows=4, item_block_rows=5),
        KnnSpec(k=2, keep_null=False, exclude_self=True, query_block_rows=3, item_block_rows=4),
        KnnSpec(k=4, keep_null=False, min_cosine=0.0, query_block_rows=7, item_block_rows=3),
        KnnSpec(k=None, query_block_rows=5, item_block_rows=6),
    ],
)
def test_block_top_k_matches_brute_force(spark, spec):
    rng = random.Random(7)
    # Small integer vectors so many scores tie exactly; some vectors are zero.
    def vec():
        return [float(rng.choice([-1, 0, 0, 1, 2])) for _ in range(3)]

    items = [(i, vec(), rng.choice([0.0, 0.0, 0.1, -0.2])) for i in range(1, 31)]
    items.append((99, [0.0, 0.0, 0.0], 0.0))
    queries = [(i, vec()) for i in range(1, 16)]
    qdf = spark.createDataFrame(queries, "query_id long, qvec array<double>")
    idf = spark.createDataFrame(items, "id long, features array<double>, bonus double")
    got = block_top_k(qdf, idf, spec, tie_cols=["id"], bonus_col="bonus").collect()
    want = brute_top_k(queries, items, spec.k, spec.keep_null, spec.min_cosine, spec.exclude_self)
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append(r)
    for qid, rows in want.items():
        mine = by_query.get(qid, [])
        if spec.k is not None:
            mine = sorted(mine, key=lambda r: r.rank)
            assert [r.id for r in mine] == [r[0] for r in rows], qid
        else:
            assert sorted(r.id for r in mine) == sorted(r[0] for r in rows), qid
        for r, (_, score) in zip(
            mine if spec.k is not None else sorted(mine, key=lambda r: r.id),
            rows if spec.k is not None else sorted(rows),
        ):
            if score is None:
                assert r.score is None
            else:
                assert r.score == pytest.approx(score, abs=1e-12)


@pytest.fixture(scope="module")
def small_search(spark, sf_small):
    inp = Inputs(spark, sf_small)
    index = given_vector_index(inp).cache()
    words = word_table(inp.word_embeddings)
    qv = idx.query_vectors(inp.requests, inp.stop_words, words, inp.vector_dim).cache()
    return index, qv


def _brute_pairs(index_rows, q_rows):
    out = {}
    for q in q_rows:
        rows = []
        for r in index_rows:
            d, c = _cos(q.features, r.features)
            score = None if c is None else c + 0.4 * r.sentiment + 0.1 * r.score_norm
            rows.append((r.id, r.answer_id, score))
        rows.sort(key=lambda x: _rank_key(x[2], (x[0], x[1])))
        out[q.request_id] = rows
    return out
