"""Scoring a block of queries with a block of items inside a task."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from askwell.operators import knn

DRAW = np.random.default_rng(3)


def blocks(queries: np.ndarray, items: np.ndarray) -> pd.DataFrame:
    row = {
        "ib": 0,
        "q_ids": np.arange(len(queries)),
        "q_vecs": queries.ravel(),
        "i_id": np.arange(len(items)),
        "i_vecs": items.ravel(),
        "i_bonus": np.zeros(len(items)),
    }
    return pd.DataFrame({name: [value] for name, value in row.items()})


def test_all_pairs_come_in_frames_of_bounded_size():
    found = list(knn._score_blocks(knn.KnnSpec(k=None), ["id"])([blocks(DRAW.normal(size=(900, 4)), DRAW.normal(size=(1500, 4)))]))
    assert sum(map(len, found)) == 900 * 1500 and max(map(len, found)) < 600_000


@pytest.mark.parametrize("copies", [1, 700])
def test_best_items_of_a_large_block(copies):
    items = np.repeat(DRAW.normal(size=(5000 // copies, 8)), copies, axis=0)
    queries = np.vstack([DRAW.normal(size=(40, 8)), np.zeros((1, 8))])
    found = pd.concat(knn._score_blocks(knn.KnnSpec(k=3), ["id"])([blocks(queries, items)]))
    for query, vector in enumerate(queries[:-1]):
        # Rounded, as equal items have to tie.
        cosines = np.round(items @ vector / np.linalg.norm(items, axis=1) / np.linalg.norm(vector), 12)
        assert set(found.id[found.query_id == query]) == set(np.lexsort((np.arange(len(items)), -cosines))[:3])
    assert set(found.id[found.query_id == 40]) == {0, 1, 2} and found.score[found.query_id == 40].isna().all()


def test_visiting_all_lists_finds_the_best_of_all(spark):
    vector = F.array(F.sin("id"), F.cos("id"), F.sin(F.col("id") * 7))
    items = spark.range(300).select("id", vector.alias("features"), F.pmod("id", F.lit(5)).alias("list_id"))
    leaders = items.where("id < 5").select("list_id", "features", F.lit(0.0).alias("bonus"))
    queries = spark.range(1000, 1050).select(F.col("id").alias("query_id"), vector.alias("qvec"))
    spec = knn.KnnSpec(k=4, query_block_rows=20, item_block_rows=100)
    exact = knn.block_top_k(queries, items.drop("list_id"), spec, ["id"]).select("query_id", "rank", "id").collect()
    every, one = (knn.listed_top_k(queries, items, leaders, n, spec, ["id"]).select("query_id", "rank", "id").collect() for n in (5, 1))
    assert sorted(every) == sorted(exact) and len(one) == 200 and sorted(one) != sorted(exact)


def test_items_are_read_where_they_lie(spark, monkeypatch):
    vector = F.array(F.sin("id"), F.cos("id"), F.sin(F.col("id") * 7))
    items = spark.range(0, 400, 1, 4).select("id", vector.alias("features"))
    queries = spark.range(1000, 1050).select(F.col("id").alias("query_id"), vector.alias("qvec"))
    found = []
    for least in (100, 10**9):  # the items are shared by several tasks, or read by each
        monkeypatch.setattr(knn, "LEAST_ITEM_ROWS", least)
        top = knn.block_top_k(queries, items, knn.KnnSpec(k=4, query_block_rows=20, item_block_rows=90), ["id"])
        plan = top._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "collect_list" not in plan
        found.append(sorted(top.select("query_id", "rank", "id", "score").collect()))
    assert found[0] == found[1] and len(found[0]) == 200
