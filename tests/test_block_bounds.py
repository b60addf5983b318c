"""Block bounds leave out work, never results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from askwell.operators import knn

ITEMS = "id bigint, features array<double>, bonus double"


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors around twelve directions, some repeated, some zero."""
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    vector = lambda c: [x + draw.gauss(0, 0.05) for x in centres[c]]
    items = [(i, vector(i % 12), draw.random() / 4) for i in range(600)]
    items += [(600 + i, items[0][1], 0.1) for i in range(20)] + [(700 + i, [0.0] * 8, 0.2) for i in range(3)]
    queries = [(i, vector(i % 12)) for i in range(100)] + [(200, [0.0] * 8), (201, [-x for x in centres[0]])]
    return items, queries


SPECS = {
    "search": {"k": 3},
    "related": {"k": 5, "keep_null": False, "exclude_self": True},
    "tags": {"k": 10, "keep_null": False, "min_cosine": 0.0},
    "groups": {"k": None, "keep_null": False, "cosine_at_least": 0.95},
    "more than there are": {"k": 700},
}


@pytest.mark.parametrize("name", SPECS)
def test_bounded_blocks_give_the_same_rows(spark, clustered, monkeypatch, name):
    items, queries = (spark.createDataFrame(rows, s) for rows, s in zip(clustered, (ITEMS, "query_id bigint, qvec array<double>"), strict=True))
    spec = knn.KnnSpec(**SPECS[name], item_block_rows=40, query_block_rows=20)
    found = []
    for blocks in (8, 10**9):
        monkeypatch.setattr(knn, "BLOCKS_TO_BOUND", blocks)
        top = knn.block_top_k(queries, items, spec, ["id"], bonus_col="bonus")
        found.append(sorted(map(str, top.select("query_id", "id", F.round("score", 12), *(["rank"] if spec.k else [])).collect())))
    assert found[0] == found[1] and found[0]


def test_far_blocks_do_not_meet(spark, clustered, monkeypatch):
    met, pairs = [], []
    score, worthwhile = knn._score_blocks, knn.worthwhile

    def counted(spec, tie_cols):
        run, seen = score(spec, tie_cols), spark.sparkContext.accumulator(0)
        met.append(seen)

        def count(batches):
            for batch in batches:
                seen.add(len(batch))
                yield from run([batch])

        return count

    monkeypatch.setattr(knn, "_score_blocks", counted)
    monkeypatch.setattr(knn, "worthwhile", lambda bounds, spec: pairs.append(bounds.count()) or worthwhile(bounds, spec))
    items, queries = (spark.createDataFrame(rows, s) for rows, s in zip(clustered, (ITEMS, "query_id bigint, qvec array<double>"), strict=True))
    spec = knn.KnnSpec(k=3, keep_null=False, item_block_rows=40, query_block_rows=20)
    knn.block_top_k(queries.where("query_id < 100"), items, spec, ["id"], bonus_col="bonus").collect()
    assert 0 < sum(seen.value for seen in met[-2:]) < pairs[0] / 4


def test_rows_stay_when_their_leader_changes_between_reads(spark):
    def around(batches):
        # Made-up leaders that differ at every read, as with ties that rounding decides.
        for rows in batches:
            yield rows.assign(leader=[random.SystemRandom().getrandbits(40) for _ in range(len(rows))])

    rows = spark.range(200).mapInPandas(around, "id bigint, leader bigint")
    assert knn._leader_blocks(rows, ["id"], 5).where("block is not null").count() == 200
