"""One-pass sketches against exact counts, within their stated errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from askwell.functions.tags import tag_list
from askwell.plans import reports, tags
from askwell.plans.inputs import Inputs


@pytest.fixture(params=["sf_medium", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _exact_tag_counts(inp):
    q = inp.current_questions
    exploded = q.select("owner_user_id", F.explode(tag_list(F.col("tags"))).alias("tag"))
    counts = {r.tag: r.n for r in exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    askers = {
        r.tag: r.a
        for r in exploded.groupBy("tag").agg(F.count_distinct("owner_user_id").alias("a")).collect()
    }
    return q.count(), counts, askers


def test_frequent_tags_within_error(spark, data_dir):
    n, counts, _ = _exact_tag_counts(Inputs(spark, data_dir))
    got = {r.tag: r.question_count_estimate for r in tags.approx_tag_counts(spark, data_dir).collect()}
    for tag, c in counts.items():
        if c >= 0.001 * n:
            assert tag in got
    for tag, est in got.items():
        exact = counts.get(tag, 0)
        assert exact >= 0.0005 * n
        assert exact <= est <= exact + 0.0005 * n


def test_distinct_askers_within_error(spark, data_dir):
    _, counts, askers = _exact_tag_counts(Inputs(spark, data_dir))
    got = {r.tag: r.askers_estimate for r in tags.approx_distinct_askers_per_tag(spark, data_dir).collect()}
    assert set(got) == set(counts)
    for tag, est in got.items():
        exact = askers.get(tag, 0)
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_score_quantiles_within_rank_error(spark, data_dir):
    scores = sorted(
        r.score for r in Inputs(spark, data_dir).current_answers.select("score").collect() if r.score is not None
    )
    n = len(scores)
    for r in reports.approx_answer_score_quantiles(spark, data_dir).collect():
        # Rank error of the sketch: at most n / accuracy positions, plus one for rounding.
        slack = n / 10_000 + 1
        below = sum(1 for s in scores if s < r.score_estimate)
        at_or_below = sum(1 for s in scores if s <= r.score_estimate)
        target = r.p * n
        assert below - slack <= target <= at_or_below + slack
