"""Approximate neighbours against the exact jobs: recall, exact scores, row counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from askwell.plans import search
from askwell.plans.inputs import Inputs


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_search_recall(spark, data_dir):
    exact = search.search_questions(spark, data_dir).cache()
    approx = search.approx_search(spark, data_dir).cache()
    scored = exact.where(F.col("similarity_score").isNotNull())
    found = scored.join(approx, ["request_id", "id", "answer_id"], "left_semi").count()
    assert found >= 0.9 * scored.count()
    worst = (
        approx.alias("a")
        .join(exact.alias("e"), ["request_id", "id", "answer_id"])
        .select(F.max(F.abs(F.col("a.similarity_score") - F.col("e.similarity_score"))))
        .first()[0]
    )
    assert worst is None or worst <= 1e-9
    per_exact = exact.groupBy("request_id").count()
    per_approx = approx.groupBy("request_id").count().withColumnRenamed("count", "got")
    assert per_exact.join(per_approx, "request_id", "full").where(
        ~F.col("count").eqNullSafe(F.col("got"))
    ).count() == 0
    assert approx.groupBy("request_id", "rank").count().where("count > 1").count() == 0


def test_approx_related_recall(spark, data_dir):
    exact = search.related_questions(spark, data_dir).cache()
    approx = search.approx_related_questions(spark, data_dir).cache()
    found = exact.join(approx, ["id", "other_id"], "left_semi").count()
    assert found >= 0.9 * exact.count()
    assert approx.where(F.col("id") == F.col("other_id")).count() == 0
    assert approx.groupBy("id").count().where("count > 5").count() == 0
    worst = (
        approx.alias("a")
        .join(exact.alias("e"), ["id", "other_id"])
        .select(F.max(F.abs(F.col("a.cosine") - F.col("e.cosine"))))
        .first()[0]
    )
    assert worst is None or worst <= 1e-9


def test_answer_latency_by_tag_brute_force(spark, data_dir):
    import pandas as pd

    from askwell.plans import tags

    inp = Inputs(spark, data_dir)
    q = inp.current_questions.select("id", "creation_date", "tags").toPandas()
    a = inp.current_answers.select("parent_id", "creation_date").toPandas()
    first = a.dropna(subset=["parent_id"]).groupby("parent_id")["creation_date"].min()
    want = {}
    for row in q.itertuples(index=False):
        pieces = [t for t in (row.tags.split("|") if isinstance(row.tags, str) else []) if t]
        fa = first.get(row.id)
        hours = None if fa is None or pd.isna(fa) else (fa - row.creation_date).total_seconds() / 3600
        for t in dict.fromkeys(pieces):
            want.setdefault(t, []).append(hours)
    got = {r.tag: r for r in tags.answer_latency_by_tag(spark, data_dir).collect()}
    assert set(got) == set(want)
    for t, hs in want.items():
        known = sorted(h for h in hs if h is not None)
        r = got[t]
        assert r.questions == len(hs) and r.answered == len(known)
        if known:
            # The sketch is exact on groups this small: the value at rank ceil(n / 2).
            assert abs(r.median_hours_to_first_answer - known[(len(known) + 1) // 2 - 1]) < 1e-6
            share = sum(h <= 24.0 for h in known) / len(known)
            assert abs(r.answered_within_day_share - share) < 1e-9
        else:
            assert r.median_hours_to_first_answer is None


def test_tag_answer_quality_brute_force(spark, data_dir):
    from askwell.operators.index import answer_side
    from askwell.plans import tags

    inp = Inputs(spark, data_dir)
    q = inp.current_questions.select("id", "tags").toPandas()
    side = answer_side(inp.current_answers, inp.lexicon).select("parent_id", "score", "sentiment").toPandas()
    by_parent = {}
    for r in side.itertuples(index=False):
        if r.parent_id == r.parent_id and r.parent_id is not None:
            by_parent.setdefault(int(r.parent_id), []).append(r)
    want = {}
    for row in q.itertuples(index=False):
        pieces = [t for t in (row.tags.split("|") if isinstance(row.tags, str) else []) if t]
        for t in dict.fromkeys(pieces):
            want.setdefault(t, []).append(by_parent.get(int(row.id), []))
    got = {r.tag: r for r in tags.tag_answer_quality(spark, data_dir).collect()}
    assert set(got) == set(want)
    for t, per_q in want.items():
        pairs = [a for answers in per_q for a in answers]
        scores = [a.score for a in pairs if a.score == a.score and a.score is not None]
        sents = [a.sentiment for a in pairs if a.sentiment == a.sentiment and a.sentiment is not None]
        r = got[t]
        assert (r.questions, r.answered, r.answers) == (len(per_q), sum(1 for a in per_q if a), len(pairs))
        if scores:
            assert abs(r.mean_score - sum(scores) / len(scores)) < 1e-9
        else:
            assert r.mean_score is None
        if sents:
            assert abs(r.mean_sentiment - sum(sents) / len(sents)) < 1e-9
        else:
            assert r.mean_sentiment is None


def test_top_k_distinct_questions_from_all_pair_scores(spark, data_dir):
    all_pairs = search.blend_scores(spark, data_dir).collect()
    best = {}
    for r in all_pairs:
        key = (r.request_id, r.id)
        rank_key = (r.similarity_score is None, -(r.similarity_score or 0.0), r.answer_id)
        if key not in best or rank_key < best[key][0]:
            best[key] = (rank_key, r)
    per_request = {}
    for (req, qid), (_, r) in best.items():
        per_request.setdefault(req, []).append(r)
    want = {}
    for req, rows in per_request.items():
        rows.sort(key=lambda r: (r.similarity_score is None, -(r.similarity_score or 0.0), r.id))
        for i, r in enumerate(rows[:3], start=1):
            want[(req, i)] = (r.id, r.answer_id, r.similarity_score)
    got = {
        (r.request_id, r.rank): (r.id, r.answer_id, r.similarity_score)
        for r in search.top_k_distinct_questions(spark, data_dir).collect()
    }
    assert set(got) == set(want)
    for key, (qid, aid, score) in want.items():
        g = got[key]
        assert g[:2] == (qid, aid)
        assert (score is None and g[2] is None) or abs(score - g[2]) <= 1e-9


def test_recommend_tags_brute_force(spark, data_dir):
    import numpy as np

    titles = {r.id: np.asarray(r.features) for r in search.embed_titles(spark, data_dir).collect()}
    queries = {r.request_id: np.asarray(r.features) for r in search.embed_queries(spark, data_dir).collect()}
    q_tags = {}
    for r in Inputs(spark, data_dir).current_questions.select("id", "tags").collect():
        pieces = [t for t in (r.tags.split("|") if r.tags else []) if t]
        if pieces:
            q_tags[r.id] = list(dict.fromkeys(pieces))
    want, all_scores = {}, {}
    for req, qv in queries.items():
        qn = np.linalg.norm(qv)
        cands = []
        for qid, tv in titles.items():
            if qid not in q_tags or qn == 0 or not tv.any():
                continue
            cos = float(qv @ tv) / (qn * np.linalg.norm(tv))
            if cos > 0:
                cands.append((-cos, qid, cos))
        cands.sort()
        scores = {}
        for _, qid, cos in cands[:10]:
            for t in q_tags[qid]:
                scores[t] = scores.get(t, 0.0) + cos
        all_scores[req] = scores
        for i, (t, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5], start=1):
            want[(req, i)] = (t, s)
    got = {(r.request_id, r.rank): (r.tag, r.score) for r in search.recommend_tags(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (tag, score) in want.items():
        got_tag, got_score = got[key]
        assert abs(got_score - score) <= 1e-9
        # Scores within rounding of each other may come out in either order.
        assert got_tag == tag or abs(all_scores[key[0]].get(got_tag, float("inf")) - score) <= 1e-9
