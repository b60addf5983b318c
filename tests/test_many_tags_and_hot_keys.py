"""Cases that small tables do not show: many tags, long chains, hot questions, odd words, other time zones."""

from __future__ import annotations

import datetime
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from askwell.functions import text
from askwell.operators import index, knn, posts, quality, tags
from askwell.operators import text as text_jobs
from askwell.operators.components import connected_components
from askwell.plans import search
from askwell.plans.inputs import Inputs
from askwell.session import work_dir
from askwell.streaming import activity


def test_tag_tables_with_many_tags(spark):
    n = 100_000
    # Question i carries tag i and, for every third one, a shared tag and the tag before.
    tag = F.concat(F.lit("t"), F.col("id"))
    before = F.concat(F.lit("|common|t"), F.greatest(F.col("id") - 1, F.lit(0)))
    questions = spark.range(n).withColumn("tags", F.when(F.col("id") % 3 == 0, F.concat(tag, before)).otherwise(tag))
    carried = [{f"t{i}", "common", f"t{max(i - 1, 0)}"} if i % 3 == 0 else {f"t{i}"} for i in range(n)]
    counts = Counter(t for own in carried for t in own)
    ranked = sorted(counts, key=lambda t: (-counts[t], t))
    place = {t: r for r, t in enumerate(ranked, 1)}
    first = Counter(min(place[t] for t in own) for own in carried)
    covered, running = {}, 0
    for r in range(1, len(ranked) + 1):
        running += first[r]
        covered[r] = running
    rows = tags.tag_coverage(questions).toPandas()
    assert dict(zip(rows.top_n, rows.covered, strict=True)) == covered
    stats = tags.tag_statistics(questions).toPandas()
    assert dict(zip(stats.tag, stats["rank"], strict=True)) == place
    assert all(abs(p - 100 * covered[r] / n) < 1e-9 for p, r in zip(stats.coverage_pct, stats["rank"], strict=True))


def test_long_chain_is_one_component(spark):
    order = [(7 * i) % 300 for i in range(300)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (None, 5)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(300)} | {900: 900, 901: 900}


def test_both_sides_of_pairing_are_shuffled(spark, sf_small):
    tables = [spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("questions", "answers")]
    pairs = posts.pair_posts(posts.current_questions(tables[0]), posts.current_answers(tables[1])).hint("merge")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pairs._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("xxhash64(id") >= 1 and plan.index("Exchange hashpartitioning") < plan.index("Window")


def test_both_sides_of_the_index_join_are_shuffled(spark, sf_small):
    inp = Inputs(spark, sf_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = index.index_pairs(inp.current_questions, inp.current_answers, [], [], inp.word_embeddings, inp.vector_dim)
        training = text_jobs.training_documents(inp.current_questions, inp.current_answers)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (pairs, training)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for question, plan in zip(("question_id", "id"), plans, strict=True):
        for key in (question, "parent_id"):
            assert re.search(rf"Exchange hashpartitioning\([^)]*{key}#\d+L?, xxhash64\({key}#", plan)


def test_answer_texts_are_not_sent_to_their_questions(spark, sf_small):
    inp = Inputs(spark, sf_small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = index.index_pairs(inp.current_questions, inp.current_answers, [], [], inp.word_embeddings, inp.vector_dim)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sent = re.findall(r"Exchange hashpartitioning\(parent_id#[^\n]*\n([^\n]*)", plan)
    assert sent and not any("body#" in columns for columns in sent)


def test_few_item_blocks_are_searched_by_many_tasks(spark):
    vector = F.array(F.sin("id"), F.cos("id"))
    items = spark.range(40).select("id", vector.alias("features"))
    queries = spark.range(100, 400).select(F.col("id").alias("query_id"), vector.alias("qvec"))
    one, many = (
        knn.block_top_k(queries, items, knn.KnnSpec(k=3, query_block_rows=n), ["id"]).select("query_id", "id", "rank").collect()
        for n in (1000, 10)
    )
    assert len(one) == 900 and sorted(one) == sorted(many)

def test_chained_contractions(spark):
    row = spark.range(1).select(text.tokens(F.lit("She shouldn't've, it's"), []).alias("t")).first()
    assert row.t == ["she", "should", "nt", "ve", "it", "s"]


def test_rows_that_differ_in_the_place_of_nulls(spark):
    df = spark.createDataFrame([(5, None), (None, 5), (5, None)], "a int, b int")
    assert df.select(*quality.row_fingerprint(df)).distinct().count() == 2


def test_activity_days_are_utc_in_any_session(spark):
    late = datetime.datetime(2024, 5, 1, 1, 30, tzinfo=datetime.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        day = spark.createDataFrame([(late,)], "creation_date timestamp").select(activity.utc_date(F.col("creation_date"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert day == datetime.date(2024, 5, 1)


def test_stored_index_answers_without_posts(spark, sf_small, tmp_path):
    path = work_dir(spark, "stored-index")
    search.build_title_index_given_vectors(spark, sf_small, path)
    for name in ("search_requests", "stop_words", "word_embeddings"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    expected = sorted(search.search_questions(spark, sf_small).collect())
    for _ in range(2):
        assert sorted(search.search_stored_index(spark, str(tmp_path), path).collect()) == expected
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        search.search_stored_index(spark, str(tmp_path), f"{path}-none")
    typed = search.answer_typed_questions(spark, str(tmp_path), index_path=path).collect()
    ranked = {k: [(r.rank, r.answer_id) for r in sorted(typed) if r.question_no == k] for k in (1, 2, 3)}
    assert [r for r, _ in ranked[1]] == [1, 2, 3] and ranked[1] == ranked[3] and len(ranked[2]) == 3
