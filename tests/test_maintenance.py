"""Index upkeep and streams: each must end equal to the one-shot batch job.

Feeds are cut into several files in arrival order so streams run many
batches; a run is stopped after part of the files and started again on
the same checkpoint, and must neither lose nor repeat rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.operators import tags as tag_ops
from askwell.plans import maintain
from askwell.plans.inputs import Inputs
from askwell.plans.search import build_title_index_given_vectors, search_questions
from askwell.sources.tables import table_path
from askwell.streaming import activity, index, tags


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"askwell-{name}-")


def _same_rows(a: DataFrame, b: DataFrame, tol_cols=()) -> None:
    cols = [c for c in a.columns if c not in tol_cols]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert b.select(cols).exceptAll(a.select(cols)).count() == 0


def _same_index(got: DataFrame, want: DataFrame) -> None:
    keys = ["id", "answer_id"]
    assert got.groupBy(keys).count().where("count > 1").count() == 0
    j = want.alias("w").join(got.alias("g"), keys, "full")
    bad = j.where(
        F.col("w.features").isNull()
        | F.col("g.features").isNull()
        | ~F.col("w.title").eqNullSafe(F.col("g.title"))
        | ~F.col("w.tags").eqNullSafe(F.col("g.tags"))
        | ~F.col("w.sentiment").eqNullSafe(F.col("g.sentiment"))
        | (F.abs(F.col("w.score_norm") - F.col("g.score_norm")) > 1e-9)
        | ~F.col("w.features").eqNullSafe(F.col("g.features"))
    )
    assert bad.count() == 0


def _split_feed(spark, data_dir: str, table: str, order: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order; return the file folders."""
    src = spark.read.parquet(table_path(data_dir, table))
    ranked = src.withColumn("_part", F.ntile(parts).over(_order_window(order))).persist()
    base = _fresh(f"feed-{table}")
    out = []
    for p in range(1, parts + 1):
        folder = f"{base}/part{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        out.append(folder)
    ranked.unpersist()
    return out


def _order_window(order: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(order), F.monotonically_increasing_id())


def _publish(files: list[str], feed_dir: str) -> None:
    """Move the next feed files into the watched folder, keeping arrival order."""
    os.makedirs(feed_dir, exist_ok=True)
    for folder in files:
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                dest = f"{feed_dir}/{os.path.basename(folder)}-{name}"
                with open(f"{folder}/{name}", "rb") as fin, open(dest, "wb") as fout:
                    fout.write(fin.read())


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_merging_one_answer_rewrites_one_part_of_the_store(spark, sf_small):
    answers = Inputs(spark, sf_small).answers
    root = _fresh("one-answer")
    maintain.initial_store(spark, sf_small, root, answers)
    store = maintain.IndexStore(spark, root)
    pair = store.index.read().first()
    # A later edit of a real answer, with made-up votes.
    edit = answers.where(F.col("id") == pair.answer_id).limit(1).withColumns(
        {"last_edit_date": F.lit("2100-01-01").cast("timestamp"), "score": F.lit(12345).cast("bigint")}
    )
    merged = maintain.merge_answers(spark, sf_small, root, edit)
    for table in (store.answers, store.index):
        old, new = table.folders(0)[1], table.folders(1)[1]
        assert old.keys() == new.keys() and sum(old[p] != new[p] for p in old) == 1
    assert merged.orderBy(F.desc("score_norm")).first().answer_id == pair.answer_id


def test_merge_new_answers_equals_rebuild(spark, data_dir):
    answers = Inputs(spark, data_dir).answers
    cutoff = answers.select(F.percentile_approx("ingested_at", 0.6).alias("c")).first().c
    store = _fresh("merge")
    maintain.initial_store(spark, data_dir, store, answers.where(F.col("ingested_at") < F.lit(cutoff)))
    merged = maintain.merge_answers(spark, data_dir, store, answers.where(F.col("ingested_at") >= F.lit(cutoff)))
    want = build_title_index_given_vectors(spark, data_dir, _fresh("index"))
    _same_index(merged, want)
    # Merging the same rows again changes nothing.
    again = maintain.merge_answers(spark, data_dir, store, answers.where(F.col("ingested_at") >= F.lit(cutoff)))
    _same_index(again, want)


def test_resumable_build_after_stops(spark, sf_small):
    state = _fresh("state")
    out = f"{_fresh('out')}/index"
    for stage in maintain.BUILD_STAGES[:3]:
        assert maintain.resumable_title_index(spark, sf_small, out, state, until=stage) is None
    # Leftovers of a run that stopped while writing the next stage and the
    # index: an uncommitted stage folder and stray index files.
    stray = f"{state}/answer_side/data/9-stopped"
    spark.createDataFrame([(1, 2)], "a long, b long").write.parquet(stray)
    spark.createDataFrame([(1,)], "junk long").write.parquet(out)
    got = maintain.resumable_title_index(spark, sf_small, out, state)
    want = build_title_index_given_vectors(spark, sf_small, _fresh("index"))
    _same_index(got, want)
    # A finished build is only read again.
    assert maintain.resumable_title_index(spark, sf_small, out, state).count() == want.count()


def test_stream_tag_counts_restart(spark, data_dir):
    files = _split_feed(spark, data_dir, "questions", "last_activity_date", 5)
    feed, store, ckpt = _fresh("qfeed"), _fresh("store"), _fresh("ckpt")
    _publish(files[:2], feed)
    tags.stream_tag_counts(spark, feed, store, ckpt, files_per_batch=1)
    _publish(files[2:], feed)
    got = tags.stream_tag_counts(spark, feed, store, ckpt, files_per_batch=1)
    want = tag_ops.tag_counts(Inputs(spark, data_dir).current_questions)
    _same_rows(got.select("tag", "question_count"), want.select("tag", "question_count"))


def test_daily_answer_counts_restart(spark, data_dir):
    files = _split_feed(spark, data_dir, "answers", "ingested_at", 4)
    feed, store, ckpt = _fresh("afeed"), _fresh("store"), _fresh("ckpt")
    _publish(files[:1], feed)
    activity.stream_daily_answer_counts(spark, feed, store, ckpt, files_per_batch=1)
    _publish(files[1:], feed)
    got = activity.stream_daily_answer_counts(spark, feed, store, ckpt, files_per_batch=1)
    current = Inputs(spark, data_dir).current_answers
    want = current.groupBy(F.to_date("creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("owner_user_id").alias("answerers")
    )
    _same_rows(got, want)


def test_stream_answers_to_index_restart(spark, sf_small):
    files = _split_feed(spark, sf_small, "answers", "ingested_at", 3)
    feed, store, ckpt = _fresh("afeed"), _fresh("store"), _fresh("ckpt")
    _publish(files[:1], feed)
    index.stream_answers_to_index(spark, sf_small, feed, store, ckpt, files_per_batch=1)
    _publish(files[1:], feed)
    got = index.stream_answers_to_index(spark, sf_small, feed, store, ckpt, files_per_batch=1)
    _same_index(got, build_title_index_given_vectors(spark, sf_small, _fresh("index")))
