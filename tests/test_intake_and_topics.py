"""What intake sets aside and refuses, and topic groups, on hand-worked rows made up for these tests."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from askwell.operators import clustering
from askwell.plans import posts
from askwell.sources import schemas, sinks
from askwell.sources.tables import SchemaMismatch, table_path

OLD, NEW = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)


def _store(spark, data_dir: str, name: str, rows: list[dict]) -> None:
    schema = schemas.TABLES[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(table_path(data_dir, name))


@pytest.fixture
def feeds(spark):
    data_dir = tempfile.mkdtemp(prefix="askwell-feeds-")
    questions = [(1, "Sort a list", OLD), (2, None, OLD), (3, "   ", OLD), (4, "First title", OLD), (4, "Second title", NEW)]
    _store(spark, data_dir, "questions", [{"id": i, "title": t, "creation_date": OLD, "last_activity_date": d} for i, t, d in questions])
    answers = [(10, 1, "<p>Use sorted</p>"), (11, None, "x"), (12, 99, "x"), (13, 1, None)]
    _store(spark, data_dir, "answers", [{"id": i, "parent_id": p, "body": b, "creation_date": OLD, "ingested_at": OLD} for i, p, b in answers])
    return data_dir


def test_questions_without_title_are_set_aside(spark, feeds):
    clean = posts.ingest_questions(spark, feeds, f"{feeds}/out").collect()
    assert {r.id: r.title for r in clean} == {1: "Sort a list", 4: "Second title"} and len(clean) == 2
    refused = spark.read.parquet(f"{feeds}/out/quarantine").collect()
    assert {r.id: r.reason for r in refused} == {2: "null_title", 3: "blank_title"}


def test_answers_that_cannot_be_paired_are_set_aside(spark, feeds):
    clean = posts.ingest_answers(spark, feeds, f"{feeds}/out").collect()
    assert [r.id for r in clean] == [10]
    refused = spark.read.parquet(f"{feeds}/out/quarantine").collect()
    assert {r.id: r.reason for r in refused} == {11: "no_parent", 12: "unknown_parent", 13: "null_body"}


def test_a_changed_column_type_fails_the_read(spark):
    data_dir = tempfile.mkdtemp(prefix="askwell-feeds-")
    spark.createDataFrame([("1", "a", OLD)], "request_id string, question string, requested_at timestamp").write.parquet(
        table_path(data_dir, "search_requests")
    )
    with pytest.raises(SchemaMismatch, match="request_id"):
        posts.normalize_search_requests(spark, data_dir)


def test_a_snapshot_is_never_replaced(spark):
    path = f"{tempfile.mkdtemp(prefix='askwell-snapshot-')}/pairs"
    sinks.write_snapshot(spark.createDataFrame([(1,)], "id int"), path)
    with pytest.raises(sinks.SnapshotExists):
        sinks.write_snapshot(spark.createDataFrame([(2,)], "id int"), path)
    assert [r.id for r in spark.read.parquet(path).collect()] == [1]


def test_titles_of_one_direction_share_a_topic(spark):
    titles = [(1, [1.0, 0.0]), (2, [9.0, 1.0]), (3, [0.0, 1.0]), (4, [1.0, 9.0]), (5, [0.0, 0.0])]
    found = clustering.cluster_titles(spark.createDataFrame(titles, "id int, features array<double>"), k=2).collect()
    topic = {r.id: r.cluster for r in found}
    assert set(topic) == {1, 2, 3, 4}  # a title without known words has no topic
    assert topic[1] == topic[2] != topic[3] == topic[4]


def test_top_terms_of_topics(spark):
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "id int, cluster int")
    tokens = spark.createDataFrame([(1, ["sort", "list"]), (2, ["list"]), (3, ["join"])], "id int, tokens array<string>")
    questions = spark.createDataFrame([(1, "list|python"), (2, "python"), (3, "sql")], "id int, tags string")
    found = clustering.top_terms(clusters, tokens, questions, n_words=1, n_tags=1).collect()
    assert {tuple(r) for r in found} == {
        (0, "word", 1, "list", 2), (0, "tag", 1, "python", 2), (1, "word", 1, "join", 1), (1, "tag", 1, "sql", 1),
    }
