"""Every operator gives a defined result for odd rows and for an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from askwell.llm import (
    decontaminate, language_id, language_model, lexical_search, mixture, personal_data, phrases, quality_model, quality_rules, secret_scan, shards,
    similarity_join, token_files,
)
from askwell.session import work_dir


def tokens(docs):
    path = work_dir(docs.sparkSession, "test-tokens")
    token_files.write_token_files(docs, path, length=64)
    return token_files.read_token_files(docs.sparkSession, path)


def quality(docs):
    labels = docs.select("doc_id", F.when(F.col("doc_id") > 4, 1).when(F.col("doc_id") > 1, 0).alias("label"))
    return quality_model.score(docs, quality_model.fit(docs, labels))


ONE_ROW_EACH = {
    "quality_model": quality,
    "personal_data": personal_data.find_personal_data,
    "language_id": lambda docs: language_id.identify(docs, language_id.fit(docs)),
    "language_model": lambda docs: language_model.score(docs, F.col("doc_id") % 2 == 0),
    "secret_scan": secret_scan.find_secrets,
    "similarity_join": similarity_join.similar_classes,
    "token_files": tokens,
    "shards": lambda docs: shards.shard_documents(docs, 3),
    "mixture": mixture.sampling_probabilities,
    "quality_rules": lambda docs: quality_rules.judge(docs, with_counts=True),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each_document(odd_docs, name):
    run = ONE_ROW_EACH[name]
    assert len(run(odd_docs).collect()) == odd_docs.count()
    assert run(odd_docs.limit(0)).collect() == []


def test_filters_keep_columns(odd_docs, spark, prose):
    items = spark.createDataFrame([(1, prose(8, 40)), (2, None), (3, "")], "item_id int, text string")
    filters = {
        "rules": quality_rules.keep_good,
        "classes": similarity_join.one_of_each_class,
        "benchmark": lambda docs: decontaminate.drop_contaminated(docs, items),
        "mixture": mixture.mix,
    }
    kept = {}
    for name, run in filters.items():
        found = run(odd_docs)
        assert found.columns == odd_docs.columns
        kept[name] = [r.doc_id for r in found.collect()]
        assert run(odd_docs.limit(0)).collect() == []
    assert {1, 6, 8, None} <= set(kept["rules"]) and not {2, 3, 4, 7, 10} & set(kept["rules"])
    assert sorted(kept["classes"], key=str) == sorted([1, 2, 3, 4, 5, 7, 8, None, 10], key=str)
    assert 8 not in kept["benchmark"] and {1, 2, 3, 4, 6, 7} <= set(kept["benchmark"])


def test_phrases_and_search_take_odd_rows(odd_docs, spark):
    found = phrases.collocations(odd_docs, min_count=20).collect()
    assert found and {r.lang for r in found} == {"en"}
    assert phrases.collocations(odd_docs.limit(0)).collect() == []
    queries = spark.createDataFrame([(1, "w0 w1"), (1, "w0 w1"), (2, None), (None, "short")], "item_id int, text string")
    rows = lexical_search.search(odd_docs, queries).collect()
    # Equal queries each get all their documents, and so do repeated documents.
    assert [r.doc_id for r in rows if r.item_id is None] == [7]
    assert sorted(r["rank"] for r in rows if r.item_id == 1) == sorted([*range(1, 7)] * 2)
    assert lexical_search.search(odd_docs.limit(0), queries).collect() == lexical_search.search(odd_docs, queries.limit(0)).collect() == []
