"""Training texts and the cleaned corpus on hand-worked posts, and word lists of any length."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from askwell.functions import text as textfn
from askwell.operators import text, word_lists
from askwell.operators.index import clean_corpus
from askwell.plans.inputs import Inputs

QUESTIONS = [
    (1, "Sort a List", "<p>How to sort?</p><pre>x = [2, 1]</pre><p>more</p>"),
    (2, None, "<p>Use <code>len</code> &amp; go</p>"),
    (3, "never answered", "<p>x</p>"),
]
ANSWERS = [
    (10, 1, "<p>A very good way</p>", 4),
    (11, 1, None, 0),
    (12, 2, "<p>not good</p><pre>len(x)</pre>", 8),
    (13, None, "<p>orphan</p>", 100),
]
LEXICON = [("good", 0.5, 1.0), ("very", 0.2, 1.5)]


@pytest.fixture(scope="module")
def posts(spark):
    questions = spark.createDataFrame(QUESTIONS, "id bigint, title string, body string")
    return questions, spark.createDataFrame(ANSWERS, "id bigint, parent_id bigint, body string, score bigint")


def test_training_documents(posts):
    assert sorted(map(tuple, text.training_documents(*posts).collect())) == [
        (1, 10, "Sort a List How to sort?x = [2, 1] A very good way"),
        (1, 11, "Sort a List How to sort?x = [2, 1] "),
        (2, 12, " Use  & go not goodlen(x)"),
    ]


@pytest.mark.parametrize("as_tables", [False, True])
def test_clean_corpus(spark, posts, as_tables):
    stop, lexicon = ["a", "to"], LEXICON
    if as_tables:
        stop = spark.createDataFrame([("a",), ("to",), ("to",)], "word string")
        lexicon = spark.createDataFrame(LEXICON, "word string, polarity double, intensity double")
    rows = [r.asDict() for r in clean_corpus(*posts, stop, lexicon).orderBy("answer_id").collect()]
    sort = {"id": 1, "processed_title": "Sort a List", "processed_body": "How to sort?x = [2, 1]", "title_tokens": ["sort", "list"]}
    assert rows == [
        sort | {
            "answer_id": 10, "processed_answer": "A very good way", "sentiment": 0.75, "score_norm": 0.0,
            "doc_tokens": ["sort", "list", "how", "sortx", "2", "1", "very", "good", "way"],
        },
        sort | {"answer_id": 11, "processed_answer": "", "sentiment": 0.0, "score_norm": -0.5, "doc_tokens": ["sort", "list", "how", "sortx", "2", "1"]},
        {
            "id": 2, "answer_id": 12, "processed_title": "", "processed_body": "Use  & go", "processed_answer": "not goodlen(x)", "sentiment": -0.25,
            "doc_tokens": ["use", "go", "not", "goodlenx"], "title_tokens": [], "score_norm": 0.5,
        },
    ]


def test_long_word_lists(spark, sf_small):
    """200,000 made-up words beside the real lists change nothing but their length."""
    inp = Inputs(spark, sf_small)
    filler = spark.range(200_000).select(F.concat(F.lit("filler"), F.col("id").cast("string")).alias("word"))
    stop = inp.table("stop_words").select("word").union(filler)
    lexicon = inp.table("sentiment_lexicon").select("word", "polarity", "intensity").union(filler.select("word", F.lit(1.0), F.lit(1.0)))
    short, long = (sorted(text.title_tokens(inp.current_questions, words).collect()) for words in (inp.stop_words, stop))
    assert short == long and any(r.tokens for r in long)
    short, long = (sorted(text.answer_sentiment(inp.current_answers, words).collect()) for words in (inp.lexicon, lexicon))
    assert short == long and any(r.sentiment for r in long)
    row = spark.range(1).select("id", textfn.pieces(F.lit("filler7 is the filler199999 x x")).alias("t"))
    assert word_lists.drop_listed(row, ["id"], ["t"], stop).first().t == ["x", "x"]


def test_lists_beyond_the_embedded_length_stay_tables(spark, sf_small, monkeypatch):
    monkeypatch.setattr("askwell.plans.inputs.EMBEDDED_WORDS", 10)
    inp = Inputs(spark, sf_small)
    assert inp.stop_words.columns == ["word"] and inp.lexicon.columns == ["word", "polarity", "intensity"]
