"""Declared schemas of the input feeds and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

QUESTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_activity_date", T.TimestampType()),
        T.StructField("score", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("accepted_answer_id", T.LongType()),
    ]
)

ANSWERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("owner_user_id", T.LongType()),
        T.StructField("creation_date", T.TimestampType()),
        T.StructField("last_edit_date", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

WORD_EMBEDDINGS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.DoubleType())),
    ]
)

# Input feeds by table name.
TABLES = {
    "questions": QUESTIONS,
    "answers": ANSWERS,
    "search_requests": SEARCH_REQUESTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
    "word_embeddings": WORD_EMBEDDINGS,
}
