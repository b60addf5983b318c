"""The title index that search reads, and the cleaned training corpus.

Index row = one question-answer pair: ids, raw title and tags, the answer's
sentiment, its mean-normalised votes and the question's title vector.
Question-side columns (lead text, tokens, vector) are computed once per
question and answer-side columns once per answer; only then are the two
joined, so a question with a hundred thousand answers is embedded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.functions import markup, text
from askwell.operators.embedding import mean_vectors
from askwell.operators.posts import answers_question, normalize_scores
from askwell.operators.text import request_tokens, title_tokens
from askwell.operators.word_lists import drop_listed, with_sentiment

INDEX_COLUMNS = ["id", "answer_id", "title", "tags", "sentiment", "score_norm", "features"]


def title_vectors(questions: DataFrame, stop_words, words: DataFrame, dim: int) -> DataFrame:
    """``id, features, known_tokens`` of each question's title."""
    return mean_vectors(title_tokens(questions, stop_words), ["id"], "tokens", words, dim)


def query_vectors(requests: DataFrame, stop_words, words: DataFrame, dim: int) -> DataFrame:
    """``request_id, features`` of each request's raw text (no HTML step)."""
    return mean_vectors(request_tokens(requests, stop_words), ["request_id"], "tokens", words, dim, known_col=None)


def answer_side(answers: DataFrame, lexicon, *others: str) -> DataFrame:
    """``answer_id, parent_id, score, sentiment`` and the ``others`` columns per answer."""
    a = answers.select(
        F.col("id").alias("answer_id"), "parent_id", "score", *others, text.pieces(markup.tags_to_spaces(F.col("body"))).alias("_t")
    )
    return with_sentiment(a, ["answer_id"], "_t", lexicon).select("answer_id", "parent_id", "score", *others, "sentiment")


def title_index(
    questions: DataFrame,
    answers: DataFrame,
    stop_words,
    lexicon,
    words: DataFrame,
    dim: int,
) -> DataFrame:
    """Index rows for every pair of the given questions and answers.

    Vote statistics are taken over the resulting pairs' votes, which need
    neither texts nor vectors.
    """
    # Said here for both uses of the answers, so that Spark sends their texts only once.
    answers = answers.where(F.col("id").isNotNull())
    pairs = index_pairs(questions, answers, stop_words, lexicon, words, dim)
    asked = questions.select(F.col("id").alias("question_id"))
    votes = asked.join(answers, answers_question(F.col("question_id"), F.col("parent_id"))).select("score")
    return normalize_scores(pairs, votes).select(*INDEX_COLUMNS)


def index_pairs(
    questions: DataFrame,
    answers: DataFrame,
    stop_words,
    lexicon,
    words: DataFrame,
    dim: int,
) -> DataFrame:
    """Index rows before vote normalisation: the raw ``score`` instead of ``score_norm``.

    ``answers`` has one row per id.  Their texts are by far the largest part,
    so they are not sent to the questions: the ids of the answers that enter
    the index go to the texts, and only sentiments and votes travel on.  HTML
    and sentiment work is spent on these answers alone.
    """
    vectors = title_vectors(questions, stop_words, words, dim).select("id", "features")
    asked = questions.select("id", "title", "tags").join(vectors, "id").withColumnRenamed("id", "question_id")
    matches = answers_question(F.col("question_id"), F.col("parent_id"))
    wanted = answers.select("id", "parent_id").join(questions.select(F.col("id").alias("question_id")), matches, "left_semi")
    replies = answer_side(answers.join(wanted.select("id"), "id", "left_semi"), lexicon)
    return asked.join(replies, matches).select(F.col("question_id").alias("id"), "answer_id", "title", "tags", "sentiment", "score", "features")


def clean_corpus(questions: DataFrame, answers: DataFrame, stop_words, lexicon) -> DataFrame:
    """One row per pair: lead texts, sentiment, training tokens, title tokens, score_norm."""
    q = questions.select(
        "id",
        F.coalesce(F.col("title"), F.lit("")).alias("_title"),
        markup.lead_text(F.col("title")).alias("processed_title"),
        markup.lead_text(F.col("body")).alias("processed_body"),
    ).withColumn("title_tokens", text.pieces(F.col("processed_title")))
    q = drop_listed(q, ["id"], ["title_tokens"], stop_words)
    a = answer_side(answers, lexicon).join(
        answers.select(F.col("id").alias("answer_id"), markup.lead_text(F.col("body")).alias("processed_answer")),
        "answer_id",
    )
    pairs = q.join(a, answers_question(q["id"], a["parent_id"]))
    doc = F.concat_ws(" ", "_title", "processed_body", "processed_answer")
    pairs = drop_listed(pairs.drop("parent_id").withColumn("doc_tokens", text.pieces(doc)), ["id", "answer_id"], ["doc_tokens"], stop_words)
    return normalize_scores(pairs).select(
        "id",
        "answer_id",
        "processed_title",
        "processed_body",
        "processed_answer",
        "sentiment",
        "doc_tokens",
        "title_tokens",
        "score_norm",
    )
