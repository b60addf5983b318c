"""Table-wide text jobs: lead text, tokens, training documents, code, sentiment.

Each job applies the expressions of ``askwell.functions`` once per post;
question-side work happens before any join with answers, so a question with
many answers is cleaned once, not once per answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.functions import markup, text
from askwell.operators.posts import answers_question
from askwell.operators.word_lists import Lexicon, WordList, drop_listed, with_sentiment


def lead_texts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``post_id, field, lead_text`` for question titles, question bodies, answers."""
    q = questions.select(
        F.col("id").alias("post_id"),
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("field"), markup.lead_text(F.col("title")).alias("lead_text")),
                F.struct(F.lit("body").alias("field"), markup.lead_text(F.col("body")).alias("lead_text")),
            )
        ).alias("x"),
    ).select("post_id", "x.field", "x.lead_text")
    a = answers.select(
        F.col("id").alias("post_id"),
        F.lit("answer").alias("field"),
        markup.lead_text(F.col("body")).alias("lead_text"),
    )
    return q.unionByName(a)


def title_tokens(questions: DataFrame, stop_words: WordList) -> DataFrame:
    """``id, tokens`` of each question's lead-text title."""
    pieces = questions.select("id", text.pieces(markup.lead_text(F.col("title"))).alias("tokens"))
    return drop_listed(pieces, ["id"], ["tokens"], stop_words)


def request_tokens(requests: DataFrame, stop_words: WordList) -> DataFrame:
    """``request_id, tokens`` of the raw request text (no HTML step)."""
    pieces = requests.select("request_id", text.pieces(F.col("question")).alias("tokens"))
    return drop_listed(pieces, ["request_id"], ["tokens"], stop_words)


def prepared_tokens(questions: DataFrame, requests: DataFrame, stop_words) -> DataFrame:
    t = title_tokens(questions, stop_words).select(
        F.lit("title").alias("source"), F.col("id").alias("row_id"), "tokens"
    )
    r = request_tokens(requests, stop_words).select(
        F.lit("request").alias("source"), F.col("request_id").alias("row_id"), "tokens"
    )
    return t.unionByName(r)


def training_documents(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``id, answer_id, doc_text``: raw title, question lead text, answer lead text.

    ``questions`` and ``answers`` are already the rows to pair; each side is
    cleaned before the join.
    """
    q = questions.select(
        "id",
        F.coalesce(F.col("title"), F.lit("")).alias("_title"),
        markup.lead_text(F.col("body")).alias("_qlead"),
    )
    a = answers.select(
        F.col("id").alias("answer_id"), "parent_id", markup.lead_text(F.col("body")).alias("_alead")
    )
    return q.join(a, answers_question(q["id"], a["parent_id"])).select(
        "id", "answer_id", F.concat_ws(" ", "_title", "_qlead", "_alead").alias("doc_text")
    )


def code_tokens(answers: DataFrame) -> DataFrame:
    code = markup.code_text(F.col("body"))
    return answers.select("id", code.alias("code_text")).withColumn(
        "tokens", text.code_tokens(F.col("code_text"))
    )


def answer_sentiment(answers: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id, sentiment`` of every answer's whole text (tags replaced by spaces)."""
    pieces = answers.select("id", text.pieces(markup.tags_to_spaces(F.col("body"))).alias("_t"))
    return with_sentiment(pieces, ["id"], "_t", lexicon).select("id", "sentiment")


def vocabulary_counts(docs: DataFrame, tokens_col: str = "doc_tokens", min_count: int = 5) -> DataFrame:
    """Occurrences and document frequency of every token (one doc per row).

    Sorted tokens show where a word is new to its document, so words are
    counted without their documents, and only the vocabulary is held and shuffled.
    """
    ordered = docs.select(F.array_sort(tokens_col).alias("_t"))
    marked = F.transform("_t", lambda w, i: F.struct(w.alias("word"), ((i == 0) | (w != F.get("_t", i - 1))).cast("int").alias("_new")))
    words = ordered.select(F.explode(marked).alias("_w")).select("_w.*")
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("_new").alias("documents")
    ).withColumn("in_vocabulary", F.col("occurrences") >= min_count)


def clean_question_text(questions: DataFrame, stop_words) -> DataFrame:
    lead_title = markup.lead_text(F.col("title"))
    lead_body = markup.lead_text(F.col("body"))
    leads = questions.select("id", lead_title.alias("lead_title"), lead_body.alias("lead_body"))
    pieces = leads.withColumns({"title_tokens": text.pieces(F.col("lead_title")), "body_tokens": text.pieces(F.col("lead_body"))})
    return drop_listed(pieces, ["id"], ["title_tokens", "body_tokens"], stop_words)
