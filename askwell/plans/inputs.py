"""Lazy access to the input feeds of one data folder, as the jobs need them.

``Inputs`` reads each feed with its declared schema (strictly) and derives
the tables every job shares: current questions, current answers, the
normalised search requests and the small reference lists.  Nothing is
computed until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.operators import posts, requests
from askwell.sources.tables import few_rows, read_table

# Word lists up to this length become part of the expressions that use them.
EMBEDDED_WORDS = 5_000


class Inputs:
    """The feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, self.strict)

    @cached_property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @cached_property
    def answers(self) -> DataFrame:
        return self.table("answers")

    @cached_property
    def search_requests(self) -> DataFrame:
        return self.table("search_requests")

    @cached_property
    def word_embeddings(self) -> DataFrame:
        return self.table("word_embeddings")

    @cached_property
    def current_questions(self) -> DataFrame:
        return posts.current_questions(self.questions)

    @cached_property
    def current_answers(self) -> DataFrame:
        return posts.current_answers(self.answers)

    @cached_property
    def question_heads(self) -> DataFrame:
        """Current questions without ``body``, for jobs that never read it."""
        return posts.question_heads(self.questions)

    @cached_property
    def answer_heads(self) -> DataFrame:
        """Current answers without ``body``, for jobs that never read it."""
        return posts.answer_heads(self.answers)

    @cached_property
    def requests(self) -> DataFrame:
        return requests.normalize_requests(self.search_requests)

    @cached_property
    def stop_words(self) -> list[str] | DataFrame:
        """The stop words: a list if they are few, otherwise a table of ``word``."""
        words = self.table("stop_words").select("word").where("word is not null")
        rows = few_rows(words, EMBEDDED_WORDS)
        return words if rows is None else [r.word for r in rows]

    @cached_property
    def lexicon(self) -> list[tuple[str, float, float]] | DataFrame:
        """The sentiment lexicon: a list if it is short, otherwise a table."""
        words = self.table("sentiment_lexicon").select("word", "polarity", "intensity").where("word is not null")
        rows = few_rows(words, EMBEDDED_WORDS)
        return words if rows is None else [(r.word, r.polarity, r.intensity) for r in rows]

    @cached_property
    def pairs(self) -> DataFrame:
        return posts.pair_posts(self.current_questions, self.current_answers)

    def tagged_pairs(self, tag: str = "python") -> DataFrame:
        """Pairs of questions whose tag string contains ``tag``.

        The tag filter is applied to the questions before the join so it runs
        on the smaller side and reaches the scan.
        """
        q = posts.filter_by_tag(self.current_questions, tag)
        return posts.pair_posts(q, self.current_answers)

    @cached_property
    def vector_dim(self) -> int:
        row = self.word_embeddings.select(F.size("vector").alias("d")).limit(1).collect()
        return int(row[0].d) if row else 0
