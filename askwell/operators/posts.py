"""Current versions of posts, the question-answer pairing and vote statistics.

Feeds deliver rows more than once and re-deliver edited posts as later
versions.  Every job downstream reads the *current* table: one row per id,
the latest version.  The choice is made with a total order (timestamp, then
every other column), so a recomputed task after an executor loss keeps
exactly the same row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askwell.functions.tags import contains_tag_text, has_tag

PAIR_COLUMNS = ["id", "answer_id", "title", "body", "tags", "answers", "score"]


def latest_by(df: DataFrame, key: str, order: list, last: Iterable[str] = ()) -> DataFrame:
    """Keep one row per ``key``: the first in ``order``, then by every other column.

    The remaining columns (descending, NULLs last; ``last`` ones at the end)
    make the order total, so the kept row never depends on task timing, and
    a task recomputed after an executor loss keeps the same row.  Planned as
    one hash shuffle on ``key`` with a group limit of one row, which Spark
    also applies before the shuffle, so repeated deliveries are dropped
    map-side.
    """
    last = [c for c in last if c in df.columns]
    rest = [c for c in df.columns if c != key and c not in last] + last
    w = Window.partitionBy(key).orderBy(*order, *[F.col(c).desc_nulls_last() for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# Wide columns come last in the version order.  A job that does not read them
# reduces the table without them and keeps exactly the same versions, because
# the other columns decide first; Parquet then never reads the bodies.
WIDE_COLUMNS = ("body",)


def question_order() -> list:
    """Later activity first: the version order of questions."""
    return [F.col("last_activity_date").desc()]


def answer_order() -> list:
    """Latest edit (or creation), then latest arrival: the version order of answers."""
    event_time = F.coalesce(F.col("last_edit_date"), F.col("creation_date"))
    return [event_time.desc(), F.col("ingested_at").desc()]


def question_heads(questions: DataFrame) -> DataFrame:
    """``current_questions`` without ``body``; the bodies are never read."""
    return latest_by(questions.drop(*WIDE_COLUMNS), "id", question_order())


def answer_heads(answers: DataFrame) -> DataFrame:
    """``current_answers`` without ``body``; the bodies are never read."""
    return latest_by(answers.drop(*WIDE_COLUMNS), "id", answer_order())


def current_questions(questions: DataFrame) -> DataFrame:
    """One row per question id: the version with the latest activity."""
    return latest_by(questions, "id", question_order(), last=WIDE_COLUMNS)


def current_answers(answers: DataFrame) -> DataFrame:
    """One row per answer id: latest edit (or creation), then latest arrival."""
    return latest_by(answers, "id", answer_order(), last=WIDE_COLUMNS)


def answers_question(question_id: F.Column, parent_id: F.Column) -> F.Column:
    """Join condition of questions and their answers.

    The hash in it makes Spark shuffle both sides for the join itself, which
    is what lets adaptive execution split a popular question's partition
    across tasks.
    """
    return (question_id == parent_id) & (F.xxhash64(question_id) == F.xxhash64(parent_id))


def pair_posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Inner join of questions to their answers: one row per (id, answer_id).

    Unanswered questions and unpaired answers drop out.  A popular question
    fans out to many rows.
    """
    q = questions.select("id", "title", "body", "tags")
    a = answers.select(
        F.col("id").alias("answer_id"),
        F.col("parent_id"),
        F.col("body").alias("answers"),
        F.col("score"),
    )
    return q.join(a, answers_question(q["id"], a["parent_id"]), "inner").select(*PAIR_COLUMNS)


def filter_by_tag(df: DataFrame, tag: str = "python") -> DataFrame:
    """Rows whose raw tag string contains ``tag`` (case-sensitive substring)."""
    return df.where(contains_tag_text(F.col("tags"), tag))


def filter_by_exact_tag(df: DataFrame, tag: str = "python") -> DataFrame:
    """Rows carrying ``tag`` as a whole ``|``-delimited piece."""
    return df.where(has_tag(F.col("tags"), tag))


def lookup_questions(questions: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Id and title of the given questions; unknown ids give no row."""
    ids = sorted({int(i) for i in ids})
    return questions.where(F.col("id").isin(ids)).select("id", "title")


def limit_pairs(pairs: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` pairs by (id, answer_id): reproducible, unlike a bare limit.

    Planned as a distributed top-n (``TakeOrderedAndProject``), not a full sort.
    """
    return pairs.orderBy("id", "answer_id").limit(n)


def score_stats(pairs: DataFrame) -> DataFrame:
    """Min, max and mean of non-null answer votes in one pass (partial + final)."""
    return pairs.agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.count("score").alias("scored_pairs"),
    )


def score_norm_column(score: F.Column, mn: F.Column, mx: F.Column, mean: F.Column) -> F.Column:
    """(score - mean) / (max - min); 0.0 for NULL votes or a zero range."""
    norm = (score.cast("double") - mean) / (mx - mn).cast("double")
    return F.when(score.isNull() | mx.isNull() | (mx == mn), F.lit(0.0)).otherwise(norm)


def normalize_scores(pairs: DataFrame, stats_source: DataFrame | None = None) -> DataFrame:
    """Add ``score_norm``: mean normalisation of the answer votes.

    The statistics come from ``stats_source`` (default: ``pairs`` itself) as
    scalar subqueries; Catalyst merges the three into one aggregate that runs
    once, with partial aggregation, and the plan stays lazy.
    """
    src = pairs if stats_source is None else stats_source
    mn = src.select(F.min("score")).scalar()
    mx = src.select(F.max("score")).scalar()
    mean = src.select(F.avg(F.col("score").cast("double"))).scalar()
    return pairs.withColumn("score_norm", score_norm_column(F.col("score"), mn, mx, mean))


def unanswered_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions that no answer names as parent (anti join)."""
    parents = answers.select(F.col("parent_id").alias("id")).where("id IS NOT NULL")
    return questions.join(parents, "id", "left_anti").select(
        "id", "title", "tags", "creation_date"
    )


def orphan_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers with no parent id, or a parent id naming no question."""
    no_parent = answers.where(F.col("parent_id").isNull()).select(
        "id", "parent_id", F.lit("no_parent").alias("reason")
    )
    q_ids = questions.select(F.col("id").alias("parent_id"))
    unknown = (
        answers.where(F.col("parent_id").isNotNull())
        .join(q_ids, "parent_id", "left_anti")
        .select("id", "parent_id", F.lit("unknown_parent").alias("reason"))
    )
    return no_parent.unionByName(unknown)


def answers_per_question(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answer count, vote total, latest answer time and share per question.

    Answers are aggregated per parent before the join (partial aggregation
    collapses a hot question map-side), so the join sees one row per question.
    """
    q_ids = questions.select("id")
    per_parent = (
        answers.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.coalesce(F.sum("score"), F.lit(0)).alias("score_sum"),
            F.max("creation_date").alias("last_answer_at"),
        )
    )
    joined = q_ids.join(per_parent, "id", "left")
    total = joined.select(F.sum("answers")).scalar()
    return (
        joined.select(
            "id",
            F.coalesce(F.col("answers"), F.lit(0)).alias("answers"),
            F.coalesce(F.col("score_sum"), F.lit(0)).cast("bigint").alias("score_sum"),
            "last_answer_at",
            F.try_divide(F.coalesce(F.col("answers"), F.lit(0)), total).alias("share"),
        )
    )


def accepted_answer_problems(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions whose accepted answer is missing or answers another question."""
    q = questions.where(F.col("accepted_answer_id").isNotNull()).select(
        "id", "accepted_answer_id"
    )
    a = answers.select(F.col("id").alias("accepted_answer_id"), "parent_id", F.lit(True).alias("_found"))
    joined = q.join(a, "accepted_answer_id", "left")
    problem = (
        F.when(F.col("_found").isNull(), F.lit("missing"))
        .when(~F.col("parent_id").eqNullSafe(F.col("id")), F.lit("other_question"))
    )
    return (
        joined.select("id", "accepted_answer_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
