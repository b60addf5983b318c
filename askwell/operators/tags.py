"""Tag statistics: counts, ranks, word-cloud weights, coverage and co-occurrence.

A question's tags are the distinct non-empty pieces of its ``|``-delimited
tag string, compared exactly.  Tag popularity is heavily skewed, so every
count is a hash aggregate with map-side partial aggregation: a tag carried
by a third of all questions still reaches the shuffle as one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askwell.functions.tags import tag_list, tag_pieces
from askwell.operators.ordering import global_rank

def rank_order() -> list:
    """Tags ranked by question count descending, then tag by code point."""
    return [F.desc("question_count"), F.col("tag")]


def question_tags(questions: DataFrame, *extra: str) -> DataFrame:
    """One row per (question, tag)."""
    return questions.select("id", *extra, F.explode(tag_list(F.col("tags"))).alias("tag"))


def tag_counts(questions: DataFrame) -> DataFrame:
    return question_tags(questions).groupBy("tag").agg(F.count(F.lit(1)).alias("question_count"))


def top_tags(questions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tags (distributed top-n, then ranks over n rows)."""
    top = tag_counts(questions).orderBy(*rank_order()).limit(n)
    rank = F.row_number().over(Window.orderBy(*rank_order())).cast("int")
    return top.select(rank.alias("rank"), "tag", "question_count")


def tag_weights(questions: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` tags weighted by count relative to the most frequent tag."""
    top = top_tags(questions, n)
    largest = F.max("question_count").over(Window.partitionBy(F.lit(0)))
    return top.select(
        "rank", "tag", "question_count", (F.col("question_count") / largest).alias("weight")
    )


def ranked_tags(questions: DataFrame) -> DataFrame:
    """Every tag with its rank (count descending, then tag), ranked distributedly."""
    return global_rank(tag_counts(questions), rank_order())


def coverage_curve(questions: DataFrame, ranked: DataFrame) -> DataFrame:
    """For each rank N: questions carrying at least one tag of rank <= N.

    Each question contributes once, at the best rank among its tags; a
    running sum over ranks then gives the covered count.
    """
    best = (
        question_tags(questions)
        .join(ranked.select("tag", "rank"), "tag")
        .groupBy("id")
        .agg(F.min("rank").alias("rank"))
        .groupBy("rank")
        .agg(F.count(F.lit(1)).alias("first_covered"))
    )
    per_rank = ranked.join(best, "rank", "left").fillna(0, ["first_covered"])
    # Ranks are already a total order; number them again to carry the running sum.
    return global_rank(
        per_rank.withColumnRenamed("rank", "top_n"),
        [F.col("top_n")],
        rank_col="_again",
        sum_of="first_covered",
        running_col="covered",
    ).drop("_again", "first_covered")


def tag_coverage(questions: DataFrame) -> DataFrame:
    total = questions.select(F.count(F.lit(1))).scalar()
    curve = coverage_curve(questions, ranked_tags(questions))
    return curve.select(
        F.col("top_n").cast("int").alias("top_n"),
        "tag",
        F.col("covered").cast("bigint").alias("covered"),
        (F.col("covered") * 100.0 / total).alias("coverage_pct"),
    )


def tag_statistics(questions: DataFrame) -> DataFrame:
    """Count, rank, word-cloud weight and cumulative coverage of every tag."""
    total = questions.select(F.count(F.lit(1))).scalar()
    ranked = ranked_tags(questions)
    largest = ranked.select(F.max("question_count")).scalar()
    curve = coverage_curve(questions, ranked)
    return curve.select(
        F.col("top_n").cast("int").alias("rank"),
        "tag",
        "question_count",
        (F.col("question_count") / largest).alias("weight"),
        (F.col("covered") * 100.0 / total).alias("coverage_pct"),
    )


def tags_per_question(questions: DataFrame) -> DataFrame:
    """Histogram of distinct tags per question, with percentages."""
    total = questions.select(F.count(F.lit(1))).scalar()
    return (
        questions.select(F.size(tag_list(F.col("tags"))).cast("int").alias("tag_count"))
        .groupBy("tag_count")
        .agg(F.count(F.lit(1)).alias("questions"))
        .withColumn("pct", F.col("questions") * 100.0 / total)
    )


def tag_cooccurrence(questions: DataFrame) -> DataFrame:
    """Questions carrying both tags of each unordered tag pair, with lift.

    Pairs are formed inside each question's own tag list, so the work is the
    sum of squared tag counts per question, never tags x tags.
    """
    total = questions.select(F.count(F.lit(1))).scalar()
    tags = F.array_sort(tag_list(F.col("tags")))
    pairs = questions.select(tags.alias("t")).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("t"),
                    lambda a, i: F.transform(
                        F.slice(F.col("t"), i + 2, F.size(F.col("t"))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    together = pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("together")
    )
    counts = tag_counts(questions)
    ca = counts.select(F.col("tag").alias("tag_a"), F.col("question_count").alias("_ca"))
    cb = counts.select(F.col("tag").alias("tag_b"), F.col("question_count").alias("_cb"))
    return (
        together.join(ca, "tag_a")
        .join(cb, "tag_b")
        .select(
            "tag_a",
            "tag_b",
            "together",
            (F.col("together") * F.lit(total).cast("double") / (F.col("_ca") * F.col("_cb"))).alias(
                "lift"
            ),
        )
    )


def utc_date(ts):
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def tag_counts_by_month(questions: DataFrame) -> DataFrame:
    """Questions per (creation month, tag) and the tag's share of the month."""
    dated = questions.withColumn("month", F.trunc(utc_date(F.col("creation_date")), "month"))
    per_month = dated.groupBy("month").agg(F.count(F.lit(1)).alias("_month_total"))
    per_tag = (
        question_tags(dated, "month")
        .groupBy("month", "tag")
        .agg(F.count(F.lit(1)).alias("question_count"))
    )
    return per_tag.join(per_month, "month").select(
        "month", "tag", "question_count", (F.col("question_count") / F.col("_month_total")).alias("share")
    )


def tag_answer_quality(questions: DataFrame, scored_answers: DataFrame) -> DataFrame:
    """Per tag: questions, answered questions, answers, mean votes, mean sentiment.

    ``scored_answers``: ``parent_id, score, sentiment`` per current answer.
    Answers are reduced to one row per question first (partial aggregation
    absorbs a question with a huge fan-out), and only then meet the
    questions and their tag explosion, so each question joins as one row.
    """
    per_question = (
        scored_answers.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("_answers"),
            F.sum("score").alias("_score_sum"),
            F.count("score").alias("_score_n"),
            F.sum("sentiment").alias("_sent_sum"),
            F.count("sentiment").alias("_sent_n"),
        )
    )
    qt = question_tags(questions).join(per_question, "id", "left")
    agg = qt.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("_answers").alias("answered"),
        F.coalesce(F.sum("_answers"), F.lit(0)).alias("answers"),
        F.sum("_score_sum").alias("_ss"),
        F.sum("_score_n").alias("_sn"),
        F.sum("_sent_sum").alias("_es"),
        F.sum("_sent_n").alias("_en"),
    )
    return agg.select(
        "tag",
        "questions",
        "answered",
        F.col("answers").cast("bigint").alias("answers"),
        F.when(F.col("_sn") > 0, F.col("_ss") / F.col("_sn")).alias("mean_score"),
        F.when(F.col("_en") > 0, F.col("_es") / F.col("_en")).alias("mean_sentiment"),
    )


def no_tags(tags) -> F.Column:
    """NULL tags, or no non-empty piece after splitting."""
    return F.size(tag_list(tags)) == 0


def has_repeated_tag(tags) -> F.Column:
    """Some piece (empty pieces excluded) occurs twice."""
    nonempty = F.filter(tag_pieces(tags), lambda t: t != F.lit(""))
    return F.size(nonempty) != F.size(F.array_distinct(nonempty))


def answer_latency_by_tag(
    questions: DataFrame, answers: DataFrame, within_hours: float = 24.0, accuracy: int = 10_000
) -> DataFrame:
    """Per tag: questions, answered questions, median hours to first answer, share within a day.

    A question's first answer is the earliest of its current answers, found
    with a partial aggregate per parent id, so a question with a huge fan-out
    reaches the join as one row.  The median is ``percentile_approx``, a
    mergeable sketch with rank error at most 1/``accuracy``; an exact median
    would buffer every value of a popular tag in one task.
    """
    first = (
        answers.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("id"))
        .agg(F.min("creation_date").alias("first_answer_at"))
    )
    hours = (F.unix_micros("first_answer_at") - F.unix_micros("creation_date")) / F.lit(3.6e9)
    timed = (
        questions.select("id", "creation_date", "tags")
        .join(first, "id", "left")
        .withColumn("hours", hours)
    )
    within = F.when(F.col("hours").isNotNull(), (F.col("hours") <= within_hours).cast("double"))
    return (
        question_tags(timed, "hours")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count("hours").alias("answered"),
            F.percentile_approx("hours", 0.5, accuracy).alias("median_hours_to_first_answer"),
            F.avg(within).alias("answered_within_day_share"),
        )
    )


def top_answerers(questions: DataFrame, answers: DataFrame, n: int = 10) -> DataFrame:
    """Per tag, the ``n`` users whose answers collect the most votes; ties go to the smaller user id.

    Answers are summed per question and user before the join, so a question
    with a large share of all answers sends one row per user.
    """
    summed = (
        answers.where("owner_user_id is not null")
        .groupBy(F.col("parent_id").alias("id"), F.col("owner_user_id").alias("user_id"))
        .agg(F.sum(F.coalesce("score", F.lit(0))).alias("votes"), F.count(F.lit(1)).alias("answers"))
    )
    tagged = questions.select("id", tag_list(F.col("tags")).alias("tags"))
    each = summed.join(tagged, "id").select("user_id", "votes", "answers", F.explode("tags").alias("tag"))
    users = each.groupBy("tag", "user_id").agg(F.sum("votes").alias("votes"), F.sum("answers").alias("answers"))
    place = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("votes"), "user_id"))
    return users.withColumn("rank", place).where(F.col("rank") <= n).select("tag", "rank", "user_id", "votes", "answers")
