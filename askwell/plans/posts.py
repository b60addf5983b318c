"""Jobs over the post feeds: current versions, ingestion, pairing, vote statistics.

Every job takes a session and a data folder (plus its own parameters) and
returns a DataFrame.  Jobs that must persist a table write it under the
session's shared folder (``spark.checkpoint.dir``) and return the table as
read back, so the result is what was written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.operators import posts, requests
from askwell.plans.inputs import Inputs
from askwell.session import work_dir
from askwell.sources import sinks


def current_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per question id: the latest version."""
    return Inputs(spark, data_dir).current_questions


def current_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per answer id: the latest version."""
    return Inputs(spark, data_dir).current_answers


def ingest_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict read, quarantine of rows without a usable title, current versions, write.

    A row whose title is NULL or only white space is quarantined with its
    reason; the remaining rows are reduced to current versions and written,
    overwriting.  Returns the clean table as written.
    """
    inp = Inputs(spark, data_dir, strict=True)
    out_dir = out_dir or work_dir(spark, "ingest_questions")
    raw = inp.questions
    reason = F.when(F.col("title").isNull(), F.lit("null_title")).when(
        requests.strip_unicode(F.col("title")) == "", F.lit("blank_title")
    )
    tagged = raw.withColumn("_reason", reason)
    sinks.write_overwrite(
        tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
        f"{out_dir}/quarantine",
    )
    clean = posts.current_questions(tagged.where(F.col("_reason").isNull()).drop("_reason"))
    sinks.write_overwrite(clean, f"{out_dir}/questions")
    return spark.read.parquet(f"{out_dir}/questions")


def ingest_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict read, current versions, quarantine of unpairable or empty answers, write."""
    inp = Inputs(spark, data_dir, strict=True)
    out_dir = out_dir or work_dir(spark, "ingest_answers")
    current = inp.current_answers
    q_ids = inp.questions.select(F.col("id").alias("parent_id")).distinct().withColumn("_known", F.lit(True))
    checked = current.join(q_ids, "parent_id", "left")
    reason = (
        F.when(F.col("parent_id").isNull(), F.lit("no_parent"))
        .when(F.col("_known").isNull(), F.lit("unknown_parent"))
        .when(F.col("body").isNull(), F.lit("null_body"))
    )
    tagged = checked.withColumn("_reason", reason).drop("_known")
    sinks.write_overwrite(
        tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
        f"{out_dir}/quarantine",
    )
    clean = tagged.where(F.col("_reason").isNull()).select(*inp.answers.columns)
    sinks.write_overwrite(clean, f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def normalize_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).requests


def popular_search_questions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return requests.popular_questions(Inputs(spark, data_dir).requests, n)


def filter_questions_by_tag(spark: SparkSession, data_dir: str, tag: str = "python") -> DataFrame:
    q = posts.filter_by_tag(Inputs(spark, data_dir).current_questions, tag)
    return q.select("id", "title", "body", "tags")


def filter_questions_by_exact_tag(
    spark: SparkSession, data_dir: str, tag: str = "python"
) -> DataFrame:
    q = posts.filter_by_exact_tag(Inputs(spark, data_dir).current_questions, tag)
    return q.select("id", "title", "body", "tags")


def lookup_questions(
    spark: SparkSession, data_dir: str, ids: Iterable[int] = (4000002,)
) -> DataFrame:
    return posts.lookup_questions(Inputs(spark, data_dir).question_heads, ids)


def pair_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).pairs


def python_pairs(spark: SparkSession, data_dir: str, tag: str = "python") -> DataFrame:
    """Pairs whose question's tag string contains ``tag``: the corpus extract."""
    return Inputs(spark, data_dir).tagged_pairs(tag)


def snapshot_pairs(
    spark: SparkSession, data_dir: str, path: str | None = None, tag: str = "python"
) -> DataFrame:
    """Save the tagged pairs once as Parquet; an existing snapshot is never replaced."""
    path = path or work_dir(spark, "snapshot_pairs")
    sinks.write_snapshot(python_pairs(spark, data_dir, tag), path)
    return spark.read.parquet(path)


def limit_pairs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return posts.limit_pairs(python_pairs(spark, data_dir), n)


def answer_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.score_stats(python_pairs(spark, data_dir))


def normalize_answer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = python_pairs(spark, data_dir).select("id", "answer_id", "score")
    return posts.normalize_scores(pairs)


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return posts.unanswered_questions(inp.question_heads, inp.answer_heads)


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return posts.orphan_answers(inp.questions, inp.answer_heads)


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return posts.answers_per_question(inp.question_heads, inp.answer_heads)


def accepted_answer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return posts.accepted_answer_problems(inp.question_heads, inp.answer_heads)


# Reference SQL (DuckDB dialect, over the feeds registered as views under
# their table names) stating what the jobs above return.

CURRENT_QUESTIONS_SQL = """
SELECT id, title, body, tags, owner_user_id, creation_date, last_activity_date,
       score, view_count, accepted_answer_id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC,
                 title DESC NULLS LAST, tags DESC NULLS LAST,
                 owner_user_id DESC NULLS LAST, creation_date DESC NULLS LAST,
                 last_activity_date DESC NULLS LAST, score DESC NULLS LAST,
                 view_count DESC NULLS LAST, accepted_answer_id DESC NULLS LAST,
                 body DESC NULLS LAST) AS rn
      FROM questions)
WHERE rn = 1
"""

CURRENT_ANSWERS_SQL = """
SELECT id, parent_id, body, score, owner_user_id, creation_date, last_edit_date, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY id
                 ORDER BY coalesce(last_edit_date, creation_date) DESC, ingested_at DESC,
                          parent_id DESC NULLS LAST, score DESC NULLS LAST,
                          owner_user_id DESC NULLS LAST, creation_date DESC NULLS LAST,
                          last_edit_date DESC NULLS LAST, ingested_at DESC NULLS LAST,
                          body DESC NULLS LAST) AS rn
      FROM answers)
WHERE rn = 1
"""

NORMALIZED_REQUESTS_SQL = """
SELECT DISTINCT request_id, coalesce(question, 'What is list comprehension?') AS question,
       requested_at
FROM search_requests
"""

QUESTIONS_WITH_TAG_TEXT_SQL = f"""
SELECT id, title, body, tags FROM ({CURRENT_QUESTIONS_SQL}) WHERE contains(tags, 'python')
"""

QUESTIONS_WITH_EXACT_TAG_SQL = f"""
SELECT id, title, body, tags FROM ({CURRENT_QUESTIONS_SQL})
WHERE list_contains(string_split(tags, '|'), 'python')
"""

QUESTION_LOOKUP_SQL = f"""
SELECT id, title FROM ({CURRENT_QUESTIONS_SQL}) WHERE id IN (4000002)
"""

PAIRS_SQL = f"""
SELECT q.id, a.id AS answer_id, q.title, q.body, q.tags, a.body AS answers, a.score
FROM ({CURRENT_QUESTIONS_SQL}) q JOIN ({CURRENT_ANSWERS_SQL}) a ON q.id = a.parent_id
"""

PYTHON_PAIRS_SQL = f"""
SELECT * FROM ({PAIRS_SQL}) WHERE contains(tags, 'python')
"""

FIRST_PYTHON_PAIRS_SQL = f"""
SELECT * FROM ({PYTHON_PAIRS_SQL}) ORDER BY id, answer_id LIMIT 100
"""

PYTHON_SCORE_STATS_SQL = f"""
SELECT min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       count(score) AS scored_pairs
FROM ({PYTHON_PAIRS_SQL})
"""

PYTHON_SCORE_NORM_SQL = f"""
SELECT p.id, p.answer_id, p.score,
       CASE WHEN p.score IS NULL OR s.max_score = s.min_score OR s.max_score IS NULL THEN 0.0
            ELSE (p.score - s.mean_score) / (s.max_score - s.min_score) END AS score_norm
FROM ({PYTHON_PAIRS_SQL}) p, ({PYTHON_SCORE_STATS_SQL}) s
"""

UNANSWERED_QUESTIONS_SQL = f"""
SELECT id, title, tags, creation_date FROM ({CURRENT_QUESTIONS_SQL}) q
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_ANSWERS_SQL}) a WHERE a.parent_id = q.id)
"""

ORPHAN_ANSWERS_SQL = f"""
SELECT id, parent_id,
       CASE WHEN parent_id IS NULL THEN 'no_parent' ELSE 'unknown_parent' END AS reason
FROM ({CURRENT_ANSWERS_SQL}) a
WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM questions)
"""

ANSWERS_PER_QUESTION_SQL = f"""
WITH q AS ({CURRENT_QUESTIONS_SQL}), a AS ({CURRENT_ANSWERS_SQL}),
per AS (SELECT q.id, count(a.id) AS answers, coalesce(sum(a.score), 0) AS score_sum,
               max(a.creation_date) AS last_answer_at
        FROM q LEFT JOIN a ON a.parent_id = q.id GROUP BY q.id)
SELECT id, answers, CAST(score_sum AS BIGINT) AS score_sum, last_answer_at,
       answers / (SELECT sum(answers) FROM per) AS share
FROM per
"""

ACCEPTED_ANSWER_PROBLEMS_SQL = f"""
WITH q AS ({CURRENT_QUESTIONS_SQL}), a AS ({CURRENT_ANSWERS_SQL})
SELECT q.id, q.accepted_answer_id,
       CASE WHEN a.id IS NULL THEN 'missing' ELSE 'other_question' END AS problem
FROM q LEFT JOIN a ON a.id = q.accepted_answer_id
WHERE q.accepted_answer_id IS NOT NULL AND (a.id IS NULL OR a.parent_id IS DISTINCT FROM q.id)
"""

POPULAR_QUESTIONS_SQL = f"""
WITH k AS (
  SELECT request_id,
         lower(regexp_replace(question, '^[\\s\\p{{Z}}\\x1C-\\x1F\\x{{85}}]+|[\\s\\p{{Z}}\\x1C-\\x1F\\x{{85}}]+$', '', 'g'))
           AS question_key
  FROM ({NORMALIZED_REQUESTS_SQL}))
SELECT CAST(row_number() OVER (ORDER BY requests DESC, question_key) AS INTEGER) AS rank,
       question_key, requests
FROM (SELECT question_key, count(DISTINCT request_id) AS requests FROM k
      WHERE question_key <> '' GROUP BY question_key)
ORDER BY requests DESC, question_key LIMIT 100
"""
