"""Tag dashboard jobs over all current questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwell.operators import sketches, tags
from askwell.operators.index import answer_side
from askwell.plans.inputs import Inputs
from askwell.plans.posts import CURRENT_ANSWERS_SQL, CURRENT_QUESTIONS_SQL


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_counts(Inputs(spark, data_dir).question_heads)


def top_tags(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return tags.top_tags(Inputs(spark, data_dir).question_heads, n)


def tag_weights(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return tags.tag_weights(Inputs(spark, data_dir).question_heads, n)


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_coverage(Inputs(spark, data_dir).question_heads)


def tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_statistics(Inputs(spark, data_dir).question_heads)


def tags_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tags_per_question(Inputs(spark, data_dir).question_heads)


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_cooccurrence(Inputs(spark, data_dir).question_heads)


def tag_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_counts_by_month(Inputs(spark, data_dir).question_heads)


def tag_answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered share, mean votes and mean sentiment per tag (bodies read once, for sentiment)."""
    inp = Inputs(spark, data_dir)
    scored = answer_side(inp.current_answers, inp.lexicon).select("parent_id", "score", "sentiment")
    return tags.tag_answer_quality(inp.question_heads, scored)


def answer_latency_by_tag(spark: SparkSession, data_dir: str, within_hours: float = 24.0) -> DataFrame:
    """How fast each tag's questions get their first answer."""
    inp = Inputs(spark, data_dir)
    return tags.answer_latency_by_tag(inp.question_heads, inp.answer_heads, within_hours)


def approx_tag_counts(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    return sketches.frequent_tags(Inputs(spark, data_dir).question_heads, support, error)


def approx_distinct_askers_per_tag(
    spark: SparkSession, data_dir: str, lg_config_k: int = 14
) -> DataFrame:
    return sketches.distinct_askers_per_tag(Inputs(spark, data_dir).question_heads, lg_config_k)


# Reference SQL (DuckDB dialect) stating what the jobs above return.


def top_answerers_by_tag(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per tag, the users whose answers collect the most votes."""
    inp = Inputs(spark, data_dir)
    return tags.top_answerers(inp.question_heads, inp.answer_heads, n)


QUESTION_TAGS_SQL = f"""
SELECT id, owner_user_id, creation_date,
       unnest(list_distinct(list_filter(coalesce(string_split(tags, '|'), []), lambda t: t <> ''))) AS tag
FROM ({CURRENT_QUESTIONS_SQL})
"""

TAG_COUNTS_SQL = f"""
SELECT tag, count(*) AS question_count FROM ({QUESTION_TAGS_SQL}) GROUP BY tag
"""

TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY question_count DESC, tag) AS INTEGER) AS rank,
       tag, question_count
FROM ({TAG_COUNTS_SQL}) ORDER BY question_count DESC, tag LIMIT 20
"""

TAG_WEIGHTS_SQL = f"""
WITH top AS (
  SELECT CAST(row_number() OVER (ORDER BY question_count DESC, tag) AS INTEGER) AS rank,
         tag, question_count
  FROM ({TAG_COUNTS_SQL}) ORDER BY question_count DESC, tag LIMIT 100)
SELECT rank, tag, question_count, question_count / max(question_count) OVER () AS weight FROM top
"""

TAG_COVERAGE_ROWS_SQL = f"""
WITH ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY question_count DESC, tag) AS INTEGER) AS rank,
         tag, question_count
  FROM ({TAG_COUNTS_SQL})),
first_rank AS (
  SELECT qt.id, min(r.rank) AS rank FROM ({QUESTION_TAGS_SQL}) qt JOIN ranked r USING (tag)
  GROUP BY qt.id),
per_rank AS (SELECT rank, count(*) AS n FROM first_rank GROUP BY rank),
total AS (SELECT count(*) AS n FROM ({CURRENT_QUESTIONS_SQL}))
SELECT r.rank, r.tag, r.question_count,
       CAST(sum(coalesce(p.n, 0)) OVER (ORDER BY r.rank ROWS UNBOUNDED PRECEDING) AS BIGINT) AS covered,
       (SELECT n FROM total) AS total,
       max(r.question_count) OVER () AS largest
FROM ranked r LEFT JOIN per_rank p USING (rank)
"""

TAG_COVERAGE_SQL = f"""
SELECT rank AS top_n, tag, covered, 100.0 * covered / total AS coverage_pct
FROM ({TAG_COVERAGE_ROWS_SQL})
"""

TAG_STATISTICS_SQL = f"""
SELECT rank, tag, question_count, question_count / largest AS weight,
       100.0 * covered / total AS coverage_pct
FROM ({TAG_COVERAGE_ROWS_SQL})
"""

TAGS_PER_QUESTION_SQL = f"""
WITH c AS (
  SELECT CAST(len(list_distinct(list_filter(coalesce(string_split(tags, '|'), []), lambda t: t <> '')))
              AS INTEGER) AS tag_count
  FROM ({CURRENT_QUESTIONS_SQL}))
SELECT tag_count, count(*) AS questions, 100.0 * count(*) / (SELECT count(*) FROM c) AS pct
FROM c GROUP BY tag_count
"""

TAG_COOCCURRENCE_SQL = f"""
WITH qt AS ({QUESTION_TAGS_SQL}), counts AS ({TAG_COUNTS_SQL}),
total AS (SELECT count(*) AS n FROM ({CURRENT_QUESTIONS_SQL})),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together
          FROM qt a JOIN qt b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2)
SELECT p.tag_a, p.tag_b, p.together,
       p.together * (SELECT n FROM total) / (ca.question_count * cb.question_count) AS lift
FROM pairs p JOIN counts ca ON ca.tag = p.tag_a JOIN counts cb ON cb.tag = p.tag_b
"""

TAG_COUNTS_BY_MONTH_SQL = f"""
WITH q AS (SELECT *, CAST(date_trunc('month', timezone('UTC', creation_date)) AS DATE) AS month
           FROM ({CURRENT_QUESTIONS_SQL})),
per_month AS (SELECT month, count(*) AS n FROM q GROUP BY month),
qt AS (SELECT month, unnest(list_distinct(list_filter(coalesce(string_split(tags, '|'), []),
                                                      lambda t: t <> ''))) AS tag FROM q)
SELECT qt.month, qt.tag, count(*) AS question_count, count(*) / any_value(pm.n) AS share
FROM qt JOIN per_month pm USING (month) GROUP BY qt.month, qt.tag
"""

TOP_ANSWERERS_SQL = f"""
WITH t AS ({QUESTION_TAGS_SQL}),
users AS (
    SELECT tag, a.owner_user_id AS user_id, CAST(sum(coalesce(a.score, 0)) AS BIGINT) AS votes, count(*) AS answers
    FROM ({CURRENT_ANSWERS_SQL}) a JOIN t ON t.id = a.parent_id WHERE a.owner_user_id IS NOT NULL GROUP BY ALL
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY votes DESC, user_id) AS INTEGER) AS rank, user_id, votes, answers
FROM users QUALIFY rank <= 10
"""
