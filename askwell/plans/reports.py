"""Feed-quality jobs over the raw feeds (repeats and old versions included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askwell.operators import quality, sketches
from askwell.plans.inputs import Inputs


def post_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.post_quality_report(inp.questions, inp.answers, inp.search_requests)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.duplicate_delivery_report(inp.questions, inp.answers, inp.search_requests)


def late_answer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_answer_report(Inputs(spark, data_dir).answers)


def approx_answer_score_quantiles(
    spark: SparkSession, data_dir: str, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    return sketches.score_quantiles(Inputs(spark, data_dir).answer_heads, probabilities, accuracy)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

DELIVERY_COUNTS_SQL = """
SELECT 'questions' AS table_name, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM questions)) AS distinct_rows,
       count(DISTINCT id) AS distinct_ids FROM questions
UNION ALL
SELECT 'answers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM answers)),
       count(DISTINCT id) FROM answers
UNION ALL
SELECT 'search_requests', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM search_requests)),
       count(DISTINCT request_id) FROM search_requests
"""

DUPLICATE_DELIVERY_SQL = f"""
SELECT table_name, rows, distinct_rows, distinct_ids, rows - distinct_rows AS repeated_rows,
       distinct_rows - distinct_ids AS extra_versions
FROM ({DELIVERY_COUNTS_SQL})
"""

LATE_ANSWERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM answers),
x AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
             (epoch_us(ingested_at) - epoch_us(coalesce(last_edit_date, creation_date))) / 3.6e9
               AS delay
      FROM d)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
       max(delay) AS max_delay_hours
FROM x GROUP BY day
"""
