"""Feed-quality reports: defects, repeated deliveries, superseded versions, lateness.

Repeated deliveries are recognised by a 96-bit fingerprint of the whole row
(two independent hashes) together with the id, so the shuffles behind the
exact distinct counts carry a few narrow columns instead of whole posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askwell.operators.requests import strip_unicode
from askwell.operators.tags import has_repeated_tag, no_tags, utc_date

LONG_BODY_CHARS = 10_000


def row_fingerprint(df: DataFrame) -> list[Column]:
    # Spark's hashes skip nulls, so the places of the nulls are hashed too.
    cols = [F.col(c) for c in df.columns]
    cols += [c.isNull() for c in cols]
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def _blank(c: Column) -> Column:
    return c.isNotNull() & (strip_unicode(c) == "")


def _report(table: str, df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(checks)}, {stack}) AS (check, rows)"),
    )


def post_quality_report(questions: DataFrame, answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw-row defect counts per (table, check); every check is always present."""
    q = _report(
        "questions",
        questions,
        [
            ("null_title", F.col("title").isNull()),
            ("blank_title", _blank(F.col("title"))),
            ("null_body", F.col("body").isNull()),
            ("no_tags", no_tags(F.col("tags"))),
            ("repeated_tag", has_repeated_tag(F.col("tags"))),
            ("long_body", F.coalesce(F.length("body") > LONG_BODY_CHARS, F.lit(False))),
        ],
    )
    a = _report(
        "answers",
        answers,
        [
            ("null_parent", F.col("parent_id").isNull()),
            ("null_body", F.col("body").isNull()),
            ("null_score", F.col("score").isNull()),
            ("long_body", F.coalesce(F.length("body") > LONG_BODY_CHARS, F.lit(False))),
        ],
    )
    r = _report(
        "search_requests",
        requests,
        [
            ("null_question", F.col("question").isNull()),
            ("blank_question", _blank(F.col("question"))),
        ],
    )
    return q.unionByName(a).unionByName(r).select(
        "table_name", "check", F.col("rows").cast("bigint").alias("rows")
    )


def delivery_counts(table: str, df: DataFrame) -> DataFrame:
    """rows, distinct rows, distinct ids and the differences for one feed."""
    key = df.columns[0]
    narrow = df.select(F.col(key).alias("_id"), *row_fingerprint(df))
    versions = narrow.groupBy("_id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    totals = per_id.agg(
        F.sum("_rows").alias("rows"),
        F.sum("_versions").alias("distinct_rows"),
        F.count("_id").alias("distinct_ids"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.col("distinct_ids").cast("bigint").alias("distinct_ids"),
    ).select(
        "*",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("distinct_rows") - F.col("distinct_ids")).alias("extra_versions"),
    )


def duplicate_delivery_report(
    questions: DataFrame, answers: DataFrame, requests: DataFrame
) -> DataFrame:
    return (
        delivery_counts("questions", questions)
        .unionByName(delivery_counts("answers", answers))
        .unionByName(delivery_counts("search_requests", requests))
    )


def late_answer_report(answers: DataFrame) -> DataFrame:
    """Per UTC arrival day: distinct rows, rows over 24 h late, largest delay in hours."""
    narrow = answers.select(
        "id", "creation_date", "last_edit_date", "ingested_at", *row_fingerprint(answers)
    ).dropDuplicates(["id", "_h1", "_h2"])
    event = F.coalesce(F.col("last_edit_date"), F.col("creation_date"))
    delay_hours = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(event)) / F.lit(3.6e9)
    return (
        narrow.select(utc_date(F.col("ingested_at")).alias("day"), delay_hours.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > 24.0).alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )
