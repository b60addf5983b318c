"""The search-request table: one row per request, default text for missing input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The text the search form submits when the question field is missing.
DEFAULT_QUESTION = "What is list comprehension?"

# Unicode white space, as Python's str.strip understands it.
_WS = r"[\s\p{Z}\x1C-\x1F\x85]"


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, rf"\A{_WS}+|{_WS}+\z", "")


def normalize_requests(requests: DataFrame, default: str = DEFAULT_QUESTION) -> DataFrame:
    """One row per request id (retries are identical copies), NULL text -> default."""
    return (
        requests.dropDuplicates(["request_id"])
        .select(
            "request_id",
            F.coalesce(F.col("question"), F.lit(default)).alias("question"),
            "requested_at",
        )
    )


def popular_questions(requests: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most asked questions, ignoring case and outer white space."""
    keyed = requests.select(
        "request_id", F.lower(strip_unicode(F.col("question"))).alias("question_key")
    ).where(F.col("question_key") != "")
    counts = keyed.groupBy("question_key").agg(
        F.count_distinct("request_id").alias("requests")
    )
    order = [F.desc("requests"), F.col("question_key")]
    # A distributed top-n; the window then sees at most n rows.
    top = counts.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "question_key", "requests")
