"""One-pass, small-memory estimates: frequent tags, distinct askers, vote quantiles."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from askwell.functions.tags import tag_list


def _partition_summary(error: float):
    """Per partition: exact tag counts, truncated to tags above ``error`` x questions.

    Emits the kept (tag, count) rows and one row with tag NULL carrying the
    largest dropped count (the partition's possible undercount of any tag it
    did not keep) and the partition's question count.
    """

    def run(batches):
        counts = None
        questions = 0
        for pdf in batches:
            questions += len(pdf)
            exploded = pdf["tags"].explode().dropna()
            vc = exploded.value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None:
            return
        counts = counts.astype("int64")
        cut = error * questions
        kept = counts[counts > cut]
        dropped = counts[counts <= cut]
        slack = int(dropped.max()) if len(dropped) else 0
        yield pd.DataFrame(
            {
                "tag": list(kept.index) + [None],
                "n": list(kept.values) + [slack],
                "slack": [slack] * len(kept) + [slack],
                "questions": [0] * len(kept) + [questions],
            }
        )

    return run


def frequent_tags(questions: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Tags whose share of questions is at least ``support``, with an upper estimate.

    Each partition summarises its tags exactly but keeps only those above
    ``error`` x its questions; the merged estimate adds, for every partition
    that dropped a tag, the largest count that partition dropped.  The
    estimate is never below the true count and exceeds it by at most
    ``error`` x questions, so every tag at ``support`` is returned and none
    below ``support - error``.  Only the summaries are shuffled.
    """
    tags = questions.select(tag_list(F.col("tags")).alias("tags"))
    schema = T.StructType(
        [
            T.StructField("tag", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("slack", T.LongType()),
            T.StructField("questions", T.LongType()),
        ]
    )
    summaries = tags.mapInPandas(_partition_summary(error), schema)
    totals = summaries.where(F.col("tag").isNull())
    total_slack = totals.select(F.coalesce(F.sum("slack"), F.lit(0))).scalar()
    total_questions = totals.select(F.coalesce(F.sum("questions"), F.lit(0))).scalar()
    # Every partition adds its slack; one that kept the tag adds its exact
    # count instead, i.e. the excess of that count over its slack.
    est = (
        summaries.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.sum(F.col("n") - F.col("slack")).alias("_excess"))
    )
    return est.select(
        "tag", (F.col("_excess") + total_slack).cast("bigint").alias("question_count_estimate")
    ).where(F.col("question_count_estimate") >= F.lit(support) * total_questions)


def distinct_askers_per_tag(questions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct non-null askers per tag from mergeable HLL sketches.

    ``lg_config_k`` = 14 gives a relative standard error near 0.8 %; small
    sets are held as exact coupon lists, so small counts come out exact.
    """
    pairs = questions.select("owner_user_id", F.explode(tag_list(F.col("tags"))).alias("tag"))
    sketch = F.hll_sketch_agg(F.col("owner_user_id"), lg_config_k)
    return pairs.groupBy("tag").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("askers_estimate")
    )


def score_quantiles(
    answers: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Vote quantiles of answers with a non-null score (Greenwald-Khanna sketch).

    ``percentile_approx`` with ``accuracy`` A has rank error at most N / A.
    """
    probs = [float(p) for p in probabilities]
    q = answers.where(F.col("score").isNotNull()).agg(
        F.percentile_approx("score", probs, accuracy).alias("q")
    )
    return q.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in probs]).alias("p"),
                F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("bigint"), len(probs))).alias("v"),
            )
        ).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").cast("bigint").alias("score_estimate"))


# Functions run inside Python tasks are shipped by value, so executors need
# numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
