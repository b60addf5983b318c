"""Topic groups of questions from their title vectors, and words that describe them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askwell.functions.tags import tag_list
from askwell.functions.vectors import is_zero


def cluster_titles(titles: DataFrame, k: int = 20, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """``id, cluster``: k-means with cosine distance over non-zero title vectors.

    Questions whose title has no known word carry no direction and are left
    out.  MLlib's k-means runs distributed (k-means|| initialisation); only
    the k centres live on the driver.
    """
    data = titles.where(~is_zero(F.col("features"))).select(
        "id", array_to_vector("features").alias("_v")
    )
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, distanceMeasure="cosine", featuresCol="_v", predictionCol="cluster"
    ).fit(data)
    return model.transform(data).select("id", F.col("cluster").cast("int").alias("cluster"))


def top_terms(
    clusters: DataFrame, title_tokens: DataFrame, questions: DataFrame, n_words: int = 10, n_tags: int = 5
) -> DataFrame:
    """``cluster, kind, rank, term, occurrences``: frequent title words and tags per cluster."""
    words = (
        clusters.join(title_tokens, "id")
        .select("cluster", F.explode("tokens").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("kind", F.lit("word"))
    )
    tags = (
        clusters.join(questions.select("id", tag_list(F.col("tags")).alias("_t")), "id")
        .select("cluster", F.explode("_t").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("kind", F.lit("tag"))
    )
    w = Window.partitionBy("cluster", "kind").orderBy(F.desc("occurrences"), "term")
    ranked = words.unionByName(tags).withColumn("rank", F.row_number().over(w).cast("int"))
    keep = F.when(F.col("kind") == "word", F.col("rank") <= n_words).otherwise(F.col("rank") <= n_tags)
    return ranked.where(keep).select("cluster", "kind", "rank", "term", "occurrences")
