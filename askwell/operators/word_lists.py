"""Applying word lists (stop words, a sentiment lexicon) to token columns.

A short list is part of the expression, so texts need no join.  A long one
stays a table: each row's distinct tokens are joined with it, and what they
match comes back to the row as a small map.  Both ways give the same result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askwell.functions import sentiment, text

WordList = Iterable[str] | DataFrame
Lexicon = list[tuple[str, float, float]] | DataFrame


def with_matches(df: DataFrame, keys: list[str], tokens: Column, words: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` with a map ``name`` from the tokens that ``words`` (unique ``word``) lists to their ``value``.

    ``keys`` identify a row.  Rows without a listed token get NULL.
    """
    listed = words.where(F.col("word").isNotNull()).select("word", value.alias("_value"))
    asked = df.select(*keys, F.explode(F.array_distinct(tokens)).alias("word"))
    found = asked.join(listed, "word").groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("word", "_value"))).alias(name))
    return df.join(found, keys, "left")


def drop_listed(df: DataFrame, keys: list[str], columns: list[str], words: WordList) -> DataFrame:
    """``df`` without the listed words in its token ``columns``; order and repeats are kept."""
    if not isinstance(words, DataFrame):
        words = list(words)
        return df.withColumns({c: text.drop_words(F.col(c), words) for c in columns})
    names = df.columns
    matched = with_matches(df, keys, F.flatten(F.array(*columns)), words.select("word").distinct(), F.lit(True), "_stop")
    stop = F.coalesce(F.map_keys("_stop"), F.array().cast("array<string>"))
    return matched.withColumns({c: F.filter(c, lambda t: ~F.array_contains(stop, t)) for c in columns}).select(*names)


def with_sentiment(df: DataFrame, keys: list[str], tokens: str, lexicon: Lexicon) -> DataFrame:
    """``df`` with the ``sentiment`` of its ``tokens`` column."""
    if isinstance(lexicon, DataFrame):
        entry = F.struct(F.col("polarity").cast("double").alias("p"), F.col("intensity").cast("double").alias("i"))
        df, entries = with_matches(df, keys, F.col(tokens), lexicon, entry, "_lexicon"), F.col("_lexicon")
    else:
        entries = sentiment.lexicon_map(lexicon)
    # The entries are a column of their own, so they are looked up once.
    df = df.withColumn("_entries", sentiment.lookup(F.col(tokens), entries))
    score = sentiment.mean_of_hits(sentiment.hit_values(F.col(tokens), F.col("_entries")))
    return df.withColumn("sentiment", score).drop("_entries", "_lexicon")
