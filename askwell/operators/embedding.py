"""Mean word vectors of token lists, and the word-vector model.

A text's vector is the sum of the vectors of its tokens that the word table
knows, divided by the number of all its tokens (known or not); a zero
vector when no token is known.  Repeated tokens count each time.

The job explodes tokens with their positions, joins the word table and
re-assembles each text's known vectors, which are summed in token order.  Spark
broadcasts the word table when its bytes allow; a large vocabulary is joined by
shuffle, where adaptive execution splits the hot words' partitions.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.functions.vectors import zeros


def word_table(vectors: DataFrame) -> DataFrame:
    """``word, vector`` ready to join; Spark broadcasts it when its bytes allow."""
    return vectors.select("word", "vector")


def mean_vectors(
    df: DataFrame,
    keys: list[str],
    tokens_col: str,
    words: DataFrame,
    dim: int,
    known_col: str | None = "known_tokens",
) -> DataFrame:
    """``keys`` + ``features`` (array<double>, length ``dim``) [+ known count].

    ``df`` must hold one row per key.  ``words`` is a ``word, vector`` table,
    typically from ``word_table``.
    """
    exploded = df.select(*keys, F.posexplode_outer(tokens_col).alias("_pos", "word"))
    joined = exploded.join(words, "word", "left")
    known = F.when(F.col("vector").isNotNull(), F.struct(F.col("_pos"), F.col("vector")))
    agg = joined.groupBy(*keys).agg(
        F.count("word").alias("_n"),
        F.count("vector").cast("int").alias("_known"),
        F.sort_array(F.collect_list(known)).alias("_hits"),
    )
    # Summed in token order, so the result does not depend on how the
    # shuffle delivered the rows: two builds give bit-identical vectors.
    total = F.aggregate(
        F.col("_hits"), zeros(dim), lambda acc, h: F.zip_with(acc, h["vector"], lambda a, b: a + b)
    )
    features = F.when(
        F.col("_known") > 0, F.transform(total, lambda v: v / F.col("_n"))
    ).otherwise(zeros(dim))
    cols = [*keys, features.alias("features")]
    if known_col:
        cols.append(F.col("_known").alias(known_col))
    return agg.select(*cols)


def train_word2vec(
    docs: DataFrame,
    tokens_col: str = "doc_tokens",
    vector_size: int = 200,
    seed: int = 42,
    min_count: int = 5,
    window_size: int = 5,
    max_iter: int = 1,
    step_size: float = 0.025,
    max_sentence_length: int = 1000,
    num_partitions: int = 1,
) -> Word2VecModel:
    """Skip-gram word vectors (Mikolov et al., 2013) with MLlib's Word2Vec.

    ``num_partitions`` > 1 trains partitions in parallel and merges them,
    trading some accuracy for speed on large corpora.
    """
    w2v = Word2Vec(
        vectorSize=vector_size,
        seed=seed,
        minCount=min_count,
        windowSize=window_size,
        maxIter=max_iter,
        stepSize=step_size,
        maxSentenceLength=max_sentence_length,
        numPartitions=num_partitions,
        inputCol=tokens_col,
        outputCol="_w2v",
    )
    return w2v.fit(docs.select(F.coalesce(F.col(tokens_col), F.array().cast("array<string>")).alias(tokens_col)))


def model_vectors(model: Word2VecModel) -> DataFrame:
    """The model's vocabulary as a ``word, vector array<double>`` table."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def save_model(model: Word2VecModel, uri: str) -> None:
    model.write().overwrite().save(uri)


def load_model(uri: str) -> Word2VecModel:
    return Word2VecModel.load(uri)
