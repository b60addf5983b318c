"""Title-index builds and search jobs with the published word vectors.

The index and the query vectors are written once to the shared folder and
read back before ranking: that cuts the lineage (a lost executor recomputes
from the written table, not from the raw feeds) and lets the block scorer
count its inputs without recomputing them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.functions.tags import has_tag, tag_list
from askwell.operators import index as idx
from askwell.operators import neighbours, posts, search
from askwell.operators.ann import IvfSpec
from askwell.operators.embedding import word_table
from askwell.operators.requests import DEFAULT_QUESTION
from askwell.plans.inputs import Inputs
from askwell.session import work_dir
from askwell.sources import sinks

TYPED_QUESTIONS = ("How do I reverse a list in python?", None, "  HOW DO I REVERSE A LIST IN PYTHON?  ")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and return it read back."""
    path = work_dir(spark, name)
    sinks.write_overwrite(df, path)
    return spark.read.parquet(path)


def _words(inp: Inputs) -> DataFrame:
    return word_table(inp.word_embeddings)


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return idx.title_vectors(inp.question_heads, inp.stop_words, _words(inp), inp.vector_dim)


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return idx.query_vectors(inp.requests, inp.stop_words, _words(inp), inp.vector_dim)


def given_vector_index(inp: Inputs, tag: str | None = "python") -> DataFrame:
    """Index rows for the pairs of questions whose tags contain ``tag`` (all when None)."""
    q = inp.question_heads
    if tag is not None:
        q = posts.filter_by_tag(q, tag)
    return idx.title_index(q, inp.current_answers, inp.stop_words, inp.lexicon, _words(inp), inp.vector_dim)


def build_title_index_given_vectors(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the python title index from the published vectors and write it, overwriting."""
    inp = Inputs(spark, data_dir)
    path = path or work_dir(spark, "title_index")
    sinks.write_overwrite(given_vector_index(inp), path)
    return spark.read.parquet(path)


def build_full_title_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The same index over every answered question, for site-wide search."""
    inp = Inputs(spark, data_dir)
    path = path or work_dir(spark, "full_title_index")
    sinks.write_overwrite(given_vector_index(inp, tag=None), path)
    return spark.read.parquet(path)


def _index_and_queries(spark: SparkSession, inp: Inputs, tag: str | None = "python"):
    index = materialize(spark, given_vector_index(inp, tag), "title_index")
    qv = materialize(
        spark,
        idx.query_vectors(inp.requests, inp.stop_words, _words(inp), inp.vector_dim),
        "query_vectors",
    )
    return index, qv


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp)
    titles = index.select("id", "features").dropDuplicates(["id"])
    return search.cosine_scores(qv, titles)


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp)
    return search.pair_scores(qv, index)


def search_questions(
    spark: SparkSession, data_dir: str, k: int = 3, url_prefix: str = search.DEFAULT_URL_PREFIX
) -> DataFrame:
    """Three best python pairs per search request."""
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp)
    return search.search(qv, index, k, url_prefix)


def search_stored_index(
    spark: SparkSession,
    data_dir: str,
    index_path: str | None = None,
    k: int = 3,
    url_prefix: str = search.DEFAULT_URL_PREFIX,
) -> DataFrame:
    """Search a title index that was stored earlier; the post tables are not read.

    Without ``index_path`` the index is built and stored first.  A path
    without an index is an error.
    """
    if index_path is None:
        index_path = work_dir(spark, "title_index")
        build_title_index_given_vectors(spark, data_dir, index_path)
    inp = Inputs(spark, data_dir)
    vectors = idx.query_vectors(inp.requests, inp.stop_words, _words(inp), inp.vector_dim)
    return search.search(materialize(spark, vectors, "query_vectors"), spark.read.parquet(index_path), k, url_prefix)


def answer_typed_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str | None] = TYPED_QUESTIONS,
    index_path: str | None = None,
    url_prefix: str = search.DEFAULT_URL_PREFIX,
) -> DataFrame:
    """The three best posts for each typed question, numbered from 1; null asks the form's default."""
    inp = Inputs(spark, data_dir)
    typed = [(i, DEFAULT_QUESTION if text is None else text) for i, text in enumerate(questions, 1)]
    asked = spark.createDataFrame(typed, "request_id long, question string")
    index = spark.read.parquet(index_path) if index_path else materialize(spark, given_vector_index(inp), "title_index")
    vectors = materialize(spark, idx.query_vectors(asked, inp.stop_words, _words(inp), inp.vector_dim), "query_vectors")
    found = search.search(vectors, index, 3, url_prefix).join(asked, "request_id")
    return found.select(
        F.col("request_id").cast("int").alias("question_no"), "question", "rank", "id", "answer_id", "url", "title", "tags", "similarity_score"
    )


def search_result_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search request, how many of its results carry each tag, and their share."""
    found = materialize(spark, search_questions(spark, data_dir).select("request_id", "tags"), "search_results")
    held = found.groupBy("request_id").agg(F.count(F.lit(1)).alias("held"))
    tagged = found.select("request_id", F.explode(tag_list(F.col("tags"))).alias("tag"))
    counted = tagged.groupBy("request_id", "tag").agg(F.count(F.lit(1)).alias("results"))
    return counted.join(held, "request_id").select("request_id", "tag", "results", (F.col("results") / F.col("held")).alias("share"))


def approx_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    n_lists: int | None = None,
    n_probe: int | None = None,
    url_prefix: str = search.DEFAULT_URL_PREFIX,
) -> DataFrame:
    """Three best python pairs per request, candidates from the nearest title lists."""
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp)
    return search.approx_search(qv, index, k, url_prefix, IvfSpec(n_lists=n_lists, n_probe=n_probe))


def top_k_answers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return search_questions(spark, data_dir, k).select(
        "request_id", "rank", "id", "answer_id", "similarity_score"
    )


def top_k_distinct_questions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp)
    return search.search_distinct_questions(qv, index, k)


def search_within_tag(
    spark: SparkSession,
    data_dir: str,
    tag: str = "pandas",
    k: int = 3,
    url_prefix: str = search.DEFAULT_URL_PREFIX,
) -> DataFrame:
    """Search the site-wide index restricted to questions carrying ``tag`` exactly.

    The site-wide vote normalisation is kept; only candidates are filtered.
    """
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp, tag=None)
    return search.search(qv, index.where(has_tag(F.col("tags"), tag)), k, url_prefix)


def answer_default_question(
    spark: SparkSession, data_dir: str, url_prefix: str = search.DEFAULT_URL_PREFIX
) -> DataFrame:
    """The form's default question answered against the python index."""
    inp = Inputs(spark, data_dir)
    index = materialize(spark, given_vector_index(inp), "title_index")
    request = spark.createDataFrame([(0, DEFAULT_QUESTION)], "request_id long, question string")
    qv = idx.query_vectors(request, inp.stop_words, _words(inp), inp.vector_dim)
    return search.search(qv, index, 3, url_prefix).drop("request_id")


def evaluate_self_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of title-pasting requests whose search results contain that question."""
    inp = Inputs(spark, data_dir)
    index, qv = _index_and_queries(spark, inp)
    results = search.search(qv, index, 3)
    return neighbours.self_retrieval(inp.requests, index, results)


def _title_vectors(spark: SparkSession, inp: Inputs) -> DataFrame:
    vecs = idx.title_vectors(inp.question_heads, inp.stop_words, _words(inp), inp.vector_dim)
    return materialize(spark, vecs, "title_vectors")


def related_questions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return neighbours.related(_title_vectors(spark, inp), k)


def approx_related_questions(
    spark: SparkSession, data_dir: str, k: int = 5, n_lists: int | None = None, n_probe: int | None = None
) -> DataFrame:
    inp = Inputs(spark, data_dir)
    ivf = IvfSpec(n_lists=n_lists, n_probe=n_probe, probe_share=0.125)
    return neighbours.approx_related(_title_vectors(spark, inp), k, ivf)


def recommend_tags(spark: SparkSession, data_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    inp = Inputs(spark, data_dir)
    titles = _title_vectors(spark, inp)
    qv = materialize(
        spark,
        idx.query_vectors(inp.requests, inp.stop_words, _words(inp), inp.vector_dim),
        "query_vectors",
    )
    tagged = neighbours.tagged_candidates(inp.question_heads, titles)
    recs = neighbours.recommend(
        qv.select(F.col("request_id").alias("query_id"), F.col("features").alias("qvec")), tagged, k, n
    )
    return recs.withColumnRenamed("query_id", "request_id")


def recommend_tags_untagged(spark: SparkSession, data_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    inp = Inputs(spark, data_dir)
    titles = _title_vectors(spark, inp)
    tagged = neighbours.tagged_candidates(inp.question_heads, titles)
    targets = neighbours.untagged_targets(inp.question_heads, titles)
    recs = neighbours.recommend(targets, tagged, k, n)
    return recs.withColumnRenamed("query_id", "id")


def evaluate_tag_recommendation(spark: SparkSession, data_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    inp = Inputs(spark, data_dir)
    titles = _title_vectors(spark, inp)
    return neighbours.evaluate_recommendation(inp.question_heads, titles, k, n)


def duplicate_question_groups(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return neighbours.duplicate_groups(spark, _title_vectors(spark, inp), threshold)
