"""Index maintenance: merging new answers, and a build that survives a stop.

Both jobs keep their state in versioned tables (``sources.versioned``) under
a folder the caller names: a reader always sees the last committed version,
and a run that stops part-way leaves only uncommitted folders that are never
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askwell.operators import index as idx
from askwell.operators import maintain, posts
from askwell.operators.embedding import word_table
from askwell.plans.inputs import Inputs
from askwell.session import work_dir
from askwell.sources import schemas, sinks
from askwell.sources.versioned import KeyedTable, VersionedTable

PAIR_SCHEMA = (
    "id bigint, answer_id bigint, title string, tags string, sentiment double,"
    " score bigint, features array<double>"
)


class IndexStore:
    """A python title index and the current answers it was built from.

    ``root/index`` holds the index rows with their raw votes and
    ``root/answers`` the current answer table of the same version.  Both are
    dealt by answer id, so a batch rewrites only the parts of its answers.
    """

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.index = KeyedTable(spark, f"{root}/index", ["answer_id"], PAIR_SCHEMA)
        self.answers = KeyedTable(spark, f"{root}/answers", ["id"], schemas.TABLES["answers"])

    def read_index(self, version: int | None = None) -> DataFrame:
        """Index rows of ``version`` (default: the latest), votes normalised; empty before any commit."""
        return posts.normalize_scores(self.index.read(version)).select(*idx.INDEX_COLUMNS)


def python_questions(inp: Inputs, tag: str = "python") -> DataFrame:
    return posts.filter_by_tag(inp.question_heads, tag)


def merge_answers(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    new_rows: DataFrame,
    version: int | None = None,
) -> DataFrame:
    """Merge raw answer rows into the stored index and commit the result.

    ``version`` defaults to one past the latest; a version that is committed
    already is not written again, so a replayed batch changes nothing.  The
    questions, word vectors and reference lists come from ``data_dir``.
    Returns the index as committed.
    """
    store = IndexStore(spark, store_root)
    if version is None:
        latest = store.index.latest()
        version = 0 if latest is None else latest + 1
    if store.index.has(version):
        return store.read_index(version)
    inp = Inputs(spark, data_dir)
    parts = store.answers.update(new_rows, maintain.merge_current, version)
    winners = store.answers.read(version, parts).join(new_rows.select("id").distinct(), "id", "left_semi")

    def merge(pairs: DataFrame, _: DataFrame) -> DataFrame:
        return maintain.merge_index(
            pairs, winners, python_questions(inp), inp.stop_words, inp.lexicon, word_table(inp.word_embeddings), inp.vector_dim
        )

    store.index.update(winners.select(F.col("id").alias("answer_id")), merge, version)
    return store.read_index(version)


# Stages of the restartable build, in order.  Each is written once and
# recorded; a restarted run reuses every recorded stage.
BUILD_STAGES = ("questions", "answers", "title_vectors", "answer_side", "pairs")


def resumable_title_index(
    spark: SparkSession,
    data_dir: str,
    index_path: str,
    state_root: str,
    until: str | None = None,
) -> DataFrame | None:
    """Build the given-vector python title index in recorded stages.

    Stage outputs go to ``state_root``; the index is written to
    ``index_path``, overwriting, and recorded as the last stage.  A run may
    be stopped anywhere and started again with the same arguments: finished
    stages are read back, an unfinished stage is written afresh into a new
    folder (its partial output is never read), and once the index is
    recorded a new run only reads it.  ``until`` stops after the named stage
    and returns None, for staged runs.
    """
    done = VersionedTable(spark, f"{state_root.rstrip('/')}/finished")
    if done.has(0):
        return spark.read.parquet(index_path)
    inp = Inputs(spark, data_dir)
    words = word_table(inp.word_embeddings)
    dim = inp.vector_dim

    def stage(name: str, build) -> DataFrame:
        table = VersionedTable(spark, f"{state_root.rstrip('/')}/{name}")
        return table.read(0) if table.has(0) else table.commit(build(), 0)

    def stop_here(name: str) -> bool:
        return until == name

    questions = stage("questions", lambda: python_questions(inp).select("id", "title", "tags"))
    if stop_here("questions"):
        return None
    answers = stage("answers", lambda: inp.current_answers)
    if stop_here("answers"):
        return None
    vectors = stage(
        "title_vectors",
        lambda: idx.title_vectors(questions, inp.stop_words, words, dim).select("id", "features"),
    )
    if stop_here("title_vectors"):
        return None
    answer_side = stage("answer_side", lambda: idx.answer_side(answers, inp.lexicon))
    if stop_here("answer_side"):
        return None
    pairs = stage(
        "pairs",
        lambda: questions.join(answer_side, questions["id"] == answer_side["parent_id"])
        .join(vectors, "id")
        .select("id", "answer_id", "title", "tags", "sentiment", "score", "features"),
    )
    if stop_here("pairs"):
        return None
    sinks.write_overwrite(posts.normalize_scores(pairs).select(*idx.INDEX_COLUMNS), index_path)
    done.commit(spark.createDataFrame([(index_path,)], "index_path string"), 0)
    return spark.read.parquet(index_path)


def rebuild_index_after_stop(
    spark: SparkSession, data_dir: str, index_path: str | None = None, state_root: str | None = None
) -> DataFrame:
    """Run the restartable index build to its end (resuming if state exists)."""
    run = work_dir(spark, "resumable_index")
    index_path = index_path or f"{run}/index"
    state_root = state_root or f"{run}/state"
    return resumable_title_index(spark, data_dir, index_path, state_root)


def initial_store(spark: SparkSession, data_dir: str, store_root: str, answers: DataFrame) -> DataFrame:
    """Build and commit version 0 of an index store from given raw answer rows."""
    inp = Inputs(spark, data_dir)
    store = IndexStore(spark, store_root)
    store.answers.update(answers, lambda _, rows: posts.current_answers(rows), 0)
    current = store.answers.read(0)
    pairs = idx.index_pairs(
        python_questions(inp), current, inp.stop_words, inp.lexicon, word_table(inp.word_embeddings), inp.vector_dim
    )
    store.index.update(current.select(F.col("id").alias("answer_id")), lambda *_: pairs, 0)
    return store.read_index(0)


def latest_index(spark: SparkSession, store_root: str) -> DataFrame:
    """The index version readers see now."""
    return IndexStore(spark, store_root).read_index()
