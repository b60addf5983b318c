"""Keeping the title index current as answers arrive, without a rebuild.

The state kept next to an index is the current-answers table (the clean
answer table: one row per answer id, all columns).  A batch of new answer
rows is merged in three steps:

1. Current versions: only answer ids present in the batch can change.  Their
   stored version and the batch rows compete under the same total order as
   ``current_answers``; as that order picks a maximum, merging batch by
   batch gives the same table as reducing every row at once.
2. Index rows: rows of the changed answer ids are dropped and rebuilt from
   the winning versions (HTML, sentiment and title vectors are computed only
   for them); every other row keeps its text-derived columns.
3. Votes: the mean normalisation depends on every pair.  The stored rows
   therefore keep the raw votes, and readers of the index normalise them.

Both merges need only the stored rows of the ids in the batch, so they work
on the parts of the tables that hold these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.operators import posts
from askwell.operators.index import index_pairs


def merge_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The current answers after the rows of a batch came in."""
    touched = new_rows.select("id").distinct()
    contenders = current.join(touched, "id", "left_semi").unionByName(new_rows.select(*current.columns))
    return current.join(touched, "id", "left_anti").unionByName(posts.current_answers(contenders))


def merge_index(
    pairs: DataFrame, winners: DataFrame, questions: DataFrame, stop_words, lexicon, words: DataFrame, dim: int
) -> DataFrame:
    """Index rows with raw votes, after replacing those of the answers in ``winners``.

    ``questions`` are the questions the index covers (for the python index,
    the current questions whose tags contain ``python``).
    """
    kept = pairs.join(winners.select(F.col("id").alias("answer_id")), "answer_id", "left_anti")
    parents = winners.select(F.col("parent_id").alias("id")).where("id IS NOT NULL").distinct()
    fresh = index_pairs(questions.join(parents, "id", "left_semi"), winners, stop_words, lexicon, words, dim)
    return kept.unionByName(fresh)
