"""Benchmark decontamination: find test items inside training documents.

The test items form a BM25 inverted index.  A contribution is divided by the
score that its item gets for its own text, so 1 means the whole item and one
threshold serves all items.  Documents are cut into overlapping passages, and
every passage is a query: block-max WAND retrieves each item whose score
reaches the threshold and skips items and blocks that cannot.  What it finds
is then verified word by word: the item's question and its answer must each
occur near there with few words changed, added or left out.

On request, a long enough question counts without its answer.  Such items are
searched both as a whole and by their question.

The items are stored in parts of bounded size, and each task builds the index
of a part from there.

Most documents hold no test item, and a bound over the whole document shows
it: an item's rare words found in it, plus all its common words, stay below
the threshold.  Their passages need no search.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.llm.texts import file_system, keep_texts, kept_by_worker, map_texts
from askwell.session import work_dir

K1, B = 1.2, 0.75
BLOCK = 16  # postings in a block
RARE = 32  # words in at most so many items count one by one in a document's bound
SPAN = 64  # words of an item indexed as one entry
ITEMS_AT_ONCE = 20_000
BYTES_AT_ONCE = 32_000_000
QUESTION = 8  # words from which a question tells its item without the answer; shorter ones occur anywhere
NOT_LETTERS = re.compile(r"\W+")


def normalised(word: bytes) -> str:
    """A word in lower case without punctuation; may be empty."""
    plain = word.decode().lower().strip(".,;:!?")
    return plain if plain.isalnum() else NOT_LETTERS.sub("", plain)


def words_of(text: str) -> list[str]:
    return [w for w in map(normalised, text.encode().split()) if w]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's last sentence is its answer, the rest its question; one sentence is split in the middle."""
    parts = [w for w in map(words_of, re.split(r"(?<=[.?!])\s+", text.strip())) if w]
    if len(parts) > 1:
        return [w for p in parts[:-1] for w in p], parts[-1]
    whole = parts[0] if parts else []
    return whole[: len(whole) // 2], whole[len(whole) // 2 :]


def least_edits(part: list[str], words: list[str]) -> int:
    """Fewest words to change, add or leave out to turn ``part`` into some stretch of ``words``.

    Myers' bit-vector algorithm: a column of the edit table is two integers.
    """
    places: dict[str, int] = {}
    for i, w in enumerate(part):
        places[w] = places.get(w, 0) | 1 << i
    full, last = (1 << len(part)) - 1, 1 << len(part) >> 1
    up, down, edits = full, 0, len(part)
    least = edits
    for w in words:
        same = places.get(w, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        edits += bool(more & last) - bool(less & last)
        least = min(least, edits)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(diagonal | more)), more & diagonal
    return least


class Index:
    """BM25 postings of test items with the largest contribution of every block."""

    def __init__(self, items: list[tuple[object, str]], question_only: bool = False):
        self.items = [(i, *question_and_answer(t)) for i, t in items]
        self.entries = []  # (item, words); long items have several
        for k, (_, question, answer) in enumerate(self.items):
            alone = [question] if question_only and answer and len(question) >= QUESTION else []
            for words in (question + answer, *alone):
                starts = {*range(0, len(words) - SPAN, SPAN), max(0, len(words) - SPAN)}  # the last one ends with the item
                self.entries += [(k, words[at : at + SPAN]) for at in sorted(starts)]
        counts = [Counter(words) for _, words in self.entries]
        found = Counter(w for c in counts for w in c)
        mean = sum(len(w) for _, w in self.entries) / max(1, len(self.entries))
        self.terms = {w: t for t, w in enumerate(sorted(found), 1)}  # 0: not in any item
        self.known = TermIds(self.terms)
        self.postings: list[list[tuple[int, float]]] = [[] for _ in range(len(self.terms) + 1)]
        for e, c in enumerate(counts):
            norm = K1 * (1 - B + B * len(self.entries[e][1]) / mean)
            score = {w: math.log(1 + (len(counts) - found[w] + 0.5) / (found[w] + 0.5)) * n * (K1 + 1) / (n + norm) for w, n in c.items()}
            own = sum(score.values()) or 1.0
            for w, s in score.items():
                self.postings[self.terms[w]].append((e, s / own))
        self.block_max = [[max(s for _, s in p[at : at + BLOCK]) for at in range(0, len(p), BLOCK)] for p in self.postings]
        self.term_max = [max(b, default=0.0) for b in self.block_max]
        # For the bound over a document: rare words' postings in one array each, the rest summed per entry.
        rare = [p if len(p) <= RARE else [] for p in self.postings]
        self.first = np.cumsum([0, *map(len, rare)])
        self.rare_entry = np.array([e for p in rare for e, _ in p], np.int64)
        self.rare_score = np.array([s for p in rare for _, s in p], float)
        self.common = np.zeros(len(self.entries))
        for p in self.postings:
            if len(p) > RARE:
                for e, s in p:
                    self.common[e] += s

    def reachable(self, terms: np.ndarray, threshold: float) -> bool:
        """Whether any entry's score can reach the threshold in a text with these distinct terms."""
        at, n = self.first[terms], self.first[terms + 1] - self.first[terms]
        if not n.sum():
            return bool((self.common >= threshold).any())
        each = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
        found = np.bincount(self.rare_entry[each], self.rare_score[each], len(self.entries))
        return bool((found + self.common >= threshold).any())

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All entries whose score reaches the threshold, by block-max WAND."""
        cursors = [[self.postings[t][0][0], 0, t] for t in terms if t]
        hits = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for k, (_, _, t) in enumerate(cursors):
                bound += self.term_max[t]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            entry = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == entry:
                pivot += 1
            near = cursors[: pivot + 1]
            for c in near:  # shallow move: to the block that may hold the entry
                p = self.postings[c[2]]
                while (c[1] // BLOCK + 1) * BLOCK < len(p) and p[(c[1] // BLOCK + 1) * BLOCK][0] <= entry:
                    c[1] = (c[1] // BLOCK + 1) * BLOCK
            if sum(self.block_max[c[2]][c[1] // BLOCK] for c in near) >= threshold:
                score, target = 0.0, entry
                for c in near:
                    p = self.postings[c[2]]
                    while c[1] < len(p) and p[c[1]][0] < entry:
                        c[1] += 1
                    if c[1] < len(p) and p[c[1]][0] == entry:
                        score += p[c[1]][1]
                if score >= threshold:
                    hits.append((entry, score))
                target = entry + 1
            else:  # no entry before the first block's end, or the next list, can reach it either
                ends = [self.postings[c[2]][min(len(self.postings[c[2]]), (c[1] // BLOCK + 1) * BLOCK) - 1][0] + 1 for c in near]
                after = [cursors[pivot + 1][0]] if pivot + 1 < len(cursors) else []
                target = max(entry + 1, min(ends + after))
            for c in near:
                p = self.postings[c[2]]
                while c[1] < len(p) and p[c[1]][0] < target:
                    c[1] += 1
                c[0] = p[c[1]][0] if c[1] < len(p) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return hits


class TermIds(dict):
    """Term number per raw word, normalised once per distinct word."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        found = normalised(word)
        value = self[word] = self.terms.get(found, 0) if found else -1  # -1: only punctuation
        return value


def finder(
    index: Index, threshold: float, overlap: float, question_only: bool = False
) -> Callable[[bytes], list[tuple[int, float, float, float]]]:
    """A function from a text to its test items: number, score, question overlap, answer overlap.

    An overlap is the share of words that need no edit.  One edit is allowed
    in a part of any length, if the item as a whole has the overlap.
    """
    def verified(question: list[str], answer: list[str], near: list[str]) -> tuple[bool, float, float]:
        parts = [(least_edits(p, near), len(p)) for p in (question, answer)]
        allowed = lambda n: (1 - overlap) * n + 1e-9
        holds = sum(e for e, _ in parts) <= allowed(len(question) + len(answer)) and all(e <= max(1, allowed(n)) for e, n in parts)
        if question_only and len(question) >= QUESTION:
            holds = holds or parts[0][0] <= allowed(len(question))
        return holds, *(1 - e / n if n else 1.0 for e, n in parts)

    def find(raw: bytes) -> list[tuple[int, float, float, float]]:
        words = raw.split()
        ids = np.fromiter(map(index.known.__getitem__, words), np.int64, len(words))
        if not index.entries or not index.reachable(np.unique(ids[ids > 0]), threshold):
            return []
        words = [normalised(w) for w, i in zip(words, ids, strict=True) if i >= 0]
        ids = ids[ids >= 0]
        hits: dict[int, list[tuple[int, float]]] = {}
        for at in range(0, max(1, len(ids) - SPAN), SPAN):  # every stretch of SPAN words lies whole in a passage
            passage = np.unique(ids[at : at + 2 * SPAN])
            if index.reachable(passage[passage > 0], threshold):
                for entry, score in index.search(set(passage.tolist()), threshold):
                    hits.setdefault(index.entries[entry][0], []).append((at, score))
        found = []
        for item, places in sorted(hits.items()):
            _, question, answer = index.items[item]
            # The rest of the item may lie before or after the passage, with words added.
            around = 2 * (len(question) + len(answer))
            checked = [verified(question, answer, words[max(0, at - around) : at + 2 * SPAN + around]) for at in sorted({at for at, _ in places})]
            holds, *shares = max(checked, key=lambda c: (c[0], c[1] + c[2]))
            if holds:
                found.append((item, max(score for _, score in places), *shares))
        return found

    return find


def _stored_parts(items: DataFrame) -> list[str]:
    """Folders that together hold all items, each bounded in rows and bytes; a folder without items may be missing."""
    texts = items.where(F.length(F.trim(F.col("text"))) > 0).select("item_id", "text").distinct()
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-rows // ITEMS_AT_ONCE), -(-size // BYTES_AT_ONCE))
    path = work_dir(items.sparkSession, "benchmark-items")
    texts.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))).write.partitionBy("part").parquet(path)
    return [f"{path}/part={k}" for k in range(parts)]


def _index(folder: str, question_only: bool) -> Index:
    """The index of a stored part, built once in each Python worker."""

    def build() -> Index:
        store, path = file_system(folder)
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return Index([], question_only)
        table = pq.read_table(path, filesystem=store, partitioning=None)
        return Index(sorted(zip(table.column("item_id").to_pylist(), table.column("text").to_pylist(), strict=True), key=repr), question_only)

    return kept_by_worker(f"benchmark items {folder} {question_only}", build)


def find_test_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.7, id_col: str = "doc_id", question_only: bool = False
) -> DataFrame:
    """A row per document and test item found in it, with score and overlaps.

    ``items`` has ``item_id`` and ``text``; empty items are ignored and equal
    rows count once.  Documents without a test item give no row.  A large set
    of items is searched in bounded parts, each against all documents.  With
    ``question_only``, questions found without their answer give rows too; the
    answer's overlap tells them apart.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    fields = f"found array<struct<item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double>>"

    def one(folder: str) -> DataFrame:
        def make():
            index = _index(folder, question_only)
            find = finder(index, threshold, overlap, question_only)
            return lambda raw: ([{"item_id": index.items[i][0], "score": s, "question_overlap": q, "answer_overlap": a} for i, s, q, a in find(raw)],)

        return map_texts(docs, make, fields, id_col).select(id_col, F.inline("found"))

    return reduce(DataFrame.unionByName, map(one, _stored_parts(items)))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.7, question_only: bool = False
) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item; with ``question_only``, no item's question either.

    Null and empty texts hold none and stay.  Repeated rows are kept or
    dropped together.  An empty table of items drops nothing.
    """
    for folder in _stored_parts(items):

        def make(folder=folder):
            find = finder(_index(folder, question_only), threshold, overlap, question_only)
            return lambda raw: not find(raw)

        docs = keep_texts(docs, make)
    return docs
