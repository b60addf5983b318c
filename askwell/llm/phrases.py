"""Collocations: phrases of two to five words that occur together more than their parts suggest.

A phrase can only be frequent if its words and its beginnings are.  So the
search goes length by length: the frequent phrases of one length, as a
double-array trie, walk over the text, all positions at once and one word
deeper at each step, and every position that ends in an accepting state makes
its phrase with the next frequent word a candidate.  Each block of text counts
its candidates and Spark sums the blocks.

There are at most (all words / ``min_count``) frequent phrases of a length.
A trie holds a bounded number of them; where there are more, several tries
walk one after the other, each for its own beginnings.  Whether the next word
is frequent tells a small filter, whose rare mistakes only add candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askwell.llm.packing import pack, unpack
from askwell.llm.texts import ROWS_AT_ONCE
from askwell.session import work_dir

TOKENS_PER_BLOCK = 2_000_000
PHRASES_PER_TRIE = 500_000
FEW_CHILDREN = 4  # nodes of a trie with more are placed one by one
FILTER_BITS = 1 << 26
BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # stands for the end of a piece; no UTF-8 text holds this byte
_CLEAN = bytes.maketrans(BREAKS + bytes(range(65, 91)), BREAK * len(BREAKS) + bytes(range(97, 123)))


class Numbers(dict):
    """Numbers words in the order in which they are met; 0 ends a piece."""

    def __init__(self):
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def pieces(raw: bytes) -> list[bytes]:
    """The lower-case words of a text, with a break wherever a piece ends."""
    return (raw.translate(_CLEAN).replace(BREAK, b" \xff ") + b" \xff").split()


@dataclass
class Trie:
    """A double-array trie over rows of equal length: a step from state s by digit c leads to base[s] + c.

    The step is valid if ``check`` names s there.  State 0 is the root, and no
    step leads to it.  A word is two digits, so a state has few possible steps
    however many words there are.  ``row`` is 1 + the row that an accepting
    state stands for.
    """

    symbols: np.ndarray
    base: np.ndarray
    check: np.ndarray
    row: np.ndarray

    @staticmethod
    def radix(words: int) -> int:
        return math.isqrt(words) + 1

    @classmethod
    def of(cls, rows: np.ndarray) -> Trie:
        symbols, coded = np.unique(rows, return_inverse=True)
        radix = cls.radix(len(symbols))
        digits = np.stack(np.divmod(coded.reshape(rows.shape), radix), axis=-1).reshape(len(rows), -1) + 1  # digit 0: a word that the trie lacks
        trie = cls(symbols, np.zeros(0, np.int64), np.zeros(0, np.int64), np.empty(0, np.int64))
        trie._grow(2 * radix + 2)
        trie.check[0] = -2
        state = np.zeros(len(rows), np.int64)
        for digit in digits.T:
            steps, place = np.unique(state * (radix + 1) + digit, return_inverse=True)
            came_from, children = np.divmod(steps, radix + 1)
            parents, first, sizes = np.unique(came_from, return_index=True, return_counts=True)
            trie._place(parents, first, sizes, children)
            state = (trie.base[came_from] + children)[place]
        trie._grow(len(trie.check) + radix + 1)  # no step leads past the end
        trie.row = np.zeros(len(trie.check), np.int64)
        trie.row[state] = np.arange(1, len(rows) + 1)
        return trie

    def _grow(self, cells: int) -> None:
        more = cells - len(self.check)
        if more > 0:
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _place(self, parents: np.ndarray, first: np.ndarray, sizes: np.ndarray, children: np.ndarray) -> None:
        """Give each node a base at which all its children fall on free cells."""
        start = 1
        for k in np.flatnonzero(sizes > FEW_CHILDREN)[np.argsort(-sizes[sizes > FEW_CHILDREN], kind="stable")]:
            start = self._fit(parents[k], children[first[k] : first[k] + sizes[k]], start)
        # Nodes with few children fill the gaps, all of one size at once.
        random = np.random.default_rng(0)
        for size in range(FEW_CHILDREN, 0, -1):
            nodes = np.flatnonzero(sizes == size)
            while len(nodes):
                steps, lowest = children[first[nodes][:, None] + np.arange(size)], children.max()
                free = np.flatnonzero(self.check[lowest:] == -1) + lowest
                if len(free) < 2 * size * len(nodes):
                    self._grow(len(self.check) + 2 * size * len(nodes) + lowest)
                    continue
                cells = random.choice(free, len(nodes), replace=False)[:, None] - steps[:, :1] + steps
                self._grow(cells.max() + 1)
                fits = (self.check[cells] == -1).all(axis=1)
                nodes, cells, left = nodes[fits], cells[fits], nodes[~fits]
                # Of nodes that want the same cell, at most one gets it.
                self.check[cells] = parents[nodes][:, None]
                won = (self.check[cells] == parents[nodes][:, None]).all(axis=1)
                self.check[cells[~won]] = -1
                self.check[cells[won]] = parents[nodes[won]][:, None]
                self.base[parents[nodes[won]]] = cells[won, 0] - children[first[nodes[won]]]
                nodes = np.concatenate([left, nodes[~won]])

    def _fit(self, parent: int, children: np.ndarray, start: int) -> int:
        """Place one node at the first base from ``start`` on that fits; returns where to look for the next one."""
        at = max(start - int(children[0]), 0)
        for tried in itertools.count():
            if at + 256 + children[-1] > len(self.check):
                self._grow(2 * (at + 256 + int(children[-1])))
            fits = np.flatnonzero((self.check[np.arange(at, at + 256)[:, None] + children] == -1).all(axis=1))
            if len(fits):
                self.base[parent] = at + fits[0]
                self.check[self.base[parent] + children] = parent
                return start if tried < 2 else at
            at += 256

    def walk(self, words: np.ndarray, tokens: np.ndarray, length: int) -> np.ndarray:
        """Per position: 1 + the row of the trie that starts there, or 0.  ``words`` says what the tokens stand for."""
        at = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        known = self.symbols[at] == words
        digits = [np.where(known, d + 1, 0)[tokens] for d in np.divmod(at, self.radix(len(self.symbols)))]
        position = np.arange(max(0, len(tokens) - length + 1))
        state = np.zeros(len(position), np.int64)
        for depth in range(length):
            for digit in digits:
                step = digit[position + depth]
                target = self.base[state] + step
                valid = (step > 0) & (self.check[target] == state)
                state, position = target[valid], position[valid]
        rows = np.zeros(len(tokens), np.int64)
        rows[position] = self.row[state]
        return rows


def _blocks(docs: DataFrame, path: str) -> DataFrame:
    """Store the texts as blocks of one language: distinct words, their counts, and word numbers."""
    schema = StructType.fromDDL("block bigint, lang string, words array<string>, counts array<bigint>, tokens binary")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, made = to_arrow_schema(schema), TaskContext.get().partitionId() << 32
        waiting: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        size: dict[str, int] = {}

        def flush(lang: str) -> pa.RecordBatch:
            nonlocal made
            numbers, parts = waiting.pop(lang)
            size.pop(lang)
            made += 1
            tokens = np.concatenate(parts)
            counts = np.bincount(tokens, minlength=len(numbers))
            row = made, lang, [w.decode() for w in list(numbers)[1:]], counts[1:], pack(tokens)
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for lang, raw in zip(part.column(0).to_pylist(), part.column(1).cast(pa.large_binary()).to_pylist(), strict=True):
                    if not raw:
                        continue
                    numbers, parts = waiting.setdefault(lang, (Numbers(), []))
                    words = pieces(raw)
                    parts.append(np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)))
                    size[lang] = size.get(lang, 0) + len(words)
                    if size[lang] >= TOKENS_PER_BLOCK:
                        yield flush(lang)
                    elif sum(size.values()) >= 2 * TOKENS_PER_BLOCK:  # many languages wait in one task
                        yield flush(max(size, key=size.get))
        yield from [flush(lang) for lang in list(waiting)]

    docs.mapInArrow(build, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def _word_filter(words: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over the frequent words, two bits for each."""
    hashed = F.xxhash64("lang", "word")
    bit = words.select(F.explode(F.array(*(F.pmod(F.shiftright(hashed, k), F.lit(FILTER_BITS)) for k in (0, 32)))).alias("bit"))
    cells = bit.groupBy(F.floor(F.col("bit") / 64).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    held = np.zeros(FILTER_BITS // 64, np.int64)
    held[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return held


def _may_hold(held: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each word; true for all that it holds."""
    bits = [(hashed >> k) % FILTER_BITS for k in (0, 32)]
    return np.logical_and.reduce([(held[b >> 6] >> (b & 63)) & 1 == 1 for b in bits])


def _extensions(blocks: DataFrame, phrases: pa.Table, frequent: np.ndarray) -> DataFrame:
    """``first, last, f``: phrases that start with one of ``phrases`` (id, words) and have one more frequent word, per block."""
    ids, listed = phrases.column(0).to_numpy(), phrases.column(1).combine_chunks().flatten().dictionary_encode()
    rows = listed.indices.to_numpy().astype(np.int64).reshape(len(ids), -1)
    trie, length = Trie.of(rows), rows.shape[1]
    shared = blocks.sparkSession.sparkContext.broadcast((ids, listed.dictionary, frequent, trie.symbols, trie.base, trie.check, trie.row))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vocabulary, held, *arrays = shared.value
        walker = Trie(*arrays)
        for batch in batches:
            for i in range(batch.num_rows):
                own, named, hashed = (batch.column(k)[i].values for k in range(3))
                words = np.concatenate([[-1], pc.index_in(named, vocabulary).fill_null(-1).to_numpy()])
                common = np.concatenate([[False], _may_hold(held, hashed.to_numpy())])
                tokens = unpack(batch.column(3)[i].as_py(), "<u4").astype(np.int64)
                accepted = walker.walk(words, tokens, length)
                last = np.concatenate([tokens[length:], np.zeros(min(length, len(tokens)), np.int64)])
                both = (accepted > 0) & common[last]
                # Numbered candidates, so that one count over all positions serves them.
                candidates, state = np.unique(accepted[both] * len(words) + last[both], return_inverse=True)
                counts = pa.array(np.bincount(state, minlength=len(candidates)), pa.int64())
                columns = [pa.array(names[candidates // len(words) - 1], pa.int64()), own.take(pa.array(candidates % len(words) - 1)), counts]
                yield pa.record_batch(columns, names=["first", "last", "f"])

    return blocks.mapInArrow(count, "first bigint, last string, f bigint")


def _stored(phrases: DataFrame, path: str) -> DataFrame:
    """Store phrases under ids that stay the same whenever they are read."""
    phrases.withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    return phrases.sparkSession.read.parquet(path)


def frequent_phrases(docs: DataFrame, min_count: int, longest: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``min_count`` times or more in a language, and all words per language.

    The first table has ``lang, words (array), f``, the second ``lang, n``.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    blocks = _blocks(texts, f"{path}/blocks")
    counted = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", "w.words", "w.counts")
    totals = counted.groupBy("lang").agg(F.sum("counts").alias("n"))
    words = counted.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("f")).where(F.col("f") >= min_count)
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    level = _stored(words.select("lang", F.array("word").alias("words"), "f"), f"{path}/phrases-1")
    frequent, found = _word_filter(words), level
    # A word stands behind its language, so that one trie serves all languages.
    named = lambda column: F.transform(column, lambda w: F.concat("lang", F.lit(" "), w))
    blocks = blocks.select("words", named("words").alias("named"), F.transform("words", lambda w: F.xxhash64("lang", w)).alias("hashes"), "tokens")
    for length in range(2, longest + 1):
        parts = -(-level.count() // PHRASES_PER_TRIE)
        if not parts:
            break
        for part in range(parts):
            rows = level.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).select("id", named("words")).toArrow()
            if rows.num_rows:
                counts = _extensions(blocks, rows, frequent).groupBy("first", "last").agg(F.sum("f").alias("f"))
                counts.where(F.col("f") >= min_count).write.parquet(f"{path}/{length}/part={part}")
        counts = spark.read.schema("first bigint, last string, f bigint").parquet(f"{path}/{length}")
        before = level.select(F.col("id").alias("first"), "lang", "words")
        longer = counts.join(before, "first")
        level = _stored(longer.select("lang", F.concat("words", F.array("last")).alias("words"), "f"), f"{path}/phrases-{length}")
        found = found.unionByName(level)
    return found.select("lang", "words", "f"), totals


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    longest: int = 5,
    top: int = 2000,
    covered: int = 100,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that
    explains it best, ``n`` all words of the language.  The score is
    1000 * a * n / (l * r), rounded down, in exact arithmetic.  A phrase is
    left out if a longer frequent one holds it in at least ``covered`` percent
    of its occurrences.  Phrases never cross punctuation or line ends.  Null
    texts are empty, a null language is ``und``, repeated rows count each time,
    and equal scores rank by frequency, then by the phrase's bytes.
    """
    phrases, totals = frequent_phrases(docs, min_count, longest, lang_col, text_col)
    size = F.size("words")
    longer = phrases.where(size > 1)
    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    part = lambda side, count: phrases.select("lang", F.col("words").alias(side), F.col("f").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    exact = F.expr("(cast(1000 * f as decimal(20, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.withColumn("score", exact).groupBy("lang", "words").agg(
        F.first("f").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    inner = longer.where(size > 2).select("lang", "f", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("held"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), size - F.col("held") + 1)).alias("start"))
    inner = inner.groupBy("lang", F.slice("words", F.col("start"), F.col("held")).alias("words")).agg(F.max("f").alias("longest_f"))
    kept = scored.join(inner, ["lang", "words"], "left").where(F.coalesce(100 * F.col("longest_f") < covered * F.col("a"), F.lit(True)))
    named = kept.select("lang", F.concat_ws(" ", "words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
