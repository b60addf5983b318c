"""A word-pair language model by deleted interpolation, trained and applied on Spark.

The probability of a word after another mixes three estimates: how often the
pair follows, how common the word is, and an equal share for every word.  The
mixture depends on how often the first word was seen: each frequency class
has its own weights, learned by expectation-maximisation on training texts
whose counts are deleted from the estimates.

Counts never have to fit one machine.  Texts are stored as blocks of word
numbers.  Every block asks for the counts of its distinct words and pairs;
the requests are dealt by hash range, summed where they meet, and answered
with one number per request, so a frequent word costs one request per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askwell.llm.packing import mixed, pack, ranges, ranges_for, unpack
from askwell.llm.texts import WordHashes, lowered, text_batches
from askwell.session import work_dir

TOKENS_PER_BLOCK = 1_000_000
END = b""  # ends each text and stands before its first word; no word is empty
CLASSES = 24  # frequency classes, one for each doubling
STEPS = 4  # estimates are grouped in quarter steps of log2 for learning
SCORE_ONLY, TRAIN, TUNE = 0, 1, 2  # texts for tuning also train


def _blocks(docs: DataFrame, path: str) -> DataFrame:
    """Store (id, text, role) as blocks: ids, text lengths, distinct word hashes, word numbers."""
    id_type = docs.schema["id"].dataType.simpleString()
    fields = f"block bigint, tune boolean, ids array<{id_type}>, roles binary, lengths binary, words binary, tokens binary"
    schema = StructType.fromDDL(fields)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, hashes = to_arrow_schema(schema), WordHashes()
        made = TaskContext.get().partitionId() << 32
        waiting, size = {tune: ([], [], [], []) for tune in (False, True)}, {False: 0, True: 0}

        def flush(tune: bool) -> pa.RecordBatch:
            nonlocal made
            ids, roles, lengths, parts = waiting[tune]
            words, tokens = np.unique(np.concatenate(parts), return_inverse=True)
            made += 1
            packed = [pack(np.array(roles, "u1")), pack(np.array(lengths, "<u4")), pack(words), pack(tokens.astype("<u4"))]
            row = [[made], [tune], [ids], *([p] for p in packed)]
            waiting[tune], size[tune] = ([], [], [], []), 0
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(row, arrow, strict=True)], schema=arrow)

        for batch in batches:
            roles = iter(batch.column(2).to_pylist())
            for ids, texts in text_batches([batch]):
                for one, raw in zip(ids, texts, strict=True):
                    role, words = next(roles), lowered(raw).split()
                    words.append(END)
                    tune = role == TUNE
                    found = np.fromiter(map(hashes.__getitem__, words), "<u8", len(words))
                    for values, value in zip(waiting[tune], (one, role, len(words), found), strict=True):
                        values.append(value)
                    size[tune] += len(words)
                    if size[tune] >= TOKENS_PER_BLOCK:
                        yield flush(tune)
        yield from (flush(tune) for tune, held in waiting.items() if held[0])

    docs.select("id", "text", "role").mapInArrow(build, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


class Block:
    """The words and pairs of a stored block and their places in its texts."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.lengths = unpack(row["lengths"], "<u4").astype(np.int64)
        self.role = np.repeat(unpack(row["roles"], "u1"), self.lengths)
        self.words, self.token = unpack(row["words"], "<u8"), unpack(row["tokens"], "<u4").astype(np.int64)
        end = np.searchsorted(self.words, np.uint64(WordHashes()[END]))
        self.before = np.concatenate([[end], self.token[:-1]])  # each text ends with the end word
        pairs = mixed(self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.token])
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)

    def counts(self, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each word (or pair) occurs in training texts, and in tuning texts alone."""
        return tuple(np.bincount(places[self.role >= role], minlength=n).astype("<u4") for role in (TRAIN, TUNE))


REQUEST = "part int, pairs boolean, block bigint, tune boolean, keys binary, counts binary, tuned binary"
ANSWER = "pairs boolean, part int, block bigint, tune boolean, counts binary, tuned binary, n_distinct bigint, n_tokens bigint, n_kept bigint"


def _count(blocks: DataFrame, parts: int, path: str) -> DataFrame:
    """Store the answers to all blocks' requests, and per hash range the number of words and tokens."""
    request, reply = (to_arrow_schema(StructType.fromDDL(fields)) for fields in (REQUEST, ANSWER))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                for pairs, keys, places in ((False, block.words, block.token), (True, block.pairs, block.pair)):
                    counts, tuned = block.counts(places, len(keys))
                    cuts = ranges(keys, 64, parts)
                    for part in np.flatnonzero(np.diff(cuts)):
                        s = slice(cuts[part], cuts[part + 1])
                        values = part, pairs, row["block"], row["tune"], pack(keys[s]), pack(counts[s]), pack(tuned[s])
                        yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, request, strict=True)], schema=request)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack(r["keys"], "<u8") for r in rows]
        counts, tuned = (np.concatenate([unpack(r[c], "<u4") for r in rows]) for c in ("counts", "tuned"))
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        total, total_tuned = (np.bincount(places, c, len(distinct)).astype("<u8") for c in (counts, tuned))
        ends = np.cumsum([len(k) for k in keys])
        out = []
        for r, k, end in zip(rows, keys, ends, strict=True):
            own = places[end - len(k) : end]
            out.append({c: r[c] for c in ("pairs", "part", "block", "tune")} | {"counts": pack(total[own]), "tuned": pack(total_tuned[own])})
        known = {"n_distinct": int((total > 0).sum()), "n_tokens": int(total.sum()), "n_kept": int((total - total_tuned).sum())}
        out.append({"pairs": rows[0]["pairs"], "part": rows[0]["part"]} | known)
        return pa.Table.from_pylist(out, reply)

    blocks.mapInArrow(ask, REQUEST).groupBy("part", "pairs").applyInArrow(answer, ANSWER).write.parquet(path)
    return blocks.sparkSession.read.schema(ANSWER).parquet(path)


def _with_answers(blocks: DataFrame, answers: DataFrame, use, fields: str) -> DataFrame:
    """Apply ``use(block, words, pairs)`` to every block and the (counts, tuned) of its words and pairs."""
    arrow = to_arrow_schema(StructType.fromDDL(fields))

    def joined(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        block = Block(next(r for r in rows if r["words"] is not None))
        found = []
        for pairs in (False, True):
            of = sorted((r for r in rows if r["words"] is None and r["pairs"] == pairs), key=lambda r: r["part"])
            found.append(tuple(np.concatenate([unpack(r[c], "<u8") for r in of]).astype(float) for c in ("counts", "tuned")))
        return pa.table([pa.array(c, f.type) for c, f in zip(use(block, *found), arrow, strict=True)], schema=arrow)

    replies = answers.where("block is not null").select("block", "pairs", "part", "counts", "tuned")
    return blocks.drop("tune").unionByName(replies, allowMissingColumns=True).groupBy("block").applyInArrow(joined, fields)


def _estimates(block: Block, words: np.ndarray, pairs: np.ndarray, total: float) -> tuple[np.ndarray, ...]:
    """Per token: frequency class of the word before, and the pair's and the word's estimates."""
    context = words[block.before]
    kind = np.minimum(np.log2(context + 1).astype(int), CLASSES - 1)
    return kind, pairs[block.pair] / np.maximum(context, 1), words[block.token] / max(total, 1)


def learn_weights(groups: list[tuple[int, int | None, int | None, int]], equal: float, rounds: int = 100) -> np.ndarray:
    """Weights of (pair, word, equal share) per frequency class, by expectation-maximisation.

    ``groups`` holds (class, log2 steps of the pair's and the word's estimate
    or None for zero, tokens).  A class without tokens leans on the word.
    """
    weights = np.tile([0.0, 0.9, 0.1], (CLASSES, 1))
    for kind in {g[0] for g in groups}:
        own = [g for g in groups if g[0] == kind]
        n = np.array([g[3] for g in own], float)
        p = np.array([[*(0.0 if s is None else 2.0 ** (s / STEPS) for s in g[1:3]), equal] for g in own])
        w = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = p * w
            w = (part / part.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
        w = np.maximum(w, [0.0, 0.0, 1e-6])  # no text may become impossible
        weights[kind] = w / w.sum()
    return weights


def score(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", tune_share: float = 0.1) -> DataFrame:
    """Log10 probabilities of all whole texts under a model of those for which ``train`` holds.

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``: tokens
    with one end each, those that training texts hold, the number of training
    tokens, the score of add-one word counts, and the model's.  ``tune_share``
    of the training texts, by hash of the id, tune the weights; the final
    counts include them.  A null or empty text is its end alone.  Letters A-Z
    count as lower case.
    """
    spark = docs.sparkSession
    hashed = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("tune")), F.lit(1000)) < F.lit(1000 * tune_share)
    role = F.when(~F.coalesce(train, F.lit(False)), SCORE_ONLY).when(hashed, TUNE).otherwise(TRAIN)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), role.cast("int").alias("role"))
    path, parts = work_dir(spark, "language-model"), ranges_for(named)
    blocks = _blocks(named, f"{path}/blocks")
    answers = _count(blocks, parts, f"{path}/counts")
    sums = answers.where("block is null and not pairs").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_distinct", "n_tokens", "n_kept")])
    n_distinct, n_tokens, n_kept = sums.first()
    equal = 1.0 / (n_distinct + 1)

    def group(block: Block, words: tuple, pairs: tuple) -> list:
        kind, pair, word = _estimates(block, words[0] - words[1], pairs[0] - pairs[1], n_kept)
        steps = [np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300)) * STEPS), 1).astype(int) for p in (pair, word)]
        rows, n = np.unique(np.stack([kind, *steps]), axis=1, return_counts=True)
        return [rows[0], *(pa.array(r, mask=r == 1) for r in rows[1:]), n]

    seen = _with_answers(blocks.where("tune"), answers.where("tune"), group, "kind int, pair int, word int, n bigint")
    weights = learn_weights([tuple(r) for r in seen.groupBy("kind", "pair", "word").agg(F.sum("n")).collect()], equal)

    def apply(block: Block, words: tuple, pairs: tuple) -> list:
        kind, pair, word = _estimates(block, words[0], pairs[0], n_tokens)
        w = weights[kind]
        known = words[0][block.token]
        model = np.log10(w[:, 0] * pair + w[:, 1] * word + w[:, 2] * equal)
        base = np.log10((known + 1) / (n_tokens + n_distinct + 1))
        starts = np.cumsum(block.lengths) - block.lengths
        known, base, model = (np.add.reduceat(x, starts) for x in ((known > 0).astype(np.int64), base, model))
        return [block.ids, block.lengths, known, np.full(len(starts), n_tokens), base, model]

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = f"`{id_col}` {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return _with_answers(blocks, answers, apply, fields)
