"""Language identification with n-gram filters.

Each language has a Bloom filter of the letter sequences that are common in
it.  The filters lie bit-sliced: a row of the table holds one bit of every
filter, so three look-ups return all languages that contain a sequence.  A
text's language is the one that contains most of its sequences, after the
share that a filter accepts by chance is taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.llm.packing import mixed
from askwell.llm.texts import map_texts, text_batches

SIZE = 3  # letters in a sequence; a space marks the ends of a word
FILTER_BITS = 1 << 20
HASHES = 3
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def letter_sequences(text: str) -> np.ndarray:
    """Hashes of all letter sequences of a text, repeats included; none without letters."""
    words = LETTERS.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    n, hashed = len(letters) - SIZE + 1, np.uint64(0)
    for k in range(SIZE):
        hashed = hashed * np.uint64(1 << 21) + letters[k : k + n]  # a code point has 21 bits
    return mixed(hashed)


def places(hashed: np.ndarray) -> list[np.ndarray]:
    """The rows of the filter table for each sequence, one array per hash function."""
    return [((hashed >> np.uint64(k * 21)) & np.uint64(FILTER_BITS - 1)).astype(np.int64) for k in range(HASHES)]


@dataclass
class Filters:
    """``table[row]`` holds bit ``row`` of every language's filter, eight languages to a byte."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray  # share of foreign sequences that each filter accepts

    def containing(self, hashed: np.ndarray) -> np.ndarray:
        """How many of the sequences each language contains, corrected for chance."""
        every = np.bitwise_and.reduce([self.table[rows] for rows in places(hashed)])
        hits = np.array([np.bitwise_count(every[:, k >> 3] & np.uint8(1 << (k & 7))).sum(dtype=np.int64) for k in range(len(self.languages))])
        return np.maximum(0.0, (hits - len(hashed) * self.chance) / (1 - self.chance))

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its part of all matches, from 0 to 1."""
        hashed = letter_sequences(text)
        if not len(hashed) or not self.languages:
            return UNKNOWN, 0.0
        held = self.containing(hashed)
        best = int(held.argmax())
        return self.languages[best], min(1.0, float(held[best] / max(held.sum(), 1.0)))


def fit(docs: DataFrame, rows_per_language: int = 2_000, least_share: float = 1e-4, lang_col: str = "lang", text_col: str = "text") -> Filters:
    """Filters learned from about ``rows_per_language`` documents of each language, chosen by the text's hash.

    A sequence belongs to a language if it makes up ``least_share`` of all its
    sequences, so a filter never holds more than 1 / ``least_share`` of them.
    Rows without language or text teach nothing.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rates = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(rows_per_language)) / F.count(F.lit(1))).alias("rate"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = known.join(F.broadcast(rates), "lang").where(drawn < F.col("rate")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_batches(batches):
            own: dict[str, list[np.ndarray]] = {}
            for lang, raw in zip(langs, texts, strict=True):
                own.setdefault(lang, []).append(letter_sequences(raw.decode()))
            for lang, parts in own.items():
                grams, counts = np.unique(np.concatenate(parts), return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())]
                yield pa.record_batch(columns, names=["lang", "gram", "n"])

    def build(table: pa.Table) -> pa.Table:
        bits = np.zeros(FILTER_BITS, np.uint8)
        bits[np.concatenate(places(table.column("gram").to_numpy().view(np.uint64)))] = 1
        return pa.table({"lang": table.column("lang")[:1].combine_chunks(), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    grams = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(F.broadcast(totals), "lang").where(F.col("n") >= least_share * F.col("total"))
    filters = sorted(common.select("lang", "gram").groupBy("lang").applyInArrow(build, "lang string, bits binary").collect())
    table = np.zeros((FILTER_BITS, -(-len(filters) // 8)), np.uint8)
    full = []
    for k, (_, packed) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        table[:, k >> 3] |= bits << np.uint8(k & 7)
        full.append(bits.mean())
    return Filters([lang for lang, _ in filters], table, np.array(full) ** HASHES)


def identify(docs: DataFrame, filters: Filters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every whole text.

    The score is the predicted language's part of all matches, from 0 to 1.
    Texts that are null or have no letter get ``und`` and 0, and so do all
    texts if nothing was learned.  Equal matches go to the first language in
    alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.table, filters.chance))

    def make():
        own = Filters(*shared.value)
        return lambda raw: own.predict(raw.decode())

    return map_texts(docs, make, "lang_pred string, score double", id_col, text_col)
