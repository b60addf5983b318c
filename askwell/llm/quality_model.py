"""Text quality from compression.

Two Zstandard dictionaries are built, one from good and one from bad
labelled text.  A text is cut into pieces, every piece is compressed with
either dictionary, and the normalised difference of the two total sizes says
which kind of text it resembles.  A logistic curve, fitted on labelled texts
that the dictionaries have not seen, turns the difference into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askwell.llm.texts import map_texts, text_batches

LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the curve's slope and offset."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0
    piece_bytes: int = 2048

    def difference(self):
        """A function from a UTF-8 text to its normalised size difference (0 if empty)."""
        if not (self.bad and self.good):
            return lambda raw: 0.0
        packers = []
        for content in (self.bad, self.good):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, **plain))
        size = self.piece_bytes

        def of(raw: bytes) -> float:
            pieces = [raw[at : at + size] for at in range(0, len(raw), size)]
            bad, good = (sum(len(p.compress(piece)) for piece in pieces) for p in packers)
            return (bad - good) / max(1, bad + good)

        return of

    def probability(self, difference: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, self.slope * difference + self.offset))))


def _pieces(labelled: DataFrame, piece_bytes: int, pieces_per_text: int) -> dict[int, list[bytes]]:
    """Pieces of each class, spread evenly over each text; their number is bounded by the sample."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in text_batches(batches):
            found = {"label": [], "piece": []}
            for label, raw in zip(labels, texts, strict=True):
                n = max(1, -(-len(raw) // piece_bytes))
                for k in sorted({i * n // pieces_per_text for i in range(pieces_per_text)}):
                    found["label"].append(label)
                    found["piece"].append(raw[k * piece_bytes : (k + 1) * piece_bytes])
            yield pa.RecordBatch.from_pydict(found, pa.schema([("label", pa.int32()), ("piece", pa.binary())]))

    rows = labelled.select("label", "text").mapInArrow(cut, "label int, piece binary").collect()
    return {label: sorted(bytes(r.piece) for r in rows if r.label == label and r.piece) for label in (0, 1)}


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too few pieces to train on, their plain content."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve with the best likelihood, lightly regularised."""
    scale = float(np.std(x)) or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge, design.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 4000,
    pieces_per_text: int = 4,
    piece_bytes: int = 2048,
    dictionary_bytes: int = 112_640,
    id_col: str = "doc_id",
) -> QualityModel:
    """Learn from ``labels`` (id, ``label`` 0 or 1) and the texts of ``docs`` with these ids.

    The model is fitted on a sample of at most ``texts_per_class`` texts of
    each label, chosen by a hash of the id.  Every other sampled text goes to
    the dictionaries, the rest to the curve.  Rows with a null label are
    ignored.  Without both labels every text gets the same score.
    """
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    known = labels.select(F.col(id_col).alias("id"), F.col("label").cast("int")).where("label in (0, 1)")
    # Twice as many as needed pass the threshold, so ranking never gathers all rows of a label.
    rates = known.groupBy("label").agg((F.lit(2.0 * texts_per_class + 100) / F.count(F.lit(1))).alias("rate"))
    chosen = (
        known.join(F.broadcast(rates), "label")
        .where(F.xxhash64("id") / F.lit(2.0**64) + 0.5 <= F.col("rate"))
        .select("id", "label")
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= texts_per_class)
    )
    # At most 2 * texts_per_class narrow rows, so this side fits every task.
    sample = docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(chosen), "id")
    pieces = _pieces(sample.where("rank % 2 = 1"), piece_bytes, pieces_per_text)
    model = QualityModel(*(_dictionary(pieces[k], dictionary_bytes) for k in (0, 1)), piece_bytes=piece_bytes)
    measured = map_texts(sample.where("rank % 2 = 0"), lambda: lambda raw, f=model.difference(): (f(raw),), "x double", "label")
    seen = np.array([(r.x, r.label) for r in measured.collect()], dtype=float).reshape(-1, 2)
    if len(set(seen[:, 1])) < 2:
        return model
    slope, offset = _curve(seen[:, 0], seen[:, 1])
    return QualityModel(model.bad, model.good, slope, offset, piece_bytes)


def score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, score, predicted`` for every whole text; an empty or null text scores the curve's offset."""

    def make():
        difference = model.difference()

        def of(raw: bytes) -> tuple:
            p = model.probability(difference(raw))
            return p, int(p >= threshold)

        return of

    return map_texts(docs, make, "score double, predicted int", id_col, text_col)
