"""Shared helpers: words, word hashes, and running a function over every text."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from askwell.sources.files import file_system as file_system

# Texts turned into Python objects at a time; an Arrow batch may hold more.
ROWS_AT_ONCE = 256

_ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lowered(raw: bytes) -> bytes:
    """UTF-8 text with A-Z in lower case; other letters keep their case."""
    return raw.translate(_ASCII_LOWER)


class WordHashes(dict):
    """64-bit hash per word, computed once per distinct word.

    ``bytes.split`` cuts at space and at the control characters 9 to 13, which
    is how all operators of this package define words.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) > 2_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def id_remainder(id_col: str, folds: int) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def kept_by_worker(name: str, make: Callable[[], object]) -> object:
    """A value that the tasks of one Python process share; the first of them makes it.

    The package's code reaches a task by value, so its own globals start anew
    with each task.
    """
    kept = vars(sys.modules.setdefault(f"{__name__}.kept", ModuleType(f"{__name__}.kept")))
    if name not in kept:
        kept[name] = make()
    return kept[name]


def text_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of (id, text) batches, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            texts = part.column(1).cast(pa.large_binary()).to_pylist()
            yield part.column(0).to_pylist(), [t or b"" for t in texts]


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[bytes], tuple]],
    fields: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and the tuple that a function returns for its text.

    ``make`` runs once per task and returns that function, so tables it needs
    are built once.  ``fields`` declares the tuple as a DDL string.  Only the
    two named columns of ``docs`` are read.
    """
    added = StructType.fromDDL(fields)
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        of = make()
        for ids, texts in text_batches(batches):
            columns = [ids, *zip(*map(of, texts), strict=True)]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, make: Callable[[], Callable[[bytes], bool]], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text satisfies a function.

    The test runs where the rows are read, so nothing is joined or shuffled.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column(at).cast(pa.large_binary()).to_pylist()
                yield part.filter(pa.array([bool(holds(t or b"")) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
