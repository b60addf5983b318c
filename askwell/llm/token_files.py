"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are tokenised in ascending id order, each ends with an end id, and
the stream of ids is cut into sequences of one length.  A file holds batches
of fixed-size lists (ids and a mask that is false on padding), so a training
job can map it into memory and read any sequence without copying.  Beside it
lies a small file that lists the documents and their lengths.

Tasks write under names of their own.  The manifest, written by Spark's
committer, names the files of the attempts that succeeded, so repeated or
lost tasks leave nothing that a reader would see.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from askwell.llm.texts import ROWS_AT_ONCE, file_system, kept_by_worker, text_batches

SEQUENCES_PER_BATCH = 64
# Byte-level vocabularies write a visible byte as its own character and the others, in order, from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}
MANIFEST = "part int, file string, n_tokens bigint"


class Encoder:
    """Encodes texts with a tokenizer file, remembering the ids of words already met.

    Byte-level vocabularies split text before a space that a visible character
    follows, and on both sides of such a line break, whatever stands around
    it.  Such words are encoded once, with the sign before them, and then
    looked up.  Texts with other white space after a space or line break,
    texts that hold an added token's name, and other kinds of vocabulary are
    encoded whole.  A word of letters is one unit for the merges, so it goes
    straight to the model; full stops and commas behind it are a unit of their
    own.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        before, added = self.tokenizer.pre_tokenizer, [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = isinstance(before, ByteLevel) and before.use_regex and not before.add_prefix_space and not self.tokenizer.normalizer
        self.irregular = re.compile("|".join([r"[ \n](?:\s|\Z)", *map(re.escape, added)])).search
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self._packed(e.ids) for e in found]

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _part(self, text: str) -> bytes:
        """The ids of a short unit such as a line break or a full stop."""
        if text not in self.parts:
            self.parts[text] = self._whole([text])[0]
        return self.parts[text]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words, each with the space or the line break before it."""
        known, model, others = self.words, self.tokenizer.model, []
        for word in new:
            broken = word[:1] == "\n"
            letters = word[broken:].rstrip(".,")
            if not letters.isalpha():
                others.append(word)
                continue
            signs = word[broken + len(letters) :]
            bare = word[: len(word) - len(signs)]
            if bare not in known:
                unit = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                ids = self._packed([t.id for t in model.tokenize(unit if broken else "\u0120" + unit)])
                known[bare] = self._part("\n") + ids if broken else ids
            if signs:
                known[word] = known[bare] + self._part(signs)
        known.update(zip(others, self._whole([w if w[:1] == "\n" else " " + w for w in others]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``."""
        if not self.by_word:
            return self._whole(texts)
        if len(self.words) > self.remembered:
            self.words.clear()
        split = [None if self.irregular(t) else t.replace("\n", " \n").split(" ") for t in texts]
        direct = iter(self._whole([t if s is None else s[0] for t, s in zip(texts, split, strict=True)]))
        self._learn(set().union(*(s[1:] for s in split if s)) - self.words.keys())
        word = self.words.__getitem__
        return [first + b"".join(map(word, s[1:])) if s else first for first, s in zip(direct, split, strict=True)]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sequences(schema: pa.Schema, ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Equal-length sequences; the last one is padded with zeros under a false mask."""
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[: len(ids)] = ids
    columns = padded, np.arange(rows * length) < len(ids)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), length) for c in columns]
    return pa.record_batch(lists, schema=schema)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    length: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write all documents' ids under ``path``, which must be new and shared by all workers.

    A null or empty text becomes its end id alone.  Repeated ids stay separate
    documents, ordered by text.  An empty table gives a manifest without files.
    """
    id_type = to_arrow_schema(StructType([StructField(id_col, docs.schema[id_col].dataType)])).field(0).type

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_file or default_tokenizer()
        encoder = kept_by_worker(f"encoder {file}", lambda: Encoder(file))
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        store, folder = file_system(path)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(encoder.dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        listed = pa.schema([("id", id_type), ("n_tokens", pa.int64())])
        end, full = np.asarray([end_id], encoder.dtype).tobytes(), SEQUENCES_PER_BATCH * length * encoder.dtype.itemsize
        total, waiting = 0, bytearray()
        with (
            store.open_output_stream(f"{folder}/{name}.arrow") as a, pa.ipc.new_file(a, schema) as sequences,
            store.open_output_stream(f"{folder}/{name}.docs.arrow") as b, pa.ipc.new_file(b, listed) as documents,
        ):
            for ids, texts in text_batches(batches):
                encoded = encoder.encode([t.decode() for t in texts])
                sizes = [len(e) // encoder.dtype.itemsize + 1 for e in encoded]
                documents.write_batch(pa.record_batch([pa.array(ids, id_type), pa.array(sizes, pa.int64())], schema=listed))
                total += sum(sizes)
                for one in encoded:
                    waiting += one + end
                    if len(waiting) >= full:
                        whole = len(waiting) // full * full
                        sequences.write_batch(_sequences(schema, np.frombuffer(bytes(waiting[:whole]), encoder.dtype), length))
                        del waiting[:whole]
            if waiting:
                sequences.write_batch(_sequences(schema, np.frombuffer(bytes(waiting), encoder.dtype), length))
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_tokens": [total]})

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, id_type: str = "bigint", id_col: str = "doc_id") -> DataFrame:
    """``id, start, n_tokens, ids`` per document, read back from the files.

    ``start`` counts the ids of all documents before it.  ``ids`` holds the
    document's ids, end id included, as little-endian 32-bit integers.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).select("file", "start")
    schema = StructType.fromDDL(f"`{id_col}` {id_type}, start bigint, n_tokens bigint, ids binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_system(path)
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for row in batch.to_pylist():
                at, name = row["start"], f"{folder}/{row['file']}"
                with store.open_input_file(f"{name}.arrow") as a, store.open_input_file(f"{name}.docs.arrow") as b:
                    sequences, documents = pa.ipc.open_file(a), pa.ipc.open_file(b)
                    waiting, k = np.empty(0, "<u4"), 0
                    for i in range(documents.num_record_batches):
                        listed = documents.get_batch(i)
                        for j in range(0, listed.num_rows, ROWS_AT_ONCE):
                            some = listed.slice(j, ROWS_AT_ONCE)
                            sizes = some.column(1).to_numpy()
                            ends = np.cumsum(sizes)
                            parts, held = [waiting], len(waiting)
                            while held < ends[-1]:
                                got = sequences.get_batch(k)
                                ids, mask = (c.flatten().to_numpy(zero_copy_only=False) for c in got.columns)
                                parts.append(ids[mask].astype("<u4"))
                                held, k = held + len(parts[-1]), k + 1
                            ids = np.concatenate(parts)
                            each = [ids[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]
                            columns = some.column(0), at + ends - sizes, sizes, each
                            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)
                            at, waiting = at + int(ends[-1]), ids[ends[-1] :]

    return files.repartition(max(1, manifest.count())).mapInArrow(read, schema)
