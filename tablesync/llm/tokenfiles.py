"""Token ids in binary files with a fixed number of bits per id.

A file holds the ids of consecutive documents::

    blocks   64 * k ids each, in as many bits as the vocabulary needs, as little-endian 64-bit words
    index    per document: doc_id, whether it has one, first id in the file (each a 64-bit integer)
    tail     "TOKS", bits per id, ids per block, number of ids, number of documents

Equal widths put every block, and every id, at a place that follows from its
number, so a reader unpacks any range with a few array operations.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices
from tablesync.llm.storage import new_folder, written
from tablesync.llm.tokens import encoder, vocabulary

BLOCK = 1 << 16
_TAIL = "<4sIQQQ"


def pack_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    """The ids in 64-bit words, 64 ids in every ``bits`` words; zeros fill the last ones."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.ravel()[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        out[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return out.ravel()


def unpack_bits(words: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of what :func:`pack_bits` made."""
    words = words.reshape(-1, bits)
    out = np.empty((len(words), 64), np.uint32)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        out[:, lane] = value & np.uint64((1 << bits) - 1)
    return out.ravel()[:count]


class TokenFile:
    """A file of token ids, opened for reading."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        mark, self.bits, self.block, self.n_ids, self.n_docs = struct.unpack(_TAIL, self.file.read_at(struct.calcsize(_TAIL), size - struct.calcsize(_TAIL)))
        if mark != b"TOKS":
            raise ValueError(f"{path} is no token file")
        index = self.file.read_at(24 * self.n_docs, size - struct.calcsize(_TAIL) - 24 * self.n_docs)
        self.doc_ids, self.has_id, self.starts = np.frombuffer(index, np.int64).reshape(3, -1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, by reading only their blocks."""
        first = start // self.block
        stride = self.block // 64 * self.bits * 8
        count = min(-(-stop // self.block) * self.block, self.n_ids) - first * self.block
        words = np.frombuffer(self.file.read_at(-(-count // 64) * self.bits * 8, first * stride), np.uint64)
        return unpack_bits(words, self.bits, count)[start - first * self.block : stop - first * self.block]


def _write(folder: str, path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        number = TaskContext.get().partitionId()
        # A repeated attempt writes a file of its own; the table of files names the one that counts.
        name = f"part-{number:05d}-{uuid.uuid4().hex}.ids"
        bits = max(encoder(path).tokenizer.get_vocab_size() - 1, end_id).bit_length()
        rest, done, docs, has, starts = np.empty(0, np.uint32), 0, [], [], []
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in (part for whole in batches for part in slices(whole)):
                ids, ends = encoder(path).encode(batch["text"], end_id)
                docs.append(np.asarray(batch["doc_id"].fill_null(0)))
                has.append(batch["doc_id"].is_valid().to_numpy(False).astype(np.int64))
                starts.append(done + len(rest) + ends[:-1])
                rest = np.concatenate([rest, ids])
                full = len(rest) // BLOCK * BLOCK
                out.write(pack_bits(rest[:full], bits).tobytes())
                rest, done = rest[full:], done + full
            out.write(pack_bits(rest, bits).tobytes())
            total, count = done + len(rest), sum(map(len, docs))
            if count:
                out.write(np.concatenate([*docs, *has, *starts]).astype(np.int64).tobytes())
            out.write(struct.pack(_TAIL, b"TOKS", bits, BLOCK, total, count))
        yield pa.RecordBatch.from_pydict({"number": [number], "file": [f"{folder}/{name}"], "n_ids": [total], "n_docs": [count]}, _FILES_ARROW)

    return run


_FILES = "number long, file string, n_ids long, n_docs long"
_FILES_ARROW = pa.schema([("number", pa.int64()), ("file", pa.string()), ("n_ids", pa.int64()), ("n_docs", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Writes all texts of ``docs`` (``doc_id``, ``text``) in ascending order of
    ``doc_id`` and returns the table of files: ``number`` (their order),
    ``file``, ``n_ids``, ``n_docs``, ``start`` (the ids in files before).

    Null texts are empty; each text is followed by ``end_id``. Rows without an
    id come first; rows with equal ids are ordered by a hash of their text.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    files = written(ordered.mapInArrow(_write(f"{folder}/ids", tokenizer, end_id), _FILES), f"{folder}/files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["file"])
            ends = np.append(file.starts[1:], file.n_ids)
            part = np.concatenate([[-1], file.starts // (16 * BLOCK)])
            cuts = [*np.flatnonzero(np.diff(part)).tolist(), file.n_docs]
            for a, b in zip(cuts, cuts[1:]):
                first = int(file.starts[a])
                ids = file.ids(first, int(ends[b - 1])).astype("<u4")
                spans = zip((file.starts[a:b] - first).tolist(), (ends[a:b] - first).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids[a:b], mask=file.has_id[a:b] == 0), pa.array(row["start"] + file.starts[a:b]),
                     pa.array(ends[a:b] - file.starts[a:b]), pa.array([zlib.crc32(ids[x:y]) for x, y in spans], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id, start`` (ids of all documents
    before it), ``n_tokens, ids_crc32``."""
    n = max(1, files.count())
    return files.repartition(n, "number").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_at(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table, written as token files and read back."""
    folder = new_folder(spark, "token-files")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, vocabulary("byte_bpe_50k.json")))
