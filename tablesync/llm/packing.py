"""Packs tokenized documents into fixed-length training sequences.

A document longer than a sequence is cut into full pieces and one rest; no other
is cut. The pieces are dealt by hash into groups of some ten thousand, enough
for near-perfect packing and little enough for one task, and bin completion
packs each group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices
from tablesync.llm.storage import new_folder, written
from tablesync.llm.tokens import encoder, vocabulary


class BinCompletion:
    """Bin packing by branch and bound, one bin after another.

    A bin starts with the largest piece left. The search then enumerates ways
    to fill the rest, larger pieces first, and keeps the fullest as incumbent;
    the first is the best-fit one. A filling is dominated, and skipped, when a
    larger unused piece could take the place of one of its pieces. Dead ends
    are cut where the free space can't fall below the incumbent's, and
    ``effort`` bounds the fillings tried per bin.
    """

    def __init__(self, sizes: np.ndarray, room: int, effort: int = 200):
        self.room, self.effort = room, effort
        self.left = np.bincount(sizes, minlength=room + 1).tolist()
        self.present = sum(1 << s for s, n in enumerate(self.left) if n)

    def _take(self, size: int, n: int = 1) -> None:
        self.left[size] -= n
        if not self.left[size]:
            self.present &= ~(1 << size)

    def _give(self, size: int) -> None:
        self.left[size] += 1
        self.present |= 1 << size

    def _largest(self, most: int) -> int:
        return max((self.present & ((1 << (most + 1)) - 1)).bit_length() - 1, 0)

    def _search(self, free: int, most: int, chosen: list[int]) -> None:
        size = self._largest(min(free, most))
        if not size:
            bigger = any(self.present >> (s + 1) & ((1 << free) - 1) for s in chosen)
            if free < self.best[0] and not (bigger and self.best[1]):
                self.best = (free, chosen[:])
            return
        while size and self.best[0] and self.tries:
            self.tries -= 1
            self._take(size)
            chosen.append(size)
            self._search(free - size, size, chosen)
            chosen.pop()
            self._give(size)
            size = self._largest(size - 1)

    def bins(self) -> Iterator[tuple[int, list[int]]]:
        """Fillings as lists of sizes, each with the number of bins that have it."""
        while self.present:
            first = self._largest(self.room)
            self._take(first)
            self.best, self.tries = (self.room - first + 1, []), self.effort
            self._search(self.room - first, self.room, [])
            chosen = self.best[1]
            for size in chosen:
                self._take(size)
            filling = [first, *chosen]
            # The same filling serves again while its pieces last.
            uses = {s: filling.count(s) for s in filling}
            again = min(self.left[s] // n for s, n in uses.items())
            for size, n in uses.items() if again else ():
                self._take(size, n * again)
            yield 1 + again, filling


def place(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there. Pieces without length go to the first bin."""
    bin_of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    order = np.argsort(sizes, kind="stable")
    next_of = np.searchsorted(sizes[order], np.arange(room + 1)).tolist()
    used = 0
    for times, filling in BinCompletion(sizes[sizes > 0], room).bins():
        starts = np.concatenate([[0], np.cumsum(filling[:-1])]).tolist()
        for size, start in zip(filling, starts):
            rows = order[next_of[size] : next_of[size] + times]
            # Equal sizes within a filling take turns over the runs of rows.
            bin_of[rows], offset[rows] = used + np.arange(times), start
            next_of[size] += times
        used += times
    return bin_of, offset


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(path: str, end_id: int, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            ids, ends = encoder(path).encode(batch["text"], end_id)
            ids = ids.astype("<u4")
            pieces = -(-np.diff(ends) // room)
            row = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = ends[row] + piece * room
            last = np.minimum(first + room, ends[row + 1])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * room), pa.array(last - first), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, room: int = 4096, group: int = 20_000) -> DataFrame:
    """One row per piece of every document of ``docs`` (``doc_id``, ``text``):
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every text, null as empty, is followed by ``end_id``; an empty one is a
    piece of that id alone. Repeated rows are packed as often as they occur.
    ``group`` is about how many pieces are packed together.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = written(texts.mapInArrow(_cut(tokenizer, end_id, room), _PIECES), f"{new_folder(docs.sparkSession, 'packing')}/pieces")
    groups = max(1, round(pieces.count() / group))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ignore_index=True)
        bins, offset = place(part["length"].to_numpy(), room)
        return part.assign(sequence_id=part["part"] * 2**32 + bins, offset=offset).drop(columns="part")

    dealt = pieces.withColumn("part", F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {groups})"))
    return dealt.repartition(groups, "part").groupBy("part").applyInPandas(run, f"{_PIECES}, sequence_id long, offset long")


def packed_sequences_at(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table in sequences of at most 4096 tokens."""
    return pack(spark.read.parquet(f"{base}/documents.parquet"), vocabulary("word_bpe_49k.json"))
