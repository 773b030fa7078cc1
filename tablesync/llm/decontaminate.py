"""Finds benchmark items inside documents, however long the documents are.

An item counts as found when a document has enough of its five-word shingles.
A whole document's MinHash says little about a short item in it, so the search
is split by size. Items of up to 8, 16, 32, ... shingles each have windows of
twice that many over the documents: an item that lies in one piece then makes
up a large part of some window. An item becomes a candidate when one of 64
minima agrees with that of a window; containing an item and showing no such
minimum has a chance of about one in a million. Items of so few shingles that none
may be missing are looked up by one of them. Exact containment in the whole document
decides.

Items travel to the tasks in blocks of fixed size, documents stay where they
are: there is no shuffle, and a document's length or a passage that many
documents share changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import mix, shingle_sets, slices, word_runs

MINIMA, SMALLEST = 64, 8
_FACTORS = np.random.default_rng(3).integers(1, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(runs: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The smallest value of each of the ``MINIMA`` hashes in each stretch of
    ``runs``; every stretch ends where the next begins."""
    return np.array([np.minimum.reduceat((runs * f) >> np.uint64(32), begin) for f in _FACTORS])


def _labelled(minima: np.ndarray) -> np.ndarray:
    """The minima with the number of their hash, so that all share one table."""
    return mix(minima + (np.arange(1, MINIMA + 1, dtype=np.uint64) << np.uint64(32))[:, None])


class ItemIndex:
    """Finds the items of one block in many texts at once."""

    def __init__(self, ids: list[int | None], texts: list[str | None], percent: int):
        self.ids, self.percent = ids, percent
        values, ends = shingle_sets(pa.array(texts, pa.string()))
        self.sets = [values[a:b] for a, b in zip(ends, ends[1:])]
        classes: dict[int, list[int]] = {}
        for i, s in enumerate(self.sets):
            if 100 * (len(s) - 1) >= percent * len(s):
                classes.setdefault(max(SMALLEST, 1 << (len(s) - 1).bit_length()), []).append(i)
        # Items too short to miss a shingle have each one in the document, so one is looked up for each.
        short = sorted((int(s[0]), i) for i, s in enumerate(self.sets) if len(s) and 100 * (len(s) - 1) < percent * len(s))
        self.short = np.array([k for k, _ in short], np.uint64), np.array([i for _, i in short], np.int64)
        self.classes = []
        for size, items in sorted(classes.items()):
            joined = np.concatenate([self.sets[i] for i in items])
            begin = np.cumsum([0, *(len(self.sets[i]) for i in items[:-1])])
            keys = _labelled(_minima(joined, begin)).ravel()
            order = np.argsort(keys)
            # A small table of bits turns most windows away before the exact look-up.
            bits = max(16, (len(keys) * 16).bit_length())
            maybe = np.zeros(1 << bits, bool)
            maybe[keys >> np.uint64(64 - bits)] = True
            self.classes.append((size, keys[order], np.tile(items, MINIMA)[order], np.uint64(64 - bits), maybe))

    def _candidates(self, runs: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        rows = np.flatnonzero(np.diff(ends))
        found: set[tuple[int, int]] = set()
        keys, items = self.short
        if len(keys):
            first = np.searchsorted(keys, runs)
            for at in np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == runs).tolist():
                row = int(np.searchsorted(ends, at, "right")) - 1
                found.update((row, i) for i in items[first[at] : np.searchsorted(keys, runs[at], "right")].tolist())
        width, minima = SMALLEST, None
        for size, keys, items, shift, maybe in self.classes:
            # Stretches of ``size`` runs, counted from each text's start; longer ones from pairs of shorter ones.
            while minima is None or width < size:
                length = np.diff(ends)[rows] if minima is None else counts
                step = SMALLEST if minima is None else 2
                counts = -(-length // step)
                row = np.repeat(np.arange(len(rows)), counts)
                begin = (np.cumsum(length) - length)[row] + step * (np.arange(len(row)) - (np.cumsum(counts) - counts)[row])
                if minima is None:
                    minima = _minima(runs, begin)
                else:
                    minima, width = np.minimum.reduceat(minima, begin, axis=1), width * 2
            window = minima.copy()  # each stretch with the next one of its text
            same = row[1:] == row[:-1]
            window[:, :-1][:, same] = np.minimum(minima[:, :-1], minima[:, 1:])[:, same]
            window = _labelled(window)
            at = np.nonzero(maybe[window >> shift])
            value = window[at]
            first, last = np.searchsorted(keys, value, "left"), np.searchsorted(keys, value, "right")
            for a, b, w in zip(first[last > first].tolist(), last[last > first].tolist(), rows[row[at[1][last > first]]].tolist()):
                found.update((w, i) for i in items[a:b].tolist())
        return found

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """``(row, item, shared, size)`` for each item that a text contains:
        the shingles of the item that the text has, and all it has."""
        runs, ends = word_runs(texts)
        found, last, have = [], -1, None
        for row, item in sorted(self._candidates(runs, ends)) if len(runs) else ():
            if row != last:
                last, have = row, np.sort(runs[ends[row] : ends[row + 1]])
            want = self.sets[item]
            shared = int((have[np.minimum(np.searchsorted(have, want), len(have) - 1)] == want).sum())
            if 100 * shared >= self.percent * len(want):
                found.append((row, item, shared, len(want)))
        return found


def _blocks(items: DataFrame, percent: int, block: int) -> Iterator[ItemIndex]:
    """Indexes over at most about ``block`` items each."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = -(-items.count() // block)
    for k in range(parts):
        rows = items.where(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {k}")).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows], percent)


_FOUND = "doc_id long, item_id long, n_shared long, n_shingles long"


def find_items(docs: DataFrame, items: DataFrame, percent: int = 80, block: int = 5_000) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles`` for every document (``doc_id``,
    ``text``) that contains at least ``percent`` of an item's (``item_id``,
    ``text``) distinct shingles.

    Items of fewer than five words are found only in texts of just these words;
    null, empty and blank texts neither contain anything nor are found.
    Repeated documents are reported as often as they occur, repeated items once.
    """

    def run(index):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                found = index.value.search(batch["text"])
                rows, which, shared, sizes = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array([index.value.ids[i] for i in which], pa.int64()),
                     pa.array(shared, pa.int64()), pa.array(sizes, pa.int64())],
                    ["doc_id", "item_id", "n_shared", "n_shingles"],
                )

        return search

    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = docs.sparkSession.createDataFrame([], _FOUND)
    for n, index in enumerate(_blocks(items, percent, block)):
        part = texts.mapInArrow(run(context.broadcast(index)), _FOUND)
        out = out.union(part) if n else part
    return out


def without_items(docs: DataFrame, items: DataFrame, percent: int = 80, block: int = 5_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`find_items`
    doesn't report."""

    def run(index):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in index.value.search(batch["text"])]] = False
                yield batch.filter(pa.array(clean))

        return search

    for index in _blocks(items, percent, block):
        docs = docs.mapInArrow(run(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs


def contaminated_documents_at(spark: SparkSession, base: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_items(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
