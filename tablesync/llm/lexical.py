"""Ranked search: the documents that share the most telling terms with each item.

A document scores for each term by how rare the term is and how often the document
has it for its length. Documents are first reduced to the terms that items ask for.
Each task then indexes them in segments. Every posting list is clustered by the
similarity of its documents into blocks, and a block stores a summary, the greatest
score of any of its documents for each term. The summary's score for an item is thus
never below that of a document in the block, and a block is skipped only if it is
below the worst of the best documents found so far. Lists are opened from the most
telling term on and built when first opened; once the greatest scores of all
remaining terms stay below that mark together, the item is done.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices, word_hashes
from tablesync.llm.storage import new_folder, written

#: Bytes between terms: all of ASCII but letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Blocks of a posting list at most, the length up to which it is one block, and the bytes of items searched at once.
CLUSTERS, SHORT, ITEMS = 16, 64, 4 << 20

_PROFILE = "doc_id long, size long, terms array<int>, counts array<int>"


def _profiles(vocabulary: np.ndarray):
    """Reduces texts to their number of terms, and those of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, ends = word_hashes(batch["text"], BETWEEN)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            rows = np.repeat(np.arange(len(batch)), np.diff(ends))[known]
            pairs, counts = np.unique(rows * len(vocabulary) + place[known], return_counts=True)
            cuts = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(ends)), pa.ListArray.from_arrays(cuts, pa.array(pairs % len(vocabulary), pa.int32())),
                 pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int32()))],
                ["doc_id", "size", "terms", "counts"],
            )

    return run


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Best:
    """An item's best documents so far: higher scores first, then smaller ids,
    those without an id last."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.rows = np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)

    def add(self, *found: np.ndarray) -> None:
        """Takes the scores of more documents, whether their id is missing, and their ids."""
        good = found[0] >= self.least
        if good.any():
            scores, unnamed, ids = (np.concatenate([old, new[good]]) for old, new in zip(self.rows, found))
            order = np.lexsort((ids, unnamed, -scores))[: self.size]
            self.rows = scores[order], unnamed[order], ids[order]
            if len(order) == self.size:
                self.least = int(self.rows[0][-1])


class Segment:
    """An index of some documents, given as one array of terms and scores and
    where each document begins in it."""

    def __init__(self, ids: pa.Array, cuts: np.ndarray, terms: np.ndarray, scores: np.ndarray):
        self.ids, self.unnamed = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        self.cuts, self.terms, self.scores = cuts, terms, scores
        order = np.argsort(terms, kind="stable")
        self.owners = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[order]
        self.listed, first = np.unique(terms[order], return_index=True)
        self.first = np.append(first, len(terms))
        self.most = np.maximum.reduceat(scores[order], first) if len(terms) else scores
        self.blocks: dict[int, tuple] = {}
        self.cluster = self._clusters()

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of some documents, and where each one's begin."""
        at = _spans(self.cuts[docs], self.cuts[docs + 1])
        return at, np.concatenate([[0], np.cumsum(self.cuts[docs + 1] - self.cuts[docs])[:-1]])

    def _clusters(self) -> np.ndarray:
        """For each document the most similar of some from all over the segment."""
        kinds = min(CLUSTERS, len(self.cuts) - 1)
        likeness, weights = np.zeros((kinds, len(self.cuts) - 1)), np.sqrt(self.scores)
        filled = np.flatnonzero(np.diff(self.cuts))
        for row, doc in zip(likeness, filled[:: max(1, len(filled) // CLUSTERS)]):
            own = slice(self.cuts[doc], self.cuts[doc + 1])
            vector = np.zeros(self.listed[-1] + 1)
            vector[self.terms[own]] = weights[own] / max(1, math.sqrt(self.scores[own].sum()))
            row[filled] = np.add.reduceat(vector[self.terms] * weights, self.cuts[filled])
        return likeness.argmax(axis=0)

    def opened(self, place: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The blocks of a posting list, the terms of their summaries in order, and
        the summaries, a row for each block."""
        if place not in self.blocks:
            docs = self.owners[self.first[place] : self.first[place + 1]]
            docs = docs[np.argsort(self.cluster[docs], kind="stable")]
            cuts = np.flatnonzero(np.diff(self.cluster[docs])) + 1
            at, starts = self._entries(docs)
            used = np.zeros(self.listed[-1] + 1, bool)
            used[self.terms[at]] = True
            known, column = np.flatnonzero(used), np.cumsum(used) - 1
            summary = np.zeros((len(cuts) + 1, len(known)), np.int64)
            for row, entries in zip(summary, np.split(at, starts[cuts])):
                np.maximum.at(row, column[self.terms[entries]], self.scores[entries])
            self.blocks[place] = np.split(docs, cuts), known, summary
        return self.blocks[place]

    def search(self, terms: np.ndarray, times: np.ndarray, weigh: np.ndarray, best: Best) -> None:
        """Adds to ``best`` what can be among an item's best documents. ``terms`` are
        the item's in order, ``weigh`` has ``times`` at their places and else zeros."""
        place = np.minimum(np.searchsorted(self.listed, terms), max(0, len(self.listed) - 1))
        here = self.listed[place] == terms if len(self.listed) else np.zeros(len(terms), bool)
        place, most = place[here], (self.most[place] * times)[here] if here.any() else terms[:0]
        order = np.argsort(-most, kind="stable")
        rest = np.cumsum(most[order][::-1])[::-1]  # what all terms from this one on can add up to
        seen = np.zeros(len(self.cuts) - 1, bool)
        for at, most_left in zip(place[order].tolist(), rest.tolist()):
            if most_left < best.least:
                return
            if self.first[at + 1] - self.first[at] <= SHORT:  # one block, bounded by what is left
                self._score(self.owners[self.first[at] : self.first[at + 1]], seen, weigh, best)
                continue
            parts, known, summary = self.opened(at)
            column = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            shared = known[column] == terms
            bounds = summary[:, column[shared]] @ times[shared]
            for block in np.argsort(-bounds, kind="stable").tolist():
                if bounds[block] < best.least:
                    break
                self._score(parts[block], seen, weigh, best)

    def _score(self, docs: np.ndarray, seen: np.ndarray, weigh: np.ndarray, best: Best) -> None:
        """Scores those documents of a block that no earlier one had."""
        docs = docs[~seen[docs]]
        if len(docs):
            seen[docs] = True
            at, starts = self._entries(docs)
            best.add(np.add.reduceat(weigh[self.terms[at]] * self.scores[at], starts), self.unnamed[docs], self.ids[docs])


def _search(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, terms: int, size: int):
    """Finds the best documents of each task for every item (its terms and how
    often it has each). ``documents`` and ``terms`` are counts of the whole table."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        for batch in (b for b in batches if len(b)):
            lengths, lists = batch["size"].to_numpy(), batch["terms"]
            cuts = lists.offsets.to_numpy().astype(np.int64)
            entries = slice(int(cuts[0]), int(cuts[-1]))
            term, tf = lists.values.to_numpy()[entries], batch["counts"].values.to_numpy()[entries].astype(np.int64)
            norm = np.repeat(75 + 25 * lengths * documents // max(1, terms), np.diff(cuts))
            yield Segment(batch["doc_id"], cuts - cuts[0], term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in items]
        weigh = np.zeros(len(weights), np.int64)
        for segment in segments(batches):
            for (term, times), found in zip(items, best):
                weigh[term] = times
                segment.search(term, times, weigh, found)
                weigh[term] = 0
        for number, found in enumerate(best):
            scores, unnamed, ids = found.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number, np.int32)), pa.array(ids, mask=unnamed), pa.array(scores)], ["item", "doc_id", "score"]
            )

    return run


def rank_documents(docs: DataFrame, items: DataFrame, size: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``size`` best documents of ``docs``
    (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``), or
    fewer where fewer score above 0.

    Equal scores rank by ``doc_id``, missing ones last. Repeated documents rank one
    by one, and repeated items once. Null texts and those without terms are not
    counted as documents and find nothing as items. Items are searched in sets of a
    bounded size, whatever their number.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "search")
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    sets = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEMS
    found = [_rank(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(sets)) == part), size, f"{folder}/{part}") for part in range(sets)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked


def _rank(docs: DataFrame, items: DataFrame, size: int, folder: str) -> DataFrame:
    """The ranking for a set of items that fits in memory."""
    spark, asked = docs.sparkSession, items.toArrow()
    hashes, ends = word_hashes(asked["text"].combine_chunks(), BETWEEN)
    vocabulary, term = np.unique(hashes, return_inverse=True)
    if not len(vocabulary):
        return spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    wanted = [np.unique(term[a:b], return_counts=True) for a, b in zip(ends[:-1], ends[1:])]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(texts.mapInArrow(_profiles(vocabulary), _PROFILE).where("size > 0"), f"{folder}/profiles")
    documents, terms = profiles.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for row in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one for each term of the items
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))

    best = profiles.mapInArrow(_search(wanted, weights, documents, terms, size), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(wanted)), pa.int32()), "item_id": asked["item_id"]}))
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents_at(spark: SparkSession, base: str) -> DataFrame:
    """The best documents of the whole ``documents`` table for each ``benchmark`` item."""
    return rank_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
