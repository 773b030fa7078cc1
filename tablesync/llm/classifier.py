"""Scores the quality of texts with a factorisation machine.

A text's features are its words, hashed into 2**14 columns of equal weight, and
statistics of its structure; named columns of the table can join them. The model
has a weight per feature and a short vector per feature whose products weigh
pairs. All pairs together cost no more than one pass over the features::

    sum over pairs <v_i, v_j> x_i x_j = ((sum v_i x_i)**2 - sum (v_i x_i)**2) / 2

It is fitted on the driver from a sample of bounded size, then travels to the
tasks and scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import mix, slices, text_bytes, word_hashes

BITS = 14
#: Bytes whose share of a text is a statistic.
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b".,;:", b"!?", b"\n"]


def structure(texts: pa.Array) -> np.ndarray:
    """A row of statistics per text, each from 0 to about 1."""
    data, ends = text_bytes(texts)
    size = np.maximum(np.diff(ends), 1)
    shares = []
    for kind in _KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        shares.append(np.diff(np.concatenate([[0], np.cumsum(table[data])])[ends]) / size)
    words, bounds = word_hashes(texts)
    count = np.diff(bounds)
    again = np.zeros(len(words) + 1, np.int64)  # words equal to the one before
    again[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds, bounds[1:])])
    least = np.maximum(count, 1)
    return np.stack(
        [np.minimum(10 * s, 2) for s in shares]
        + [(again[bounds[1:]] - again[bounds[:-1]]) / least, distinct / least, np.minimum(size / least / 20, 2), np.log1p(count) / 10, count == 0],
        axis=1,
    ).astype(np.float32)


def features(batch: pa.RecordBatch, metadata: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The columns and values of all rows' features, and where each row begins and ends."""
    stats = structure(batch["text"])
    words, bounds = word_hashes(batch["text"])
    buckets = (mix(words) >> np.uint64(64 - BITS)).astype(np.int32)
    said = [[xxhash.xxh3_64_intdigest(f"{c}={v}") >> (64 - BITS) for v in batch[c].to_pylist()] for c in metadata]
    columns, values = [], []
    for row, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        own = np.unique(buckets[a:b])
        more = np.array([s[row] for s in said], np.int32)
        columns.append(np.concatenate([own, more, (1 << BITS) + np.arange(stats.shape[1], dtype=np.int32)]))
        values.append(np.concatenate([np.full(len(own), len(own) ** -0.5 if len(own) else 0), np.ones(len(more)), stats[row]]).astype(np.float32))
    ends = np.concatenate([[0], np.cumsum([len(c) for c in columns])]).astype(np.int64)
    return np.concatenate(columns), np.concatenate(values), ends


class FactorisationMachine:
    """Binary classifier with pairwise interactions of low rank."""

    def __init__(self, size: int, rank: int = 4, seed: int = 7):
        self.bias, self.weights = 0.0, np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (size, rank)).astype(np.float32)

    def margins(self, columns: np.ndarray, values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds per row; the weighted vectors and their sums, which learning needs."""
        part = self.vectors[columns] * values[:, None]
        total = np.add.reduceat(part, ends[:-1], axis=0)
        linear = np.add.reduceat(self.weights[columns] * values, ends[:-1])
        pairs = (total**2 - np.add.reduceat(part**2, ends[:-1], axis=0)).sum(axis=1) / 2
        return self.bias + linear + pairs, part, total

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 12, rate: float = 0.1, batch: int = 128) -> None:
        """Adaptive gradient descent on the logistic loss."""
        random, seen_w, seen_v, seen_b = np.random.default_rng(1), np.full_like(self.weights, 1e-6), np.full_like(self.vectors, 1e-6), 1e-6
        for _ in range(passes):
            order = random.permutation(len(rows))
            for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
                columns, values = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
                ends = np.concatenate([[0], np.cumsum([len(rows[i][0]) for i in chosen])])
                margin, part, total = self.margins(columns, values, ends)
                error = ((1 / (1 + np.exp(-margin.clip(-30, 30))) - labels[chosen]) / len(chosen)).astype(np.float32)
                each = np.repeat(np.arange(len(chosen)), np.diff(ends))
                slope_w = np.bincount(columns, error[each] * values, len(self.weights)).astype(np.float32)
                slope = (error[each] * values)[:, None] * (total[each] - part)
                slope_v = np.stack([np.bincount(columns, s, len(self.weights)) for s in slope.T], axis=1).astype(np.float32)
                seen_w += slope_w**2
                seen_v += slope_v**2
                seen_b += float(error.sum()) ** 2
                self.weights -= rate * slope_w / np.sqrt(seen_w)
                self.vectors -= rate / 4 * slope_v / np.sqrt(seen_v)
                self.bias -= rate * float(error.sum()) / seen_b**0.5

    def scores(self, batch: pa.RecordBatch, metadata: Sequence[str] = ()) -> np.ndarray:
        """The probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self.margins(*features(batch, metadata))[0].clip(-30, 30).astype(np.float64)))


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample: int = 6_000) -> FactorisationMachine:
    """A model of ``labels`` (``doc_id``, ``quality``) from the texts of ``docs``.

    At most ``sample`` labelled documents, chosen by hash, are learned from;
    missing labels and repeated ids don't count. Without any, all scores are about 0.5.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)  # so few rows may be broadcast
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            columns, values, ends = features(batch, metadata)
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"], pa.ListArray.from_arrays(offsets, pa.array(columns)), pa.ListArray.from_arrays(offsets, pa.array(values))],
                ["doc_id", "quality", "columns", "values"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, columns array<int>, values array<float>"
    table = rows.mapInArrow(run, schema).toArrow().sort_by("doc_id").combine_chunks()
    model = FactorisationMachine((1 << BITS) + structure(pa.array([""])).shape[1])
    if table.num_rows:
        found = [(c.values.to_numpy(), v.values.to_numpy()) for c, v in zip(table["columns"], table["values"])]
        model.fit(found, table["quality"].to_numpy())
    return model


def score(docs: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability of good
    quality, from the whole text. Null counts as empty, and empty texts have a
    score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.scores(batch, metadata))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *metadata).mapInArrow(run, f"doc_id {kind}, score double")


def good_documents(docs: DataFrame, model: FactorisationMachine, least: float = 0.5, metadata: Sequence[str] = ()) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield batch.filter(pa.array(shared.value.scores(batch, metadata) >= least))

    return docs.mapInArrow(run, docs.schema)


_HELD_OUT = "crc32(CAST(CAST(doc_id AS string) AS binary)) % 3 = 1"


def quality_scores_at(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for the whole ``documents`` table. A third of the ids is
    held out from learning, so that its scores can be compared with its labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet").where(f"NOT ({_HELD_OUT})"))
    found = score(docs, model)
    return found.select("doc_id", F.expr(_HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
