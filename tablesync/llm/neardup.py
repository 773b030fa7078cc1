"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

Texts count as sets of five-word shingles. Equal sets collapse into one node
first. Each node's set is hashed once; the hash's leading bits choose one of
256 bins and every bin keeps its smallest value. A bin that stays empty borrows
the value of the first filled bin in a random order of its own, so that short
texts compare like long ones. Up to eight bins make a band, 32 bands make 32
buckets per node. The lower the share of shingles that makes two texts
near-duplicates, the fewer bins a band has, so that a pair with just that share
misses every bucket with a chance below one in 10,000.

A bucket doesn't emit its pairs. It links all its members to one of them, the
one that shares its buckets with the most nodes: among edited copies this is
the text that the others were made from. Every candidate link is then confirmed
on the full shingle sets, and connected components give the groups.

Where a bucket's members are still in several groups, as in a long chain of
revisions, each is compared with those of the other groups, so that no link
within a bucket is lost. Most of these pairs need no texts: each set has 1024
bits of which every shingle flips one, and two sets differ in at least as many
shingles as their bits differ in places. Where a template brings many unlike texts
into a bucket, its members are paired by their rarest shingles instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.shingles import mix, shingle_sets, slices
from tablesync.llm.storage import new_folder, written

BINS, BANDS, LONGS = 256, 32, 16
#: Nodes outside of a bucket's largest group up to which they are compared one by one.
CROWD = 64
_ORDER = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def bin_minima(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The signature of each sorted non-empty set: one row of ``BINS`` values."""
    bins = (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    place = np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * BINS + bins
    first = np.flatnonzero(np.diff(place, prepend=-1))
    signature = np.zeros((len(ends) - 1) * BINS, np.uint64)
    filled = np.zeros(len(signature), bool)
    signature[place[first]], filled[place[first]] = values[first], True
    signature, filled = signature.reshape(-1, BINS), filled.reshape(-1, BINS)
    for row in np.flatnonzero(~filled.all(axis=1)):
        empty = np.flatnonzero(~filled[row])
        order = _ORDER[empty]
        signature[row, empty] = signature[row, order[np.arange(len(empty)), filled[row][order].argmax(axis=1)]]
    return signature


def band_width(percent: int) -> int:
    """Bins in a band: as many as still bring together all but one in 10,000
    of the pairs that share ``percent`` of their shingles."""
    fit = [n for n in range(1, BINS // BANDS + 1) if (1 - (percent / 100) ** n) ** BANDS < 1e-4]
    return max(fit, default=1)


def band_keys(signature: np.ndarray, width: int) -> np.ndarray:
    """One bucket key per band of ``width`` bins, as signed 64-bit integers."""
    parts = signature[:, : BANDS * width].reshape(len(signature), BANDS, width)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for j in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, j])
    return keys.view(np.int64)


def parities(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``LONGS`` 64-bit integers for each set, in which every value flips one bit."""
    bits = np.zeros((len(ends) - 1) * LONGS, np.uint64)
    at = np.repeat(np.arange(len(ends) - 1), np.diff(ends)) * LONGS + ((values >> np.uint64(6)) % np.uint64(LONGS)).astype(np.int64)
    np.bitwise_xor.at(bits, at, np.uint64(1) << (values & np.uint64(63)))
    return bits.view(np.int64)


_SIGNED = "doc_id long, text_key long, n_shingles long, node binary, keys array<long>, bits array<long>"


def _sign(width: int):
    """Adds to each text its bucket keys and a digest of its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            values, ends = shingle_sets(batch["text"])
            counts = np.diff(ends)
            some = counts > 0
            keys = band_keys(bin_minima(values, np.concatenate([[0], ends[1:][some]])), width)
            at = np.concatenate([[0], np.cumsum(some) * BANDS])
            node = [xxhash.xxh3_128_digest(values[a:b].tobytes()) if b > a else None for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts), pa.array(node, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.ravel())),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(ends)) * LONGS, pa.int32()), pa.array(parities(values, ends)))],
                ["doc_id", "text_key", "n_shingles", "node", "keys", "bits"],
            )

    return run


def _overlap(percent: int):
    """Keeps the candidate links whose texts share enough of their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text_b", 1 << 20)):
            distinct = batch["text_a"].dictionary_encode()  # a star's middle comes many times in a row
            (av, ae), (bv, be) = shingle_sets(distinct.dictionary), shingle_sets(batch["text_b"])
            keep = []
            for a, b0, b1 in zip(distinct.indices.to_pylist(), be[:-1].tolist(), be[1:].tolist()):
                x, y = av[ae[a] : ae[a + 1]], bv[b0:b1]
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(batch.schema.names[:-2]).filter(pa.array(keep, pa.bool_()))

    return run


def _identity():
    """Names a text by its document; those without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` of its group, ``kept``, true for
    the document that has it, and ``text_key``, a hash of its text.

    Documents are linked where they share ``percent`` of the union of their
    shingles. Texts that are null, empty or without words have no shingles, no
    links, and are kept. Rows that repeat both id and text share their verdict;
    of texts with one id, one is kept. A group without any id keeps one text.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = written(texts.mapInArrow(_sign(band_width(percent)), _SIGNED), f"{folder}/signatures")

    # One node per distinct set, named by the first document that has it.
    nodes = written(
        signed.where("node is not null").groupBy("node")
        .agg(F.min(_identity()).alias("id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits")),
        f"{folder}/nodes",
    )
    buckets = written(nodes.select("id", F.explode("keys").alias("key")), f"{folder}/buckets")
    sizes = written(buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), f"{folder}/sizes")
    shared = (
        buckets.join(sizes, "key").groupBy("id").agg(F.sum("size").alias("company"), F.collect_list("key").alias("keys"))
        .select("id", "company", F.explode("keys").alias("key"))
    )
    shared = written(shared, f"{folder}/shared")
    middles = written(
        shared.groupBy("key").agg(F.max_by("id", F.struct("company", F.hash("id"))).alias("middle")), f"{folder}/middles"
    )
    stars = written(
        shared.join(middles, "key").where("id != middle").select(F.col("middle").alias("a"), F.col("id").alias("b")).distinct(),
        f"{folder}/stars",
    )
    links = written(_confirmed(stars, texts, percent), f"{folder}/links")
    labels = components(links, f"{folder}/components").withColumnRenamed("node", "id")
    across = _across(shared.select("key", "id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")), nodes, texts, percent, folder)
    more = written(_confirmed(across, texts, percent), f"{folder}/more-links").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    joined = components(more, f"{folder}/joined").select(F.col("node").alias("label"), F.col("label").alias("first"))

    groups = nodes.select("node", "id").join(labels, "id", "left").withColumn("label", F.coalesce("label", "id")).join(joined, "label", "left").select(
        "node", F.coalesce("first", "label").alias("first")
    )
    return signed.select("doc_id", "n_shingles", "node", "text_key").join(written(groups, f"{folder}/groups"), "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.expr("node IS NULL OR (doc_id <=> first.doc_id AND text_key = first.text_key)").alias("kept"),
        "text_key",
    )


def one_of_each(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`near_duplicates`
    keeps; of rows that repeat both id and text, one."""
    found = near_duplicates(docs, percent).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    same = F.expr("CAST(row.doc_id AS long) <=> kept_id AND text_key = kept_key")
    stays = keyed.join(found, same).groupBy("kept_id", "kept_key").agg(F.first("row").alias("row"))
    return stays.select("row.*")


def _possible(percent: int) -> str:
    """SQL that is false where sizes and bits of ``x`` and ``y`` rule a link out."""
    differ = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(LONGS))
    most = f"(x.size + y.size) * {100 - percent}"
    return f"abs(x.size - y.size) * {100 + percent} <= {most} AND ({differ}) * {100 + percent} <= {most}"


def _across(members: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame:
    """The pairs ``a, b`` of different groups, ``label_a`` and ``label_b``, that
    share a bucket and may be linked.

    ``members`` has each bucket's ``key, id, label``. Nothing is compared within
    a group: one side of each pair is outside of its bucket's largest group. In
    most buckets few nodes are, and pairs are tried unless their sizes and bits
    rule a link out. Members of the others are paired by rare shingles.
    """
    several = members.groupBy("key", "label").count().groupBy("key").agg(
        F.max_by("label", "count").alias("main"), F.count("*").alias("groups"), (F.sum("count") - F.max("count")).alias("outside")
    ).where("groups > 1").select("key", "main", (F.col("outside") > CROWD).alias("crowded"))
    mixed = written(members.join(several, "key").join(nodes.select("id", "size", "bits"), "id"), f"{folder}/mixed")
    few = mixed.where("NOT crowded")
    tried = few.where("label != main").alias("x").join(few.alias("y"), F.expr(
        f"x.key = y.key AND x.label != y.label AND (y.label = y.main OR x.id < y.id) AND {_possible(percent)}"
    )).selectExpr("y.id AS a", "x.id AS b", "y.label AS label_a", "x.label AS label_b")
    crowd = mixed.where("crowded").select("id", "label", "size", "bits").distinct()
    return written(tried.union(_by_rare_shingles(crowd, texts, percent, folder)).distinct(), f"{folder}/across")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles, a row for each."""
    for batch in (part for whole in batches for part in slices(whole)):
        values, ends = shingle_sets(batch["text"])
        rows = pa.array(np.repeat(np.arange(len(batch)), np.diff(ends)))
        for at in range(0, len(rows), 1 << 16):
            part = rows[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(part) for c in ("id", "label", "size")), pa.array(values[at : at + (1 << 16)].view(np.int64))], ["id", "label", "size", "shingle"]
            )


def _by_rare_shingles(crowd: DataFrame, texts: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs of different groups among ``crowd`` (``id, label, size, bits``) that share
    one of their rarest shingles, unless their sizes and bits rule a link out.

    Two sets that are linked differ in so few shingles that of either's rarest ones,
    one more than may differ, one is among the other's too. What many unlike texts
    share, such as a site's template, is not rare and brings no pairs.
    """
    have = crowd.join(texts.select(_identity().alias("id"), "text").dropDuplicates(["id"]), "id").select("id", "label", "size", "text")
    shingles = written(have.mapInArrow(_shingles, "id struct<missing: boolean, doc_id: long, text_key: long>, label struct<missing: boolean, doc_id: long, text_key: long>, size long, shingle long"), f"{folder}/crowd")
    often = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    rarest = Window.partitionBy("id").orderBy(F.coalesce("n", F.lit(1)), "shingle")
    prefix = shingles.join(often, "shingle", "left").withColumn("rank", F.row_number().over(rarest)).where(
        F.expr(f"rank <= size - ceil(size * {percent} / 100) + 1 AND n > 1")
    )
    prefix = written(prefix.select("id", "label", "size", "shingle").join(crowd.select("id", "bits"), "id"), f"{folder}/rarest")
    return prefix.alias("x").join(prefix.alias("y"), F.expr(
        f"x.shingle = y.shingle AND x.label != y.label AND x.id < y.id AND {_possible(percent)}"
    )).selectExpr("y.id AS a", "x.id AS b", "y.label AS label_a", "x.label AS label_b")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The candidate links ``a, b`` that hold on the full texts."""
    text = texts.select(_identity().alias("id"), "text")
    whole = pairs.join(text.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        text.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"
    )
    return whole.select(*pairs.columns, "text_a", "text_b").mapInArrow(_overlap(percent), pairs.schema)


def near_duplicates_at(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet")).drop("text_key")
