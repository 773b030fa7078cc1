"""Deals documents to shards of nearly equal size without parting equal texts.

Best-fit-decreasing works on at most a few ten thousand units, whatever the
size of the corpus: a group of equal texts larger than a small part of a shard
is a unit of its own, and there can't be many of those; all others are bundled
by hash into as many units. The smallest capacity that needs no more than the
wanted number of shards is found by bisection.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.storage import new_folder, written


class Rooms:
    """Bins ordered by free space: a tree of two levels whose leaves split when full."""

    LEAF = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.last: list[tuple[int, int]] = []  # the largest entry of every leaf but the last

    def add(self, free: int, number: int) -> None:
        k = bisect_left(self.last, (free, number))
        leaf = self.leaves[k]
        insort(leaf, (free, number))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[k : k + 1] = [leaf[:half], leaf[half:]]
            self.last.insert(k, leaf[half - 1])

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the bin with the least free space that holds ``size``."""
        for k in range(bisect_left(self.last, (size, -1)), len(self.leaves)):
            at = bisect_left(self.leaves[k], (size, -1))
            if at < len(self.leaves[k]):
                return self.leaves[k].pop(at)
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size; ``capacity`` is at least the largest."""
    rooms, bins, out = Rooms(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take_tightest(sizes[i])
        if found is None:
            found, bins = (capacity, bins), bins + 1
        free, out[i] = found
        rooms.add(free - sizes[i], out[i])
    return out


def balance(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that the fullest shard is about as small as can be."""
    out, order, total = [0] * len(sizes), sorted(range(len(sizes)), key=lambda i: -sizes[i]), sum(sizes)
    alone = 0  # what exceeds an even share has a shard of its own
    while alone < min(len(order), shards - 1) and sizes[order[alone]] * (shards - alone) >= total:
        out[order[alone]] = alone
        total -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    if rest:
        low, high = max(rest[0], -(-total // (shards - alone))), rest[0] + -(-total // (shards - alone))
        while low < high:
            middle = (low + high) // 2
            if max(best_fit_decreasing(rest, middle)) < shards - alone:
                high = middle
            else:
                low = middle + 1
        for i, b in zip(order[alone:], best_fit_decreasing(rest, high)):
            out[i] = alone + b
    return out


def shard(docs: DataFrame, shards: int = 40, units: int = 500, buckets: int = 256) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``
    (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus 16. Rows with equal texts share a
    shard, null counting as empty; a group larger than a shard's even share has
    one to itself. ``slot`` numbers a shard's rows from 0 without gaps.
    ``units`` is how many hash bundles there are per shard, ``buckets`` in how
    many runs each shard's rows are numbered side by side.
    """
    spark, most = docs.sparkSession, shards * units
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        ),
        f"{new_folder(spark, 'sharding')}/rows",
    ).withColumn("bundle", F.expr(f"pmod(xxhash64(digest), {most})"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("digest", "bundle").agg(F.sum("size").alias("size"))
    large = F.col("size") * most > total  # fewer than ``most`` groups can be
    alone = groups.where(large).select("digest", "size").orderBy("digest").collect()
    bundles = groups.where(~large).groupBy("bundle").agg(F.sum("size").alias("size")).orderBy("bundle").collect()
    place = balance([r["size"] for r in alone + bundles], shards)

    # At most 2 * shards * units rows between them, so these may be broadcast.
    of_text = spark.createDataFrame([(bytes(r["digest"]), s) for r, s in zip(alone, place)], "digest binary, own int")
    of_bundle = spark.createDataFrame([(r["bundle"], s) for r, s in zip(bundles, place[len(alone) :])], "bundle long, common int")
    dealt = (
        rows.join(F.broadcast(of_text), "digest", "left").join(F.broadcast(of_bundle), "bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "common").alias("shard"))
        .withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, text_crc32), {buckets})"))
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    # One row per shard and bucket.
    return dealt.withColumn("number", number).join(F.broadcast(offsets), ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - 1 + F.col("before")).alias("slot")
    )


def sharded_documents_at(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table in 40 shards of nearly equal bytes."""
    found = shard(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
