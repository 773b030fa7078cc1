"""Groups the spelling variants of words: misspellings, slips of the scanner and
rare inflections lead to the frequent word that they differ from by one letter.

Two words that are one edit apart share most of their bigrams. Bigrams are
ordered by the number of words that have them, rare ones first. Each word has a
prefix, its three rarest bigrams, and two pivots, those bigrams of the prefix
that don't overlap and are rarest together. One edit spoils at most one pivot, so
the other one still stands in the near word, and there in the prefix if that
prefix ends no earlier in the order. Thus pivots are looked up among prefixes.

The edit lies on one side of the pivot that it spares, which limits the pivot's
place: it is the same from the start or from the end of both words. On the side of
the edit, one half is still untouched. An index key therefore holds the pivot, its
place, the untouched side and the untouched half, and words that share one are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablesync.llm.storage import new_folder, written

#: Letters of words: 90 once A-Z are lower-cased, so there are at most 8,100 bigrams.
LETTERS = "A-Za-zÀ-ÿ"
#: Longer texts are cut between words before words are taken from them.
PIECE = 1 << 16


def _lower(word: Column) -> Column:
    """Lower-cases A-Z only."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def word_counts(docs: DataFrame, slips: int = 199) -> DataFrame:
    """``word, n``: the words of all texts and how often each occurs.

    One word in ``slips``, chosen by a checksum of document and word, loses a
    letter: known misspellings by which the result can be judged. 0 leaves all
    words as they are.
    """
    pieces = F.when(F.length("text") <= PIECE, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{0,{PIECE}}}[^{LETTERS}]|[{LETTERS}]+"), F.lit(0))
    )
    words = (
        docs.select("doc_id", F.explode(pieces).alias("piece"))
        .select("doc_id", F.explode(F.regexp_extract_all("piece", F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))
        .select("doc_id", _lower(F.col("word")).alias("word"))
    )
    if slips:
        mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
        cut = F.expr("concat(substring(word, 1, CAST(mark % char_length(word) AS int)), substring(word, CAST(mark % char_length(word) AS int) + 2))")
        words = words.withColumn("mark", mark).select(F.when(F.col("mark") % slips == 0, cut).otherwise(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """The two of the ascending ``places`` that are at least two apart and cost
    least together, by dynamic programming over the places from left to right."""
    best, cheapest, done = None, None, 0
    for place, cost in zip(places, costs):
        while places[done] <= place - 2:  # the cheapest single bigram that ends before this one
            if cheapest is None or costs[done] < cheapest[0]:
                cheapest = costs[done], places[done]
            done += 1
        if cheapest and (best is None or cheapest[0] + cost < best[0]):
            best = cheapest[0] + cost, cheapest[1], place
    return best[1:]


def _keys(word: str, place: int) -> Iterator[int]:
    """Index keys of a word for an edit that spares the bigram at ``place``; each
    stands for the length of the shorter word of the pair."""
    size = len(word)
    for shorter in (size - 1, size):
        room = shorter - place - 2  # letters of the shorter word behind the bigram
        if room >= 0:
            near = room // 2
            yield xxh3_64_intdigest(f"a{shorter} {place} {word[: place + 2 + near]}")
            if near:
                yield xxh3_64_intdigest(f"b{shorter} {place} {word[: place + 2]} {word[size - room + near :]}")
        room = shorter - size + place  # and before it
        if room >= 0:
            near = room // 2
            yield xxh3_64_intdigest(f"c{shorter} {size - place} {word[place - near :]}")
            if near:
                yield xxh3_64_intdigest(f"d{shorter} {size - place} {word[: room - near]} {word[place:]}")


def _index(order: dict[str, int]):
    """Adds to each word the keys of its pivots and of its prefix, and where in
    the order its prefix ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, of_pivots, of_prefix = [], [], []
            for word in batch["word"].to_pylist():
                ranks = [order[word[i : i + 2]] for i in range(len(word) - 1)]
                end = sorted(ranks)[2]
                prefix = [i for i, rank in enumerate(ranks) if rank <= end]
                keys = {i: [k - 2**63 for k in _keys(word, i)] for i in prefix}
                ends.append(end)
                of_pivots.append([k for i in pivots(prefix, [ranks[i] for i in prefix]) for k in keys[i]])
                of_prefix.append([k for found in keys.values() for k in found])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(ends, pa.int32()), pa.array(of_pivots, longs), pa.array(of_prefix, longs)], ["word", "end", "pivots", "prefix"]
            )

    return run


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``a, b`` for all pairs of different words in ``words`` (``word``, distinct,
    of four letters or more) that one inserted, deleted or replaced letter turns
    into each other; each pair comes once."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    rare_first = grams.groupBy("gram").count().orderBy("count", "gram").collect()  # at most 8,100
    order = {row["gram"]: rank for rank, row in enumerate(rare_first)}
    index = written(words.select("word").mapInArrow(_index(order), "word string, end int, pivots array<long>, prefix array<long>"), f"{folder}/index")
    probes = index.select(F.col("word").alias("a"), F.col("end").alias("end_a"), F.explode("pivots").alias("key"))
    entries = index.select(F.col("word").alias("b"), F.col("end").alias("end_b"), F.explode("prefix").alias("key"))
    found = probes.join(entries, "key").where("end_a <= end_b AND a != b AND levenshtein(a, b, 1) = 1")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5, slips: int = 199) -> DataFrame:
    """Every word of ``docs`` (``doc_id``, ``text``) with at least ``least_letters``
    letters and ``least_count`` occurrences ``n``, and its number of near words,
    ``n_near``.

    ``form`` is its most frequent near word (of equal ones the first in code-point
    order) where that is at least ``ratio`` times as frequent, and ``form_n`` its
    count; else both are null. ``root`` is where the forms lead in the end, the
    word itself if it has none. Null texts and texts without words add nothing;
    repeated rows count each time, and a missing ``doc_id`` is taken as empty.
    """
    if least_letters < 4 or ratio < 2:
        raise ValueError("words need four letters, and forms twice the count")
    folder = new_folder(docs.sparkSession, "spelling")
    words = written(
        word_counts(docs, slips).where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters)), f"{folder}/words"
    )
    pairs = written(near_words(words, folder), f"{folder}/pairs")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))
    # Of equal counts the smallest word: the greatest of all is taken of negated counts.
    best = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    judged = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.expr(f"CASE WHEN -best.n >= {ratio} * n THEN best.near END").alias("form"),
        F.expr(f"CASE WHEN -best.n >= {ratio} * n THEN -best.n END").alias("form_n"),
    )
    judged = written(judged, f"{folder}/forms")
    roots = _roots(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")), folder)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame, folder: str) -> DataFrame:
    """Follows ``word, root`` to the last root. Counts grow along a chain, so it
    ends; each pass doubles the steps taken."""
    done = 0
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/roots-{done}")
        if not steps.where("moved").limit(1).count():
            return steps.select("word", "root")
        steps, done = steps.select("word", "root"), done + 1


def spelling_variants_at(spark: SparkSession, base: str) -> DataFrame:
    """Spelling variants of the words in the whole ``documents`` table."""
    return spelling_variants(spark.read.parquet(f"{base}/documents.parquet"))
