"""Finds passwords, tokens and keys in texts.

Three patterns find what is named or shaped like a secret. What they miss, keys
without a name or a known shape, looks random: two character Markov models, one of
random strings and one of ordinary words and identifiers, say how likely a long run
of key characters is in each. Runs that are far likelier as random strings are
reported too. Both models are learnt from labelled samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices

KINDS = ("assign", "access", "hex", "random")
#: Names count in either case, of A-Z only. A match takes all that follows its name, so its length is tested afterwards.
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What is judged by the models: long runs of key characters.
LETTERS = "A-Za-z0-9+/_-"
RUN = re.compile(f"(?<![{LETTERS}])[{LETTERS}]{{16,}}={{0,2}}")


def labelled_samples(docs: DataFrame, size: int = 2000) -> DataFrame:
    """``text, random``: words and identifiers from at most ``size`` documents,
    outside of what the patterns find, and ``size`` random strings of each of four
    usual key alphabets. Long words with digits are left out, as some may be keys."""
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    found = "|".join([ASSIGN.pattern.replace("(?ai:", "(?i:"), ACCESS.pattern, HEX.pattern])
    rest = F.regexp_replace("text", F.lit(found), F.lit(" "))
    ordinary = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(
        F.explode(F.regexp_extract_all(rest, F.lit(f"[{LETTERS}]{{4,}}"), F.lit(0))).alias("text"), F.lit(False).alias("random")
    ).where("length(text) < 16 OR NOT text RLIKE '[0-9]'")
    digest = F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")).cast("binary"), 256)
    coded = F.base64(F.unhex(digest))
    plain = F.translate(coded, "+/=", "")
    keys = docs.sparkSession.range(size).select(F.explode(F.array(digest, coded, plain, F.upper(plain))).alias("text"), F.lit(True).alias("random"))
    return ordinary.union(keys)


def train(samples: DataFrame) -> np.ndarray:
    """By how much each character speaks for a random string after the one before
    it: the difference of both models' logarithms, for pairs of ASCII characters.

    ``samples`` has ``text`` and the label ``random``. A character that neither label
    has shown speaks for neither; so do all where a label has no samples.
    """
    pairs = samples.where("length(text) > 1").select(
        "random", F.explode(F.expr("transform(sequence(1, length(text) - 1), i -> substring(text, i, 2))")).alias("pair")
    )
    counts = np.zeros((2, 128, 128))
    for row in pairs.where("pair RLIKE '^[!-~]{2}$' AND random IS NOT NULL").groupBy("random", "pair").count().collect():  # two labels, 94 * 94 pairs
        counts[int(row["random"]), ord(row["pair"][0]), ord(row["pair"][1])] = row["count"]
    if not counts.any(axis=(1, 2)).all():
        return np.zeros((128, 128))
    used = counts.any(axis=(0, 1))  # characters there are
    # Rare pairs lean on how frequent their second character is.
    single = (counts.sum(axis=1, keepdims=True) + 0.5) / (counts.sum(axis=(1, 2), keepdims=True) + 0.5 * used.sum())
    logs = np.log((counts + 4 * single) / (counts.sum(axis=2, keepdims=True) + 4))
    return np.where(used, logs[1] - logs[0], 0.0)


def log_odds(text: str, model: np.ndarray) -> float:
    """How much likelier the models find ``text`` as a random string, as a logarithm."""
    codes = np.frombuffer(text.encode("ascii"), np.uint8)
    return float(model[codes[:-1], codes[1:]].sum())


def spans(text: str, model: np.ndarray, least: float) -> list[tuple[int, str, int]]:
    """``start, kind, end`` of all secrets in a text, in order; ends are exclusive."""
    lower, found = text.lower(), []
    if any(name in lower for name in NAMES):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    runs = list(RUN.finditer(text))
    if runs:  # what follows is all inside of runs
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found.sort()
        at = covered = 0
        for m in runs:
            while at < len(found) and found[at][0] < m.end():
                covered, at = max(covered, found[at][2]), at + 1
            if covered <= m.start() and log_odds(m.group(), model) >= least * (len(m.group()) - 1):
                found.insert(at, (m.start(), 3, m.end()))
                at += 1
    return [(start, KINDS[kind], end) for start, kind, end in found]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, model: np.ndarray, least: float = 1.5) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind``, ``end``, in code points) for
    every row of ``docs`` (``doc_id``, ``text``).

    ``assign``, ``access`` and ``hex`` spans come from patterns, and may overlap each
    other. ``random`` spans lie outside of these; for each of their characters, the
    models find them e**``least`` times likelier as random strings. Null, empty and harmless texts have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [[dict(zip(("start", "kind", "end"), s)) for s in spans(t.as_py() or "", model, least)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, _SPANS)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, spans array<struct<start: long, kind: string, end: long>>")


def secrets_at(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts by kind, a digest of what
    the patterns found, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = find_secrets(docs, train(labelled_samples(docs)))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS],
        F.expr(f"sha2({joined.format('''filter(spans, s -> s.kind != 'random')''')}, 256)").alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )
