"""Change application against a brute-force Python model, on random small feeds."""

import random

from pyspark.sql import functions as F

from tablesync.operators import changes


def _feed(seed, n=60, keys=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        seq = rnd.choice([None] + list(range(8)))
        rows.append((rnd.randrange(keys), seq, rnd.random() < 0.2, rnd.choice(["a", "b", None]), i))
    return rows


def _model_scd1(rows):
    best = {}
    for k, seq, dele, val, i in rows:
        rank = (seq is not None, seq if seq is not None else 0, dele, i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, (k, seq, dele, val, i))
    return sorted((r[0], r[3]) for _, r in best.values() if not r[2])


def _model_scd2(rows):
    out = []
    for k in {r[0] for r in rows}:
        log = {}
        for kk, seq, dele, val, i in rows:
            if kk != k or seq is None:
                continue
            rank = (dele, i)
            if seq not in log or rank > log[seq][0]:
                log[seq] = (rank, dele, val)
        prev = None
        kept = []
        for seq in sorted(log):
            _, dele, val = log[seq]
            if dele:
                kept.append((seq, True, None))
            elif prev is None or prev[1] or prev[2] != val:
                kept.append((seq, False, val))
            prev = (seq, dele, val)
        for j, (seq, dele, val) in enumerate(kept):
            if not dele:
                nxt = kept[j + 1][0] if j + 1 < len(kept) else None
                out.append((k, seq, nxt, val))
    return sorted(out, key=repr)


def test_scd1_matches_model_and_ignores_order(spark):
    for seed in range(4):
        rows = _feed(seed)
        shuffled = rows[:]
        random.Random(seed + 100).shuffle(shuffled)
        for feed in (rows, shuffled):
            df = spark.createDataFrame(feed, "k int, seq int, dele boolean, val string, i int").repartition(3)
            got = changes.scd1(df, ["k"], "seq", tiebreak=["i"], is_delete="dele")
            assert sorted((r.k, r.val) for r in got.collect()) == _model_scd1(rows)


def test_scd2_matches_model(spark):
    for seed in range(4):
        rows = _feed(seed, n=80, keys=4)
        df = spark.createDataFrame(rows, "k int, seq int, dele boolean, val string, i int").repartition(4)
        got = changes.scd2(df, ["k"], "seq", tracked=["val"], tiebreak=["i"], is_delete="dele")
        res = sorted(((r.k, r.valid_from, r.valid_to, r.val) for r in got.collect()), key=repr)
        assert res == _model_scd2(rows)
        for r in got.collect():
            assert r.is_current == (r.valid_to is None)


def test_tombstone_blocks_older_late_upsert(spark):
    rows = [(1, 5, True, None, 0), (1, 3, False, "late", 1), (2, 1, True, None, 2)]
    df = spark.createDataFrame(rows, "k int, seq int, dele boolean, val string, i int")
    assert changes.scd1(df, ["k"], "seq", tiebreak=["i"], is_delete="dele").count() == 0
    kept = changes.scd1(df, ["k"], "seq", tiebreak=["i"], is_delete="dele", keep_tombstones=True)
    assert sorted(r.k for r in kept.collect()) == [1, 2]


def test_scd2_compares_maps_as_sets_of_entries(spark):
    rows = [(1, 1, {"a": "x", "b": "y"}), (1, 2, {"b": "y", "a": "x"}), (1, 3, {"a": "z"})]
    df = spark.createDataFrame(rows, "k int, seq int, m map<string,string>")
    got = changes.scd2(df, ["k"], "seq", tracked=["m"]).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to) for r in got] == [(1, 3), (3, None)]


def test_snapshot_diff(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    new = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    got = {(r.k, r.change) for r in changes.snapshot_diff(old, new, ["k"], compare=["v"]).collect()}
    assert got == {(1, "delete"), (2, "update"), (3, "insert")}


def test_scd2_split_by_buckets_equals_unsplit(spark):
    for seed in range(3):
        rows = _feed(seed, n=120, keys=2)
        df = spark.createDataFrame(rows, "k int, seq int, dele boolean, val string, i int").repartition(4)
        plain = changes.scd2(df, ["k"], "seq", tracked=["val"], tiebreak=["i"], is_delete="dele")
        split = changes.scd2(df, ["k"], "seq", tracked=["val"], tiebreak=["i"], is_delete="dele",
                             split_by=F.floor(F.col("seq") / 3))
        cols = ["k", "valid_from", "valid_to", "is_current", "val"]
        a = sorted(tuple(r) for r in plain.select(*cols).collect())
        b = sorted(tuple(r) for r in split.select(*cols).collect())
        assert a == b
        assert b == sorted((k, s, n, n is None, v) for k, s, n, v in _model_scd2(rows))
