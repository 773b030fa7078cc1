"""Rejects documents whose statistics stand apart from their language and source.

Fixed rules come first. Then every document has a vector of transformed
statistics, and each pair of language and source has a robust centre and
covariance: the minimum covariance determinant, found by repeated concentration
on the three quarters of documents that lie nearest. Documents beyond a limit of
Mahalanobis distance go. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.storage import new_folder, written

_WS = r" \t\n\u000B\u000C\r"

#: Vector of a document, each with the least standard deviation that a group is
#: taken to have: without one, a statistic that is 0 nearly everywhere would
#: reject whatever has any.
STATISTICS = {
    "ln((q_word_chars + 1) / (q_words + 1))": 0.12,  # length of words
    "ln(1 + 10 * q_symbols / (q_words + 1))": 0.15,
    "q_capitals / (q_word_chars + 1)": 0.05,
    "ln(1 + q_dup_lines)": 0.60,
    "q_repeat_words / (q_words + 1)": 0.06,
}
#: Share of a group that its estimate rests on, and how often it is refined.
SUPPORT, STEPS = 0.75, 3
#: Largest squared distance that passes: one in a hundred thousand of normal vectors exceeds 33.
LIMIT = 45.0


def _let(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _repeated_words() -> str:
    """SQL for how many words lie in runs of eight that occur more than once.

    Runs are compared by hash. Only texts in which one repeats sort them, with
    their places; each repeated run then adds the words that the one before it
    hasn't covered.
    """
    runs = "transform(sequence(0, size(w) - 8), i -> xxhash64(slice(w, i + 1, 8)))"
    places = (
        "array_sort(transform(filter(sequence(0, size(s) - 1), k -> (k > 0 AND s[k].h = s[k-1].h)"
        " OR (k < size(s) - 1 AND s[k].h = s[k+1].h)), k -> s[k].i))"
    )
    covered = (
        f"aggregate({places}, named_struct('n', 0, 'last', -8),"
        " (a, p) -> named_struct('n', a.n + least(8, p - a.last), 'last', p), a -> a.n)"
    )
    ordered = _let("array_sort(transform(r, (h, i) -> named_struct('h', h, 'i', i)))", "s", covered)
    counted = _let(runs, "r", f"CASE WHEN size(array_distinct(r)) = size(r) THEN 0 ELSE {ordered} END")
    return _let("transform(q_list, x -> xxhash64(x))", "w", f"CASE WHEN size(w) < 9 THEN 0 ELSE {counted} END")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules use, in columns that begin with ``q_``."""
    text = docs.withColumn("q_text", F.expr("coalesce(text, '')")).withColumn(
        "q_list", F.expr(f"filter(split(q_text, '[{_WS}]+'), x -> x != '')")
    )
    lines = rf"filter(split(q_text, '\n'), x -> trim(BOTH '{_WS}' FROM x) != '')"
    return text.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.expr("size(q_list)").cast("long").alias("q_words"),
        F.expr("length(array_join(q_list, ''))").cast("long").alias("q_word_chars"),
        F.expr("length(q_text) - length(translate(q_text, '#*$%&|<>', ''))").cast("long").alias("q_symbols"),
        F.expr("length(q_text) - length(translate(q_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))").cast("long").alias("q_capitals"),
        F.expr(_let(lines, "l", "size(l) - size(array_distinct(l))")).cast("long").alias("q_dup_lines"),
        F.expr(_repeated_words()).cast("long").alias("q_repeat_words"),
    )


def _distance(centre: str, factor: str) -> Column:
    """Squared distance of the vector from an estimate: forward substitution
    through the covariance's lower triangular factor."""
    size, body = len(STATISTICS), "aggregate(y, 0D, (n, v) -> n + v * v)"
    solved = (
        f"aggregate(sequence(0, {size - 1}), CAST(array() AS array<double>), (y, i) -> array_append(y, "
        f"(q_vector[i] - {centre}[i] - aggregate(sequence(0, {size - 1}), 0D, (n, j) -> "
        f"CASE WHEN j < i THEN n + {factor}[i * {size} + j] * y[j] ELSE n END)) / {factor}[i * {size} + i]))"
    )
    return F.expr(_let(solved, "y", body))


def _factor(covariance: str) -> Column:
    """The Cholesky factor of a covariance, both as arrays row by row."""
    n = len(STATISTICS)
    return F.expr(
        f"aggregate(sequence(0, {n * n - 1}), CAST(array() AS array<double>), (l, c) -> array_append(l, "
        + _let(
            f"{covariance}[c] - aggregate(sequence(0, {n - 1}), 0D, (t, k) -> "
            f"CASE WHEN k < c % {n} AND c % {n} <= c div {n} THEN t + l[c div {n} * {n} + k] * l[c % {n} * {n} + k] ELSE t END)",
            "rest",
            f"CASE WHEN c % {n} > c div {n} THEN 0D WHEN c % {n} = c div {n} THEN sqrt(greatest(rest, 1e-9D)) "
            f"ELSE rest / l[c % {n} * {n} + c % {n}] END",
        )
        + "))"
    )


def _near(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its group's estimate."""
    same = F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source"))
    return rows.join(groups, same, "left")


def estimates(rows: DataFrame, folder: str) -> DataFrame:
    """``g_lang, g_source, centre, factor`` for each language and source of
    ``rows`` (``lang``, ``source``, ``q_vector``).

    The first estimate takes medians and quartiles, the following ones mean and
    covariance of the rows nearest to the one before. Each is written as a small
    table, so that Spark knows its size when it joins.
    """
    floors, size = list(STATISTICS.values()), len(STATISTICS)
    by = [F.col("lang").alias("g_lang"), F.col("source").alias("g_source")]
    item = [F.col("q_vector")[i] for i in range(size)]

    def estimate(groups: DataFrame, centre: list[Column], cov: list[list[Column]], step: int) -> DataFrame:
        cells = [cov[max(i, j)][min(i, j)] + (floors[i] ** 2 if i == j else 0.0) for i in range(size) for j in range(size)]
        groups = groups.select("g_lang", "g_source", F.array(*centre).alias("centre"), F.array(*cells).alias("covariance"))
        return written(groups.select("g_lang", "g_source", "centre", _factor("covariance").alias("factor")), f"{folder}/estimate-{step}")

    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"p{i}") for i, x in enumerate(item)]
    spread = [[F.pow((F.col(f"p{i}")[2] - F.col(f"p{i}")[0]) / 1.349, 2) if i == j else F.lit(0.0) for j in range(size)] for i in range(size)]
    found = estimate(rows.groupBy(*by).agg(*quartiles), [F.col(f"p{i}")[1] for i in range(size)], spread, 0)
    for step in range(1, STEPS + 1):
        far = _near(rows, found).select("lang", "source", "q_vector", _distance("centre", "factor").alias("distance"))
        reach = written(far.groupBy(*by).agg(F.percentile_approx("distance", SUPPORT, 1000).alias("reach")), f"{folder}/reach-{step}")
        sums = _near(far, reach).where("distance <= reach").groupBy(*by).agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(item)],
            *[F.covar_pop(item[i], item[j]).alias(f"c{i}_{j}") for i in range(size) for j in range(i + 1)],
        )
        # The nearest three quarters of a normal sample spread less than all of it.
        cov = [[F.col(f"c{i}_{j}") * 1.6 for j in range(i + 1)] for i in range(size)]
        found = estimate(sums, [F.col(f"m{i}") for i in range(size)], cov, step)
    return found


def _judged(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Each row of ``docs`` as ``row``, a structure of its columns ``keep``, so that
    no name in it can clash, with the counts and verdicts of :func:`judge`."""
    folder = new_folder(docs.sparkSession, "quality-rules")
    own = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    vector = F.array(*[F.expr(f"CAST({s} AS double)") for s in STATISTICS])
    failed = F.expr("q_words < 20 OR 100 * q_repeat_words > 30 * q_words")
    measured = measure(docs.select(own, "text", "lang", "source")).drop("text").withColumn("q_vector", vector).withColumn("q_failed", failed)
    rows = written(measured, f"{folder}/rows")
    groups = estimates(rows.where("NOT q_failed").select("lang", "source", "q_vector"), folder)
    kept = ~F.col("q_failed") & F.coalesce(_distance("centre", "factor") <= LIMIT, F.lit(True))
    return _near(rows, groups).withColumn("q_kept", kept).drop("lang", "source", "g_lang", "g_source", "centre", "factor", "q_vector")


def judge(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs``, or only its columns ``keep``, with the counts of :func:`measure`, ``q_failed`` for a text of
    fewer than 20 words or with more than 30 % of them in repeated runs, and
    ``q_kept``, false for those and for outliers.

    A missing ``lang`` or ``source`` is a group like any other. A group of one
    or of equal documents has no outliers. Existing columns of the same names are
    replaced; empty and null texts fail.
    """
    found = _judged(docs, docs.columns if keep is None else keep)
    new = [c for c in found.columns if c != "row"]
    own = [F.col("row").getField(c).alias(c) for c in (docs.columns if keep is None else keep) if c not in new]
    return found.select(*own, *new)


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with just their own columns."""
    return _judged(docs, docs.columns).where("q_kept").select("row.*")


def quality_rules_at(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict for the whole ``documents`` table."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang", "source", "text")
    return judge(docs, ["doc_id"]).selectExpr(
        "doc_id", "q_words AS n_words", "q_word_chars AS word_chars", "q_symbols AS n_symbols", "q_dup_lines AS n_dup_lines",
        "q_repeat_words AS n_repeat_words", "q_failed AS base_failed", "q_kept AS kept",
    )
