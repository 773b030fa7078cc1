"""Lenient value coercion as Column expressions.

Landed API records are JSON text.  They are parsed once per row into a
``VariantType`` value, which keeps the JSON type of every leaf (text, integer,
decimal, boolean, object, array or null) and tells an absent key from an
explicit ``null``.  The helpers below turn variant leaves into typed Spark
columns by the engine's lenient rules.  Everything is a built-in expression,
so it runs inside the JVM and scales with the number of partitions.

The helpers take Spark SQL expressions as text (usually a column name made by
:func:`with_leaves`, see :func:`leaf`) and return one ``Column`` built from
SQL text.  Building the expression as text costs one call into Spark instead
of one per expression node, which matters for the wide, repeated typing
expressions of vendor records.  The ``*_sql`` variants return the text, for
use inside other SQL (for example higher-order function lambdas).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"
_ISO_ANY = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$"

# Word forms accepted as booleans, compared without case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Date layouts tried in order (year-month-day, month/day/year,
# day-month-year, year/month/day), each with the text shape it accepts.
DATE_LAYOUTS = (
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$"),
)


def _raw(pattern: str) -> str:
    """A Spark SQL raw string literal."""
    assert "'" not in pattern
    return f"r'{pattern}'"


def _words(ws) -> str:
    return ", ".join(f"'{w}'" for w in ws)


def name(col: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + col.replace("`", "``") + "`"


def expr(sql: str) -> Column:
    return F.expr(sql)


# -- structure ----------------------------------------------------------------

def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column, to: str) -> Column:
    """Cast that gives NULL instead of failing."""
    return c.try_cast(to)


# White space removed from both ends of raw text: ASCII and Unicode spaces,
# line and paragraph separators.
WHITE_SPACE = (" \t\n\r\f\v\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def parse_json(c: Column | str) -> Column:
    """Parse JSON text into a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(strip_space(c))


def path(dotted: str) -> str:
    """A variant path for a dotted field name; keys may start with ``$``."""
    return "$" + "".join(f"['{p}']" for p in dotted.split("."))


def field(v: Column, dotted: str) -> Column:
    """The variant leaf at a dotted path, NULL when absent."""
    return F.variant_get(v, path(dotted), "variant")


def kind_sql(v: str) -> str:
    """SQL for the JSON kind of a variant value: ``string``, ``integer``,
    ``decimal``, ``double``, ``boolean``, ``object``, ``array``, ``null``;
    NULL when the value is absent.

    Objects and non-empty arrays are recognised by cheap casts (to an empty
    struct, and reading the first element), so a large object is never
    walked.  Scalars are named from their type; the type name is bound once
    to a lambda variable, because a ``CASE`` would compare it once per branch.
    """
    scalar = (f"transform(array(regexp_extract(schema_of_variant({v}), '^[A-Z]+', 0)), s -> CASE "
              "WHEN s IS NULL THEN NULL WHEN s = 'STRING' THEN 'string' "
              "WHEN s IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer' WHEN s = 'DECIMAL' THEN 'decimal' "
              "WHEN s IN ('DOUBLE', 'FLOAT') THEN 'double' WHEN s = 'BOOLEAN' THEN 'boolean' "
              "WHEN s = 'OBJECT' THEN 'object' WHEN s = 'ARRAY' THEN 'array' WHEN s = 'VOID' THEN 'null' "
              "ELSE 'other' END)[0]")
    return (f"CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN try_variant_get({v}, '$', 'struct<>') IS NOT NULL THEN 'object' "
            f"WHEN try_variant_get({v}, '$[0]', 'variant') IS NOT NULL THEN 'array' "
            f"ELSE {scalar} END")


def kind(v: str) -> Column:
    return expr(kind_sql(v))


def project_once(df, cols: dict[str, Column]):
    """Add columns that are computed exactly once per row.

    The optimizer may copy a projected expression into every later filter
    and expression that uses it (predicate pushdown substitutes aliases).  For
    a JSON parse that would parse the same text many times.  Projecting
    through a one-row ``inline`` keeps the values as real columns: later
    filters stay above it and refer to the computed values.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_leaves(df, v: str, leaves: dict[str, str], prefix: str = ""):
    """Project variant leaves and their JSON kinds as columns.

    For each ``name -> dotted path`` adds ``<prefix><name>`` (the variant leaf)
    and ``<prefix><name>__k`` (its kind).  Computing each kind once keeps the
    typing expressions that follow small.
    """
    vc = F.col(v)
    cols = {prefix + n: (vc if p in ("", "$") else field(vc, p)) for n, p in leaves.items()}
    df = project_once(df, cols)
    return project_once(df, {prefix + n + "__k": kind(name(prefix + n)) for n in leaves})


def leaf(col: str, prefix: str = "") -> tuple[str, str]:
    """The ``(leaf, kind)`` SQL names of a column made by :func:`with_leaves`."""
    return name(prefix + col), name(prefix + col + "__k")


def _k(v: str, k: str | None) -> str:
    return f"({kind_sql(v)})" if k is None else k


def _get(v: str, t: str) -> str:
    return f"try_variant_get({v}, '$', '{t}')"


# -- text -----------------------------------------------------------------------

def get_text_sql(v: str, k: str | None = None) -> str:
    """A JSON string as text; NULL for any other kind."""
    return f"CASE WHEN {_k(v, k)} = 'string' THEN {_get(v, 'string')} END"


def get_text(v: str, k: str | None = None) -> Column:
    return expr(get_text_sql(v, k))


def json_text_sql(v: str, k: str | None = None) -> str:
    """Strings as is, JSON null as NULL, anything else as compact JSON."""
    kk = _k(v, k)
    return (f"CASE WHEN {kk} = 'string' THEN {_get(v, 'string')} WHEN {kk} = 'null' THEN NULL "
            f"WHEN {kk} IS NOT NULL THEN to_json({v}) END")


def json_text(v: str, k: str | None = None) -> Column:
    return expr(json_text_sql(v, k))


def as_string_sql(v: str, k: str | None = None) -> str:
    """Any value as text: booleans as ``True``/``False``, objects and arrays
    as compact JSON."""
    kk = _k(v, k)
    return (f"CASE WHEN {kk} = 'string' THEN {_get(v, 'string')} "
            f"WHEN {kk} = 'boolean' THEN CASE WHEN {_get(v, 'boolean')} THEN 'True' ELSE 'False' END "
            f"WHEN {kk} = 'null' THEN NULL WHEN {kk} IS NOT NULL THEN to_json({v}) END")


def as_string(v: str, k: str | None = None) -> Column:
    return expr(as_string_sql(v, k))


# -- numbers --------------------------------------------------------------------

def truncate_decimal_text_sql(t: str) -> str:
    """Decimal text truncated toward zero to a whole number; NULL otherwise.
    Works on the digits, so it is exact at any length: '3.7' is 3, '-2.5' is -2."""
    whole = f"regexp_extract({t}, {_raw(r'^\s*([+-]?[0-9]*)')}, 1)"
    return (f"CASE WHEN {t} RLIKE {_raw(_DECIMAL_TEXT)} THEN "
            f"try_cast(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS BIGINT) END")


def truncate_decimal_text(t: str) -> Column:
    return expr(truncate_decimal_text_sql(t))


def as_long_sql(v: str, k: str | None = None) -> str:
    """Whole number: integers as is, fractions and decimal text truncated
    toward zero, booleans 1 and 0; ``''``, exponent text and other text NULL."""
    kk = _k(v, k)
    return (f"CASE WHEN {kk} = 'integer' THEN {_get(v, 'bigint')} "
            f"WHEN {kk} = 'decimal' THEN {truncate_decimal_text_sql(_get(v, 'string'))} "
            f"WHEN {kk} = 'double' THEN try_cast({_get(v, 'double')} AS BIGINT) "
            f"WHEN {kk} = 'boolean' THEN CASE WHEN {_get(v, 'boolean')} THEN 1L ELSE 0L END "
            f"WHEN {kk} = 'string' THEN {truncate_decimal_text_sql(_get(v, 'string'))} END")


def as_long(v: str, k: str | None = None) -> Column:
    return expr(as_long_sql(v, k))


def as_double_sql(v: str, k: str | None = None) -> str:
    """A JSON number, or text holding a decimal number with optional exponent."""
    kk = _k(v, k)
    t = _get(v, "string")
    return (f"CASE WHEN {kk} IN ('integer', 'decimal', 'double') THEN {_get(v, 'double')} "
            f"WHEN {kk} = 'string' AND {t} RLIKE {_raw(_NUMBER_TEXT)} THEN try_cast(trim({t}) AS DOUBLE) END")


def as_double(v: str, k: str | None = None) -> Column:
    return expr(as_double_sql(v, k))


def as_integer_only_sql(v: str, k: str | None = None) -> str:
    """A JSON integer or integer text as bigint; anything else NULL."""
    kk = _k(v, k)
    t = _get(v, "string")
    return (f"CASE WHEN {kk} = 'integer' THEN {_get(v, 'bigint')} "
            f"WHEN {kk} = 'string' AND {t} RLIKE {_raw(_INT_TEXT)} THEN try_cast(trim({t}) AS BIGINT) END")


def as_integer_only(v: str, k: str | None = None) -> Column:
    return expr(as_integer_only_sql(v, k))


# -- booleans -------------------------------------------------------------------

def text_as_boolean_sql(t: str) -> str:
    """Boolean from text: word forms, ``''`` is false, other text is true."""
    w = f"lower(trim({t}))"
    return (f"CASE WHEN {t} IS NULL THEN CAST(NULL AS BOOLEAN) WHEN {w} IN ({_words(TRUE_WORDS)}) THEN true "
            f"WHEN {w} IN ({_words(FALSE_WORDS)}, '') THEN false ELSE true END")


def text_as_boolean(t: str) -> Column:
    return expr(text_as_boolean_sql(t))


def as_boolean_sql(v: str, k: str | None = None) -> str:
    """Boolean from any value: JSON booleans, word forms, numbers by non-zero."""
    kk = _k(v, k)
    return (f"CASE WHEN {kk} = 'boolean' THEN {_get(v, 'boolean')} "
            f"WHEN {kk} = 'string' THEN {text_as_boolean_sql(_get(v, 'string'))} "
            f"WHEN {kk} IN ('integer', 'decimal', 'double') THEN {_get(v, 'double')} <> 0 END")


def as_boolean(v: str, k: str | None = None) -> Column:
    return expr(as_boolean_sql(v, k))


def json_boolean(v: str, k: str | None = None) -> Column:
    """A JSON boolean; anything else NULL."""
    return expr(f"CASE WHEN {_k(v, k)} = 'boolean' THEN {_get(v, 'boolean')} END")


# -- times ----------------------------------------------------------------------

def iso_timestamp_sql(t: str) -> str:
    """ISO-8601 text with ``Z`` or an offset as a UTC timestamp (microseconds kept)."""
    return f"CASE WHEN trim({t}) RLIKE {_raw(_ISO_ZONED)} THEN try_to_timestamp(trim({t})) END"


def iso_timestamp(t: str) -> Column:
    return expr(iso_timestamp_sql(t))


def timestamp_text_utc_sql(t: str) -> str:
    """ISO text with or without zone (UTC assumed), with ``T`` or a space."""
    return (f"CASE WHEN trim({t}) RLIKE {_raw(_ISO_ANY)} "
            f"THEN try_to_timestamp(replace(trim({t}), ' ', 'T')) END")


def slash_or_dash_utc_sql(t: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss`` taken as UTC."""
    tt = f"trim({t})"
    return (f"coalesce(CASE WHEN {tt} RLIKE {_raw(r'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')} "
            f"THEN try_to_timestamp({tt}, 'yyyy-MM-dd HH:mm:ss') END, "
            f"CASE WHEN {tt} RLIKE {_raw(r'^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$')} "
            f"THEN try_to_timestamp({tt}, 'yyyy/MM/dd HH:mm:ss') END)")


def epoch_seconds_to_ts_sql(d: str) -> str:
    """Epoch seconds (any numeric type) to a timestamp, kept to the microsecond."""
    return f"timestamp_micros(try_cast(try_cast({d} AS DECIMAL(38,6)) * 1000000 AS BIGINT))"


def _number_sql(v: str, kk: str) -> str:
    t = _get(v, "string")
    return (f"CASE WHEN {kk} IN ('integer', 'decimal', 'double') THEN {_get(v, 'decimal(38,6)')} "
            f"WHEN {kk} = 'string' AND {t} RLIKE {_raw(_NUMBER_TEXT)} THEN try_cast(trim({t}) AS DECIMAL(38,6)) END")


def as_timestamp_sql(v: str, k: str | None = None) -> str:
    """Timestamp from a JSON number (epoch seconds) or text (ISO with zone,
    or dash/slash date and time as UTC).  Numeric text is NULL."""
    kk = _k(v, k)
    t = _get(v, "string")
    return (f"CASE WHEN {kk} IN ('integer', 'decimal', 'double') THEN {epoch_seconds_to_ts_sql(_get(v, 'decimal(38,6)'))} "
            f"WHEN {kk} = 'string' THEN coalesce({iso_timestamp_sql(t)}, {slash_or_dash_utc_sql(t)}) END")


def as_timestamp(v: str, k: str | None = None) -> Column:
    return expr(as_timestamp_sql(v, k))


def epoch_number_to_ts_sql(v: str, k: str | None = None) -> str:
    """Epoch seconds given as a JSON number or numeric text; NULL otherwise."""
    return epoch_seconds_to_ts_sql(_number_sql(v, _k(v, k)))


def epoch_number_to_ts(v: str, k: str | None = None) -> Column:
    return expr(epoch_number_to_ts_sql(v, k))


def lenient_instant_sql(v: str, k: str | None = None) -> str:
    """A point in time in any of five forms: ISO text with a zone; ISO text
    without a zone or ``yyyy-MM-dd HH:mm:ss`` as UTC; a number or numeric
    text, epoch milliseconds above 10^11 and epoch seconds otherwise."""
    kk = _k(v, k)
    num = _number_sql(v, kk)
    return (f"CASE WHEN ({num}) IS NOT NULL THEN CASE WHEN ({num}) > 100000000000 "
            f"THEN {epoch_seconds_to_ts_sql(f'({num}) / 1000')} ELSE {epoch_seconds_to_ts_sql(num)} END "
            f"WHEN {kk} = 'string' THEN {timestamp_text_utc_sql(_get(v, 'string'))} END")


def lenient_instant(v: str, k: str | None = None) -> Column:
    return expr(lenient_instant_sql(v, k))


def text_as_date_sql(t: str) -> str:
    """Date from text in four layouts, then the date part of ISO text."""
    tt = f"trim({t})"
    tries = [f"CASE WHEN {tt} RLIKE {_raw(rx)} THEN try_to_date({tt}, '{fmt}') END" for fmt, rx in DATE_LAYOUTS]
    iso = f"CASE WHEN {tt} RLIKE {_raw(r'^\d{4}-\d{2}-\d{2}[T ]')} THEN try_to_date(substring({tt}, 1, 10), 'yyyy-MM-dd') END"
    return f"coalesce({', '.join(tries)}, {iso})"


def as_date(v: str, k: str | None = None) -> Column:
    return expr(f"CASE WHEN {_k(v, k)} = 'string' THEN {text_as_date_sql(_get(v, 'string'))} END")


# -- bytes ----------------------------------------------------------------------

def text_as_binary_sql(t: str, encoding: str | None = None) -> str:
    """Bytes from text: padded base64, else even-length hex, else UTF-8;
    ``encoding`` may force ``base64``, ``hex`` or ``utf-8``."""
    b64 = (f"CASE WHEN length({t}) > 0 AND {t} RLIKE "
           f"{_raw(r'^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')} THEN try_to_binary({t}, 'base64') END")
    hexed = f"CASE WHEN {t} RLIKE {_raw(r'^([0-9A-Fa-f]{2})+$')} THEN try_to_binary({t}, 'hex') END"
    utf8 = f"encode({t}, 'UTF-8')"
    return {"base64": b64, "hex": hexed, "utf-8": utf8, "utf8": utf8}.get(encoding, f"coalesce({b64}, {hexed}, {utf8})")


def as_binary(v: str, encoding: str | None = None, k: str | None = None) -> Column:
    """Bytes from text, from a list of integers 0..255, or from the UTF-8 of
    any other value's text."""
    kk = _k(v, k)
    ints = _get(v, "array<int>")
    return expr(
        f"CASE WHEN {kk} = 'string' THEN {text_as_binary_sql(_get(v, 'string'), encoding)} "
        f"WHEN {kk} = 'array' AND forall({ints}, x -> x BETWEEN 0 AND 255) "
        f"THEN unhex(array_join(transform({ints}, x -> lpad(hex(x), 2, '0')), '')) "
        f"WHEN {kk} = 'null' THEN CAST(NULL AS BINARY) WHEN {kk} IS NOT NULL THEN encode({as_string_sql(v, kk)}, 'UTF-8') END")


def epoch_seconds_of(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp; 0 when NULL."""
    return F.coalesce(F.unix_seconds(ts), F.lit(0).cast("bigint"))


def epoch_millis_of(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp; 0 when NULL."""
    return F.coalesce(F.unix_millis(ts), F.lit(0).cast("bigint"))
