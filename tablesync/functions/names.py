"""Table names from parameters: slugs and name templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slugify(text: Column) -> Column:
    """Lower-case, every run outside ``a-z0-9`` becomes ``_``, ``_`` trimmed
    from both ends.  No transliteration: accented letters are outside."""
    return F.btrim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", "_"), F.lit("_"))


def render_template(template: Column, options: Column) -> Column:
    """Fill ``{p}`` with ``options[p]`` and ``{p_slug}`` with its slug.

    Placeholders whose option is absent (or NULL) stay as written, and what an
    option puts in is not filled again.
    """
    values = F.map_filter(F.coalesce(options, F.create_map().cast("map<string,string>")), lambda _, v: v.isNotNull())
    holder = r"\{[^{}]*\}"
    # The text before each placeholder, and the placeholders; the last text has none behind it.
    texts, holders = F.split(template, holder), F.regexp_extract_all(template, F.lit(f"({holder})"))

    def filled(p: Column) -> Column:
        name = F.substring(p, F.lit(2), F.length(p) - 2)
        base = F.regexp_replace(name, "_slug$", "")
        slug = F.when(name != base, slugify(F.try_element_at(values, base)))
        return F.coalesce(slug, F.try_element_at(values, name), p)

    return F.array_join(F.zip_with(texts, F.transform(holders, filled), lambda t, h: F.concat(t, F.coalesce(h, F.lit("")))), "")
