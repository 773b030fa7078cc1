"""Extracts the main text of web pages and removes what a site repeats.

A page is parsed once into blocks of text. Elements that are never part of an
article (menus, forms, adverts, ...) are left out by their tag, role or class,
and where a page marks its article, only that counts. What remains may still
hold parts of the site's template: every container's subtree is hashed, Spark
counts on how many different pages of a host each hash occurs, and subtrees that
recur on a large share of them are deleted. Paragraphs and headings are never
template parts on their own, and copies of one page count once. Articles that
come again with another title or date stay as well: a subtree with most of a
page's text is never deleted from it, and subtrees are only taken for template
where pages have at least as much text besides them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices
from tablesync.llm.storage import new_folder, written

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose subtrees can be parts of a site's template.
CONTAINERS = set("center details div dl figure ol section table ul".split())
LEFT_OUT = set("aside button footer form head iframe nav noscript object script select style svg template textarea title".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Classes and ids of what isn't the article, as whole names.
MARKS = set(
    "ad ads advert advertisement adverts ad-banner ad-container ad-slot adsbygoogle alert banner breadcrumb breadcrumbs comment comments comment-list "
    "comments-area consent cookie cookies cookie-banner cookie-consent cookie-notice disqus disqus_thread footer gdpr header main-menu main-nav menu "
    "modal nav navbar navigation newsletter newsletter-signup notice page-footer page-header pagination popup promo related related-articles "
    "related-posts respond share share-buttons sharing sidebar site-footer site-header site-nav social social-share sponsor sponsored subscribe".split()
)


class PageParser(HTMLParser):
    """Collects a page's blocks of text with the containers around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, left out, rank, container number or -1, hash of the subtree so far, marked elements up to this one, marked itself.
        self.open: list[list] = []
        self.blocks: list[tuple[int, int, str, tuple[int, ...]]] = []
        self.hashes: list[int] = []
        self.text: list[str] = []
        self.outer: list[list[str]] = []  # the text around each open inline element that is marked

    def _break(self) -> None:
        """Ends the current block, which belongs to the innermost element that isn't left out."""
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            around = [e for e in self.open if not e[1]]
            if around:
                around[-1][4] = xxhash.xxh3_64_intdigest(text, around[-1][4])
            rank, marks = (around[-1][2], around[-1][5]) if around else (0, 0)
            self.blocks.append((rank, marks, text, tuple(e[3] for e in around if e[3] >= 0)))

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            aside = self.open[-1][6] and self.open[-1][0] not in BLOCKS
            if aside or self.open[-1][0] in BLOCKS:
                self._break()
            if aside:
                self.text = self.outer.pop()
            tag, out, _, number, value, _, marked = self.open.pop()
            if number >= 0:
                self.hashes[number] = value - 2**63
            if self.open and not out and not marked:  # an advert in it doesn't change what surrounds it
                self.open[-1][4] = xxhash.xxh3_64_intdigest(f"{tag}{value}", self.open[-1][4])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._break()
            for depth in range(len(self.open) - 1, -1, -1):  # a block ends an open paragraph
                if self.open[depth][0] == "p":
                    self._close(depth)
                    break
                if self.open[depth][0] in BLOCKS:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        values = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        _, out, rank, _, _, marks, _ = self.open[-1] if self.open else ("", False, 0, -1, 0, 0, False)
        out = out or tag in LEFT_OUT or values.get("role") in ROLES or any(k == "hidden" for k, _ in attrs) or (tag == "header" and rank < 3)
        marked = bool(values) and not MARKS.isdisjoint(f"{values.get('class', '')} {values.get('id', '')}".split())
        rank = max(rank, 3 if tag == "article" else 2 if tag == "main" or values.get("role") == "main" else 0)
        number = -1
        if tag in CONTAINERS and not out:
            number = len(self.hashes)
            self.hashes.append(0)
        if marked and tag not in BLOCKS:  # the text around it goes on behind it
            self.outer.append(self.text)
            self.text = []
        self.open.append([tag, out, rank, number, 0, marks + marked, marked])

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return
            if tag not in BLOCKS and self.open[depth][0] in BLOCKS:
                return  # an inline end tag doesn't end the block around it

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)

    def page(self, html: str) -> list[dict]:
        """The blocks of the article, or of all the page where none is marked,
        with the subtrees around each that hold at most half of the text.

        Marked elements are left out, but not one that holds the article: where less
        than a tenth of the text lies outside of them, their outermost layer counts
        as part of the page, and so on.
        """
        self.feed(html)
        self.close()
        self._break()
        self._close(0)
        total, layers, layer = sum(len(text) for _, _, text, _ in self.blocks), Counter(), 0
        for _, marks, text, _ in self.blocks:
            layers[marks] += len(text)
        while 10 * sum(n for marks, n in layers.items() if marks <= layer) < total:
            layer += 1
        found = [b for b in self.blocks if b[1] <= layer]
        best = max((rank for rank, *_ in found), default=0)
        blocks = [(text, [self.hashes[n] for n in around]) for rank, _, text, around in found if rank == best]
        total, held = sum(len(text) for text, _ in blocks), Counter()
        for text, inside in blocks:
            for part in set(inside):
                held[part] += len(text)
        return [{"text": text, "inside": [part for part in inside if 2 * held[part] <= total]} for text, inside in blocks]


_BLOCKS = pa.list_(pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int64()))]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "html")):
        pages = [PageParser().page(h or "") for h in batch["html"].to_pylist()]
        content = [xxhash.xxh3_64_intdigest("\n".join(b["text"] for b in page)) - 2**63 for page in pages]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], batch["host"], pa.array(content), pa.array(pages, _BLOCKS)],
            ["page_id", "url", "host", "content", "blocks"],
        )


def main_text(pages: DataFrame, recurring: int = 10, percent: int = 10) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``,
    ``url``, ``html``): the blocks of its article, one per line.

    A container that stands on at least ``recurring`` different pages of a host,
    and on ``percent`` of them all, is part of the site's template and goes.
    Pages without a host form one site.
    Null or empty pages, and pages without an article's text, have an empty text.
    """
    folder = new_folder(pages.sparkSession, "web-text")
    named = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.expr("coalesce(lower(try_parse_url(url, 'HOST')), '')").alias("host"), "html"
    )
    schema = "page_id long, url string, host string, content long, blocks array<struct<text: string, inside: array<long>>>"
    parsed = written(named.mapInArrow(_parse, schema), f"{folder}/parsed")
    parts = parsed.select("host", "content", F.explode(F.expr("array_distinct(flatten(blocks.inside))")).alias("part")).distinct()
    kept = "filter(blocks, b -> gone IS NULL OR NOT coalesce(arrays_overlap(b.inside, gone), false))"
    size = "aggregate({}, 0L, (n, b) -> n + length(b.text))"

    def on_pages(template: DataFrame) -> DataFrame:
        return parts.join(template, ["host", "part"]).groupBy("host", "content").agg(F.collect_set("part").alias("gone"))

    sites = written(parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("pages")), f"{folder}/sites")
    counts = written(parts.groupBy("host", "part").count().where(F.col("count") >= recurring), f"{folder}/counts")
    often = counts.join(sites, "host").where(F.expr(f"100 * count >= {percent} * pages")).select("host", "part")
    # Where most of a page recurs, it is a copy of others, and shows nothing about the template.
    own = parsed.join(written(on_pages(often), f"{folder}/recurring"), ["host", "content"]).where(
        F.expr(f"2 * {size.format(kept)} >= {size.format('blocks')}")
    )
    template = written(
        own.select("host", "content", F.explode("gone").alias("part")).distinct().groupBy("host", "part").count()
        .where(F.col("count") >= recurring).select("host", "part"),
        f"{folder}/template",
    )
    hits = written(on_pages(template), f"{folder}/hits")
    return parsed.join(hits, ["host", "content"], "left").select(
        "page_id", "url", F.expr(f"array_join(transform({kept}, b -> b.text), '\n')").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def main_text_at(spark: SparkSession, base: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return main_text(spark.read.parquet(f"{base}/pages.parquet"))
