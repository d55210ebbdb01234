"""Main text of web pages.

Markup settles most of a page: what lies in an article is its text, and menus,
footers, forms and the like are not. Pages without an article leave blocks that
no tag explains. For these every run of eight words is counted over all pages of
the host: runs that several pages share are the host's boilerplate and go; the
words unique to a page stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.components import components, stored
from shelfwatch.llm.texts import describe_texts
from shelfwatch.sources.tables import table_path

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
CLUTTER_TAGS = frozenset("head script style noscript template nav footer aside button select textarea iframe svg object menu dialog".split())
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr main menu nav ol p pre section table ul""".split())
#: Words in a class, id or role that mark a block as clutter wherever it stands. Such a block, like a form, can also
#: be the frame of the whole page, so an article or main element inside it counts.
CLUTTER_NAMES = frozenset("""ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice popup modal
    sidebar comment comments disqus menu navbar navigation breadcrumb breadcrumbs footer newsletter subscribe social share
    related complementary contentinfo""".split())
REPEATED_WORDS = 8
#: A page with this share of its words in one other page is a copy of it.
COPIED_PERCENT = 80


class PageReader(HTMLParser):
    """Collects the text of a page by region; ``\\0`` stands between blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # A region is its kind and the number of blocks around it that look like clutter.
        self.open: list[tuple[str, tuple[str, int]]] = []
        self.regions: dict[tuple[str, int], list[str]] = {("open", 0): []}

    def _region(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, int]:
        around, frames = self.open[-1][1] if self.open else ("open", 0)
        named = dict(attrs)
        names = [re.findall(r"[a-z]+", name) for k in ("class", "id", "role") for name in (named.get(k) or "").lower().split()]
        # In running text a clutter word can be part of a name by chance: there the whole name of a block must be clutter.
        inside = around in ("article", "main")
        cluttered = any((all if inside else any)(w in CLUTTER_NAMES for w in words) for words in names if words) and not (inside and tag in INLINE)
        if around == "clutter" or tag in CLUTTER_TAGS or (tag == "header" and around in ("open", "frame")):
            return "clutter", frames
        main = tag == "main" or named.get("role") == "main"
        if tag == "form" or tag not in ("html", "body", "article") and not main and cluttered:
            return "frame", frames + 1
        if tag == "article" or around == "article":
            return "article", frames
        return "main" if main else around, frames

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._write("\0")
            if self.open and (self.open[-1][0] == "p" and tag in ENDS_PARAGRAPH or self.open[-1][0] == tag == "li"):
                self.open.pop()
        region = self._region(tag, attrs)
        if region[0] in ("article", "main"):
            self.regions.setdefault(region, [])
        if tag not in VOID:
            self.open.append((tag, region))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._write("\0")
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                del self.open[place:]
                break

    def handle_data(self, data: str) -> None:
        self._write(data.replace("\0", " "))

    def _write(self, text: str) -> None:
        region = self.open[-1][1] if self.open else ("open", 0)
        if region in self.regions:
            self.regions[region].append(text)


def read_page(html: str) -> tuple[str | None, list[str]]:
    """The text of the page's article, or None if it has none, and its blocks outside of any named region.

    The article with the fewest clutter-like blocks around it counts: deeper ones are comments or teasers. A main
    element counts without an article, or if its only articles lie in such blocks and have less text than itself.
    """
    reader = PageReader()
    reader.feed(html)
    reader.close()
    blocks = {region: [b for b in (" ".join(b.split()) for b in "".join(parts).split("\0")) if b]
              for region, parts in reader.regions.items()}
    texts = {region: " ".join(found) for region, found in blocks.items() if region[0] != "open"}
    best = [min((frames, text) for (kind, frames), text in texts.items() if kind == wanted and text)
            for wanted in ("article", "main") if any(kind == wanted and text for (kind, _), text in texts.items())]
    if len(best) == 2 and best[0][0] > best[1][0]:
        best.sort(key=lambda found: -len(found[1]))
    return best[0][1] if best else "" if texts else None, blocks["open", 0]


def _copies(held: DataFrame, pages: DataFrame) -> DataFrame:
    """(page_key, copy): pages that copy one another have the same ``copy``; pages that copy none are left out.

    ``held`` has the repeated runs of every page (page_key, at, run) with the first and last page that hold them.
    A page is compared with those pages only, and joined to the one that holds most of it, so a short page full of
    boilerplate does not link all others.
    """
    pairs = held.select("page_key", F.explode(F.array("first", "last")).alias("other")).where("page_key <> other").distinct()
    others = held.select(F.col("page_key").alias("other"), "run").distinct()
    common = (held.select("page_key", "at", "run").join(pairs, "page_key").join(others, ["other", "run"])
              .groupBy("page_key", "other").agg(F.sort_array(F.collect_list("at")).alias("starts")))
    # A run adds the words up to the next one, at most its own length.
    words = F.aggregate("starts", F.struct(F.lit(0).alias("words"), F.lit(-REPEATED_WORDS).alias("at")), lambda s, at: F.struct(
        (s["words"] + F.least(F.lit(REPEATED_WORDS), at - s["at"])).alias("words"), at.alias("at")), lambda s: s["words"])
    best = (common.select("page_key", "other", words.alias("common")).join(pages.select("page_key", F.size("words").alias("n")), "page_key")
            .where(F.col("common") * 100 >= F.col("n") * COPIED_PERCENT)
            .groupBy("page_key").agg(F.min(F.struct(-F.col("common"), "other")).alias("best")))
    return components(best.select(F.col("page_key").alias("a"), F.col("best.other").alias("b"))).select(
        F.col("id").alias("page_key"), F.col("component").alias("copy"))


def _unique_runs(blocks: DataFrame) -> DataFrame:
    """(page_key, text) for rows of (host, page_key, blocks): the words no other page of the host repeats.

    Every run of ``REPEATED_WORDS`` words is counted over all pages of its host, however many those are. Pages that
    copy one another, exactly or nearly, count once and so keep their text; what they share with other pages goes. A
    page of nothing but repeated words keeps them.
    """
    pages = blocks.select("host", "page_key", F.split(F.array_join("blocks", " \0 "), " ").alias("words"))
    last = F.size("words") - REPEATED_WORDS
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                           lambda at: F.xxhash64(F.slice("words", at + 1, REPEATED_WORDS))))
    runs = stored(pages.select("host", "page_key", F.posexplode(hashes).alias("at", "run")), "runs")
    repeated = (runs.groupBy("host", "run").agg(F.min("page_key").alias("first"), F.max("page_key").alias("last"))
                .where("first <> last"))
    held = stored(runs.join(repeated, ["host", "run"]), "repeated-runs")
    copy = F.coalesce("copy", "page_key")
    boilerplate = (held.join(_copies(held, pages), "page_key", "left").groupBy("host", "run")
                   .agg(F.min(copy).alias("first"), F.max(copy).alias("last")).where("first <> last").select("host", "run"))
    gone = held.join(boilerplate, ["host", "run"]).groupBy("page_key").agg(F.collect_list("at").alias("starts"))

    def unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for words, starts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cut = {at + i for at in starts or () for i in range(REPEATED_WORDS)}
                kept = words if len(cut) == len(words) else [w for i, w in enumerate(words) if i not in cut]
                texts.append(" ".join(w for w in kept if w != "\0"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_key", "text"])

    return pages.join(gone, "page_key", "left").select("page_key", "words", "starts").mapInArrow(unique, "page_key long, text string")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html, any other columns).

    Character references are decoded, white space is one space, and blocks are joined by one space. A null or
    empty page, and one of nothing but clutter, has an empty text. Pages without a url form one host.
    """
    key = F.xxhash64("page_id", "url", "html").alias("page_key")
    read = stored(describe_texts(pages.select("page_id", "url", key, "html"), "article string, blocks array<string>", read_page), "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    open_pages = read.where(F.size("blocks") > 0).select(
        host.alias("host"), "page_key", "article", "blocks")
    asked = open_pages.where("article is null").select("host").distinct()
    runs = _unique_runs(open_pages.join(asked, "host", "left_semi").dropDuplicates(["page_key"]).drop("article"))
    # Only pages without an article are shuffled to meet their words.
    settled = read.where("article is not null").select("page_id", "url", F.col("article").alias("text"))
    others = read.where("article is null").select("page_id", "url", "page_key").join(runs, "page_key", "left").select(
        "page_id", "url", F.coalesce("text", F.lit("")).alias("text"))
    return settled.unionByName(others).withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
