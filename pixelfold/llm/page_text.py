"""Main text of web pages, found through the template that the pages of a host share.

Elements are told apart by their path: tags with classes and ids from the root. Paths that occur
equally often on each page of a host form an equivalence class; they come from the same template. A
class is valid if its elements occur once per page, so that they nest. In each valid class the
innermost element that still holds most of the text outside menus, notices and the like is the slot
of the article. A page's text is what stands in the innermost such slot that it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.common import saved, table
from pixelfold.llm.url_filter import host_of
from pixelfold.session import arrow_map

#: Share of the text that the article's slot holds on the pages that have it.
MOST = 0.8
SALTS = 16
#: Paths that can be a slot: containers that stand in no article, and in no ``main`` unless they are one.
SLOT = r"^(?!.*/article[^/]*/)(?:.*/(?:article|main)|(?!.*/main[^/]*/).*/(?:body|div|section|td))(?:\[[^/]*)?$"
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style head title template noscript iframe svg object select textarea button form nav header footer aside menu dialog".split())
#: Names in classes and ids of what surrounds an article.
AROUND = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?"
    r"|header|footer|sidebar|related|share|social|comments?|disqus|login|search)(?:$|[\s_-])"
)
#: Opening one of these ends an open paragraph or an open element of its own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Blocks(HTMLParser):
    """Collects blocks of text with the path of the element around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []
        self.text: list[str] = []
        self.blocks: list[tuple[str, str]] = []
        self.times: dict[str, int] = {}

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.open[-1][1] if self.open else "", text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag == "br":
            return
        self.end_block()
        if tag in VOID:
            return
        ends = CLOSES.get(tag, set()) | {"p"}
        while self.open and self.open[-1][0] in ends:
            self.open.pop()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).replace("/", ":")
        above, hidden = (self.open[-1][1], self.open[-1][2]) if self.open else ("", False)
        hidden = hidden or tag in HIDDEN and not (tag == "header" and "/article" in above) or bool(tag not in ("html", "body", "article", "main") and AROUND.search(names))
        path = f"{above}/{tag}" + (f"[{names}]" if names else "")
        self.open.append((tag, path, hidden))
        if not hidden:
            self.times[path] = self.times.get(path, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        if any(t == tag for t, *_ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def page_blocks(html: str | None) -> tuple[list[tuple[str, str]], list[tuple[str, int, int]]]:
    """``(path, text)`` of every visible block, and ``(path, times, characters inside)`` of every element
    that can hold the article."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    inside = dict.fromkeys(parser.times, 0)
    for path, text in parser.blocks:
        while path:
            inside[path] += len(text)
            path = path.rpartition("/")[0]
            while path and path not in inside:
                path = path.rpartition("/")[0]
    return parser.blocks, [(p, parser.times[p], n) for p, n in inside.items() if n]


BLOCK = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
ELEMENT = pa.list_(pa.struct([("path", pa.string()), ("times", pa.int64()), ("chars", pa.int64())]))
PARSED = "page_id long, url string, blocks array<struct<path: string, text: string>>, elements array<struct<path: string, times: long, chars: long>>"
PARSED_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("blocks", BLOCK), ("elements", ELEMENT)])


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = []
            for row in batch.slice(start, 64).to_pylist():
                blocks, elements = page_blocks(row["html"])
                rows.append({
                    "page_id": row["page_id"], "url": row["url"], "blocks": [{"path": p, "text": t} for p, t in blocks],
                    "elements": [{"path": p, "times": n, "chars": c} for p, n, c in elements],
                })
            yield pa.RecordBatch.from_pylist(rows, PARSED_ARROW)


def article_slots(pages: DataFrame) -> DataFrame:
    """``host, slots``: the path of the article's slot in each of the host's valid classes."""
    total = F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + F.char_length(b["text"]))
    found = pages.select("host", "page_id", total.alias("total"), F.explode("elements").alias("e")).select("host", "page_id", "total", "e.*")
    paths = found.groupBy("host", "path").agg(
        F.sum(F.xxhash64("page_id", "times").cast("decimal(38,0)")).alias("vector"), F.max("times").alias("times"), F.sum("chars").alias("chars"), F.sum("total").alias("total")
    )
    valid = paths.filter(F.col("path").rlike(SLOT) & (F.col("times") == 1) & (F.col("chars") >= MOST * F.col("total")))
    innermost = valid.groupBy("host", "vector").agg(F.max_by("path", F.struct(F.char_length("path"), "path")).alias("path"))
    return innermost.groupBy("host").agg(F.collect_set("path").alias("slots"))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``.

    Blocks are joined by a line feed. A page without visible text, or a null html, has an empty text.
    Pages whose URL has no host share one template.
    """
    parsed = saved(arrow_map(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html"), parse_pages, PARSED), "page-text")
    parsed = parsed.withColumn("host", host_of(F.col("url")))
    # Once written, the slots have a known size. Few enough are sent to the pages, which then need no shuffle.
    slots = saved(article_slots(parsed), "page-text")
    slots = slots.select("host", "slots", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    rows = parsed.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS))).join(slots, ["host", "salt"], "left")
    here = F.array_intersect(F.coalesce("slots", F.array().cast("array<string>")), F.transform("elements", lambda e: e["path"]))
    slot = F.coalesce(F.array_max(F.transform(here, lambda p: F.struct(F.char_length(p).alias("n"), p.alias("path"))))["path"], F.lit(""))
    rows = rows.select("page_id", "url", "blocks", slot.alias("slot"))
    inside = F.filter("blocks", lambda b: (b["path"] == F.col("slot")) | F.startswith(b["path"], F.concat("slot", F.lit("/"))) | (F.col("slot") == ""))
    return rows.select("page_id", "url", F.array_join(F.transform(inside, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
