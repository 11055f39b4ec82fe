"""Extract the article of web pages by the consensus of their hosts.

The pages of a host share templates. Each page votes for the container that
holds most of its text outside menus, adverts and the like. Containers are
named by the tags and classes on the way to them, with digits left out, so the
same place has the same name on every page. Spark counts the votes of each
host, and then every page is read again at the place that won, even where the
article is too short to win on its own page.

The place that won may hold only a part of the article, so the text around it
belongs to the article too: as far as an enclosing article or main element
reaches, or else the whole page. Left out of it are the containers whose text
comes back beside other articles of the host, as mastheads and link lists do.
"""

from __future__ import annotations

import hashlib
import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from microtab.llm.corpus import save_table
from microtab.sources.tables import read_table

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
CLASSES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup, and elements that hold no text to read.
RAW = frozenset("script style textarea title noscript template iframe svg select button".split())
#: Elements that a place in the page is named by.
CONTAINERS = frozenset("body main article section div aside nav header footer form ul ol dl table tr td th figure details dialog menu".split())
#: Elements that end a block of text besides the containers.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre hr address figcaption caption summary legend fieldset".split())
#: Elements and words in class, id or role that mark what is not the article.
ASIDE = frozenset("nav aside footer menu dialog".split())
#: Elements that a page has around or beside its article; a form that holds one is the page itself, and so is one with
#: several paragraphs and most of the text.
SECTIONS = frozenset("main article nav header footer aside".split())
PAGE_PARAGRAPHS = 3
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
    "comment comments respond disqus cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login share sharing "
    "social related recommended widget pagination complementary contentinfo search toolbar".split())
#: First or last parts of a class name that tell of the layout around an element, as in no-sidebar and comments-open.
STATES = frozenset("no not has with without open closed enabled disabled".split())
#: Share of a page's text that a container needs for the page's vote.
MAJORITY = 0.6
#: What a letter counts in the vote for each container around it that is named like an aside.
DOUBT = 1 / 8
#: Share of a host's pages from which on a container of recurring text is listed once for the host, which bounds that
#: list. Rarer ones are listed for each page that has them.
COMMON = 0.01


@dataclass(frozen=True)
class Block:
    """Text and the labels of the containers around it; a label ends in ! if its class names an aside."""

    path: str
    text: str


def _label(name: str, attributes: str, in_article: bool) -> str:
    words = " ".join(a or b or c for a, b, c in CLASSES.findall(attributes)).lower().split()
    parts = [[part for part in re.split(r"[^a-z]+", word) if part] for word in words]
    aside = any(not ASIDE_WORDS.isdisjoint(p) and STATES.isdisjoint((p[0], p[-1])) for p in parts)
    # An article within an article is often a comment.
    exempt = name in ("body", "main") or name == "article" and not in_article
    return ".".join([name, *sorted({x for p in parts for x in p})]) + "!" * (aside and not exempt)


@dataclass
class Form:
    """What a form holds, which tells one to fill in from one that some site frameworks wrap around the whole page."""

    sections: int = 0
    paragraphs: int = 0
    size: int = 0

    def is_page(self, page_size: int) -> bool:
        return self.sections > 0 or self.paragraphs >= PAGE_PARAGRAPHS and self.size >= MAJORITY * page_size


def blocks_of(page: str | None) -> list[Block]:
    """Blocks of readable text in page order, each with the path of its container."""
    page, out, pieces = page or "", [], []
    stack: list[tuple[str, str, bool, Form | None]] = []  # element, path, whether text in it is skipped, and the form around it

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text and not (stack and stack[-1][2]):
            out.append((Block(stack[-1][1] if stack else "", text), form := stack[-1][3] if stack else None))
            if form:
                form.size += len(text)

    at = 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        pieces.append(page[at:tag.start()] if tag else page[at:])
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in RAW or name == "head":
            closed = name == "svg" and (tag["attributes"] or "").endswith("/")
            if not tag["end"] and name != "head" and not closed:
                close = re.compile(f"</{name}", re.I).search(page, at)
                at = page.find(">", close.end()) + 1 or len(page) if close else len(page)
        elif name == "br":
            pieces.append(" ")
        elif name in CONTAINERS:
            end_block()
            if tag["end"]:
                while any(name == x[0] for x in stack) and stack.pop()[0] != name:
                    pass
            else:
                around = {x[0] for x in stack}
                label = _label(name, tag["attributes"], "article" in around)
                aside = name in ASIDE or name == "header" and around.isdisjoint(("article", "main"))
                path, skipped, form = (f"{stack[-1][1]}>{label}", *stack[-1][2:]) if stack else (label, False, None)
                if form and name in SECTIONS:
                    form.sections += 1
                if name == "form":
                    form = form or Form()
                stack.append((name, path, name != "body" and (skipped or aside), form))
        elif name in BLOCKS:
            end_block()
            if name == "p" and not tag["end"] and stack and stack[-1][3]:
                stack[-1][3].paragraphs += 1
    end_block()
    size = sum(len(block.text) for block, _ in out)
    return [block for block, form in out if form is None or form.is_page(size)]


def _inside(path: str, place: str) -> bool:
    return path == place or path.startswith(place + ">")


def _places(path: str) -> list[str]:
    """The containers on the way to ``path``, outermost first."""
    steps = path.split(">")
    return [">".join(steps[:i + 1]) for i in range(len(steps))]


def best_place(blocks: list[Block]) -> str | None:
    """The innermost container with most of the text, where text in what is named like an aside counts less."""
    sizes: dict[str, float] = {}
    for block in blocks:
        for place in _places(block.path):
            sizes[place] = sizes.get(place, 0) + len(block.text) * DOUBT ** block.path.count("!")
    enough = MAJORITY * sum(len(b.text) * DOUBT ** b.path.count("!") for b in blocks)
    return max((p for p, n in sizes.items() if n >= enough), key=lambda p: (p.count(">"), sizes[p], p), default=None)


def _is_aside(path: str, place: str) -> bool:
    """Whether ``path`` lies in a container that is named like an aside and does not hold the article's ``place``."""
    return "!" in path and any(p.endswith("!") and not _inside(place, p) for p in _places(path))


@F.arrow_udf(StringType())
def vote(pages: pa.Array) -> pa.Array:
    return pa.array([best_place(blocks_of(p.as_py())) for p in pages], pa.string())


def _place_of(blocks: list[Block], ranked: list[str] | None) -> str | None:
    """The first of the host's places that the page has, else its own best place."""
    return next((p for p in ranked or () if any(_inside(b.path, p) for b in blocks)), None) or best_place(blocks)


def _article_around(place: str) -> tuple[str, str | None]:
    """The outermost article element around ``place``, or itself, and the container that ends the search for more text, if any."""
    marked = [(p, p.rpartition(">")[2].rstrip("!").split(".")[0]) for p in _places(place)]
    return next((p for p, name in marked if name == "article"), place), next((p for p, name in marked if name in ("article", "main")), None)


def article_blocks(blocks: list[Block], place: str | None) -> list[tuple[Block, str | None]]:
    """The blocks that may belong to the article at ``place``.

    Those outside the article element or place come with the container beside it that they are in.
    """
    if place is None:
        return []
    core, whole = _article_around(place)
    beside: dict[str, str | None] = {}
    for path in {b.path for b in blocks}:
        if _inside(path, core):
            beside[path] = None
        elif whole is None or _inside(path, whole):
            beside[path] = next((p for p in _places(path) if not _inside(core, p)), path)
    found = [b for b in blocks if b.path in beside]
    # Names alone never empty a page.
    return [(b, beside[b.path]) for b in [b for b in found if not _is_aside(b.path, place)] or found]


def _checksum(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


BESIDE = ArrayType(StructType([StructField("place", StringType()), StructField("text", LongType()), StructField("size", LongType()), StructField("article", LongType())]))


@F.arrow_udf(BESIDE)
def text_beside(pages: pa.Array, places: pa.Array) -> pa.Array:
    """Checksums of the blocks beside each page's article, and of the article."""
    out = []
    for page, ranked in zip(pages, places):
        ranked = ranked.as_py() or []
        if all(core == whole for core, whole in map(_article_around, ranked)):  # nothing beside an article element counts
            out.append([])
            continue
        blocks = blocks_of(page.as_py())
        found = article_blocks(blocks, _place_of(blocks, ranked))
        article = _checksum("\n".join(b.text for b, beside in found if beside is None))
        out.append([{"place": beside, "text": _checksum(b.text), "size": len(b.text), "article": article} for b, beside in found if beside is not None])
    return pa.array(out, pa.list_(pa.struct([("place", pa.string()), ("text", pa.int64()), ("size", pa.int64()), ("article", pa.int64())])))


@F.arrow_udf(StringType())
def text_at(pages: pa.Array, places: pa.Array, recurring: pa.Array) -> pa.Array:
    """The text of each page's article without the host's containers of recurring text."""
    out = []
    for page, ranked, again in zip(pages, places, recurring):
        blocks, left_out = blocks_of(page.as_py()), set(again.as_py() or ())
        found = article_blocks(blocks, _place_of(blocks, ranked.as_py()))
        out.append("\n".join(b.text for b, beside in found if beside is None or beside not in left_out))
    return pa.array(out, pa.string())


def _recurring_places(beside: DataFrame) -> DataFrame:
    """The containers of each host, beside its articles, most of whose text is also found beside other articles."""
    texts = beside.groupBy("host", "b.place", "b.text").agg(
        F.first("pages").alias("pages"), F.count("*").alias("n"), F.sum("b.size").alias("size"), (F.min("b.article") != F.max("b.article")).alias("again"))
    return texts.groupBy("host", "place").agg(
        F.first("pages").alias("pages"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.sum(F.when(F.col("again"), F.col("size")).otherwise(0)).alias("again"),
    ).where(2 * F.col("again") > F.col("size")).select("host", "place", (F.col("n") >= COMMON * F.col("pages")).alias("common"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and text of each row of ``pages``, which needs page_id, url and html.

    Pages without a readable url share one host. A null page and a page
    without an article have an empty text.
    """
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    votes = pages.select(host.alias("host"), vote("html").alias("place")).where("place IS NOT NULL").groupBy("host", "place").count()
    # Of places with equal votes the outer one comes first.
    rank = F.struct("count", (-F.size(F.split("place", ">"))).alias("outer"), "place")
    ranked = F.transform(F.sort_array(F.collect_list(rank), asc=False), lambda x: x["place"])
    # Written first, so that Spark knows the size and sends the places to the pages if they are few.
    places = save_table(votes.groupBy("host").agg(ranked.alias("places"), F.sum("count").alias("pages")), "host-places")
    name = ["source", "content"]  # pages that agree in both are copies
    rows = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("page_id", "url").alias("source"), F.xxhash64("html").alias("content"))
    beside = save_table(rows.join(places, "host").select("host", "pages", *name, F.explode(text_beside("html", "places")).alias("b")), "text-beside")
    recurring = save_table(_recurring_places(beside), "recurring-places")
    of_host = recurring.where("common").groupBy("host").agg(F.collect_list("place").alias("recurring"))
    of_page = save_table(
        beside.select("host", "b.place", *name).join(recurring.where("NOT common"), ["host", "place"]).groupBy(*name).agg(F.collect_set("place").alias("rare")), "rare-places")
    found = save_table(places.join(of_host, "host", "left").select("host", "places", "recurring"), "host-articles")
    left_out = F.concat(*(F.coalesce(c, F.array().cast("array<string>")) for c in ("recurring", "rare")))
    return rows.join(found, "host", "left").join(of_page, name, "left").select("page_id", "url", text_at("html", "places", left_out).alias("text"))


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page and its length."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
