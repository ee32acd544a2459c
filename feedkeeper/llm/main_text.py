"""The main text of web pages, found by paths that the pages of a host agree on.

Pages of a host come from few templates.  Each page scores its containers by the text they
hold; a container's path is made of its tags and classes with digits generalised, so the
same place has the same path on every page.  Spark adds up the scores per host and path,
and keeps as the host's all paths that mostly win where they occur: one per template, as a
side bar or the whole body rarely wins.  Each page is extracted again from the one of them
that scores highest on it, or from its own best path if they hold little of it.  Only votes
and chosen places are grouped by host, never pages, so a host may have any share of them.

Menus, headers, footers, side bars, notices, adverts, forms, scripts, styles and reader
comments never count and are never returned.  A container that looks like one of them but
holds most of the page's text is a wrapper of the article.  Inside an article names say less:
words in a line stay whatever their class, text elements go only as adverts, and a menu or a
list of related pages must consist of links.

Defined results: a null or empty page has an empty text; pages without a usable address
vote as one host; broken markup is read as far as it goes; repeated rows are extracted
alike; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.text import filled, read_table
from feedkeeper.session import materialize, share_library

#: Elements whose content is never text of an article.
SKIPPED = frozenset("script style noscript template svg iframe object canvas audio video button select textarea head title".split())
#: Elements beside an article; some pages wrap all they have in one.
BESIDE = frozenset("nav aside form menu dialog footer".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; they neither end a block nor hold one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img input ins kbd label link mark "
                   "meta output q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
#: Elements that hold one block of text; they are not steps of a container's path.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption address table thead tbody "
                   "tfoot tr td th caption hr center details summary hgroup".split())
#: An open element of the first kind ends where one of the second starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in a class, id or role that mark what is not article text.
ASIDE_WORDS = frozenset("ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie "
                        "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup "
                        "sidebar sidebars widget widgets menu menus nav navbar navigation breadcrumb breadcrumbs footer "
                        "copyright comment comments disqus reply replies respond share sharing social related recommended "
                        "recommendations pagination pager login search toolbar complementary contentinfo".split())
#: The same, outside an article only; inside one they hold its headline.
TOP_WORDS = frozenset("header masthead topbar".split())
#: Words for what can be longer than a short article on the same page.
LONG_WORDS = frozenset("cookie cookies consent gdpr comment comments disqus reply replies respond sidebar sidebars footer "
                       "copyright complementary contentinfo".split())
#: What follows one of these in a name tells what the page has, not what the element is.
STATE_WORDS = frozenset("has with without no".split())
#: Words that add nothing to a name: a section "related-posts" is an aside, "related-work" is a chapter.
PLAIN_WORDS = frozenset("section area box block wrapper container list form posts articles buttons links bar".split())
#: Elements whose id is a place to link to, often made of the heading's words.
ANCHORS = INLINE | LEAVES - frozenset(("ul", "ol", "li"))
#: Names of elements that hold links rather than text.
LINK_WORDS = frozenset("menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager related recommended "
                       "recommendations share sharing social search toolbar".split())
ADVERT_WORDS = frozenset("ad ads adv advert adverts advertisement advertising sponsored".split())
CONTENT_WORDS = frozenset("article content main post entry story body text".split())

#: The least part of a page's own best text that a path of its host must hold.
LEAST_SHARE = 1 / 4

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>?", re.S)
#: One attribute: its name, then its value, which is skipped as a whole.
ATTRIBUTE = re.compile(r"""([^\s/=>"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>"']*)))?""")
MARKS = frozenset(("class", "id", "role", "hidden"))
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")


class Block(NamedTuple):
    path: str
    text: str
    linked: int


class _Open(NamedTuple):
    tag: str
    path: str
    skipped: bool
    in_main: bool
    in_article: bool
    aside: int


class _Aside(NamedTuple):
    """A container that looks like no part of the article, and the number of the one around it."""
    around: int
    is_long: bool
    is_links: bool


def _marks(attributes: str) -> dict[str, str]:
    if not attributes.strip():
        return {}
    return {name: m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes) if (name := m[1].lower()) in MARKS}


def _words(name: str) -> set[str]:
    return set(takewhile(lambda word: word not in STATE_WORDS, (part.lower() for part in NAME_PART.findall(name))))


def _aside_words(tag: str, marks: dict[str, str], above: _Open) -> set[str]:
    """The words by which an element's names mark it as no part of an article."""
    if not marks or tag in ("html", "body", "main"):
        return set()
    listed = ASIDE_WORDS if above.in_main else ASIDE_WORDS | TOP_WORDS
    is_text = tag in LEAVES and tag not in ("ul", "ol")
    if is_text and above.in_article:
        listed = ADVERT_WORDS
    classes = marks.get("class", "").split()
    named = map(_words, [*classes, marks.get("role", "")])
    if is_text or above.in_article:  # the whole name must say so: "related-posts", but not "menu-item"
        named = (words for words in named if words <= listed | PLAIN_WORDS)
    words = set().union(*named)
    if "id" in marks and tag not in ANCHORS:
        named = _words(marks["id"])
        is_section = tag == "section" or "section" in classes
        if is_section and above.in_article:
            named = set()  # a chapter, named after its heading
        if named <= listed | PLAIN_WORDS or not (is_section or above.in_article):
            words |= named
    return words & listed


def _wrappers(asides: list[_Aside], own: list[int], links: list[int], headed: set[int]) -> set[int]:
    """The asides that belong to the article after all, and 0 for the page itself.

    They hold most of the page's unlinked text, or should hold links and have more text outside
    them.  ``own`` and ``links`` are the text outside and inside links that lies in each aside but
    in none inside it.  Reader comments, notices
    and the like may outgrow an article: they must hold a headline and leave no text elsewhere.
    """
    held, linked = own.copy(), links.copy()
    for k in range(len(asides) - 1, 0, -1):
        held[asides[k].around] += held[k]
        linked[asides[k].around] += linked[k]
    wrappers, free = {0}, own[0]
    for k in range(1, len(asides)):
        most = 2 * held[k] > held[0] and (not asides[k].is_long or (k in headed and not free))
        if asides[k].around in wrappers and (most or (asides[k].is_links and held[k] > linked[k])):
            wrappers.add(k)
            free += own[k]
    return wrappers


def _step(tag: str, marks: dict[str, str]) -> str:
    names = sorted(re.sub(r"\d+", "#", marks.get("class", "")).split())
    return ".".join([tag, *names])


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order, each with the path of the container that holds it."""
    found: list[Block] = []
    within: list[int] = []  # the aside that holds each block
    asides, own, in_links, headed = [_Aside(0, False, False)], [0], [0], set()
    stack = [_Open("", "", False, False, False, 0)]
    parts: list[str] = []
    linked = at = links = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(stack[-1].path, text, min(linked, len(text))))
                within.append(stack[-1].aside)
                own[stack[-1].aside] += len(text) - found[-1].linked
                in_links[stack[-1].aside] += found[-1].linked
            parts.clear()
        linked = 0

    def text_until(end: int) -> None:
        nonlocal linked
        if end > at and not stack[-1].skipped:
            parts.append(html[at:end])
            linked += (end - at) * bool(links)

    while token := TOKEN.search(html, at):
        text_until(token.start())
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if tag == "a":
                links = max(0, links - 1)
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth or tag not in INLINE:
                if tag not in INLINE:
                    end_block()
                del stack[depth or len(stack):]
            continue
        marks = _marks(token[3])
        above = stack[-1]
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            end_block()
        if tag in INLINE:
            links += tag == "a"
            if tag not in VOID and not above.skipped and (tag in SKIPPED or "hidden" in marks):
                stack.append(above._replace(tag=tag, skipped=True))
            continue
        end_block()
        while len(stack) > 1 and (stack[-1].tag == "p" or tag in CLOSED_BY.get(stack[-1].tag, ())):
            stack.pop()
        above = stack[-1]
        if tag in VOID:
            continue
        path = above.path if tag in LEAVES or tag == "html" else f"{above.path}/{_step(tag, marks)}"
        aside, words = above.aside, _aside_words(tag, marks, above)
        is_long = tag not in ("html", "body") and (
            "hidden" in marks or (tag in BESIDE and tag != "form") or (tag == "header" and not above.in_main))
        if is_long or words or tag == "form":
            aside = len(asides)
            is_links = above.in_article and not is_long and tag != "form" and words <= LINK_WORDS
            asides.append(_Aside(above.aside, is_long or bool(words & LONG_WORDS), is_links))
            own.append(0)
            in_links.append(0)
        role = marks.get("role", "").lower()
        is_article = tag == "article" or role == "article"
        if aside == above.aside and (is_article or tag in ("h1", "main")):
            around = aside
            while around:
                headed.add(around)
                around = asides[around].around
        stack.append(_Open(tag, path, above.skipped or tag in SKIPPED, above.in_main or is_article or "main" in (tag, role),
                           above.in_article or is_article, aside))
    text_until(len(html))
    end_block()
    wrappers = _wrappers(asides, own, in_links, headed)
    return [block for block, aside in zip(found, within) if aside in wrappers]


def container_scores(page: list[Block]) -> dict[str, float]:
    """Each container's text outside links, weighted by whether its own tag or class names an article."""
    held: dict[str, float] = defaultdict(float)
    for block in page:
        steps = block.path.split("/")
        for depth in range(2, len(steps) + 1):
            held["/".join(steps[:depth])] += len(block.text) - block.linked
    return {path: amount * _likeness(path.rsplit("/", 1)[1]) for path, amount in held.items()}


def _likeness(step: str) -> float:
    tag, *names = step.split(".")
    if tag == "article":
        return 2.0
    if tag == "main":
        return 1.6
    words = {part.lower() for name in names for part in NAME_PART.findall(name)}
    return 1.4 if tag != "body" and words & CONTENT_WORDS else 1.0


def ranked(page: list[Block]) -> list[tuple[str, float]]:
    """The page's containers and their scores, the best first; of equal ones the outer first."""
    return sorted(container_scores(page).items(), key=lambda scored: (-scored[1], scored[0]))


def text_at(page: list[Block], place: int | None) -> str:
    """The blocks inside the page's container at ``place`` of ``ranked``, or inside its best one if that holds little."""
    def inside(path: str) -> list[Block]:
        return [b for b in page if b.path == path or b.path.startswith(path + "/")]

    def amount(found: list[Block]) -> int:
        return sum(len(b.text) - b.linked for b in found)
    containers = ranked(page)
    own = inside(containers[0][0]) if containers else page
    chosen = inside(containers[place][0]) if place else own
    return "\n".join(b.text for b in (own if amount(chosen) < LEAST_SHARE * amount(own) else chosen))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(filled(url), r"^[^:/?#]*:?//([^/?#]*)", 1))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        containers = [ranked(blocks(html)) for html in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "page": batch["page"],
                            "paths": [[xxhash.xxh64_intdigest(path) - (1 << 63) for path, _ in found] for found in containers],
                            "scores": [[score for _, score in found] for found in containers]})


def host_paths(votes: DataFrame) -> DataFrame:
    """``host`` and ``path`` of those that win at least half of their score on pages where they are the best."""
    each = votes.select("host", F.explode(F.arrays_zip("paths", "scores")).alias("vote"), F.get("paths", F.lit(0)).alias("best"))
    won = F.when(F.col("vote.paths") == F.col("best"), F.col("vote.scores")).otherwise(0.0)
    return (each.groupBy("host", F.col("vote.paths").alias("path")).agg(F.sum("vote.scores").alias("score"), F.sum(won).alias("won"))
            .where("won > 0 and 2 * won >= score").select("host", "path"))


def chosen_places(pages: DataFrame) -> DataFrame:
    """``host``, ``page`` and the ``place`` among its containers of the page's best path that its host agrees on."""
    votes = materialize(pages.mapInPandas(_votes, "host string, page string, paths array<long>, scores array<double>"))
    return (votes.select("host", "page", F.posexplode("paths").alias("place", "path")).join(host_paths(votes), ["host", "path"])
            .groupBy("host", "page").agg(F.min("place").alias("place")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the page's main ``text``."""
    @F.pandas_udf("string")
    def extract(html: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([text_at(blocks(h), None if pd.isna(place) else int(place)) for h, place in zip(html, places)], dtype=object)

    share_library(pages.sparkSession)
    html = filled(pages["html"])
    rows = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), html.alias("html"),
                        host(pages["url"]).alias("host"), F.md5(html).alias("page"))
    places = chosen_places(rows.select("host", "page", "html"))
    return rows.join(places, ["host", "page"], "left").select("page_id", "url", extract("html", "place").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return main_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
