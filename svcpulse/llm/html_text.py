"""Main text of web pages, told from page furniture by markup and by repetition within a host.

The text is what stands in a page's article: markup, scripts, forms, menus, headers, footers,
sidebars, notices, adverts and reader comments are left out, by element and by names in class, id and
role. A name of several words tells furniture if its last word does ("top-menu"), or its first before a
word for a container ("ad-box"); a layout named "no-sidebar" or "page-with-menu" is none. Character references are decoded, white
space inside a block becomes one space, and blocks are joined by one space in page order.

Pages without an article element lose the blocks that their host repeats: whole blocks found on at
least half of the host's pages, and on many pages, or on two if they are rows of links. Copies of a
text must not remove each other, so pages count as one for a block if the longest other block is the
same. Article text is never judged by repetition, nor are pages whose host is unknown.

Null and empty pages, and pages without main text, have an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svcpulse.llm.groups import saved

#: Pages with different text that have to share a block, or a row of links.
MANY_PAGES, LINKING_PAGES = 10, 2

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split())
_LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object "
    "script select style svg template textarea title video".split())
#: Names in a class, id or role that mark furniture anywhere.
_FURNITURE = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav "
    "navbar navigation newsletter notice notices overlay pager pagination popup promo promoted "
    "promotion recommended related replies search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-body comment-form comment-list "
    "comment-respond comments-area comments-section cookie-banner cookie-bar cookie-consent "
    "cookie-notice disqus-thread main-menu main-nav main-navigation nav-links nav-menu "
    "newsletter-signup page-footer post-navigation primary-menu related-articles related-posts "
    "search-form share-buttons share-links site-footer site-navigation social-icons social-links "
    "social-share widget-area".split())
#: Names that mark furniture outside an article only; inside, they hold its title.
_OUTSIDE = frozenset("header masthead page-header site-header top-bar topbar".split())
#: Words for containers, which say nothing about what they hold.
_CONTAINERS = frozenset("area bar block body box container inner list outer panel section slot unit "
                        "widget wrap wrapper".split())
#: Words of names that describe a layout, or the article itself.
_LAYOUT = frozenset("article content entry has layout main no not page post single story with "
                    "without".split())
#: Names by which pages mark the text of an article where they have no element for it, or beside it.
_ARTICLE_BODY = frozenset("article-body article-content article-text entry-content post-body "
                          "post-content story-body".split())
_COMMENTS = frozenset("comment comment-body comments reply replies".split())
#: Why a block is left out. An article inside a form that wraps the page is kept all the same.
_IN_FORM, _IN_FURNITURE = 1, 2


class _Page(HTMLParser):
    """Collects the blocks of one page as (words, whether in an article, whether left out).

    `rows_of_links` has the places of blocks that consist of several links.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, bool]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.text: list[str] = []
        self.rows_of_links: set[int] = set()
        self.links, self.plain = 0, False

    def _end_block(self) -> None:
        if self.text:
            words = " ".join("".join(self.text).split())
            if words:
                article, out = self._state()
                if self.links > 1 and not self.plain:
                    self.rows_of_links.add(len(self.blocks))
                self.blocks.append((words, article, out > 0))
            self.text = []
        self.links, self.plain = 0, False

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    @staticmethod
    def _names(tag: str, named: dict[str, str], article: bool) -> set[str]:
        """Names that tell what an element is. Inside articles, most ids are link targets."""
        names = f"{named.get('class', '')} {named.get('role', '')}".replace("_", "-").split()
        if "id" in named and (not article or tag == "div" and "section" not in names):
            names.append(named["id"].strip().replace("_", "-"))
        return set(names)

    def handle_starttag(self, tag, attrs):
        if tag in _INLINE and not attrs:
            self.links += tag == "a"
            self.open.append((tag, *self._state()))
            return
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.text.append(" ")
            return
        if tag == "body":
            self._end_block()
            self.open = []
        article, out = self._state()
        named = {k: (v or "").lower() for k, v in attrs}
        marks = self._names(tag, named, article)
        starts = tag == "article" or tag == "main" or named.get("role") == "main" or \
            "articlebody" in named.get("itemprop", "").lower() or bool(marks & _ARTICLE_BODY)
        if starts:
            out = 0 if out == _IN_FORM else out
            out_now = bool(marks & _COMMENTS)
        elif tag in ("html", "body"):
            out_now = False
        else:
            out_now = (tag in _LEFT_OUT or any(map(_is_furniture, marks)) or "hidden" in named
                       or "display:none" in named.get("style", "").replace(" ", "")
                       or not article and (tag == "header" or bool(marks & _OUTSIDE)))
        state = (article or starts,
                 _IN_FURNITURE if out_now else out or (_IN_FORM if tag == "form" else 0))
        if tag not in _INLINE or state != self._state():
            self._end_block()
        self.links += tag == "a"
        self.open.append((tag, *state))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # a slash closes nothing but void elements

    def handle_endtag(self, tag):
        if tag == "br":
            self.text.append(" ")
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                state = self._state()
                after = self.open[place - 1][1:] if place else (False, 0)
                if tag not in _INLINE or state != after:
                    self._end_block()
                del self.open[place:]
                break

    def handle_data(self, data):
        self.text.append(data)
        if not self.plain and not data.isspace():
            self.plain = all(tag != "a" for tag, _, _ in self.open)


def _is_furniture(name: str) -> bool:
    """Whether a class, id or role names page furniture."""
    if name in _FURNITURE:
        return True
    words = [word for word in name.split("-") if word]
    if len(words) < 2 or _LAYOUT.intersection(words):
        return False
    while len(words) > 1 and words[-1] in _CONTAINERS:
        words.pop()
    return words[-1] in _FURNITURE and words[-1] not in _CONTAINERS


def _parsed(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page._end_block()
    return page


def page_blocks(html: str | None) -> list[tuple[str, bool, bool]]:
    """(text, in an article, left out) of each block, in page order."""
    return _parsed(html).blocks


def article_text(html: str | None) -> str:
    """The text of the page's article; without one, all text that isn't furniture."""
    kept = [block for block in page_blocks(html) if not block[2]]
    if any(article for _, article, _ in kept):
        kept = [block for block in kept if block[1]]
    return " ".join(text for text, _, _ in kept)


def _split_at_articles(html: str) -> tuple[str, str]:
    """The page without what lies between its first and its last article tag, and that part."""
    low, high = html.find("<article"), html.rfind("</article>")
    return (html[:low] + html[high:], html[low:high]) if 0 <= low < high else (html, "")


def _hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def _outside_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks outside articles, each with the text that tells its page from others.

    That is the page's article, or else the longest other block that isn't furniture. A row at
    place -1 stands for the page itself.
    """
    for batch in batches:
        rows = []
        for host, page, html in zip(batch["host"], batch["page"], batch["html"]):
            outside, article = _split_at_articles(html or "")
            parsed = _parsed(outside)
            article += " ".join(text for text, inside, _ in parsed.blocks if inside)
            texts = {text for text, inside, out in parsed.blocks if not inside and not out}
            first, second = [*sorted(texts, key=lambda text: (-len(text), text)), "", ""][:2]
            own, other = _hashed(article or first), _hashed(article or second)
            if article or first:
                rows.append((host, page, -1, 0, False, own))
            rows += [(host, page, place, _hashed(text), place in parsed.rows_of_links,
                      other if text == first else own)
                     for place, (text, inside, _) in enumerate(parsed.blocks) if not inside]
        yield pd.DataFrame(rows, columns=["host", "page", "place", "block", "links", "other"])


def _without_blocks(html: str | None, repeated: list[int] | None) -> str:
    """Text outside furniture, without the blocks at the given places."""
    blocks = page_blocks(html)
    if any(article for _, article, out in blocks if not out):
        return article_text(html)
    gone = set(repeated if repeated is not None else ())
    return " ".join(text for place, (text, article, out) in enumerate(blocks)
                    if not article and not out and place not in gone)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html"
              ) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    @F.pandas_udf("string")
    def articles(texts: pd.Series) -> pd.Series:
        return texts.map(article_text)

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([_without_blocks(t, r) for t, r in zip(texts, repeated)], dtype=object)

    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"),
                        F.col(html).alias("html"))
    marked = F.coalesce(F.col("html").rlike("<(?i:article|main)"), F.lit(True))
    page = F.xxhash64("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]*)", 1))
    hosted = rows.where(host != "").select(page.alias("page"), F.xxhash64(host).alias("host"),
                                           "html")
    columns = "host long, page long, place int, block long, links boolean, other long"
    block = F.when(F.col("place") >= 0, F.col("block")).alias("block")
    counts = saved(hosted.mapInPandas(_outside_blocks, columns)
                   .groupBy("host", block, "other").agg(F.min("links").alias("links"))
                   .groupBy("host", "block").agg(F.count("*").alias("n"),
                                                 F.min("links").alias("links")))
    sizes = counts.where("block is null").select("host", F.col("n").alias("pages"))
    enough = F.when(F.col("links"), LINKING_PAGES).otherwise(MANY_PAGES)
    repeated = (counts.where(F.col("block").isNotNull() & (F.col("n") >= enough))
                .join(sizes, "host").where("2 * n >= pages").select("host", "block"))
    judged = hosted.where(~marked).mapInPandas(_outside_blocks, columns)
    places = (judged.join(repeated, ["host", "block"], "left_semi")
              .groupBy("page").agg(F.collect_set("place").alias("repeated")))
    whole = rows.where(marked).select("page_id", "url", articles("html").alias("text"))
    cut = rows.where(~marked).withColumn("page", page).join(places, "page", "left").select(
        "page_id", "url", remaining("html", "repeated").alias("text"))
    return whole.union(cut).withColumn("n_chars", F.length("text").cast("long"))
