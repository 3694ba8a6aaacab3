"""The main text of web pages, by composite text density.

A page is read into a tree of its blocks. A block's density is its characters per tag, lowered
the more of them are links. The block whose children have the largest sum of densities holds the
article. The smallest density on the path from there up to the body is the threshold at which
blocks beside that path belong to the article too. Parts that say what they are (menus, footers,
adverts, forms, comments, by element or by class name) are taken out first.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that are never part of an article.
REMOVED = set("head title script style noscript template svg math iframe object canvas audio video nav footer aside "
              "menu dialog form button select textarea fieldset".split())
#: Words that mark such parts in the names of a class or id, or in a role.
REMOVED_NAMES = set("ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                    "complementary contentinfo consent cookie cookies disqus footer form gdpr header menu modal nav "
                    "navbar navigation newsletter notice notification pagination popup promo promoted promotion related "
                    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: A class name that starts so says something about the page, not about the element's own content.
ABOUT_PAGE = ("has", "no", "with", "without")
#: Elements inside a line of text; they count as tags of the block around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp "
             "small span strike strong sub sup time tt u var".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = set("base link meta title".split())
#: Elements that end an open one of the listed kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",), "tbody": ("tbody", "thead", "tr", "td", "th"), "body": ("head",)}
SCOPES = set("table ul ol dl".split())  # an inner list or table doesn't end the items around it
WHOLE = ("article", "main")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _removed(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in REMOVED:
        return True
    if tag in ("html", "body", "h1", *WHOLE):
        return False
    for key, value in attrs:
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return True
        if key in ("class", "id", "role") and value:
            for name in value.split():
                parts = [p.lower() for p in _NAME_PARTS.findall(name)]
                if parts and parts[0] not in ABOUT_PAGE and not REMOVED_NAMES.isdisjoint((parts[0], parts[-1])):
                    return True
    return False


class _Blocks(HTMLParser):
    """The tree of a page's blocks as lists, parents before their children."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.gone = ["html"], [0], [False]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.pieces: list[tuple[int, str]] = []  # text and the block it is in
        self._open, self._count, self._link = [0], {}, False

    def _close(self, tags: tuple[str, ...], scopes: set[str] = frozenset()) -> None:
        """End the innermost open block of one of these kinds, and what is open inside it."""
        if not any(self._count.get(t) for t in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[i]]
            if tag in tags:
                for node in self._open[i:]:
                    self._count[self.tag[node]] -= 1
                del self._open[i:]
                return
            if tag in scopes:
                return

    def _space(self) -> None:
        self.pieces.append((self._open[-1], " "))

    def handle_starttag(self, tag, attrs):
        if tag in INLINE and not _removed(tag, attrs):
            self.tags[self._open[-1]] += 1
            if tag == "a":
                self._link = any(k == "href" for k, _ in attrs)
                self.link_tags[self._open[-1]] += self._link
            return
        if tag in EMPTY:
            self.tags[self._open[-1]] += 1
            if tag in ("br", "hr"):
                self._space()
            return
        if tag == "html":
            return
        if tag not in IN_HEAD and tag not in REMOVED:
            self._close(("head",))
        if tag not in INLINE:
            self._close(("p",), SCOPES)
            self._space()
        for _ in range(3 if tag in ("tr", "tbody") else 1):  # a row ends its last cell and the row before
            self._close(ENDS.get(tag, ()), SCOPES)
        up = self._open[-1]
        self.tag.append(tag)
        self.parent.append(up)
        self.gone.append(self.gone[up] or (tag == "header" and not any(self._count.get(t) for t in WHOLE)) or _removed(tag, attrs))
        for counts, n in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, 0)):
            counts.append(n)
        self._open.append(len(self.tag) - 1)
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag == "a":
            self._link = False
        elif tag not in ("body", "html"):  # what follows the end of the body still belongs to it
            if tag not in INLINE:
                self._space()
            self._close((tag,))
            if tag not in INLINE:
                self._space()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # only void elements end in their own tag

    def handle_data(self, data):
        node = self._open[-1]
        self.pieces.append((node, data))
        n = len(data) - data.count(" ") - data.count("\n")
        self.chars[node] += n
        if self._link:
            self.link_chars[node] += n


def density(chars: int, tags: int, link_chars: int, link_tags: int, body_link_share: float) -> float:
    """Characters per tag, lowered by the share of links in the block and on the whole page."""
    if not chars:
        return 0.0
    base = math.log(chars * link_chars / max(chars - link_chars, 1) + body_link_share * chars + math.e)
    return chars / tags * math.log(max(chars * tags / (max(link_chars, 1) * max(link_tags, 1)), 1)) / math.log(max(base, 1) + 1)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, with white space as single spaces.

    Empty for null, for an empty page, and for one without text outside the removed parts. Tags
    may be unclosed or badly nested; text without any tags is all article.
    """
    page = _Blocks()
    page.feed(html or "")
    page.close()
    tag, parent, gone = page.tag, page.parent, page.gone
    n = len(tag)
    counts = (page.chars, page.tags, page.link_chars, page.link_tags)
    for i in range(n - 1, 0, -1):
        if not gone[i]:
            for c in counts:
                c[parent[i]] += c[i]
    share = page.link_chars[0] / max(page.chars[0], 1)
    dense = [0.0 if gone[i] else density(*(c[i] for c in counts), share) for i in range(n)]
    sums, leaf = [0.0] * n, [True] * n
    for i in range(1, n):
        if not gone[i]:
            sums[parent[i]] += dense[i]
            leaf[parent[i]] = False
    best = max(range(n), key=lambda i: dense[i] if leaf[i] else sums[i])

    path = [best]
    while path[-1]:
        path.append(parent[path[-1]])
    threshold = min(dense[i] for i in path)
    whole = next((i for i in reversed(path) if tag[i] in WHOLE), best)
    kept, on_path = [False] * n, set(path)
    for i in range(n):
        up = parent[i]
        kept[i] = not gone[i] and (i == whole or i > 0 and kept[up] or i not in on_path and up in on_path and (
            dense[i] >= threshold or tag[i] == "h1"))
    return " ".join("".join([text for node, text in page.pieces if kept[node]]).split())


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """The pages with the main text of each in column `into`, in place of the html.

    Each page is read whole and by itself; repeated rows stay, other columns pass through and a
    column named like the result is replaced.
    """
    @F.pandas_udf("string")
    def extract(html):
        return html.map(main_text)

    found = extract(F.coalesce(F.col(html_col).cast("string"), F.lit("")))
    return pages.withColumn(into, found) if into == html_col else pages.withColumn(into, found).drop(html_col)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
