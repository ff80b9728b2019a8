"""Extract the main text of web pages by comparing the pages of a site.

Pages of one host share their furniture: menus, notices and footers stand in the
same places on every page and say much the same. All pages of a host are
therefore merged into a site style tree. Its nodes are the places that elements
take (tags and classes from the root down), and each keeps how its inner layout
and its text vary from page to page.

The importance of a node is the larger of two entropies, each 0 if all pages agree
and 1 if all differ: of the layout inside it and of what it says. Branches of low
importance are removed from every page, unless they hold most of the site's
text. So is every branch whose tag, class, id or role names it as page furniture,
advertising, a form or reader comments, and whatever is not text, such as scripts.
Where what a page marks as its article is most of the rest, only that counts.

Pages of a host that say the same in the same places count once, so copies of a
page do not make its content look like furniture. Statistics are counted per host
and place before they meet the pages, so a host with very many pages weighs no
more than others.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.llm.tables import stored
from cinelytics.llm.words import slices

# The last case is a tag without an end.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)>|(<)(?=/?[a-zA-Z])", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a line; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that hold no main text.
FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "option", "input", "dialog", "menu",
             "svg", "canvas", "object", "audio", "video", "map", *RAW}
# Words in a class, id or role that mark page furniture, adverts or reader comments.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "header", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related", "replies",
    "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# An article's own heading often stands in a header element within it.
ARTICLE = {"article", "main"}
# A start tag ends an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

KEPT, DOUBTFUL, HIDDEN = range(3)
# Sequences of texts and places are told apart by sums of their codes times powers of this number.
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


class Element(NamedTuple):
    """An element of a page; elements are numbered in page order, and 0 is the page itself.

    ``place`` is a hash of the outer element's place and the element's own name,
    so it tells the whole path from the root at any depth. ``named`` says what its
    name makes of it, and ``first`` is the number of its first block.
    """

    outer: int
    tag: str
    place: str
    named: int
    article: bool
    first: int


class Page:
    """The blocks of text of a page and the elements around them."""

    def __init__(self, page: str):
        self.elements = [Element(0, "", "", KEPT, False, 0)]
        self.ends = [0]
        self.texts: list[str] = []
        self.within: list[int] = []
        self.read(page)
        sizes = list(accumulate(map(len, self.texts), initial=0))
        self.sizes = [sizes[end] - sizes[e.first] for e, end in zip(self.elements, self.ends)]
        self.hidden = self.spread([e.named == HIDDEN for e in self.elements])
        seen = sum(len(t) for t, e in zip(self.texts, self.within) if not self.hidden[e])
        # What only sounds like furniture is kept where it holds most of the text.
        self.hidden = self.spread([e.named == HIDDEN or e.named == DOUBTFUL and 2 * size <= seen
                                   for e, size in zip(self.elements, self.sizes)])

    def spread(self, marked: list[bool]) -> list[bool]:
        """Whether each element or one around it is marked."""
        for i, e in enumerate(self.elements):
            marked[i] = marked[i] or marked[e.outer]
        return marked

    def read(self, page: str) -> None:
        """Broken markup is read as browsers do, except that a tag without an end is text."""
        open_elements, open_tags, pieces = [0], Counter(), []

        def finish() -> None:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                self.texts.append(text)
                self.within.append(open_elements[-1])

        def close() -> str:
            number = open_elements.pop()
            self.ends[number] = len(self.texts)
            tag = self.elements[number].tag
            open_tags[tag] -= 1
            return tag

        at = 0
        for found in iter(lambda: MARKUP.search(page, at), None):
            if found[4]:
                break
            pieces.append(page[at : found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag, attributes = found[2].lower(), found[3]
            if found[1]:
                if tag not in INLINE or open_tags[tag]:
                    finish()
                while open_tags[tag]:
                    if close() == tag:
                        break
                continue
            named = by_name(tag, attributes, self.elements[open_elements[-1]].article)
            # Within an inline element that has a telling name, others of its kind are followed to find its end.
            if tag in INLINE and named == KEPT and not open_tags[tag]:
                if tag == "br":
                    pieces.append(" ")
                continue
            finish()
            while len(open_elements) > 1 and self.elements[open_elements[-1]].tag in CLOSES.get(tag, {"p"}):
                close()
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif tag not in VOID and not attributes.endswith("/"):
                outer = self.elements[open_elements[-1]]
                name = " ".join([tag, *names_of(attributes)])
                place = blake2b(f"{outer.place}/{name}".encode("utf-8", "replace"), digest_size=12).hexdigest()
                self.elements.append(Element(open_elements[-1], tag, place, named, outer.article or tag in ARTICLE, len(self.texts)))
                self.ends.append(0)
                open_tags[tag] += 1
                open_elements.append(len(self.elements) - 1)
        pieces.append(page[at:])
        finish()
        while open_elements:
            close()

    def main_text(self, removed: Set[str] = frozenset()) -> list[str]:
        """The blocks left without furniture and the given places."""
        gone = self.spread([hidden or e.place in removed for hidden, e in zip(self.hidden, self.elements)])
        left = [(text, self.elements[e].article) for text, e in zip(self.texts, self.within) if not gone[e]]
        marked = [text for text, article in left if article]
        return marked if 2 * sum(map(len, marked)) >= sum(len(t) for t, _ in left) else [t for t, _ in left]

    def styles(self) -> tuple[int, list[tuple[str, bool, bool, int, int, int]]]:
        """A code of the whole page, and of each place with text: whether it is outermost and in an article, codes of layout and texts, size."""
        shown = [not self.hidden[e] for e in self.within]
        codes = [code(t) if s else 0 for t, s in zip(self.texts, shown)]
        count = list(accumulate(shown, initial=0))
        # The texts of an element follow each other, so its code is a difference of two sums.
        sums, size = [0], list(accumulate((len(t) * s for t, s in zip(self.texts, shown)), initial=0))
        for c, s in zip(codes, shown):
            sums.append((sums[-1] * BASE + c) & MASK if s else sums[-1])
        powers = list(accumulate(range(count[-1]), lambda p, _: p * BASE & MASK, initial=1))
        found: dict[str, list] = {}
        for number, (e, end) in enumerate(zip(self.elements, self.ends)):
            n = count[end] - count[e.first]
            if not number or not n or self.hidden[number]:
                continue
            said = (sums[end] - sums[e.first] * powers[n]) & MASK
            place = found.setdefault(e.place, [e.outer == 0, e.article, 0, 0, 0])
            place[3] = (place[3] * powers[n] + said) & MASK
            place[4] += size[end] - size[e.first]
            if e.outer:
                around = found[self.elements[e.outer].place]
                around[2] = (around[2] * BASE + int(e.place[:15], 16)) & MASK
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        rows = [(place, top, article, signed(layout), signed(said), length) for place, (top, article, layout, said, length) in found.items()]
        return code("".join(f"{r[0]}{r[4]}" for r in rows) + str(sums[-1])), rows


def names_of(attributes: str) -> list[str]:
    return [a or b or c for a, b, c in NAMED.findall(attributes)] if "=" in attributes else []


def by_name(tag: str, attributes: str, inside_article: bool) -> int:
    """What an element's tag, class, id or role says: HIDDEN if it is not main text, DOUBTFUL if a part of a name says so."""
    if tag in FURNITURE and not (tag == "header" and inside_article):
        # Some sites wrap the whole page in a form.
        return DOUBTFUL if tag == "form" else HIDDEN
    names = " ".join(names_of(attributes)) if tag not in ("html", "body", *ARTICLE) else ""
    if not FURNITURE_WORDS.isdisjoint(names.lower().split()):
        return HIDDEN
    names += " " + re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names)
    return KEPT if FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", names.lower())) else DOUBTFUL


def code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def page_styles(pages: DataFrame) -> DataFrame:
    """(host, page, place, top, article, layout, content, size): each page's places with codes of what stands in them.

    ``page`` is a code of the whole page. Equal pages of a host give their rows once.
    """
    kinds = {"host": pa.string(), "page": pa.int64(), "place": pa.string(), "top": pa.bool_(), "article": pa.bool_(),
             "layout": pa.int64(), "content": pa.int64(), "size": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                rows = []
                for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    whole, places = Page(page or "").styles()
                    rows += [(host, whole, *place) for place in places]
                columns = list(zip(*rows)) or [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    return pages.select("host", "html").mapInArrow(
        run, "host string, page long, place string, top boolean, article boolean, layout long, content long, size long").distinct()


def entropies(styles: DataFrame, column: str) -> DataFrame:
    """Per host and place: pages, size of their text and the entropy of ``column``, from 0 to 1."""
    each = styles.groupBy("host", "place", "article", column).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    return each.groupBy("host", "place", "article").agg(
        F.sum("n").alias("pages"), F.sum("size").alias("size"),
        (1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n") + 1e-9))).alias(column))


def unimportant_places(pages: DataFrame, threshold: float, least_pages: int, least_in_article: int) -> DataFrame:
    """(host, places): branches to remove, judged where enough different pages have them."""
    styles = stored(page_styles(pages.where("host is not null")))
    nodes = entropies(styles, "layout").join(entropies(styles, "content").drop("pages", "size"), ["host", "place", "article"])
    whole = styles.where("top").groupBy("host").agg(F.sum("size").alias("whole"))
    enough = F.col("pages") >= F.when(F.col("article"), least_in_article).otherwise(least_pages)
    return stored(nodes.where(enough).where(F.greatest("layout", "content") < threshold)
                  .join(whole, "host").where("size < 0.5 * whole")
                  .groupBy("host").agg(F.collect_list("place").alias("places")))


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", threshold: float = 0.1,
                 least_pages: int = 3, least_in_article: int = 10, broadcast_places: int = 500_000) -> DataFrame:
    """Add ``text``, the main text of each page, to every row; an existing column of that name is replaced.

    Character references are decoded, white space within a block becomes one
    blank, and blocks follow each other in page order on lines of their own. Null
    and empty pages give an empty text. Pages without a readable host are judged by
    their own markup alone.

    A place is compared over the different pages of its host that have it, from
    ``least_pages`` on, or ``least_in_article`` within a marked article; so a page
    can lose a repeated notice once more pages of its site are known. Up to
    ``broadcast_places`` places to remove (24 bytes each) are sent to every task;
    more are joined.
    """
    keep = [c for c in pages.columns if c not in ("text", "removed_places")]
    host = F.lower(F.regexp_extract(url_column, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1))
    rows = pages.select(F.when(host != "", host).alias("host"), F.col(html_column).alias("html"), F.struct(*keep).alias("row"))
    removed = unimportant_places(rows, threshold, least_pages, least_in_article)
    few = (removed.agg(F.sum(F.size("places"))).first()[0] or 0) <= broadcast_places
    joined = rows.join(F.broadcast(removed) if few else removed, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = ["\n".join(Page(page or "").main_text(frozenset(places or ())))
                         for page, places in zip(part.column("html").to_pylist(), part.column("places").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    kind = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("text", T.StringType())])
    return joined.select("row", "html", "places").mapInArrow(run, kind).select("row.*", "text")
