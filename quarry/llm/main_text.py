"""Main text of web pages by scoring the tree of containers.

Paragraphs give points for their length and commas to the container they stand in and, in
part, to those around it, discounted by how much of their text is links. The container with
most points lies in the article. An article or main element around it is kept whole; without
one, all text of the page is kept but lists of links beside that container.

Menus, headers (an article's own header, too), footers, sidebars and the like are left out. But
where such an element or mark surrounds nearly all of a page with its article or main heading,
as a form or a wrapper named for its layout may, it says nothing about the text inside and is
passed over.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.text import with_text_columns
from quarry.sources.tables import read_table

# Elements whose content is never article text.
DROPPED = frozenset("script style noscript template svg canvas iframe object head button select textarea dialog".split())
# Elements beside the article, unless they surround the page.
BESIDE = frozenset("nav header footer aside form menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var label".split()
)
CONTAINERS = frozenset("article body div main section td table blockquote".split())
# Elements that mark a whole article.
WHOLE = frozenset(("article", "main"))
# Words in a class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead comment comments disqus respond cookie cookies "
    "consent notice notices popup modal newsletter subscribe signup share sharing social related "
    "recommended pagination pager toolbar widget complementary contentinfo search header".split()
)
# Those that never surround an article.
NEVER_AROUND = frozenset("ad ads advert adverts advertisement comment comments disqus respond cookie cookies consent popup modal".split())
# Least share of a page's points outside of what is left out; below it, what surrounds the
# page is passed over.
LEAST_LEFT = 0.1
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
FIELDS = "text string, n_chars long"


class Container:
    """An element that can be the article, with its points, characters and those in links.

    Containers are numbered as they open, so that those inside one follow it without a gap, up
    to ``last``."""

    __slots__ = ("parent", "tag", "place", "last", "points", "chars", "linked")

    def __init__(self, parent: Container | None, tag: str = "", place: int = 0):
        self.parent, self.tag, self.place, self.last = parent, tag, place, place
        self.points = self.chars = self.linked = 0.0

    def within(self, other: Container) -> bool:
        return other.place <= self.place <= other.last


class Aside:
    """An element that is left out unless it is passed over."""

    __slots__ = ("parent", "never_around", "holds_article", "passed_over", "points")

    def __init__(self, parent: Aside | None, never_around: bool):
        self.parent, self.never_around = parent, never_around or (parent is not None and parent.never_around)
        self.holds_article = self.passed_over = False
        self.points = 0.0

    def left_out(self) -> bool:
        at: Aside | None = self
        while at is not None and at.passed_over:
            at = at.parent
        return at is not None


class Page(HTMLParser):
    """Collects a page's blocks of text, each with its container and its share of links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.containers = [Container(None)]
        # Open elements: tag, container, the element around it that may be left out, and
        # whether its content is dropped.
        self.open: list[tuple[str, Container, Aside | None, bool]] = [("", self.containers[0], None, False)]
        self.blocks: list[tuple[Container, str, float]] = []
        self.asides: list[Aside | None] = []
        self.buffer: list[str] = []
        self.links = self.in_link = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.buffer).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(1.0, self.links / len(text))))
            self.asides.append(self.open[-1][2])
        self.buffer, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "td", "tr", "option") or tag in CONTAINERS:
                self._close_implied("li" if tag == "li" else "p")
        if tag in VOID:
            return
        _, container, aside, dropped = self.open[-1]
        if not dropped:
            dropped = tag in DROPPED
            marks = _marks(attrs) if tag not in ("html", "body", "article", "main") else frozenset()
            if tag in BESIDE or marks:
                aside = Aside(aside, not marks.isdisjoint(NEVER_AROUND))
            if tag in WHOLE or tag == "h1":
                around = aside
                while around is not None and not around.holds_article:
                    around.holds_article, around = True, around.parent
            if tag in CONTAINERS:
                container = Container(container, tag, len(self.containers))
                self.containers.append(container)
        self.open.append((tag, container, aside, dropped))
        self.in_link += tag == "a"

    def _close_implied(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == tag:
                self._close(at)
                return
            if name not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def _close(self, at: int) -> None:
        self.in_link -= sum(name == "a" for name, *_ in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.buffer.append(data)
            if self.in_link:
                self.links += len(data)


def _marks(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
    return MARKS.intersection(_WORD.findall(_CAMEL.sub(" ", named).lower())) if named else frozenset()


def _points(text: str, links: float) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links) if len(text) >= 25 else 0.1


def _article_blocks(page: Page) -> list[tuple[Container, str, float]]:
    """Blocks outside of menus, sidebars and the like."""
    blocks = list(zip(page.blocks, page.asides, strict=True))
    total = sum(_points(text, links) for (_, text, links), _ in blocks)
    while True:
        left = [block for block, aside in blocks if aside is None or not aside.left_out()]
        if sum(_points(text, links) for _, text, links in left) >= LEAST_LEFT * total:
            return left
        # Pass over the outermost element that holds most of the rest.
        outer: dict[int, Aside] = {}
        for (_, text, links), aside in blocks:
            found, at = None, aside
            while at is not None:
                found, at = (found if at.passed_over else at), at.parent
            if found is not None and found.holds_article and not found.never_around:
                if id(found) not in outer:
                    outer[id(found)], found.points = found, 0.0
                found.points += _points(text, links)
        most = max(outer.values(), key=lambda a: a.points, default=None)
        if most is None or most.points < total / 2:
            return left
        most.passed_over = True


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by blanks; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    blocks = _article_blocks(page)
    if not blocks:
        return ""
    for container, text, links in blocks:
        container.points += _points(text, links)
        container.chars += len(text)
        container.linked += len(text) * links
    for inner in reversed(page.containers[1:]):  # from the leaves to the root
        inner.parent.points += inner.points / 2
        inner.parent.chars += inner.chars
        inner.parent.linked += inner.linked
        inner.parent.last = max(inner.parent.last, inner.last)
    containers = [c for c in page.containers if c.chars]
    best = max(containers, key=lambda c: c.points)
    marked = [c for c in containers if c.tag in WHOLE and best.within(c)]
    if not marked:
        lists = _link_lists(page.containers, best)
        free = (c.place for c in page.containers if c.tag in ("", "body") and best.within(c))
        outermost = set(free)
        return " ".join(
            text
            for container, text, links in blocks
            if container.within(best)
            or not (container.place in lists or (links >= 0.5 and container.place in outermost))
        )
    whole = marked[0]
    siblings = [c for c in containers if c.parent is whole.parent and c.points >= whole.points / 5]
    kept = []
    for container, text, links in blocks:
        beside = container is whole.parent and len(text) >= 80 and links < 0.25
        if beside or container.within(whole) or any(container.within(s) for s in siblings):
            kept.append(text)
    return " ".join(kept)


def _link_lists(containers: list[Container], best: Container) -> set[int]:
    """Places of the containers beside the best one that are mostly links, or lie in such."""
    lists: set[int] = set()
    for c in containers:
        beside = not best.within(c)
        if beside and (c.linked >= c.chars / 2 or (c.parent is not None and c.parent.place in lists)):
            lists.add(c.place)
    return lists


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the html column by ``text`` and ``n_chars`` (its code points).

    Whole pages are read; null, empty and text-free pages give an empty text."""

    def extract(found: list[str | None]) -> tuple[list[str], list[int]]:
        texts = [main_text(h) for h in found]
        return texts, [len(t) for t in texts]

    return with_text_columns(pages, html, FIELDS, lambda: extract, keep_text=False)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
