"""Main text of web pages by tree scoring.

Every paragraph gives points for its length and commas to the elements around it: all to
its parent, half to the next, a third to the one above. Text inside links earns nothing.
The element with the most points holds the article. If it lies inside an ``article`` or
``main`` element, all of that element's text belongs to it, however short its parts are.
Neighbours that score well beside it are kept too. Elements that never hold article text
(menus, footers, scripts) take no part, nor do forms and elements named as adverts, notices or comments, unless the article itself
lies inside them: some pages are one large form, or name their layout after its sidebar.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "nobr", "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span",
    "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
BOILERPLATE = {
    "head", "nav", "menu", "footer", "aside", "button", "select", "dialog", "object", "svg", "canvas",
} | RAW
ARTICLE = {"html", "body", "main", "article"}
# Words in class, id or role that mark an element as something beside the article. After "with"
# or "no" they only tell what the page around it has.
BESIDE = re.compile(
    r"(?:^|[\s_-])((?:with|without|has|no)[_-])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|header|menu|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
# Of these, words for parts of a layout, which can also name the whole of it.
LAYOUT = re.compile(r"[\s_-]*(?:banner|footer|header|menu|nav|navbar|navigation|sidebar|toolbar)", re.I)
# An open element of the first kind ends where one of the second begins.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
SIBLING_SHARE = 0.2


MAIN = ("article", "main")


class Element:
    """``beside``: never holds article text. ``marks``: names that tell the same, unless the article is inside.

    ``article`` is the nearest ``article`` or ``main`` element, itself included.
    """

    __slots__ = ("tag", "above", "place", "beside", "marks", "article", "points")

    def __init__(self, tag: str, above: Element | None, place: int = 0, marks: Sequence[str] = ()):
        self.tag, self.above, self.place, self.marks, self.points = tag, above, place, marks, 0.0
        self.beside = above is not None and is_beside(tag, above)
        self.article = self if tag in MAIN else above and above.article


def is_beside(tag: str, above: Element) -> bool:
    """Whether an element, or one around it, never holds article text."""
    # an article's own header holds its title
    return above.beside or tag in BOILERPLATE or (tag == "header" and above.article is None)


def marks_of(tag: str, attributes: str) -> list[str]:
    """What marks an element as something beside the article; ``header`` goes by its place alone."""
    if tag == "header":
        return []
    found = [m for a, b, c in NAMES.findall(attributes) for m in BESIDE.finditer(a or b or c)]
    return ["form"] * (tag == "form") + [m[0] for m in found if not m[1]]


# The element that holds a text block, its text, its share of link text.
Block = tuple[Element, str, float]


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """A page's elements in the order they begin, and its text blocks that may belong to the article."""
    here = Element("html", None)
    elements, blocks = [here], []
    is_open = Counter()  # open elements below the first, by tag
    parts: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not here.beside:
            blocks.append((here, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def close() -> str:
        nonlocal here
        tag, here = here.tag, here.above
        is_open[tag] -= 1
        return tag

    while at < len(page):
        found = TOKEN.search(page, at)
        text = page[at : found.start() if found else None]
        if text:
            parts.append(text)
            linked += len(text) * (in_link > 0)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag == "a":
            in_link = 0 if closing else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            while is_open[tag] and close() != tag:
                pass
            continue
        while here.above and here.tag in CLOSED_BY and (CLOSED_BY[here.tag] is None or tag in CLOSED_BY[here.tag]):
            close()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            here = Element(tag, here, len(elements), marks_of(tag, found[3]))
            elements.append(here)
            is_open[tag] += 1
    end_block()
    return elements, blocks


def points_of(text: str, linked: float) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)


class Contents:
    """What each element holds, itself and all below it, by the element's place in the page.

    ``points`` of its blocks, the ``first`` of them, the tags directly around them
    (``holders``), and for those inside an unmarked ``article`` or ``main`` also the tags of
    these (``inner``).
    """

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.points = [0.0] * len(elements)
        self.first = [len(blocks)] * len(elements)
        self.holders: list[frozenset[str]] = [frozenset()] * len(elements)
        self.inner = list(self.holders)
        for number, (holder, text, linked) in enumerate(blocks):
            self.points[holder.place] += points_of(text, linked)
            self.first[holder.place] = min(self.first[holder.place], number)
            self.holders[holder.place] = frozenset({holder.tag} & {"h1", *MAIN})
        for element in reversed(elements):  # what is below comes before what is around
            i = element.place
            if element.tag in MAIN and not element.marks and self.first[i] < len(blocks):
                self.inner[i] |= self.holders[i] | {element.tag}
            if element.above:
                j = element.above.place
                self.points[j] += self.points[i]
                self.first[j] = min(self.first[j], self.first[i])
                self.holders[j] |= self.holders[i]
                self.inner[j] |= self.inner[i]


def unmarked(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Blocks outside marked elements, after taking the marks off those that hold the article.

    Such an element outweighs all text outside marks, and is a form, is named after a part of
    the layout or has an ``article`` with a main heading; comments can be ``article`` elements
    too, but without one. A form around an ``article`` and any element around ``main`` need no
    weight. No element beside an ``article`` or ``main`` that has text outside marks can hold
    the article.

    Text outside marks only grows as marks are taken off, so an element that doesn't hold the
    article never will: each is judged once, the heaviest first.
    """
    contents = Contents(elements, blocks)
    marked = [bool(e.marks) and e.tag not in ARTICLE for e in elements]
    below: list[list[Element]] = [[] for _ in elements]
    ends = list(range(1, len(elements) + 1))  # where the elements inside each one end
    own = [0.0] * len(elements)
    for element in reversed(elements[1:]):
        below[element.above.place].append(element)
        ends[element.above.place] = max(ends[element.above.place], ends[element.place])
    for holder, text, linked in blocks:
        own[holder.place] += points_of(text, linked)
    has_text = {holder.place for holder, _, _ in blocks}
    free = [False] * len(elements)
    total, any_free = 0.0, False
    deepest: Element | None = None  # of the articles with free text, while each lies in the next
    beside_each_other = False

    def lies_in(element: Element, around: Element) -> bool:
        return around.place <= element.place < ends[around.place]

    def set_free(top: Element) -> None:
        nonlocal total, any_free, deepest, beside_each_other
        waiting = [top]
        while waiting:
            element = waiting.pop()
            if marked[element.place]:
                continue
            free[element.place] = True
            waiting += below[element.place]
            if element.place in has_text:
                total += own[element.place]
                any_free = True
                if element.article and (deepest is None or lies_in(element.article, deepest)):
                    deepest = element.article
                elif element.article and not lies_in(deepest, element.article):
                    beside_each_other = True

    def holds_article(element: Element) -> bool:
        if beside_each_other or (deepest and not lies_in(element, deepest)):
            return False
        inner = contents.inner[element.place] if element.article is None else ()
        if "main" in inner or ("article" in inner and element.tag == "form"):
            return True
        layout = all(m == "form" or LAYOUT.fullmatch(m) for m in element.marks)
        return contents.points[element.place] > total and (
            layout or "h1" in inner or ("article" in inner and not any_free)
        )

    set_free(elements[0])
    candidates = [e for e in elements if marked[e.place] and contents.first[e.place] < len(blocks)]
    for element in sorted(candidates, key=lambda e: (-contents.points[e.place], contents.first[e.place], -e.place)):
        if holds_article(element):
            marked[element.place] = False
            if free[element.above.place]:
                set_free(element)
    return [block for block in blocks if free[block[0].place]]


def whole_article(element: Element) -> Element:
    """The outermost ``article`` around an element, else the outermost ``main``, else itself."""
    outermost: dict[str, Element] = {}
    around = element.article
    while around is not None:
        outermost[around.tag] = around
        around = around.above and around.above.article
    return outermost.get("article") or outermost.get("main") or element


def main_text(page: str) -> str:
    """The article's blocks, one a line; empty if the page has none.

    The work grows with the length of the page, however deep its elements are nested.
    """
    elements, blocks = read_page(page)
    blocks = unmarked(elements, blocks)
    if not blocks:
        return ""
    scored: dict[Element, int] = {}
    for holder, text, linked in blocks:
        points = points_of(text, linked)
        # text directly in a container counts for it; a paragraph's text for what is around it
        element = holder if holder.tag in ARTICLE | {"div", "section", "td"} or not holder.above else holder.above
        if element is not holder:
            holder.points += points
        for part in (1, 2, 3):
            if element is None:
                break
            element.points += points / part
            scored.setdefault(element, len(scored))
            element = element.above
    best = max(scored, key=lambda e: (e.points, -scored[e]))
    least = SIBLING_SHARE * best.points
    best = whole_article(best)
    kept: list[bool] = []
    for e in elements:
        kept.append(e is best or (e.above is best.above and e.points >= least) or (e.above is not None and kept[e.above.place]))
    return "\n".join(text for holder, text, _ in blocks if kept[holder.place])


def extract(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page.

    Null, empty and text-free pages give an empty string. Character references are
    decoded, white space inside a block becomes one space, and blocks are joined in page
    order by one line break; nothing else is dropped or cut. An existing column ``into``
    is replaced; all others stay.
    """

    @F.arrow_udf("string")
    def extracted(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "") for x in batch], pa.string())

    return pages.withColumn(into, extracted(F.col(f"`{page}`")))


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every page."""
    return extract(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
