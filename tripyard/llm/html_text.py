"""Main text of web pages by tree scoring.

Blocks of text pass points for their length and commas to the elements
above them, discounted by the share of their text that is links. The element
with most points shows where the article is. All text of the <article> or
<main> around it is kept, and without one all text of the page but menus.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, a tag (quoted attribute values may hold ">"), other mark-up declarations, or text.
_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>|<[/!?][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)|([^<]+|<)""",
    re.S,
)
_RAW_TEXT = {"script", "style", "noscript", "template", "svg", "annotation", "annotation-xml", "iframe", "textarea", "title", "head"}
_RAW_ENDS = {name: re.compile(f"</{name}[^>]*>" + "|(?=<body)" * (name == "head"), re.I) for name in _RAW_TEXT}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NOT_ARTICLE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"} | _RAW_TEXT
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE = _HEADINGS | {"p", "pre", "blockquote"}
_ITEMS = {"li", "dt", "dd", "td", "th"}
# Open elements that a new element of the kind ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"ul", "ol", "dl", "table", "body", "html", "article", "section", "div", "main"}
# Words in class, id or role that mark what stands around an article.
_WORDS = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"signup|comments?|disqus|respon(?:d|ses)|replies|side-?bar|widget|related|recommend\w*|share|social|nav\w*|menu|"
    r"breadcrumbs?|pagination|pager|footer|masthead|complementary|navigation|contentinfo|search)"
)
_AROUND = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
# A class or role made of such words and names of boxes only.
_BOXES = r"(?:area|articles?|bar|block|body|box|buttons?|container|content|form|items?|links?|list|posts?|section|slot|wrap|wrapper)"
_WHOLLY_AROUND = re.compile(rf"(?<!\S)(?:{_BOXES}[_-]+)*{_WORDS}(?:[_-]+(?:{_WORDS}|{_BOXES}))*(?!\S)", re.I)
_MARKED = re.compile(r"class|id|role|hidden", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def _is_hidden(marks: dict[str, str]) -> bool:
    return "hidden" in marks or marks.get("aria-hidden", "").lower() == "true" or marks.get("class", "").lower() == "hidden"


class _Element:
    __slots__ = ("name", "above", "skipped", "in_link", "score", "article", "in_prose", "doubt", "length", "linked")

    def __init__(self, name: str, above: _Element | None, skipped: bool):
        self.name, self.above, self.skipped = name, above, skipped
        self.in_link = name == "a" or bool(above and above.in_link)
        self.score = 0.0
        #: The outermost <article> or <main> around it.
        self.article = above and above.article or (self if name in ("article", "main") else None)
        self.in_prose = name in _HEADINGS or name == "p" or bool(above and above.in_prose and name not in _BLOCKS)
        #: The innermost element around it, or itself, that may not belong to the article, and the text in that.
        self.doubt = above and above.doubt
        self.length = self.linked = 0


class _Page:
    """Blocks of text in page order, each with the element that holds it."""

    def __init__(self, source: str):
        self.top = self.now = _Element("html", None, False)
        self.blocks: list[tuple[_Element, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.doubts: list[_Element] = []
        at = 0
        while token := _TOKENS.match(source, at):
            at = token.end()
            closing, name, attributes, text = token.groups()
            name = name and name.lower()
            if text is not None:
                if not self.now.skipped:
                    self.parts.append(text)
                    self.linked += len(text) * self.now.in_link
            elif name and closing:
                self._close(name)
            elif name in _RAW_TEXT:
                if not attributes.endswith("/"):
                    end = _RAW_ENDS[name].search(source, at)
                    at = end.end() if end else len(source)
            elif name:
                self._open(name, attributes)
        self._end_block()
        self._settle_doubts()

    def _open(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self._end_block()
            self._close_open({"p"}, _SCOPES)
            if name in _ENDS:
                self._close_open(_ENDS[name], _SCOPES - {"div"})
        elif name == "br":
            self.parts.append(" ")
        if name in _VOID:
            return
        marks = {}
        if attributes and _MARKED.search(attributes):
            marks = {key.lower(): a or b or c for key, a, b, c in reversed(_ATTRIBUTE.findall(attributes))}
        sure, doubtful = self._stands_around(name, marks)
        skipped = self.now.skipped or name in _NOT_ARTICLE or sure
        if name == "header":  # a site's header, or the head of an article, of which the headline counts
            skipped = True
        if name in _HEADINGS and not _is_hidden(marks) and self._in_article_header():
            skipped = False
        self.now = _Element(name, self.now, skipped)
        if doubtful and not skipped:
            self.now.doubt = self.now
            self.doubts.append(self.now)

    def _stands_around(self, name: str, marks: dict[str, str]) -> tuple[bool, bool]:
        """Whether an element surely, or perhaps, stands around the article by its marks.

        Ids are often made from headings, so in an article or section an id
        says little by itself, and neither does a part of a class. Headings
        and the phrases in prose always belong to the text around them.
        """
        if not marks or name in ("html", "body", "article", "main"):
            return False, False
        if _is_hidden(marks):
            return True, False
        if name in _HEADINGS or (self.now.in_prose and name not in _BLOCKS):
            return False, False
        classes, own_id = marks.get("class", ""), marks.get("id", "")
        if _WHOLLY_AROUND.search(classes) or _WHOLLY_AROUND.search(marks.get("role", "")):
            return True, False
        by_class, by_id = bool(_AROUND.search(classes)), bool(_AROUND.search(own_id))
        if name not in _BLOCKS or name == "p":
            return False, False
        in_text = self.now.article or name == "section" or "section" in classes.lower().split()
        sure = by_class and by_id if in_text else by_class or by_id
        return sure, by_class or by_id

    def _settle_doubts(self) -> None:
        """Drop the doubtful elements whose text is mostly links."""
        for holder, text, linked in self.blocks:
            if holder.doubt:
                holder.doubt.length += len(text)
                holder.doubt.linked += linked
        for element in reversed(self.doubts):
            if outer := element.above.doubt:
                outer.length += element.length
                outer.linked += element.linked
        for element in self.doubts:
            outer = element.above.doubt
            element.skipped = 2 * element.linked >= element.length or bool(outer and outer.skipped)
        self.blocks = [block for block in self.blocks if not (block[0].doubt and block[0].doubt.skipped)]

    def _in_article_header(self) -> bool:
        at = self.now
        while at and at.name != "header":
            at = at.above
        while at and at.name not in ("article", "main"):
            at = at.above
            if at and at.skipped:
                return False
        return at is not None

    def _close_open(self, names: set[str], scopes: set[str]) -> None:
        at = self.now
        while at.above and at.name not in scopes:
            if at.name in names:
                self.now = at.above
                return
            at = at.above
        if at.name in names and at.above:
            self.now = at.above

    def _close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_block()
        at = self.now
        while at.above and at.name != name:
            if name not in _BLOCKS and at.name in _BLOCKS:
                return  # a stray end tag of a phrase doesn't end a block
            at = at.above
        if at.above:
            self.now = at.above

    def _end_block(self) -> None:
        if self.parts:
            if text := " ".join(html.unescape("".join(self.parts)).split()):
                holder = self.now
                while holder.above and holder.name not in _BLOCKS:
                    holder = holder.above
                self.blocks.append((holder, text, self.linked))
            self.parts, self.linked = [], 0


def _is_inside(element: _Element | None, outer: _Element) -> bool:
    while element and element is not outer:
        element = element.above
    return element is outer


def _is_beside(holder: _Element, article: _Element, least: float) -> bool:
    """Whether a block is prose next to the article or in a neighbour of at least so many points."""
    at = holder
    while at and at.above is not article.above:
        at = at.above
    return bool(at) and (at.score >= least or at.name in _PROSE)


def main_text(source: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Character references are decoded
    and white space inside a block becomes one space. Empty if there is none.
    """
    page = _Page(source or "")
    scored: list[_Element] = []
    for holder, text, linked in page.blocks:
        points = (1 + text.count(",") + len(text) / 100) * (1 - min(1.0, linked / len(text)))
        at, share = holder.above if holder.name in _PROSE | {"li", "td"} else holder, 1.0
        while at and share > 0.1:
            if not at.score:
                scored.append(at)
            at.score += points * share
            at, share = at.above, share / 2
    best = max(scored, key=lambda element: element.score, default=page.top)
    mixed = {holder.above for holder, text, linked in page.blocks if holder.name in _ITEMS and 2 * linked < len(text)}
    chosen, titled = [], False
    for holder, text, linked in page.blocks:
        # Links are a menu unless they stand in the article, under a heading or in a list with other text.
        links = 2 * linked >= len(text) and holder.name not in _PROSE
        menu = links and not titled and not (holder.name in _ITEMS and holder.above in mixed)
        if best.article:
            apart = holder.article is not best.article
            kept = not (apart and menu) and (holder.article or _is_beside(holder, best.article, 0.2 * best.score))
        else:
            kept = not menu or not best.score or _is_inside(holder, best)
        if kept:
            chosen.append(text)
        titled = bool(kept) and (holder.name in _HEADINGS or (titled and links))
    return "\n\n".join(chosen)


def extract_text(page: Column) -> Column:
    """``main_text`` of a column of HTML; empty for null."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(source.as_py()) for source in pages], pa.string())

    return extract(page)
