"""Visible text of web pages, laid out as a browser would.

A tree builder closes elements that HTML lets authors leave open. Each element is
rendered when it closes: inline text flows together, blocks stand on lines of their
own, paragraphs and headings have a blank line around them, list items a marker and
an indent, and the cells of a table line up in columns.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

#: A comment, a tag (also one with an unclosed quote) or a declaration.
_TOKEN = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?:(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[^>]*+>)|<[!?][^>]*+>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_MAY_HIDE = re.compile("hidden|display", re.I)
_HIDING_STYLE = re.compile(r"(?:^|[;/])\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_NUMBER = re.compile(r"""\b(colspan|start)\s*=\s*["']?(\d{1,3})""", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")
_BREAK = "\x0b"

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup and, but for text areas and xmp, never shown.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
INVISIBLE = frozenset("head script style title template noscript iframe noembed noframes object audio video canvas select datalist".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre xmp blockquote figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li main menu nav section summary tr td th caption thead tbody tfoot".split()
)
#: Parts of drawings and formulas that are never shown, that show text, and that may hold HTML.
UNDRAWN = frozenset("title desc metadata annotation annotation-xml".split())
LABELS = frozenset("text foreignobject mi mn mo ms mtext".split())
HOLDS_HTML = frozenset("foreignobject desc title mi mn mo ms mtext annotation-xml".split())
#: HTML elements whose start ends a drawing or formula left open.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: All that may stand in a head; text or any other element ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: Open elements that the start of an element closes, and elements beyond which it closes none.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{name: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for name in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
}
_SCOPE = {"table", "td", "th", "caption", "object", "template"}


def _hides(attributes: str) -> bool:
    """Whether the attributes have ``hidden`` or a style that hides; other values may hold any words."""
    if not _MAY_HIDE.search(attributes):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or (name.lower() == "style" and _HIDING_STYLE.search(html.unescape("".join(values)))):
            return True
    return False


class _Element:
    __slots__ = ("drawing", "hidden", "number", "parts", "rows", "shows_text", "span", "tag")

    def __init__(self, tag: str, attributes: str, parent: _Element | None = None):
        self.tag, self.parts, self.rows = tag, [], []
        #: Whether it is part of an SVG drawing or a formula, and whether text right inside it is shown.
        self.drawing = tag in ("svg", "math") or (parent is not None and parent.drawing and parent.tag not in HOLDS_HTML)
        self.shows_text = tag != "svg" and (parent is None or parent.shows_text or tag in LABELS)
        self.hidden = (parent is not None and parent.hidden) or tag in (UNDRAWN if self.drawing else INVISIBLE) or (bool(attributes) and _hides(attributes))
        numbers = dict(_NUMBER.findall(attributes.lower())) if attributes and tag in ("td", "th", "ol") else {}
        self.span, self.number = max(1, int(numbers.get("colspan", 1))), int(numbers.get("start", 1))


class _Open(list):
    """Open elements, outermost first, and how many there are of each tag."""

    def __init__(self):
        super().__init__([_Element("", "")])
        self.of = Counter()

    def begin(self, element: _Element) -> None:
        self.append(element)
        self.of[element.tag] += 1

    def end(self) -> _Element:
        element = self.pop()
        self.of[element.tag] -= 1
        return element


def visible_text(page: str | None) -> str:
    """All visible text of a page; the empty text for NULL. Broken markup never fails."""
    page = page or ""
    open_ = _Open()
    at = 0
    closed = page.rfind(">") + 1
    while match := _TOKEN.search(page, at, closed):
        _add_text(open_, page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.group("end", "tag", "attributes")
        if tag is None:
            if open_[-1].drawing and page.startswith("<![CDATA[", match.start()):
                end = page.find("]]>", match.start())
                at = end + 3 if end >= 0 else len(page)
                if open_[-1].shows_text and not open_[-1].hidden:
                    open_[-1].parts.append(page[match.start() + 9 : end if end >= 0 else len(page)])
            continue
        tag = tag.lower()
        if closing:
            _close(open_, {tag}, _SCOPE - {tag} if tag not in ("table", "body", "html") else set())
            continue
        _imply(open_, tag)
        element = _Element(tag, attributes or "", open_[-1])
        if element.drawing and (attributes or "").endswith("/"):
            continue
        if tag in VOID:
            _add_void(open_[-1], tag)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if tag == "textarea" and not element.hidden:
                open_[-1].parts.append(html.unescape(page[at : end.start() if end else len(page)]))
            elif tag == "xmp" and not element.hidden:
                open_[-1].parts.append((2, page[at : end.start() if end else len(page)].strip("\n")))
            at = end.end() if end else len(page)
        else:
            open_.begin(element)
    _add_text(open_, page[at:])
    while len(open_) > 1:
        _finish(open_)
    return _flow(open_[0].parts)


def _imply(open_: _Open, tag: str) -> None:
    """Close what the start of ``tag`` ends though its end tag is missing."""
    while tag in ENDS_DRAWING and open_[-1].drawing and open_[-1].tag not in HOLDS_HTML:
        _finish(open_)
    if tag in CLOSES:
        _close(open_, *CLOSES[tag])
    elif tag in BLOCKS:
        _close(open_, {"p"}, _SCOPE)
    if open_[-1].tag == "head" and tag not in IN_HEAD:
        _finish(open_)


def _close(open_: _Open, tags: set[str], beyond: set[str]) -> None:
    for k in range(len(open_) - 1, 0, -1) if any(open_.of[tag] for tag in tags) else ():
        if open_[k].tag in tags:
            while len(open_) > k:
                _finish(open_)
            return
        if open_[k].tag in beyond:
            return


def _add_text(open_: _Open, text: str) -> None:
    if open_[-1].tag == "head" and text.strip(" \t\n\r\f"):
        _finish(open_)
    if text and open_[-1].shows_text and not open_[-1].hidden:
        open_[-1].parts.append(html.unescape(text) if "&" in text else text)


def _add_void(element: _Element, tag: str) -> None:
    if tag == "br":
        element.parts.append(_BREAK)
    elif tag == "hr":
        element.parts.append((2, ""))


def _flow(parts: list) -> str:
    """Inline text and blocks (margin, text) as one text; the larger of two margins counts."""
    out, gap, inline = [], 0, []

    def put(text: str, margin: int) -> None:
        nonlocal gap
        gap = max(gap, margin)
        if text:
            out.append("\n" * gap * bool(out) + text)
            gap = margin

    for part in [*parts, (0, "")]:
        if isinstance(part, str):
            inline.append(part)
            continue
        if inline:
            text = _SPACES.sub(" ", "".join(inline))
            put("\n".join(line.strip(" ") for line in text.split(_BREAK)).strip("\n"), 1)
            inline = []
        put(part[1], part[0])
    return "".join(out)


def _finish(open_: _Open) -> None:
    """Render the innermost open element into its parent.

    Rows go up to the table, whatever stands between; without a table they are lines of their own.
    """
    element = open_.end()
    parent, tag = open_[-1], element.tag
    if element.hidden:
        return
    if tag in ("td", "th") and (open_.of["table"] or open_.of["tr"]):
        parent.rows.append([_flow([*element.parts, (1, _aligned(element.rows))]).replace("\n", " "), *[""] * (element.span - 1)])
        return
    if tag == "tr":
        row, own = [cell for cells in element.rows for cell in cells], _flow(element.parts)
        row += [own.replace("\n", " ") if row else own] if own or not row else []
        if open_.of["table"] or open_.of["tr"]:
            parent.rows.append(row)
        else:
            parent.parts.append((1, _aligned([row])))
        return
    if tag == "table":
        parent.parts.append((2, _flow([*element.parts, (1, _aligned(element.rows))])))
        return
    parent.rows += element.rows
    if element.drawing and tag in LABELS:
        parent.parts += [" ", *element.parts, " "]
    elif tag not in BLOCKS or tag in ("thead", "tbody", "tfoot"):
        parent.parts += element.parts
    elif tag == "pre":
        parent.parts.append((2, "".join(x if isinstance(x, str) else f"\n{x[1]}\n" for x in element.parts).replace(_BREAK, "\n").strip("\n")))
    elif tag == "li":
        marker = f"{parent.number}. " if parent.tag == "ol" else "- "
        parent.number += 1
        text = _flow(element.parts)
        if text:
            parent.parts.append((1, marker + re.sub(r"\n(?=.)", "\n" + " " * len(marker), text)))
    else:
        parent.parts.append((2 if tag in SPACED and parent.tag != "li" else 1, _flow(element.parts)))


def _aligned(rows: list) -> str:
    """Rows of cells as lines whose columns begin at the same place."""
    widths = [max(len(row[k]) for row in rows if k < len(row)) for k in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(cell.ljust(w) for cell, w in zip(row, widths, strict=False)).rstrip() for row in rows)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: id and ``text``. A NULL page has the empty text; other columns are not read."""

    def render(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                piece = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(map(visible_text, piece.column(1).to_pylist()), pa.string())], ["id", "text"])

    return pages.select(id_col, html_col).mapInArrow(render, f"`{id_col}` {pages.schema[id_col].dataType.simpleString()}, text string")
