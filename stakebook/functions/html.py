"""Extract elements from HTML pages. Nesting and implied end tags need a real parser, so this runs in a Python UDF."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Tag sets from the HTML standard: void elements, head elements, and block elements that close an open paragraph.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEAD_TAGS = set(
    "html head base link meta noscript script style template title".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " li main menu nav ol p pre section table ul".split()
)

# Maps a start tag to the open elements it implicitly closes. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_UNTERMINATED_ENTITY = re.compile(r"&([a-zA-Z0-9]++(?!;)=?)")


def _escape_unless_entity(found: re.Match) -> str:
    return found[0] if found[1] in html5 else f"&amp;{found[1]}"


@dataclass
class _Element:
    tag: str
    attributes: dict[str, str | None]
    in_body: bool
    own_text: str = ""


class _ElementParser(HTMLParser):
    """Collect elements in document order, storing each element's first direct text node as ``own_text``."""

    CDATA_CONTENT_ELEMENTS = (
        "script",
        "style",
        "title",
        "textarea",
        "iframe",
        "noembed",
        "noframes",
        "xmp",
    )

    def __init__(self, html: str):
        super().__init__()
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._in_body = False
        self._in_own_text = False
        self.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        # Drop a truncated trailing tag or comment, which some Python versions would emit as text on close().
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, per the HTML standard. Some Python versions would raise an error."""
        return self.parse_bogus_comment(i, report)

    def _attributes(self, attrs: list[tuple[str, str | None]]) -> dict[str, str | None]:
        """Return the attributes, keeping the first of any duplicates. ``&copy`` in ``?a=1&copy=2`` is not decoded."""
        tag_text = self.get_starttag_text()
        if (
            "&" in tag_text
            and (escaped := _UNTERMINATED_ENTITY.sub(_escape_unless_entity, tag_text))
            != tag_text
        ):
            return _ElementParser(escaped).elements[0].attributes
        return dict(reversed(attrs))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self.handle_endtag("a" if tag == "a" else "p")
        while self._open and self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].tag)
        self._in_own_text = False
        self._in_body = self._in_body or tag not in _HEAD_TAGS
        element = _Element(
            tag,
            self._attributes(attrs),
            self._in_body and tag not in ("html", "head", "body"),
        )
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._open_tags["svg"] or self._open_tags["math"]:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._open_tags[self._open.pop().tag] -= 1
            self._in_own_text = False

    def handle_comment(self, data: str) -> None:
        self._in_own_text = False

    def handle_data(self, data: str) -> None:
        if self._open and (self._in_own_text or not self._open[-1].own_text):
            self._open[-1].own_text += data
            self._in_own_text = True


def _extract_elements(
    html: Column | str,
    field_names: list[str],
    extractor: Callable[[_Element], tuple | None],
) -> Column:
    """Return an array with one struct of string fields per element, skipping those where ``extractor`` returns None."""
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in field_names]))

    def parse_pages(pages: pa.Array) -> pa.Array:
        parsers = (_ElementParser(page.as_py() or "") for page in pages)
        return pa.array(
            [list(filter(None, map(extractor, parser.elements))) for parser in parsers],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimiser doesn't duplicate it into a filter and parse every page twice.
    return F.arrow_udf(parse_pages, from_arrow_type(arrow_type)).asNondeterministic()(
        html
    )


def anchors(html: Column | str) -> Column:
    """Extract each link's ``href`` and ``own_text``, decoding entities. Links in comments or scripts are ignored."""

    def extract_anchor(element: _Element) -> tuple | None:
        if element.tag == "a" and "href" in element.attributes:
            return element.attributes["href"] or "", element.own_text
        return None

    return _extract_elements(html, ["href", "own_text"], extract_anchor)


def body_elements(html: Column | str) -> Column:
    """Extract the ``id``, ``classes`` and ``own_text`` of every element in the body, except scripts and styles."""

    def extract_body_element(element: _Element) -> tuple | None:
        if element.in_body and element.tag not in ("script", "style"):
            return (
                element.attributes.get("id"),
                element.attributes.get("class"),
                element.own_text,
            )
        return None

    return _extract_elements(html, ["id", "classes", "own_text"], extract_body_element)
