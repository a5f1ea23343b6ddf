"""Parse HTML into text blocks and their enclosing elements, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML element categories: void (no content), raw text (content is not markup) and inline (no block boundary).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup svg time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements it implicitly closes. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "option": {"option"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:-->|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element, with its parent and the tag of its nearest block-level ancestor (or itself)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block_tag: str


class TextRun(NamedTuple):
    """Decoded text between two tags, with its innermost enclosing element and block index."""

    text: str
    element: Element
    block: int


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return a page's elements (parents before children) and its text runs in document order."""
    elements = [Element("", {}, None, "")]
    runs = []
    block_idx = 0
    stack, open_tags = elements.copy(), Counter()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            runs.append(TextRun(_unescape_html(text), stack[-1], block_idx))
        if tag == "br":
            runs.append(TextRun(" ", stack[-1], block_idx))
        elif tag and tag not in INLINE_TAGS:
            block_idx += 1
        if not tag or tag in VOID_TAGS:
            continue
        if is_end_tag:
            close_tag(tag)
            continue
        if tag not in INLINE_TAGS:
            close_tag("head")
            close_tag("p")
            while stack[-1].block_tag in IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].block_tag)
        elif tag == "a":
            close_tag("a")
        if not attributes.endswith(("'/", '"/', " /")) and attributes != "/":
            block_tag = stack[-1].block_tag if tag in INLINE_TAGS else tag
            elements.append(
                Element(tag, _parse_attributes(attributes), stack[-1], block_tag)
            )
            stack.append(elements[-1])
            open_tags[tag] += 1
    return elements, runs


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. The tag name is empty for comments, raw text elements and end of input."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW_TEXT_TAGS:
            if not match[1]:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            tag = ""
        yield text, bool(match[1]), tag, match[3]
    yield html[position:], False, "", ""


def _unescape_html(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Eight digits are enough to tell whether a code point is valid, and Python rejects integers with thousands.
    """
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(source)
        }
        if source
        else {}
    )
