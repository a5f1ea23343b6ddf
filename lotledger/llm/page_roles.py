"""Classify HTML elements as content or boilerplate by their tag, ARIA role, class and id."""

import re
from enum import Enum

from lotledger.llm.html_blocks import Element

# Tags and ARIA roles that indicate boilerplate or non-text elements, and tags that indicate content.
BOILERPLATE_TAGS = frozenset(
    "head nav header footer aside menu dialog template select button label svg canvas object audio video".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar dialog alert alertdialog toolbar".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
# Keywords in class names and ids that commonly indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "commentlist consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Content keywords. If the first class has one, later classes are only modifiers, as in "entry-content share-on".
CONTENT_WORDS = frozenset("article entry story".split())
# A class that starts with one of these describes a state or a topic, as in "has-sidebar" or "tag-cookies".
STATE_WORDS = frozenset("has no with without is tag category".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(Enum):
    """An element's classification. `FURNITURE` is always boilerplate.

    `SUSPECT` is boilerplate unless it wraps the page's content, as some forms and layout containers do.
    """

    PLAIN = "plain"
    CONTENT = "content"
    SUSPECT = "suspect"
    FURNITURE = "furniture"


def classify_element(element: Element) -> Role:
    """Classify an element using only its own tag and attributes."""
    tag, attributes = element.tag, element.attributes
    if tag in BOILERPLATE_TAGS:
        return Role.FURNITURE
    if attributes and tag not in ("html", "body"):
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        if (
            is_hidden
            or attributes.get("role") in BOILERPLATE_ROLES
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            return Role.FURNITURE
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        names_to_check = (
            names
            if not names or CONTENT_WORDS.isdisjoint(_split_name(names[0]))
            else names[:1]
        )
        if any(map(_is_boilerplate_name, names_to_check)):
            return Role.SUSPECT
        if (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            return Role.CONTENT
    return (
        Role.CONTENT
        if tag in CONTENT_TAGS
        else Role.SUSPECT if tag == "form" else Role.PLAIN
    )


def get_path_segment(element: Element) -> str:
    """Return the element's tag path segment: its tag plus the words of its first class, falling back to its id."""
    if not element.attributes:
        return element.tag
    names = element.attributes.get("class", "").split() or [
        element.attributes.get("id", "")
    ]
    return ".".join([element.tag, *_WORD.findall(names[0])])


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(name)]


def _is_boilerplate_name(name: str) -> bool:
    words = _split_name(name)
    return not BOILERPLATE_WORDS.isdisjoint(words) and words[0] not in STATE_WORDS
