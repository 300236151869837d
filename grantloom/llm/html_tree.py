"""A lenient, linear-time HTML parser that produces an element tree and its text blocks."""

import html
import re
from collections import Counter
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*+(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python rejects very long integer strings. A truncated reference decodes to the same character, or stays invalid.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Element categories from the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Element:
    """An HTML element. ``block`` is the nearest block-level element: either this one or an ancestor."""

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.in_link = (tag == "a" and "href" in attributes) or (
            parent is not None and parent.in_link
        )


class Page(NamedTuple):
    """A parsed page: elements in document order (parents first), and blocks as lists of (element, text) runs."""

    elements: list[Element]
    blocks: list[list[tuple[Element, str]]]


def parse_page(markup: str) -> Page:
    """Parse any string as HTML. Drop scripts, styles and comments, ignore unmatched end tags and infer missing ones.

    A single ``<br>`` is treated as whitespace; two in a row end the block.
    """
    current = Element("", {}, None)
    elements, blocks, open_tags = [current], [[]], Counter()
    position, after_break = 0, False

    def close_element(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            if current.tag in BLOCK_TAGS and blocks[-1]:
                blocks.append([])
            open_tags[current.tag] -= 1
            current = current.parent

    def close_tag(tag: str) -> None:
        if open_tags[tag]:
            element = current
            while element.tag != tag:
                element = element.parent
            close_element(element)

    for match in MARKUP_PATTERN.finditer(markup):
        if text := markup[position : match.start()]:
            blocks[-1].append((current, _decode_entities(text)))
            after_break = after_break and text.isspace()
        position, tag = match.end(), (match["tag"] or "").lower()
        if (tag in BLOCK_TAGS or (tag == "br" and after_break)) and blocks[-1]:
            blocks.append([])
        if tag == "br":
            blocks[-1].append((current, " "))
            after_break = True
        elif match["end"]:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and (
                tag in BLOCK_TAGS or tag == "a" or not match["attributes"].endswith("/")
            )
        ):
            if tag == "a":
                close_tag(tag)
            while tag in BLOCK_TAGS and (
                current.block.tag == "p"
                or current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(current.block)
            attributes = {
                name.lower(): "".join(value)
                for name, *value in ATTRIBUTE_PATTERN.findall(match["attributes"])
            }
            current = Element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    blocks[-1].append((current, _decode_entities(markup[position:])))
    return Page(elements, blocks)


def _decode_entities(text: str) -> str:
    return (
        html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
