"""A lenient, non-recursive HTML parser that builds a tree in linear time."""

import re
from collections import Counter
from html import unescape

from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories based on the HTML standard: text blocks, grouping elements, page regions, and void elements
# (no end tag). Any other element is inline.
LINE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption legend summary th".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl menu table thead tbody tfoot tr blockquote figure details fieldset hgroup hr".split()
)
REGION_TAGS = frozenset(
    "body div section article main aside nav header footer form dialog center td".split()
)
BLOCK_TAGS = LINE_TAGS | GROUPING_TAGS | REGION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Every block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Node:
    """An HTML element, or a text node if the tag is empty. Nodes are indexed in document order.

    Attributes:
        end: Index of the first node after this node's subtree.
        block: Index of the nearest enclosing block element, which may be this node itself.
    """

    def __init__(
        self,
        number: int,
        parent: "Node | None",
        tag: str,
        attributes: str = "",
        text: str = "",
    ):
        self.number, self.end = number, number + 1
        self.parent = parent
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.block = number if tag in BLOCK_TAGS else parent.block


def parse_html(html: str) -> list[Node]:
    """Return the body node and its descendants. Skips comments, scripts, styles and the title; decodes entities."""
    nodes = [current := Node(0, None, "body")]
    open_blocks: Counter[str] = Counter()
    open_inline: Counter[tuple[int, str]] = Counter()

    def update_open_count(node: Node, delta: int) -> None:
        if node.tag in BLOCK_TAGS:
            open_blocks[node.tag] += delta
        else:
            open_inline[node.block, node.tag] += delta

    def close_element(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            closed.end = len(nodes)
            update_open_count(closed, -1)
            if closed.tag == tag:
                return

    tokens = iter([*_MARKUP_PATTERN.split(html), None, None, None, None])
    for text, _, is_end_tag, tag, attributes in zip(*[tokens] * 5, strict=True):
        if text:
            nodes.append(Node(len(nodes), current, "", text=_decode_entities(text)))
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if is_end_tag:
            if open_blocks.get(tag) or open_inline.get((current.block, tag)):
                close_element(tag)
            continue
        if tag in BLOCK_TAGS:
            while (enclosing_tag := nodes[current.block].tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                close_element(enclosing_tag)
        nodes.append(node := Node(len(nodes), current, tag, attributes))
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            update_open_count(current := node, 1)
    close_element("body")
    return nodes


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int parsing limit, and are invalid anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
