"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). A node's density is its
characters per tag, weighted higher where links are rare. Dense nodes cluster in the main content, so the node with
the highest sum of child densities is selected. The minimum density on its path to the body is the threshold that
any additional content must meet.

Density alone cannot distinguish a long notice or comment from an article, so semantic markup is also used: elements
marked as boilerplate are excluded, and elements marked as the article have their density sums boosted.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import iter_text_slices
from chairside.llm.expressions import to_valid_utf8
from chairside.llm.html_tree import BLOCK_TAGS, LINE_TAGS, REGION_TAGS, Node, parse_html
from chairside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags, and keywords in class, id or role attributes, that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select label template svg object".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_PATTERN = re.compile(r"\"[^\"]*\"|'[^']*'")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# Density sum multiplier, applied within an article or main element and again within the parent of an h1.
_DECLARED_FACTOR = 4
# Other subtrees also count as content if their density sum is at least this fraction of the maximum.
_COMPANION_SHARE = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row of ``pages``; see :func:`main_text`.

    Null ``html`` gives an empty string. Duplicate rows and null ids are preserved, and other columns are ignored.
    Requires no shuffle.
    """
    text = F.arrow_udf(_extract_text_batches, "string")(to_valid_utf8("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed; empty if there are none.

    A ``br`` ends a block. Ties between density sums are broken by document order.
    """
    page = _PageStats(parse_html(html))
    lines, previous_end = [], 0
    for region in page.content():
        if region.number >= previous_end:
            lines += page.lines(region)
            previous_end = region.end
    return "\n".join(filter(None, lines))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that grows as links get rarer. Zero divisors count as one."""
    if not chars:
        return 0.0
    tags = tags or 1
    nonzero_link_chars = link_chars or 1
    base = math.log(
        chars / (chars - link_chars or 1) * nonzero_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / nonzero_link_chars * tags / (link_tags or 1), base)
    )


class _PageStats:
    """Per-node counts and densities for a page, stored in lists indexed by node number."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self._count(nodes)
        link_ratio = self.link_chars[0] / (self.chars[0] or 1)
        self.in_article = [False] * len(nodes)
        self.furniture: set[int] = set()
        self.shown = list(self._without_furniture())
        self._count(self.shown)

        self.density = [0.0] * len(nodes)
        self.density_sum = [0.0] * len(nodes)
        for node in self.shown:
            n = node.number
            self.density[n] = composite_density(
                self.chars[n],
                self.tags[n],
                self.link_chars[n],
                self.link_tags[n],
                link_ratio,
            )
            if n:
                self.density_sum[node.parent.number] += self.density[n]
        self._favour_declared_content()
        self.best = max(self.shown, key=lambda node: self.density_sum[node.number])
        self.threshold = min(
            self.density[node.number] for node in _path_to_body(self.best)
        )

    def content(self) -> list[Node]:
        """Return the regions enclosing the best node and other high-scoring nodes whose paths meet the threshold."""
        min_density_sum = _COMPANION_SHARE * self.density_sum[self.best.number]
        best_path = {node.number for node in _path_to_body(self.best)}
        reachable = set(best_path)
        region_by_node = {}
        selected_regions = set()
        for node in self.shown:
            n, parent = node.number, node.parent.number if node.parent else None
            # Expand each selection to its enclosing region or article to retain headings and short lines.
            region_by_node[n] = (
                n
                if node.tag in REGION_TAGS and not (n and self.in_article[parent])
                else region_by_node[parent]
            )
            if (
                n not in best_path
                and parent in reachable
                and self.density[n] >= self.threshold
            ):
                reachable.add(n)
                if self.density_sum[n] >= min_density_sum > 0:
                    selected_regions.add(region_by_node[n])
        main_region = region_by_node[self.best.number]
        return [
            self.nodes[n] for n in sorted(selected_regions - best_path | {main_region})
        ]

    def lines(self, region: Node) -> Iterator[str]:
        """Yield the text of each block in a region, skipping boilerplate and link lists."""
        fragments, block, n = [], None, region.number
        while n < region.end:
            node = self.nodes[n]
            if node.block != block or node.tag == "br":
                yield " ".join("".join(fragments).split())
                fragments, block = [], node.block
            fragments.append(node.text)
            n = node.end if n in self.furniture or self._is_link_list(node) else n + 1
        yield " ".join("".join(fragments).split())

    def _count(self, nodes: list[Node]) -> None:
        """Count the characters, tags, link characters, links and headlines under each node."""
        self.chars, self.tags, self.link_chars, self.link_tags, self.headlines = (
            [0] * len(self.nodes) for _ in range(5)
        )
        for node in reversed(nodes[1:]):
            n, parent = node.number, node.parent.number
            if not node.tag:
                self.chars[n] = len(node.text.strip())
                self.chars[parent] += self.chars[n]
                continue
            is_link = node.tag == "a" and "href" in node.attributes.lower()
            if is_link:
                self.link_chars[n] = self.chars[n]
            self.chars[parent] += self.chars[n]
            self.tags[parent] += self.tags[n] + 1
            self.link_chars[parent] += self.link_chars[n]
            self.link_tags[parent] += self.link_tags[n] + is_link
            self.headlines[parent] += self.headlines[n] + (node.tag in ("h1", "main"))

    def _without_furniture(self) -> Iterator[Node]:
        yield self.nodes[0]
        n = 1
        while n < len(self.nodes):
            node = self.nodes[n]
            self.in_article[n] = (
                node.tag == "article" or self.in_article[node.parent.number]
            )
            if node.tag and self._is_furniture(node):
                self.furniture.add(n)
                n = node.end
            else:
                yield node
                n += 1

    def _is_furniture(self, node: Node) -> bool:
        """Return whether an element is hidden or marked as boilerplate.

        Boilerplate tags and keywords are ignored on ``main`` and on elements that contain both a headline and most
        of the page's text.
        """
        n, words = node.number, set()
        if node.attributes:
            if (
                _DISPLAY_NONE_PATTERN.search(node.attributes)
                or "hidden" in _QUOTED_PATTERN.sub("", node.attributes).split()
            ):
                return True
            words = {
                word.lower()
                for word in _ATTRIBUTE_WORD_PATTERN.findall(
                    " ".join(_ATTRIBUTE_PATTERN.findall(node.attributes))
                )
            }
        if node.tag == "header":
            return not self.in_article[n]
        if (
            node.tag in _BOILERPLATE_TAGS
            or words & _BOILERPLATE_WORDS
            or "header" in words
            and not self.in_article[n]
        ):
            return not (
                node.tag == "main"
                or self.headlines[n]
                and 2 * self.chars[n] > self.chars[0]
            )
        return False

    def _is_link_list(self, node: Node) -> bool:
        n = node.number
        if (
            self.link_tags[n] < 2
            or node.tag in LINE_TAGS
            or node.tag not in BLOCK_TAGS
            or self.headlines[n]
        ):
            return False
        return (
            3 * self.link_chars[n] > 2 * self.chars[n]
            and self.density[n] <= self.threshold
        )

    def _favour_declared_content(self) -> None:
        content_nodes = set()
        headline_scope = {node.parent.number for node in self.shown if node.tag == "h1"}
        for node in self.shown:
            n = node.number
            parent = node.parent.number if node.parent else None
            if node.tag in ("article", "main") or parent in content_nodes:
                content_nodes.add(n)
                self.density_sum[n] *= _DECLARED_FACTOR
            if n in headline_scope or parent in headline_scope:
                headline_scope.add(n)
                self.density_sum[n] *= _DECLARED_FACTOR


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _extract_text_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in iter_text_slices(columns):
        yield pa.array([main_text(html) for html in pages.to_pylist()], pa.string())
