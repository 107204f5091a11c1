"""Parse web pages into trees of text-bearing block elements, and align two such trees.

Boilerplate such as adverts and comments often varies between pages, so comparing pages cannot
detect it. This module removes the boilerplate that can be identified from the markup alone.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

# Elements beyond these limits are merged into their parent node. Their text is still kept.
MAX_NODES = 1000
MAX_DEPTH = 100

# HTML elements grouped by layout. Sibling flow elements with the same label share one node.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
FLOW_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
CONTAINER_TAGS = set(
    "address article center details div fieldset hgroup main section summary table td th tr".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
BLOCK_TAGS = FLOW_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate, and qualifiers that cancel a match.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe".split()
)
CLASS_QUALIFIERS = set("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_FURNITURE, _BODY, _MAIN, _ARTICLE = range(4)


class PageOutline(NamedTuple):
    """A parsed page. `shape` has one line per node with its parent index and label; 0 is the root.

    `blocks` holds (node index, text) pairs in document order.
    """

    shape: str
    blocks: list[tuple[int, str]]


@dataclass(slots=True)
class _Element:
    tag: str
    label: str
    zone: int
    block: "_Element | None"
    node: int | None = None


def outline(page: str) -> PageOutline:
    """Parse a page into its outline, tolerating malformed markup.

    If the page has an article or main section, only that content is extracted. Otherwise, blocks
    that are mostly links are dropped as navigation. A line break ends a block.
    """
    root = _Element("", "", _BODY, None, node=0)
    blocks = _extract_text_blocks(page, root)
    best_zone = max((zone for zone, _, _ in blocks), default=_BODY)
    lines = ["0 article" if best_zone == _ARTICLE else "0 page"]
    depths = [0]
    node_by_line = {}

    def get_or_create_node(element: _Element) -> int:
        unassigned = []
        while element.node is None:
            unassigned.append(element)
            element = element.block
        node = element.node
        for element in reversed(unassigned):
            line = f"{node} {element.label}"
            if element.tag in FLOW_TAGS and line in node_by_line:
                node = node_by_line[line]
            elif len(lines) < MAX_NODES and depths[node] < MAX_DEPTH:
                depths.append(depths[node] + 1)
                node = node_by_line[line] = len(lines)
                lines.append(line)
            element.node = node
        return node

    indexed_blocks = [
        (get_or_create_node(element), text)
        for zone, element, text in blocks
        if zone == best_zone
    ]
    return PageOutline("\n".join(lines), indexed_blocks)


def align_trees(shape: str, template: str) -> list[str]:
    """Return a slot name per node of `shape`, by simple tree matching with `template` (Yang, 1991).

    A matched node is named after its template node. An unmatched node is named by its path from the
    nearest matched ancestor, so pages that deviate from the template in the same way share slots.
    """
    (labels, _, children), (template_labels, _, template_children) = _parse_tree(
        shape
    ), _parse_tree(template)

    @cache
    def build_match_table(node: int, template_node: int) -> list[list[int]]:
        """Compute the maximum matching size for each pair of prefixes of the two child lists."""
        table = [[0] * (len(template_children[template_node]) + 1)]
        for child in children[node]:
            prev_row, row = table[-1], [0]
            for j, candidate in enumerate(template_children[template_node]):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + count_matches(child, candidate),
                    )
                )
            table.append(row)
        return table

    def count_matches(node: int, template_node: int) -> int:
        return (
            1 + build_match_table(node, template_node)[-1][-1]
            if labels[node] == template_labels[template_node]
            else 0
        )

    matches = {0: 0}
    slots = ["0"] * len(labels)
    for node in range(len(labels)):
        if node in matches:
            table, candidates = (
                build_match_table(node, matches[node]),
                template_children[matches[node]],
            )
            i, j = len(children[node]), len(candidates)
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    matches[children[node][i]] = candidates[j]
        for child in children[node]:
            slots[child] = str(matches.get(child, f"{slots[node]}/{labels[child]}"))
    return slots


def _parse_tree(shape: str) -> tuple[list[str], list[int], list[list[int]]]:
    """Parse a serialized tree into the label, parent and children of each node."""
    lines = [line.split(" ", 1) for line in shape.split("\n")]
    parents = [int(parent) for parent, _ in lines]
    children = [[] for _ in lines]
    for node in range(1, len(lines)):
        children[parents[node]].append(node)
    return [label for _, label in lines], parents, children


def _extract_text_blocks(page: str, root: _Element) -> list[tuple[int, _Element, str]]:
    """Return the zone, block element and text of each non-boilerplate block."""
    stack, open_tags, block = [root], Counter(), root
    blocks, text_parts, link_texts = [], [], []

    def add_text(text: str) -> None:
        if text and stack[-1].zone != _FURNITURE:
            text_parts.append(html.unescape(text))
            if open_tags["a"]:
                link_texts.append(text_parts[-1].strip())

    def flush_block() -> None:
        if text_parts:
            text = " ".join("".join(text_parts).split())
            if text and (
                block.zone > _BODY or 2 * sum(map(len, link_texts)) <= len(text)
            ):
                blocks.append((block.zone, block, text))
            text_parts.clear()
            link_texts.clear()

    def close_tag(tag: str) -> _Element:
        while True:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.tag == tag:
                return element.block

    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        add_text(page[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in ("br", "hr"):
            flush_block()
        elif not tag or tag in VOID_TAGS or tag in ("html", "head", "body"):
            continue
        elif is_end_tag:
            if open_tags[tag] and tag in BLOCK_TAGS:
                flush_block()
                block = close_tag(tag)
            elif open_tags[tag]:
                # Closing an inline element does not close a block that was opened inside it.
                while stack[-1] is not block and stack[-1].tag != tag:
                    close_tag(stack[-1].tag)
                if stack[-1] is not block:
                    close_tag(tag)
        elif tag in BLOCK_TAGS:
            flush_block()
            while block.tag == "p" or block.tag in IMPLIED_END_TAGS.get(tag, ()):
                block = close_tag(block.tag)
            if not (tag == "svg" and attributes.endswith("/")):
                block = _build_element(tag, attributes, stack[-1].zone, block)
                stack.append(block)
                open_tags[tag] += 1
        else:
            stack.append(_build_element(tag, attributes, stack[-1].zone, block))
            open_tags[tag] += 1
    add_text(page[position:])
    flush_block()
    return blocks


def _build_element(tag: str, attributes: str, zone: int, block: _Element) -> _Element:
    """Build an element opened in `zone`, labelled by its tag and first class, without digits."""
    if zone == _FURNITURE and tag not in BLOCK_TAGS:
        return _Element(tag, tag, zone, block)
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    name_tokens = [re.findall("[a-z]+", name) for name in names]
    markers = {
        token
        for tokens in name_tokens
        if CLASS_QUALIFIERS.isdisjoint(tokens)
        for token in tokens
    }
    markers = markers & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
    if zone == _ARTICLE:
        markers.discard("header")

    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        zone = _FURNITURE
    elif tag == "main" or attrs.get("role") == "main":
        zone = max(zone, _MAIN)
    elif markers:
        zone = _FURNITURE
    elif tag == "article" and zone != _FURNITURE:
        zone = _ARTICLE
    return _Element(
        tag, ".".join([tag, *name_tokens[0]]) if name_tokens else tag, zone, block
    )
