"""Parse HTML into a tree of block elements and compare trees with simple tree matching.

The algorithm is from Wuu Yang, "Identifying Syntactic Differences Between Two Programs" (1991).
Trees are stored as flat lists and processed without recursion, so pages can have any depth or width.
"""

import re
from collections import Counter
from html import unescape
from itertools import product
from typing import NamedTuple

import numpy as np

from shelfready.llm import markup_hints

# HTML tag groups: page sections, other block elements, void elements (no end tag),
# and elements whose content is not rendered as text.
SECTION_TAGS = frozenset(
    "article aside div footer form header main nav section td".split()
)
_BLOCK_TAGS = SECTION_TAGS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5"
    " h6 hgroup hr li menu ol p pre summary table th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas dialog object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noscript|script|style|textarea|title"
# Tree matching uses only section elements and the table elements that contain them.
_LAYOUT_TAGS = SECTION_TAGS | {"table", "tr"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Unterminated markup matches to the end of the page, so nothing is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"([^<]+)|<({_RAW_TEXT_TAG_PATTERN})(?=[\s/>])(.*?)(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?|(<)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python refuses to parse integers with thousands of digits. Eight already exceed the max code point.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# A layout tree stored as its distinct subtrees, each a label and the ids of its child subtrees.
# Children come before their parents, and the root is last.
Shape = list[tuple[str, tuple[int, ...]]]


class TextBlock(NamedTuple):
    """Text between block boundaries, with its link character count and owning element's index."""

    text: str
    link_chars: int
    owner: int


class Element(NamedTuple):
    """A block element with its class, id and role ``names``, and the index of its ``parent``."""

    tag: str
    names: markup_hints.Names
    label: str
    parent: int


class Page(NamedTuple):
    """A parsed page, with its elements (root first) and text blocks in document order."""

    title: str
    elements: list[Element]
    texts: list[TextBlock]


def parse(html: str) -> Page:
    """Parse any string into a block tree, tolerating malformed markup and dropping hidden content.

    Inline ads are also dropped here, since they are not blocks that could be filtered out later.
    """
    title = ""
    elements = [Element("body", (), "body", 0)]
    texts = []
    # One entry per open element: its tag, the block that owns its text, and whether it is hidden.
    stack, open_counts = [("", 0, False)], Counter()
    text_buffer, link_buffer = [], []

    def flush_text():
        if text := " ".join("".join(text_buffer).split()):
            texts.append(
                TextBlock(
                    text, len(" ".join(" ".join(link_buffer).split())), stack[-1][1]
                )
            )
        text_buffer.clear()
        link_buffer.clear()

    def close_element(tag):
        while True:
            if text_buffer and stack[-1][0] in _BLOCK_TAGS:
                flush_text()
            closed_tag = stack.pop()[0]
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    for text, raw_tag, raw_text, is_end_tag, tag, attributes, bracket in _TOKEN.findall(
        html
    ):
        if not tag:
            if raw_tag and not title and raw_tag.lower() == "title":
                title = raw_text
            if (text or bracket) and not stack[-1][2]:
                text_buffer.append(
                    _decode_entities(text) if "&" in text else text or bracket
                )
                if open_counts["a"]:
                    link_buffer.append(text_buffer[-1])
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and text_buffer:
            flush_text()
        if tag in _VOID_TAGS:
            text_buffer.append(" " * (tag == "br"))
        elif is_end_tag:
            if open_counts[tag]:
                close_element(tag)
        elif is_block or not attributes.endswith("/") or tag == "a":
            for implied_end_tag in (
                ("p", *_IMPLIED_END_TAGS.get(tag, ())) if is_block else ()
            ):
                if elements[stack[-1][1]].tag == implied_end_tag:
                    close_element(implied_end_tag)
            _, block_index, is_parent_hidden = stack[-1]
            names, is_hidden = (
                _parse_attributes(attributes) if attributes else ((), False)
            )
            is_hidden = is_hidden or tag in _IGNORED_TAGS
            if is_block:
                label = ".".join((tag, *map("-".join, names)))
                elements.append(Element(tag, names, label, block_index))
                block_index = len(elements) - 1
            elif names:
                is_hidden = is_hidden or markup_hints.is_advert(names)
            if (
                is_block
                or tag == "a"
                or open_counts[tag]
                or is_hidden
                and tag not in ("html", "body")
            ):
                stack.append((tag, block_index, is_parent_hidden or is_hidden))
                open_counts[tag] += 1
    flush_text()
    return Page(title, elements, texts)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))


def _parse_attributes(attributes: str) -> tuple[markup_hints.Names, bool]:
    """Return an element's tokenized class, id and role names, and whether it is hidden."""
    values = {
        name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        [values[name] for name in ("class", "id", "role") if name in values]
    )
    is_hidden = (
        "hidden" in values
        or "style" in values
        and _INVISIBLE_STYLE.search(values["style"])
    )
    return markup_hints.tokenize_names(raw_names), bool(is_hidden)


def shape(page: Page) -> Shape:
    """Return the full layout tree of a page."""
    subtree_ids = {}
    _index_subtrees(page, subtree_ids)
    return list(subtree_ids)


def match_layout(page: Page, template: Shape) -> dict[int, int]:
    """Find the maximum layout matching that preserves labels, parents and sibling order.

    Returns a map from each matched element's index to the sibling position of its template node.
    Ties are broken in favor of earlier siblings.
    """
    subtree_ids = {
        (label, tuple(children)): n for n, (label, children) in enumerate(template)
    }
    children_by_parent, root_id = _index_subtrees(page, subtree_ids)
    subtrees = list(subtree_ids)
    alignments = _align_subtrees(subtrees, root_id, len(template) - 1)
    positions = {}
    matched = [(0, root_id, len(template) - 1)]
    for element, left_id, right_id in matched:
        left_children = subtrees[left_id][1]
        right_children = subtrees[right_id][1]
        for i, j in (
            enumerate(range(len(left_children)))
            if left_id == right_id
            else alignments[left_id, right_id]
        ):
            positions[children_by_parent[element][i]] = j
            matched.append(
                (children_by_parent[element][i], left_children[i], right_children[j])
            )
    return positions


def _index_subtrees(page: Page, subtree_ids: dict) -> tuple[dict[int, list[int]], int]:
    """Add a page's subtrees to ``subtree_ids``; return each node's children and the root id."""
    children_by_parent = {0: []}
    subtree_by_element = {}
    for index, element in enumerate(page.elements):
        if element.tag in _LAYOUT_TAGS and element.parent in children_by_parent:
            children_by_parent[element.parent].append(index)
            children_by_parent[index] = []
    for index, children in reversed(children_by_parent.items()):
        subtree = page.elements[index].label, tuple(
            map(subtree_by_element.get, children)
        )
        subtree_by_element[index] = subtree_ids.setdefault(subtree, len(subtree_ids))
    return children_by_parent, subtree_by_element[0]


def _align_subtrees(
    subtrees: Shape, left_root: int, right_root: int
) -> dict[tuple[int, int], list]:
    """Optimally align the children of each candidate pair of unequal subtrees under two roots."""
    candidates, queue = {}, [(left_root, right_root)]
    for pair in queue:
        if pair[0] != pair[1] and pair not in candidates:
            child_pairs = product(*(set(subtrees[n][1]) for n in pair))
            candidates[pair] = [
                (a, b) for a, b in child_pairs if subtrees[a][0] == subtrees[b][0]
            ]
            queue += candidates[pair]

    match_sizes, alignments = Counter(), {}
    for n, (_, children) in enumerate(subtrees):
        match_sizes[n, n] = 1 + sum(match_sizes[child, child] for child in children)
    for pair in sorted(candidates):
        left, right = (subtrees[n][1] for n in pair)
        alignments[pair] = (
            _align_children(left, right, match_sizes) if candidates[pair] else []
        )
        match_sizes[pair] = 1 + sum(
            match_sizes[left[i], right[j]] for i, j in alignments[pair]
        )
    return alignments


def _align_children(
    left: tuple, right: tuple, match_sizes: Counter
) -> list[tuple[int, int]]:
    """Return the index pairs of the order-preserving alignment with the largest total match size.

    Uses Hirschberg's (1975) divide-and-conquer algorithm to avoid storing the full DP table.
    """
    unique_ids, columns = np.unique(right, return_inverse=True)
    weights = {
        left_id: np.array(
            [match_sizes[left_id, right_id] for right_id in unique_ids.tolist()]
        )
        for left_id in set(left)
    }

    def compute_last_dp_row(rows: tuple, columns: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(columns) + 1, np.int64)
        for left_id in rows:
            scores[1:] = np.maximum.accumulate(
                np.maximum(scores[1:], scores[:-1] + weights[left_id][columns])
            )
        return scores

    pairs = []
    subproblems = [(0, len(left), 0, len(right))]
    for i, i_stop, j, j_stop in subproblems:
        # Identical subtrees are always an optimal match, so pair the common prefix greedily.
        while i < i_stop and j < j_stop and left[i] == right[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        if i == i_stop or j == j_stop:
            continue
        middle = (i + i_stop + 1) // 2
        forward = compute_last_dp_row(left[i:middle], columns[j:j_stop])
        backward = compute_last_dp_row(
            left[middle:i_stop][::-1], columns[j:j_stop][::-1]
        )[::-1]
        split = j + int(
            np.argmax(
                np.where(forward + backward == (forward + backward).max(), forward, -1)
            )
        )
        if middle < i_stop:
            subproblems += [(i, middle, j, split), (middle, i_stop, split, j_stop)]
        elif split > j:
            pairs.append((i, split - 1))
    return pairs
