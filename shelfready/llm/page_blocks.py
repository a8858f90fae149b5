"""Align a page's text blocks to the slots of its host's layout and extract the article."""

import re
from collections import Counter
from typing import NamedTuple

import xxhash

from shelfready.llm import dom, markup_hints

_HEADING_LEVELS = {"h1": 1, "h2": 2}
_LANDMARK_BITS = {"h1": 1, "main": 2}
_DIGITS = re.compile(r"\d+")

PAGE_SCHEMA = (
    "texts array<string>,"
    " blocks array<struct<slot: long, region: long, path: long, digest: long, n_chars: int,"
    " link_chars: int, heading: int, frame: int>>,"
    " frames array<struct<kind: string, parent: int, path: long, first: int, stop: int, aside: int,"
    " item: int>>,"
    " story long"
)


class Block(NamedTuple):
    """Metadata for a text block.

    ``slot`` identifies its position in the host's layout, and ``digest`` hashes the slot and text.
    ``heading`` is 1 or 2 for ``h1`` or ``h2``. ``frame`` is the index of the enclosing frame,
    ``region`` is that frame's slot, and ``path`` is a hash of the labels from the root to it.
    """

    slot: int
    region: int
    path: int
    digest: int
    n_chars: int
    link_chars: int
    heading: int
    frame: int


class Frame(NamedTuple):
    """A page section or boilerplate element, spanning the blocks in ``[first, stop)``.

    An ``article`` and its nested sections form one frame, whose ``kind`` is ``story`` if it has an
    ``h1``. Among this frame and its ancestors, ``aside`` is the nearest marked as boilerplate, and
    ``item`` the nearest with siblings of the same label. Both default to 0, the whole page.
    """

    kind: str
    parent: int
    path: int
    first: int
    stop: int
    aside: int
    item: int


def aligned_page(
    page: dom.Page, layout: dom.Shape
) -> tuple[list, list[Block], list[Frame], int]:
    """Align a page to ``layout`` and return its texts, blocks, frames and story fingerprint.

    Siblings with the same label share a slot unless they match different layout nodes.
    """
    matches, (spans, n_chars, landmarks) = dom.match_layout(
        page, layout
    ), _compute_element_stats(page)
    sibling_counts = Counter(
        (page.elements[i].parent, page.elements[i].label) for i in spans
    )
    frames = [Frame("body", 0, 0, 0, len(page.texts), 0, 0)]
    regions = [0]
    # For each element with text: its slot, its frame, and whether it is inside an article.
    placements = {0: (0, 0, False)}
    for i in sorted(spans)[1:]:
        tag, names, label, parent = page.elements[i]
        slot, frame_id, in_article = placements[parent]
        slot = _hash(f"{label} {matches.get(i)}", slot)
        parent_frame = frames[frame_id]
        in_article = in_article or markup_hints.is_article(tag, names)
        kind = (
            "story" if tag == "article" and landmarks[i] & _LANDMARK_BITS["h1"] else tag
        )
        # A frame that wraps most of the page can be content even if it is a form element.
        is_content = kind == "story" or landmarks[i] and 2 * n_chars[i] > n_chars[0]
        is_aside = not is_content and markup_hints.is_boilerplate(
            tag, names, in_article
        )
        is_region = tag in dom.SECTION_TAGS and parent_frame.kind not in (
            "article",
            "story",
        )
        if is_region or is_aside or kind == "story":
            aside = len(frames) if is_aside else parent_frame.aside
            item = (
                len(frames)
                if sibling_counts[parent, label] > 1 and tag != "section"
                else parent_frame.item
            )
            frames.append(
                Frame(
                    kind,
                    frame_id,
                    _hash(label, parent_frame.path),
                    *spans[i],
                    aside,
                    item,
                )
            )
            regions.append(slot)
            frame_id = len(frames) - 1
        placements[i] = slot, frame_id, in_article

    blocks = []
    for text, link_chars, element_id in page.texts:
        slot, frame_id, _ = placements[element_id]
        hashes = slot, regions[frame_id], frames[frame_id].path, _hash(text, slot)
        heading = _HEADING_LEVELS.get(page.elements[element_id].tag, 0)
        blocks.append(
            Block(*hashes, len(text), min(link_chars, len(text)), heading, frame_id)
        )
    texts = [text.text for text in page.texts]
    return (
        texts,
        blocks,
        frames,
        _compute_story_fingerprint(page.title, texts, blocks, frames),
    )


def article(
    texts: list[str],
    blocks: list[Block],
    frames: list[Frame],
    template: set[int],
    yields: dict,
) -> str:
    """Extract the article text using the host's wrapper.

    ``template`` holds the host's constant slots and digests, and ``yields`` the typical amount of
    variable text per region; other regions are scored from this page alone. An element marked as
    boilerplate still counts as content if the wrapper finds the variable headline in it.
    """
    candidates = {
        i: b for i, b in enumerate(blocks) if template.isdisjoint((b.slot, b.digest))
    }
    headlines = _find_top_headings(candidates)
    if headlines and not any(yields.values()):
        # Only the headline varies, so these pages are the same article under different titles.
        candidates = dict(enumerate(blocks))
    aside_by_block = {i: frames[block.frame].aside for i, block in candidates.items()}
    recovered_headlines = [i for i in headlines if blocks[i].region in yields]
    recovered_headlines = (
        recovered_headlines if all(map(aside_by_block.get, headlines)) else []
    )
    allowed_asides = {0, *map(aside_by_block.get, recovered_headlines)}

    non_link_chars = Counter()
    for block in candidates.values():
        non_link_chars[block.region] += block.n_chars - block.link_chars

    def score_block(block: Block) -> tuple[bool, float]:
        return (
            frames[block.frame].kind == "story",
            yields.get(block.region) or non_link_chars[block.region],
        )

    best_block = max(
        (candidates[i] for i in candidates if aside_by_block[i] in allowed_asides),
        key=score_block,
        default=None,
    )
    if best_block is None:
        return ""
    ancestors = {best_block.frame: frames[best_block.frame]}
    while (parent := next(reversed(ancestors.values())).parent) not in ancestors:
        ancestors[parent] = frames[parent]
    candidates = {
        i: block
        for i, block in candidates.items()
        if aside_by_block[i] in ancestors or i in recovered_headlines[:1]
    }
    return "\n".join(
        texts[i]
        for i in _select_article_blocks(candidates, frames, ancestors, best_block)
    )


def _select_article_blocks(
    candidates: dict[int, Block],
    frames: list[Frame],
    ancestors: dict[int, Frame],
    best_block: Block,
) -> list[int]:
    """Return the indices of the article's blocks.

    ``ancestors`` holds the frames enclosing ``best_block``, innermost first. The article extends
    from its headline through the best region and its similar siblings, and on to the end of the
    ``main`` element, or of the section containing both the headline and the best region. In that
    trailing part, repeated items without a heading are treated as comments and dropped.
    """
    best_frame = frames[best_block.frame]
    similar_frames = [
        frame
        for frame in frames
        if (frame.path, frame.kind) == (best_frame.path, best_frame.kind)
    ]
    start, core_stop = similar_frames[0].first, similar_frames[-1].stop
    headlines = [
        i
        for i, block in candidates.items()
        if block.heading == 1 and i < best_frame.stop
    ]
    prev_index = max((i for i in candidates if i < start), default=None)
    if not headlines and prev_index is not None and candidates[prev_index].heading:
        headlines = [prev_index]
    if headlines and headlines[-1] >= best_frame.first:
        core_stop = best_frame.stop

    landmark = next(
        (f for f in ancestors.values() if f.kind in ("story", "article", "main")),
        best_frame,
    )
    stop = max(similar_frames[-1].stop, landmark.stop)
    if not headlines:
        start = min(start, landmark.first)
    else:
        headline = next((i for i in headlines if i >= start), headlines[-1])
        start = next(
            (f.first for f in similar_frames if f.first <= headline < f.stop), headline
        )
        common_ancestor = next(
            frame for frame in ancestors.values() if frame.first <= headline
        )
        if common_ancestor.kind != "body" and best_frame.kind not in (
            "story",
            "article",
        ):
            stop = max(stop, common_ancestor.stop)

    content_slots = {block.slot for i, block in candidates.items() if start <= i < stop}
    content_items = {
        *ancestors,
        *(frames[block.frame].item for block in candidates.values() if block.heading),
    }
    return [
        i
        for i, block in candidates.items()
        if i >= start
        and block.slot in content_slots
        and (i < core_stop or frames[block.frame].item in content_items)
        and (
            block.region == best_block.region
            or block.heading
            or block.link_chars < block.n_chars
        )
    ]


def _compute_element_stats(
    page: dom.Page,
) -> tuple[dict[int, tuple[int, int]], list[int], list[int]]:
    """Return the block span, character count and landmark bitmask of each element with text."""
    spans, n_chars = {}, [0] * len(page.elements)
    landmarks = [_LANDMARK_BITS.get(element.tag, 0) for element in page.elements]
    for block_index, (text, _, element_id) in enumerate(page.texts):
        spans[element_id] = spans.get(element_id, (block_index,))[0], block_index + 1
        n_chars[element_id] += len(text)
    for i in range(len(page.elements) - 1, 0, -1):
        if i in spans:
            parent = page.elements[i].parent
            starts, stops = zip(spans[i], spans.get(parent, spans[i]))
            spans[parent] = min(starts), max(stops)
            n_chars[parent] += n_chars[i]
            landmarks[parent] |= landmarks[i]
    return spans, n_chars, landmarks


def _compute_story_fingerprint(
    title: str, texts: list[str], blocks: list[Block], frames: list[Frame]
) -> int:
    """Hash the title and headline (or else the content without digits) to match story versions."""
    content_blocks = {
        i: block for i, block in enumerate(blocks) if not frames[block.frame].aside
    }
    headings = _find_top_headings(content_blocks) or [
        i for i, block in enumerate(blocks) if block.heading == 1
    ]
    headline = "\n".join(texts[i] for i in headings)
    return _hash(
        title
        + (headline or _DIGITS.sub("", "\n".join(texts[i] for i in content_blocks))),
        0,
    )


def _find_top_headings(blocks: dict[int, Block]) -> list[int]:
    level = min(
        (block.heading for block in blocks.values() if block.heading), default=None
    )
    return [i for i, block in blocks.items() if block.heading == level]


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
