"""Feature extraction for HTML leaf blocks: ancestry, page layout and text features."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

from curbcast.llm.html_blocks import BOILERPLATE_PARTS, Block, Element, Page

# Phrases in short text blocks that indicate a boilerplate section when the markup does not.
CUE_PHRASES = {
    "footer": ["copyright", "all rights reserved", "privacy policy"],
    "sidebar": ["related", "popular", "see also", "most read", "recent posts"],
    "notice": ["use cookies", "uses cookies"],
    "advert": ["advertisement", "sponsored"],
    "form": ["subscribe", "newsletter", "sign up", "log in"],
    "comments": ["comments", "responses", "leave a reply"],
    "extras": ["share this", "posted by", "tagged"],
}

_CUE_PATTERN = re.compile(rf"\b({'|'.join(chain(*CUE_PHRASES.values()))})\b")
_CUE_CHARS = 160
_LANDMARKS = ("in:article", "in:main", "part:content")


def extract_block_features(page: Page) -> list[tuple[str, ...]]:
    """Return the active feature names for each block in the page."""
    elements = [block.element for block in page.blocks]
    ancestries = [page.ancestry[element] for element in elements]
    landmarks = frozenset().union(*ancestries).intersection(_LANDMARKS)
    is_boilerplate = [
        not ancestry.isdisjoint(BOILERPLATE_PARTS) for ancestry in ancestries
    ]
    cue_elements = _collect_subtree_elements(page, _find_cue_containers(page))
    candidates = (
        el
        for el, flagged in zip(elements, is_boilerplate)
        if not flagged and el not in cue_elements
    )
    block_counts = Counter(element.container for element in candidates)
    main_container = max(block_counts, key=page.own_chars.get, default=None)

    # The site name may also be an h1, so pick the one whose container has the most content blocks.
    h1_indices = [i for i, element in enumerate(elements) if element.tag == "h1"]
    headline_idx = max(
        h1_indices[::-1], key=lambda i: block_counts[elements[i].container], default=0
    )
    headline = elements[headline_idx] if h1_indices else None
    core_elements = _collect_subtree_elements(
        page, [_lowest_common_ancestor(main_container, headline)]
    )

    def extract_layout_features(i: int, element: Element) -> Iterator[str]:
        yield from (f"not-{landmark}" for landmark in landmarks - ancestries[i])
        yield f"before-headline:{i < headline_idx}"
        if is_boilerplate[i]:
            yield f"furniture:{element is headline}"
            return
        container = element.container
        container_chars = page.own_chars[element.container]
        in_headline_container = headline and container is headline.container
        yield from (f"only-{landmark}" for landmark in landmarks & ancestries[i])
        yield f"core:{element in core_elements}:{container is main_container}:{in_headline_container}"
        yield f"by-headline:{in_headline_container}"
        yield f"announced:{element in cue_elements}"
        yield f"beside:{min(4 * container_chars // max(page.own_chars[main_container], 1), 4)}"
        yield f"among-links:{page.own_link_chars[container] > container_chars}"
        yield f"among-blocks:{min(block_counts[container], 5)}"
        yield f"among-furniture:{sum(is_boilerplate[max(i - 1, 0) : i + 2])}:{element in core_elements}"
        yield f"containers:{min(len(block_counts), 3)}:{container in block_counts}"

    return [
        (
            *ancestries[i],
            *extract_layout_features(i, block.element),
            *_extract_text_features(block),
        )
        for i, block in enumerate(page.blocks)
    ]


def _find_cue_containers(page: Page) -> Iterator[Element]:
    """Yield containers with no headline whose first block is short and contains a cue phrase."""
    first_texts = {
        block.element.container: block.text for block in reversed(page.blocks)
    }
    for container, text in first_texts.items():
        if (
            len(text) <= _CUE_CHARS
            and not container.has_headline
            and _CUE_PATTERN.search(text.lower())
        ):
            yield container


def _collect_subtree_elements(
    page: Page, roots: Iterable[Element | None]
) -> set[Element]:
    subtree = set(filter(None, roots))
    for element in page.elements if subtree else ():
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _lowest_common_ancestor(
    element: Element | None, other: Element | None
) -> Element | None:
    """Return the lowest common ancestor of two elements, or ``element`` if ``other`` is None."""
    ancestors = set()
    while other:
        ancestors.add(other)
        other = other.parent
    while ancestors and element and element not in ancestors:
        element = element.parent
    return element


def _extract_text_features(block: Block) -> tuple[str, ...]:
    text, tag = block.text, block.element.tag
    link_density_bucket = math.ceil(3 * block.link_chars / len(text))
    return (
        f"tag:{tag}",
        f"tag-links:{tag}:{link_density_bucket == 3}",
        f"links:{link_density_bucket}",
        f"length:{min(len(text).bit_length(), 9)}",
        f"sentence:{text[-1] in '.!?。'}",
        f"copyright:{text.startswith('©')}",
    )
