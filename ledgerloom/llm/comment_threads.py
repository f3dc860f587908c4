"""Detect reader comments by heading or DOM structure when no class or id identifies them."""

import re
from collections import defaultdict

from ledgerloom.llm.html_tree import HEADING_TAGS, TextBlock, Element

# Matches comment section headings in English, French, German and Spanish, with an optional comment count.
THREAD_HEADING = re.compile(
    r"[\W\d]*+(?:readers?'? )?(?:comments?|replies|responses|commentaires?|kommentare?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)

# Maximum byline length; longer blocks are treated as prose.
MAX_BYLINE_CHARS = 60

_POST_TAGS = frozenset("article blockquote div li section".split())
_BYLINE_PATTERN = re.compile(
    r"\b(?:says|said|wrote|ago)\W*$|\d:\d\d|\d[-./]\d\d?[-./]\d\d"
)


def find_comment_threads(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Return all elements in containers with a comment heading, or in groups of similar siblings that all have bylines.

    Comments respond to content, so a thread must follow the title and some prose. Elements inside an ``article``
    never start a thread, since interviews and event listings have the same structure.
    """
    title_index = next(
        (i for i, block in enumerate(blocks) if block.owner.tag == "h1"), -1
    )
    prose_index = next(
        (
            i
            for i in range(title_index + 1, len(blocks))
            if len(blocks[i].text) > MAX_BYLINE_CHARS
        ),
        len(blocks),
    )
    spans = _block_spans(elements, blocks)
    article_elements = _with_descendants(
        {element for element in elements if element.tag == "article"}, elements
    )
    thread_roots = set()
    sibling_groups = defaultdict(list)
    for element, (first, _) in spans.items():
        if element.tag in _POST_TAGS and element.parent not in article_elements:
            sibling_groups[
                element.parent, element.tag, element.attributes.get("class")
            ].append(element)
            if (
                first > prose_index
                and blocks[first].owner.tag in HEADING_TAGS
                and THREAD_HEADING.fullmatch(blocks[first].text)
            ):
                thread_roots.add(element)

    def is_comment(post: Element) -> bool:
        first, last = spans[post]
        return prose_index < first < last and (
            _is_byline(blocks[first]) or _is_byline(blocks[last])
        )

    thread_roots.update(
        post
        for group in sibling_groups.values()
        if len(group) > 1 and all(map(is_comment, group))
        for post in group
    )
    return _with_descendants(thread_roots, elements)


def _is_byline(block: TextBlock) -> bool:
    """Check for a short line with a link (e.g. author or reply), a date, a time, or a word such as "wrote"."""
    is_short = (
        len(block.text) <= MAX_BYLINE_CHARS and block.owner.tag not in HEADING_TAGS
    )
    return (
        is_short
        and not block.text.endswith(".")
        and bool(block.link_chars or _BYLINE_PATTERN.search(block.text))
    )


def _block_spans(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, tuple[int, int]]:
    """Map each element that contains text blocks to the indices of its first and last block."""
    spans: dict[Element, tuple[int, int]] = {}

    def extend_span(element: Element, first: int, last: int) -> None:
        current_first, current_last = spans.get(element, (first, last))
        spans[element] = min(first, current_first), max(last, current_last)

    for i, block in enumerate(blocks):
        extend_span(block.owner, i, i)
    for element in reversed(elements[1:]):
        if element in spans:
            extend_span(element.parent, *spans[element])
    return spans


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
