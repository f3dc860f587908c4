"""Extract the main text of web pages by scoring each page's element tree."""

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame

from ledgerloom.llm.batches import apply_scalar_udf
from ledgerloom.llm.columns import to_valid_utf8
from ledgerloom.llm.comment_threads import find_comment_threads
from ledgerloom.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    Page,
    is_hidden,
)

# Tags and class, id or role keywords that indicate boilerplate, followed by keywords that indicate the article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
STORY_KEYWORDS = frozenset("article entry post story".split())
ARTICLE_KEYWORDS = STORY_KEYWORDS | frozenset("body content main text".split())

# Fraction of a paragraph's points propagated to its parent, grandparent and so on.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Score multiplier for a container that is marked up as the article.
ARTICLE_SCORE_BOOST = 1.5

# A sibling of the top-scoring container is kept if it reaches this fraction of the top score.
SIBLING_SCORE_RATIO = 0.2

_LIST_AND_TABLE_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's blocks in document order, one per line, without markup or boilerplate.

    Each paragraph is scored by length and comma count and propagates its points to its ancestors, whose scores
    are penalized by link density. The top-scoring container is kept along with the siblings that continue it;
    ties go to the first container. Pages are parsed in full regardless of length or depth. A null, empty or
    boilerplate-only page yields an empty string. Duplicate rows get identical text, an existing ``text`` column
    is overwritten, and empty input yields no rows.
    """
    return pages.withColumn(
        "text", apply_scalar_udf(main_text, "string", to_valid_utf8(html))
    )


def main_text(html: str) -> str:
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.owner not in boilerplate]
    _accumulate_char_counts(page.elements, blocks)
    for block in blocks:
        _propagate_score(block)
    scores = {element: _score(element) for element in page.elements}
    top_candidate = max(scores, key=scores.get)
    if not scores[top_candidate]:
        return ""
    # A wrapper that adds no text scores at least as high as the element it wraps.
    for element in reversed(page.elements[1:]):
        if element.chars == element.parent.chars:
            scores[element.parent] = max(scores[element.parent], scores[element])
    content_elements = _expand_to_siblings(
        _find_article_root(top_candidate),
        scores,
        enough=SIBLING_SCORE_RATIO * scores[top_candidate],
    )
    for element in page.elements:
        if element.parent in content_elements and not _is_link_list(element):
            content_elements.add(element)
    return "\n".join(block.text for block in blocks if block.owner in content_elements)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements identified as boilerplate by their markup or structure, including their descendants."""
    flagged = {
        element for element in page.elements if _has_boilerplate_attributes(element)
    }
    headers = _find_article_headers(flagged)
    flagged -= _find_page_wrappers(page, flagged)
    boilerplate: set[Element] = set()
    for element in page.elements:
        is_title = (
            element.tag in HEADING_TAGS
            and element.parent in headers
            and element.parent.parent not in boilerplate
        )
        if (element in flagged or element.parent in boilerplate) and not is_title:
            boilerplate.add(element)
    return boilerplate | find_comment_threads(
        page.elements,
        [block for block in page.blocks if block.owner not in boilerplate],
    )


def _find_page_wrappers(page: Page, flagged: set[Element]) -> set[Element]:
    """Return the forms and generic containers that wrap the whole page despite being flagged as boilerplate.

    A wrapper contains either most of the page's text plus the title, or nearly all of it plus an element
    marked up as the article.
    """
    _accumulate_char_counts(page.elements, page.blocks)
    min_text_fractions = dict.fromkeys(page.elements, 1.0)
    for element in reversed(page.elements[1:]):
        fraction = (
            0.5 if element.tag in ("main", "h1") else 0.9 if _is_article(element) else 1
        )
        min_text_fractions[element.parent] = min(
            min_text_fractions[element.parent],
            min_text_fractions[element],
            1 if element in flagged else fraction,
        )
    candidates = (
        element
        for element in flagged
        if element.tag == "form" or element.tag not in BOILERPLATE_TAGS
    )
    return {
        element
        for element in candidates
        if element.chars > min_text_fractions[element] * page.elements[0].chars
    }


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or bool(
        element.attributes and _attribute_keywords(element) & ARTICLE_KEYWORDS
    )


def _has_boilerplate_attributes(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS:
        return True
    return bool(element.attributes) and (
        is_hidden(element.attributes)
        or bool(_attribute_keywords(element) & BOILERPLATE_KEYWORDS)
    )


def _find_article_headers(flagged: set[Element]) -> set[Element]:
    """Return the elements flagged only as a header whose parent is an article. Their headings are the article title."""
    boilerplate_markers = BOILERPLATE_KEYWORDS | BOILERPLATE_TAGS
    headers = [
        element
        for element in flagged
        if {element.tag, *_attribute_keywords(element)} & boilerplate_markers
        == {"header"}
    ]
    articles = {
        parent
        for parent in {header.parent for header in headers}
        if {parent.tag, *_attribute_keywords(parent)} & STORY_KEYWORDS
    }
    return {header for header in headers if header.parent in articles}


def _attribute_keywords(element: Element) -> set[str]:
    """Return the lowercase keywords in the element's descriptive attributes.

    Heading ids and classes such as ``has-sidebar`` are ignored because they don't describe the element itself.
    """
    attribute_names = (
        ("class",)
        if element.tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    names = " ".join(
        element.attributes.get(attribute, "") for attribute in attribute_names
    )
    descriptive_names = (
        name
        for name in names.split()
        if not name.startswith(("has-", "no-", "with-", "tag-", "category-"))
    )
    return {
        word.lower()
        for name in descriptive_names
        for word in _NAME_TOKEN_PATTERN.findall(name)
    }


def _accumulate_char_counts(elements: list[Element], blocks: list[TextBlock]) -> None:
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _propagate_score(block: TextBlock) -> None:
    text_length = len(block.text)
    points = (
        min(text_length / 25, 1)
        + min(text_length / 100, 3)
        + sum(map(block.text.count, ",，、،"))
    )
    container = block.owner.parent if block.owner.tag in PARAGRAPH_TAGS else block.owner
    for weight, ancestor in zip(
        ANCESTOR_SCORE_WEIGHTS, _iter_self_and_ancestors(container)
    ):
        ancestor.points += weight * points


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _score(element: Element) -> float:
    return (
        element.points
        * (1 - _link_density(element))
        * (ARTICLE_SCORE_BOOST if _is_article(element) else 1)
    )


def _find_article_root(candidate: Element) -> Element:
    """Walk up from a fragment, such as a list or a section of an ``article``, and through wrappers that add no text."""
    candidate = next(
        (
            element
            for element in islice(_iter_self_and_ancestors(candidate), 5)
            if element.tag == "article"
        ),
        candidate,
    )
    while candidate.parent and candidate.tag != "article":
        is_fragment = (
            candidate.tag in PARAGRAPH_TAGS or candidate.tag in _LIST_AND_TABLE_TAGS
        )
        if not is_fragment and candidate.parent.chars > candidate.chars:
            break
        candidate = candidate.parent
    return candidate


def _expand_to_siblings(
    article_root: Element, scores: dict[Element, float], enough: float
) -> set[Element]:
    """Return ``article_root`` and the siblings that continue the article.

    A sibling qualifies if it is the title, has the same tag and class, scores at least ``enough`` or is a
    standalone paragraph. Siblings before the title are excluded, and a container with buttons or form fields
    must have the same tag and class as the article.
    """
    titles = [
        element
        for element in scores
        if element.tag == "h1" and element.chars > 2 * element.link_chars
    ]
    title_path = set(_iter_self_and_ancestors(titles[0])) if len(titles) == 1 else set()

    def is_continuation(sibling: Element) -> bool:
        has_same_markup = (sibling.tag, sibling.attributes.get("class")) == (
            article_root.tag,
            article_root.attributes.get("class"),
        )
        is_title = sibling.tag == "h1" or (
            sibling in title_path and sibling.chars == titles[0].chars
        )
        if is_title or (
            has_same_markup
            and (article_root.tag == "section" or "class" in article_root.attributes)
        ):
            return True
        if sibling.has_controls or (
            article_root.tag in ("article", "main") and not has_same_markup
        ):
            return False
        return scores[sibling] >= enough or (
            sibling.tag in PARAGRAPH_TAGS and sibling.chars > 80
        )

    siblings = [element for element in scores if element.parent is article_root.parent]
    start = next(
        (
            i
            for i in range(siblings.index(article_root) + 1)
            if siblings[i] in title_path
        ),
        0,
    )
    return {
        article_root,
        *(
            sibling
            for sibling in siblings[start:]
            if _link_density(sibling) < 0.25 and is_continuation(sibling)
        ),
    }


def _is_link_list(element: Element) -> bool:
    return (
        element.tag in ("div", "ol", "section", "table", "ul")
        and _link_density(element) > 0.6
    )
