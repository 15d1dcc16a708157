"""Markup and layout features for the text blocks of a page.

This module does not label blocks. Each signal is a feature whose weight the block classifier learns.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from typing import NamedTuple

from consort.llm.html_blocks import (
    HEADINGS,
    Block,
    Element,
    Page,
    include_ancestors,
    lowest_common_ancestor,
)
from consort.llm.html_marks import MarkupHints, BoilerplateHint

# Patterns for appendix headings (comments, related posts), advert labels, legal or consent notices,
# and the bylines of reader comments.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader )?(?:comments?|responses|replies|kommentare|commentaires|comentarios"
    r"|leave a (?:comment|reply)|related(?: articles| posts| stories)?|you m\w+ also like)[\W\d]*",
    re.IGNORECASE,
)
_ADVERT_LABEL_PATTERN = re.compile(
    r"(?:advertisement|sponsored(?: content)?|anzeige|publicité|publicidad|share(?: this)?)(?::|$)",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|our newsletter|enable javascript",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(
    r"\b(?:20\d\d|\d+:\d\d|ago|posted|reply|said|says|wrote)\b", re.IGNORECASE
)
_MAX_NOTICE_CHARS = 400
_MAX_BYLINE_CHARS = 60

# Tags that form only part of an article, and tags whose short lines are not bylines.
_ARTICLE_PART_TAGS = frozenset("blockquote dl li ol section ul".split())
_NON_BYLINE_TAGS = frozenset("caption dd dt figcaption li pre summary td th".split())

# Weight of an element's prose when locating the main region, by boilerplate hint.
_CONTENT_WEIGHT_BY_HINT = dict(zip(BoilerplateHint, (1.0, 1.0, 0.5, 0.05, 0.01)))


class LayoutFeatures(NamedTuple):
    """Features describing a block's position in the page layout.

    Attributes:
        in_main_region: Inside the region where prose is concentrated around the headline.
        in_marked_article: Inside an element whose tag or name marks it as an article.
        in_furniture: Inside a boilerplate tag such as ``nav``, ``footer``, ``aside`` or ``form``.
        named_inline, named_doubtfully, named_partly, named_outright: The strongest
            ``BoilerplateHint`` among enclosing elements, excluding wrappers of the main region.
        in_named_scrap: The main region has at most two blocks and is itself named as boilerplate.
        in_link_box: The block's parent contains only links.
        in_signed_item: Inside an item with a byline, a short line such as an author's name.
        in_closing_item: Inside a non-list byline item after the end of the article body.
        in_closing_dated_item: Inside an item after the body whose byline has an attribution or date.
        in_appendix: Under a heading such as "Comments" that does not fit the article's outline.
        in_closing_appendix: Inside an appendix after the end of the article body.
        in_counted_appendix: Inside an appendix whose heading has a count, such as "3 comments".
        is_notice: Short text worded like a legal or consent notice, and not an article paragraph.
    """

    in_main_region: bool
    in_marked_article: bool
    in_furniture: bool
    named_inline: bool
    named_doubtfully: bool
    named_partly: bool
    named_outright: bool
    in_named_scrap: bool
    in_link_box: bool
    in_signed_item: bool
    in_closing_item: bool
    in_closing_dated_item: bool
    in_appendix: bool
    in_closing_appendix: bool
    in_counted_appendix: bool
    is_headline: bool
    is_advert_label: bool
    is_notice: bool


class _BylineItem(NamedTuple):
    in_list: bool
    is_dated: bool
    has_likes: bool


def ends_sentence(text: str) -> bool:
    """Return whether the text ends with terminal punctuation or a closing quote."""
    return text.endswith(tuple('.!?…。"”»'))


def extract_layout_features(page: Page) -> list[LayoutFeatures]:
    """Compute the layout features of every block, in time linear in the page size."""
    markup = MarkupHints(page)
    items = _find_byline_items(page)
    appendices = _find_appendix_headings(page)
    in_article = page.within(markup.articles)
    in_boilerplate = page.within(markup.furniture)
    top_candidate, region, headline = _find_main_region(
        page, markup, items, in_boilerplate
    )
    in_region = page.within(region)
    wrappers = include_ancestors(region)
    hints = _propagate_max_to_descendants(
        page, {e: hint for e, hint in markup.named.items() if e not in wrappers}
    )
    item_by_element = _propagate_max_to_descendants(
        page, {e: item for e, item in items.items() if e not in wrappers}
    )
    has_wrapper_hint = any(
        markup.named.get(element, 0) >= BoilerplateHint.PARTIAL for element in wrappers
    )
    is_short_boilerplate = (
        has_wrapper_hint
        and sum(block.element in in_region for block in page.blocks) <= 2
    )

    def is_body_text(index: int) -> bool:
        block = page.blocks[index]
        is_boilerplate = (
            block.element in in_boilerplate
            or hints.get(block.element, 0) >= BoilerplateHint.PARTIAL
        )
        is_supplementary = (
            block.element in item_by_element or appendices[index] or _is_notice(block)
        )
        is_prose = block.prose > 0 and block.element.box.tag not in HEADINGS
        return (
            block.element in in_region
            and is_prose
            and not is_boilerplate
            and not is_supplementary
        )

    body_end = next(
        filter(is_body_text, reversed(range(len(page.blocks)))), len(page.blocks)
    )

    def build_features(index: int, block: Block) -> LayoutFeatures:
        element = block.element
        appendix = appendices[index]
        is_after_body = index > body_end
        item = item_by_element.get(element)
        hint = hints.get(element)
        is_paragraph = element in in_region and element.box.tag in ("li", "p")
        return LayoutFeatures(
            in_main_region=element in in_region,
            in_marked_article=element in in_article,
            in_furniture=element in in_boilerplate,
            named_inline=hint == BoilerplateHint.INLINE,
            named_doubtfully=hint == BoilerplateHint.DOUBTFUL,
            named_partly=hint == BoilerplateHint.PARTIAL,
            named_outright=hint == BoilerplateHint.OUTRIGHT,
            in_named_scrap=is_short_boilerplate,
            in_link_box=not markup.prose[element.box.parent or element.box],
            in_signed_item=bool(item),
            in_closing_item=bool(item and is_after_body and not item.in_list),
            in_closing_dated_item=bool(item and is_after_body and item.is_dated),
            in_appendix=bool(appendix),
            in_closing_appendix=bool(appendix and is_after_body),
            in_counted_appendix=any(map(str.isdigit, appendix)),
            is_headline=block is headline,
            is_advert_label=element.box.tag != "h1"
            and bool(_ADVERT_LABEL_PATTERN.match(block.text)),
            is_notice=not is_paragraph
            and _find_container(block) is not top_candidate
            and _is_notice(block),
        )

    return [build_features(index, block) for index, block in enumerate(page.blocks)]


def _propagate_max_to_descendants(page: Page, values: dict) -> dict:
    """Update ``values`` in place so each element has the maximum over itself and its ancestors."""
    for element in page.elements if values else ():
        if (parent_value := values.get(element.parent)) is not None:
            values[element] = max(parent_value, values.get(element, parent_value))
    return values


def _is_notice(block: Block) -> bool:
    return len(block.text) <= _MAX_NOTICE_CHARS and bool(
        _NOTICE_PATTERN.search(block.text)
    )


def _find_container(block: Block) -> Element:
    """Return the element that contains the block and its sibling paragraphs."""
    box = block.element.box
    return (
        box
        if box.tag in ("", "article", "body", "main", "section", "td")
        else box.parent.box
    )


def _find_appendix_headings(page: Page) -> list[str]:
    """Return the heading of each block's enclosing appendix, or an empty string if there is none.

    An appendix ends at the next heading of the same or a higher level, or at the end of its parent.
    """
    headings = []
    outline_styles = set()
    current_heading = ""
    level = ""
    end_index = -1
    for index, block in enumerate(page.blocks):
        box = block.element.box
        if index > end_index or box.tag in HEADINGS and box.tag <= level:
            current_heading = ""
        if box.tag in HEADINGS and not current_heading:
            style = box.tag, box.classes, box.parent.tag, box.depth
            next_boxes = [
                next_block.element.box
                for next_block in page.blocks[index + 1 : index + 2]
            ]
            has_paragraph = any(
                e.tag == "p" and e.parent is box.parent for e in next_boxes
            )
            fits_outline = (
                has_paragraph
                and style in outline_styles
                and not any(map(str.isdigit, block.text))
            )
            if (
                box.tag == "h1"
                or fits_outline
                or not _APPENDIX_HEADING_PATTERN.fullmatch(block.text)
            ):
                outline_styles.add(style)
            else:
                current_heading = block.text
                level = box.tag
                end_index = page.spans[box.parent][1]
        headings.append(current_heading)
    return headings


def _find_byline_items(page: Page) -> dict[Element, _BylineItem]:
    """Find elements that start or end with a byline, a short line separate from their body text."""

    def is_byline(block: Block, neighbour: Block, item: Element) -> bool:
        box = block.element.box
        if (
            len(block.text) > _MAX_BYLINE_CHARS
            or box.tag in _NON_BYLINE_TAGS
            and box is not item
        ):
            return False
        is_label = block.link_share > 0.3 or not ends_sentence(block.text)
        has_non_prose_tag = box.tag not in HEADINGS and block.element.tag != "p"
        has_own_element = block.element is not neighbour.element
        return (
            is_label
            and has_own_element
            and (has_non_prose_tag or bool(_BYLINE_PATTERN.search(block.text)))
        )

    sibling_groups = defaultdict(dict)
    for element, (first, last) in page.spans.items():
        if first < last and element.tag in ("article", "div", "li"):
            boundary_pairs = [(first, first + 1), (last, last - 1)]
            boundary_pairs = [
                (page.blocks[i], page.blocks[j]) for i, j in boundary_pairs
            ]
            bylines = [
                block.text
                for block, neighbour in boundary_pairs
                if is_byline(block, neighbour, element)
            ]
            group = element.parent, element.tag, tuple(element.classes.split()[:1])
            sibling_groups[group][element] = "\n".join(bylines)
    items = {}
    for group in sibling_groups.values():
        is_repeated = len(group) > 1 and all(group.values())
        for element, bylines in group.items():
            if bylines:
                is_dated = bool(_BYLINE_PATTERN.search(bylines))
                items[element] = _BylineItem(element.tag == "li", is_dated, is_repeated)
    return items


def _find_main_region(
    page: Page,
    markup: MarkupHints,
    items: dict[Element, _BylineItem],
    in_boilerplate: set[Element],
) -> tuple[Element | None, list[Element], Block | None]:
    """Return the top-scoring prose container, the root elements of its article, and the headline."""
    hints = _propagate_max_to_descendants(page, dict(markup.named))
    marked_articles = markup.articles
    in_repeated_item = page.within(
        element for element, item in items.items() if item.has_likes
    )
    blocks = [block for block in page.blocks if block.element not in in_boilerplate]
    headlines = [block for block in blocks if block.element.box.tag == "h1"]
    headlines = [
        block
        for block in headlines
        if hints.get(block.element, 0) < BoilerplateHint.PARTIAL
    ]
    headline_containers = {_find_container(block) for block in headlines}
    enclosing_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        enclosing_article[element] = (
            element if element.tag == "article" else enclosing_article[element.parent]
        )
    headline_containers |= {
        enclosing_article[element] for element in headline_containers
    } - {None}

    scores: Counter[Element] = Counter()
    block_counts = Counter(block.element.box for block in blocks)
    for block in blocks:
        box = block.element.box
        is_container = box.tag == "div" and (
            block_counts[box] > 1 or box in marked_articles
        )
        container = box if is_container else _find_container(block)
        if enclosing_article[container] or not _is_notice(block):
            weight = _CONTENT_WEIGHT_BY_HINT[
                hints.get(block.element, BoilerplateHint.NONE)
            ]
            scores[container] += (
                block.prose * weight * (0.2 if block.element in in_repeated_item else 1)
            )

    def rank_candidate(element: Element) -> tuple[bool, float]:
        has_headline = (
            element in headline_containers
            or enclosing_article[element] in headline_containers
        )
        boost = 4 if has_headline else 2 if element.parent in headline_containers else 1
        boost *= (
            4 if enclosing_article[element] else 2 if element in marked_articles else 1
        )
        return has_headline and element in marked_articles, scores[element] * boost

    if not (top_candidate := max(+scores, key=rank_candidate, default=None)):
        return None, [], None
    root = top_candidate
    while root.tag in _ARTICLE_PART_TAGS and root not in headline_containers:
        root = root.parent.box
    paths = [
        (*lowest_common_ancestor(root, _find_container(block), 4), block)
        for block in headlines
    ]
    ancestor, _, headline = min(
        paths, key=lambda path: path[1], default=(None, 0, None)
    )
    if ancestor is None:
        headline = None
    if enclosing_article[top_candidate]:
        return top_candidate, [enclosing_article[top_candidate]], headline
    if ancestor and ancestor.tag not in ("", "html", "body"):
        return top_candidate, [ancestor], headline
    if not root.classes:
        return top_candidate, [root], headline
    signature = root.parent, root.tag, root.classes
    return (
        top_candidate,
        [e for e in page.elements if (e.parent, e.tag, e.classes) == signature],
        headline,
    )
