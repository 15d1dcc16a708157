"""Article and boilerplate hints derived from the tags and names of a page's elements."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from enum import IntEnum

from consort.llm.html_blocks import HEADINGS, Element, Page, include_ancestors

# Tags, and keywords in class names, ids and roles, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright cta
    dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu menubar
    modal nav navbar navigation newsletter notice overlay pager pagination paywall popup promo
    recommended related replies reply respond search share sharing sidebar signup skip social
    sponsor sponsored subscribe tags toolbar topbar trending widget""".split()
)
_ARTICLE_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)

# Names such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_NAME_PATTERN = re.compile(
    r"^(?:tag|category)-|(?:^|[-_])(?:has|no|with|without)[-_]"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateHint(IntEnum):
    """How strongly an element's names indicate boilerplate."""

    NONE = 0
    INLINE = 1
    DOUBTFUL = 2
    PARTIAL = 3
    OUTRIGHT = 4


class MarkupHints:
    """Article and boilerplate hints for the elements of a page.

    Attributes:
        articles: Elements whose tag or name marks them as an article.
        furniture: Elements whose tag marks them as boilerplate.
        named: Hints for elements with a boilerplate keyword in a name: ``OUTRIGHT`` if the name has
            no other words, ``DOUBTFUL`` if the element is structured or also named like content.
        prose: Total link-discounted character count of the blocks in each element.

    Article headers and page wrappers are excluded from both ``furniture`` and ``named``.
    """

    def __init__(self, page: Page) -> None:
        self.articles: set[Element] = set()
        self.furniture: list[Element] = []
        self.named: dict[Element, BoilerplateHint] = {}
        self._page = page
        self.prose = Counter()
        self._chars = Counter()
        for block in page.blocks:
            self.prose[block.element] += block.prose
            self._chars[block.element] += len(block.text)
        by_tag = defaultdict(list)
        for element in reversed(page.elements[1:]):
            self.prose[element.parent] += self.prose[element]
            self._chars[element.parent] += self._chars[element]
            by_tag[element.tag].append(element)
        self._holding = {
            tag: include_ancestors(by_tag[tag])
            for tag in ("main", "article", "h1", "form")
        }
        self._in_article = page.within(by_tag["article"] + by_tag["main"])
        for element in page.elements:
            if element.tag not in ("html", "body") and element in page.spans:
                self._read(element)

    def _read(self, element: Element) -> None:
        names = [
            _tokenize_name(name)
            for name in element.names.split()
            if not _MODIFIER_NAME_PATTERN.search(name)
        ]
        tokens = set().union(*names)
        if element.tag in ("article", "main") or tokens & _ARTICLE_WORDS:
            self.articles.add(element)
        boilerplate_matches = (
            tokens & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
        )
        if not boilerplate_matches or self._wraps_page(element, tokens):
            return
        if boilerplate_matches == {"header"} and (
            element in self._in_article or tokens & _ARTICLE_WORDS
        ):
            return
        if element.tag in _BOILERPLATE_TAGS:
            self.furniture.append(element)
        else:
            self.named[element] = self._naming(element, names)

    def _wraps_page(self, element: Element, tokens: set[str]) -> bool:
        is_ambiguous = element.tag == "form" or element.tag == "div" and len(tokens) > 1
        may_wrap = is_ambiguous or element in self._holding["article"]
        prose_fraction = self.prose[element] / max(
            self.prose[self._page.elements[0]], 1
        )
        first, last = self._page.spans[element]
        if self._holding["h1"]:
            covers_page = element in self._holding["h1"] and prose_fraction > 0.5
        else:
            covers_page = last - first > 1 and prose_fraction > 0.9
        return may_wrap and covers_page or element in self._holding["main"]

    def _naming(self, element: Element, names: list[set[str]]) -> BoilerplateHint:
        first, last = self._page.spans[element]
        first_block = self._page.blocks[first]
        if element.box is not element and element.box is first_block.element.box:
            return BoilerplateHint.INLINE
        if any(tokens and tokens <= _ARTICLE_WORDS for tokens in names):
            return BoilerplateHint.DOUBTFUL

        # The name of a section often just repeats its heading.
        has_heading = first < last and first_block.element.box.tag in HEADINGS
        is_prose = self.prose[element] > 0.7 * self._chars[element]
        is_section = has_heading and is_prose and element not in self._holding["form"]
        heading_tokens = _tokenize_name(first_block.text) if is_section else set()
        if any(
            tokens <= _BOILERPLATE_WORDS and not tokens <= heading_tokens
            for tokens in names
        ):
            return BoilerplateHint.OUTRIGHT
        is_article_part = (
            is_section or is_prose and element.tag in ("article", "p", "section")
        )
        return BoilerplateHint.DOUBTFUL if is_article_part else BoilerplateHint.PARTIAL


def _tokenize_name(name: str) -> set[str]:
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
