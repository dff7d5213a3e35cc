"""Feature extraction for classifying HTML text blocks as article content or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from postlens.llm.html_blocks import HEADING_TAGS, Block, Element, Page
from postlens.llm.page_sections import Outline

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORD = re.compile(
    r"""ads? | ad(?:box|sense|slot|unit|vert.*|sbygoogle) | alert | .*banner | breadcrumbs? | byline | comment(?!ar).*
    | consent | cookie.* | copyright | crumbs? | cta | disclaimer | discussion | disqus | foot | .*footer | gdpr
    | .*header | legal | login | masthead | .*menu | menubar | meta | modal | .*nav | nav(?:bar|i|igation)
    | newsletter | notices? | overlay | pager | pagination | paywall | popular | popup | promo.* | recommend.*
    | related.* | repl(?:y|ies) | respon(?:d|ses) | share | sharing | side | sidebar.* | signup | skip | social.*
    | sponsor.* | subscri.* | tags | teasers? | toolbar | topbar | trending | widgets?""",
    re.X,
)
# Modifier classes describe an element's state or topic rather than its role in the page.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Phrases typical of notices and ads.
_NOTICE_PHRASES = (
    "©",
    "advertisement",
    "all rights reserved",
    "cookies",
    "privacy policy",
    "sponsored",
    "subscribe",
)

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_PROSE_GROUP_TAGS = frozenset("blockquote dd dl li ol table tbody thead tr ul".split())
_ROOT_TAGS = ("", "html", "body")
_LISTING_TAGS = ("pre", "td", "th")
_LONG_BLOCK_CHARS = 400
_LEAD_BLOCKS = 3
_MIN_MENU_LINKS = 3
_COMMENT_THREAD_WEIGHT = 0.02


class BlockFeatures(NamedTuple):
    """Feature vector for a block. Also used to hold the per-feature weights."""

    constant: float
    length: float
    links: float
    ends_sentence: float
    prose_tag: float
    notice_wording: float
    headline: float
    in_body: float
    in_article: float
    in_main: float
    in_inset: float
    in_furniture: float


def extract_block_features(page: Page) -> list[BlockFeatures]:
    """Compute the feature vector for each block on the page.

    The *body* is the element whose own paragraphs contain most of the page's prose. Only the ``article``
    and ``main`` elements enclosing it count, since comments and teasers are also marked up as articles.
    """
    if not page.blocks:
        return []
    outline = Outline(page)
    boilerplate_roots = {
        element for element in page.elements if _is_boilerplate(element)
    } | outline.announced_asides()
    headline = _find_headline(page, _collect_subtrees(page, boilerplate_roots))
    boilerplate = _collect_subtrees(
        page,
        boilerplate_roots - _find_article_wrappers(page, boilerplate_roots, headline),
    )
    containers = _find_containers(page)
    comment_threads = _collect_subtrees(page, outline.threads())
    body = _find_article_body(
        page, outline, containers, boilerplate, comment_threads, headline
    )
    if body not in comment_threads:
        boilerplate |= comment_threads
    body_parts = _find_body_parts(
        page, outline, containers, body, boilerplate, headline
    )
    in_body = _collect_subtrees(page, body_parts)
    in_embedded = _collect_subtrees(
        page, _find_embedded_containers(page, containers, body_parts, headline)
    )
    in_article, in_main = (
        _collect_subtrees(page, {_find_closest_ancestor(body, predicate)})
        for predicate in (_is_article, _is_main)
    )

    def compute_features(block: Block) -> BlockFeatures:
        text, element = block.text, block.element
        return BlockFeatures(
            constant=1,
            length=math.log1p(min(len(text), _LONG_BLOCK_CHARS) / 20),
            links=block.link_share**2,
            ends_sentence=text[-1] in ".!?。！？",
            prose_tag=element.box.tag in _PROSE_TAGS,
            notice_wording=_is_boilerplate_notice(text),
            headline=block is headline,
            in_body=element in in_body,
            in_article=element in in_article,
            in_main=element in in_main,
            in_inset=element in in_embedded and element.box.tag not in _LISTING_TAGS,
            in_furniture=element in boilerplate and block is not headline,
        )

    return list(map(compute_features, page.blocks))


def _is_boilerplate(element: Element) -> bool:
    get_attribute = element.attributes.get
    if element.tag in _BOILERPLATE_TAGS or get_attribute("role") in _BOILERPLATE_ROLES:
        return True
    if not element.attributes or element.tag in (*_ROOT_TAGS, "main"):
        return False
    # Ignore heading ids, which usually just repeat the heading text.
    class_and_id = f"{get_attribute('class', '')} {'' if element.tag in HEADING_TAGS else get_attribute('id', '')}"
    tokens = _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", class_and_id))
    return any(_BOILERPLATE_WORD.fullmatch(token.lower()) for token in tokens)


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _collect_subtrees(page: Page, roots: set[Element | None]) -> set[Element]:
    """Return the given elements and all of their descendants."""
    subtree_elements = set()
    for element in page.elements:
        if element in roots or element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _find_closest_ancestor(
    element: Element | None, predicate: Callable[[Element], bool]
) -> Element | None:
    while element and not predicate(element):
        element = element.parent
    return element


def _is_boilerplate_notice(text: str) -> bool:
    return len(text) < _LONG_BLOCK_CHARS and any(
        map(text.lower().__contains__, _NOTICE_PHRASES)
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_headline(page: Page, boilerplate: set[Element]) -> Block | None:
    """Return the best heading with at least two of three signals: in a content area, matches the title, is an ``h1``."""
    in_article = _collect_subtrees(page, set(filter(_is_article, page.elements)))

    def get_signals(block: Block) -> tuple[bool, bool, bool]:
        shorter, longer = sorted((block.text, page.title), key=len)
        matches_title = shorter in longer and 2 * len(shorter) >= len(longer)
        in_content = block.element not in boilerplate or block.element in in_article
        return (
            in_content,
            matches_title,
            block.element.box.tag == "h1" and (matches_title or block.link_share < 1),
        )

    candidates = [
        block
        for block in page.blocks
        if block.element.box.tag in HEADING_TAGS and sum(get_signals(block)) > 1
    ]
    return max(
        candidates,
        key=lambda block: (*get_signals(block), block.element in in_article),
        default=None,
    )


def _find_article_wrappers(
    page: Page, boilerplate_roots: set[Element], headline: Block | None
) -> set[Element]:
    """Find elements flagged as boilerplate that actually wrap the article, such as a form around the whole page."""
    text_lengths, block_counts = Counter(), Counter()
    for block in page.blocks:
        text_lengths[block.element] += _non_link_length(block)
        block_counts[block.element] += 1
    total_length = text_lengths.total()
    landmarks = {element for element in page.elements if _is_main(element)} | {
        headline and headline.element
    }
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        block_counts[element.parent] += block_counts[element]
        if element in landmarks:
            landmarks.add(element.parent)

    def is_article_wrapper(element: Element) -> bool:
        if block_counts[element] < 2:
            return False
        if element.tag == "form":
            return text_lengths[element] > 0.8 * total_length
        return (
            element in landmarks
            and element.tag not in _BOILERPLATE_TAGS
            and text_lengths[element] > 0.5 * total_length
        )

    return set(filter(is_article_wrapper, boilerplate_roots))


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest block-level ancestor (or itself) that is not a paragraph, list or table."""
    containers = {}
    for element in page.elements:
        is_prose = (
            element.box is not element
            or element.tag in _PROSE_TAGS
            or element.tag in _PROSE_GROUP_TAGS
        )
        containers[element] = containers[element.parent] if is_prose else element
    return containers


def _find_article_body(
    page: Page,
    outline: Outline,
    containers: dict[Element, Element],
    boilerplate: set[Element],
    comment_threads: set[Element],
    headline: Block | None,
) -> Element:
    """Select the article body by scoring containers on their non-link text length.

    Each block adds its score to its container and half of it to the parent container. Containers of the
    first blocks after the headline get a boost.
    """
    block_counts = Counter(block.element.box for block in page.blocks)
    outermost = outline.outermost
    wrappers = (
        outline.paragraph_wrappers(outermost[headline.element.box].parent)
        if headline
        else set()
    )

    scores = Counter()
    lead_containers = []
    after_headline = False
    for block in page.blocks:
        box = block.element.box
        container = containers[box if block_counts[box] > 1 else box.parent or box]
        if outermost[container] in wrappers:
            container = containers[outermost[container].parent]
        if block is headline:
            after_headline = True
        elif block.element not in boilerplate:
            block_score = _non_link_length(block) / (
                4 if _is_boilerplate_notice(block.text) else 1
            )
            block_score *= (
                _COMMENT_THREAD_WEIGHT if block.element in comment_threads else 1
            )
            scores[container] += block_score
            if parent := (
                outermost[container] if outline.n_blocks[container] == 1 else container
            ).parent:
                scores[containers[parent]] += block_score / 2
            if after_headline and len(lead_containers) < _LEAD_BLOCKS:
                lead_containers.append(container)
    for position, container in enumerate(dict.fromkeys(lead_containers)):
        scores[container] *= 1 + _LEAD_BLOCKS / 2**position
    body = max(scores, key=scores.get, default=page.elements[0])
    while body.tag == "section" == body.parent.tag:
        body = body.parent
    return body


def _find_body_parts(
    page: Page,
    outline: Outline,
    containers: dict[Element, Element],
    body: Element,
    boilerplate: set[Element],
    headline: Block | None,
) -> set[Element]:
    """Return the body plus siblings of the body or its wrapper that share the same tag and class.

    The parent container is also included if it adds the headline without adding a navigation menu.
    """
    body_parts = {body}
    wrapper = outline.outermost[body]
    if (css_class := wrapper.attributes.get("class")) or wrapper.tag == "section":
        siblings = (
            element
            for element in outline.children[wrapper.parent]
            if element.tag == wrapper.tag
        )
        matching_siblings = {
            element
            for element in siblings
            if element.attributes.get("class") == css_class
        }
        nested_matches = {
            element
            for element in _collect_subtrees(page, matching_siblings)
            if element.attributes == body.attributes
        }
        if wrapper is body:
            body_parts |= matching_siblings
        elif body.attributes and len(nested_matches) > 1:
            body_parts, body = (
                body_parts
                | nested_matches
                | set(map(outline.outermost.get, nested_matches)),
                wrapper,
            )
    if (
        headline
        and body.parent
        and (parent_container := containers[body.parent]).tag not in _ROOT_TAGS
    ):
        surrounding = _collect_subtrees(page, {parent_container}) - _collect_subtrees(
            page, body_parts
        )
        link_blocks = [
            block
            for block in page.blocks
            if block.element in surrounding and block.link_share == 1
        ]
        if (
            headline.element in surrounding
            and sum(block.element not in boilerplate for block in link_blocks)
            < _MIN_MENU_LINKS
        ):
            body_parts.add(parent_container)
    return body_parts


def _find_embedded_containers(
    page: Page,
    containers: dict[Element, Element],
    body_parts: set[Element],
    headline: Block | None,
) -> set[Element]:
    """Find ``div`` elements among the body's paragraphs that differ from them in structure, such as ads and comment threads."""
    root_divs = {}
    embedded = set()
    has_paragraphs = False
    for element in page.elements[1:]:
        if element.parent in root_divs:
            root_divs[element] = root_divs[element.parent]
        elif (
            element.tag == "div"
            and element not in body_parts
            and containers[element.parent] in body_parts
        ):
            root_divs[element] = element
    for block in page.blocks:
        box = block.element.box
        root_div = root_divs.get(block.element)
        if root_div is None:
            has_paragraphs |= box.tag == "p" and containers[box] in body_parts
        elif containers[box] is not root_div or (
            box is root_div and root_div.attributes
        ):
            embedded.add(root_div)
    return (
        embedded - {headline and root_divs.get(headline.element)}
        if has_paragraphs
        else set()
    )
