"""Detect page sections from their DOM structure or heading text, without relying on specific tags or class names."""

import re
from collections import Counter, defaultdict
from itertools import takewhile

from postlens.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Headings of comment sections and related-article lists, in English, German, French and Spanish.
_ASIDE_HEADING = re.compile(
    r"""[\W\d]*+ (?: (?:(?:no|readers?'?|user)\ )?comments | (?<=\d\ )(?:comment|repl(?:y|ies)|responses?)
    | leave\ a\ (?:comment|reply) | related(?:\ (?:articles|links|posts|stories))? | most\ (?:popular|read)
    | you\ (?:may|might)\ also\ like | read\ (?:more|next) | share\ this | kommentare | commentaires | comentarios )
    [\W\d]*+""",
    re.I | re.X,
)
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_RUNNING_TEXT_TAGS = HEADING_TAGS | {"p", "pre"}
_POST_TAGS = ("article", "div")
_MAX_SIGNATURE_LENGTH = 60
_MIN_THREAD_POSTS = 2


class Outline:
    """Index of the elements that contain text, with each one's ``children``, ``n_blocks`` and ``first`` block.

    ``outermost`` maps an element to its outermost ``div`` wrapper with no other text, or to itself if it has none.
    """

    def __init__(self, page: Page):
        self.children: dict[Element, list[Element]] = defaultdict(list)
        self.first: dict[Element, Block] = {}
        for block in page.blocks:
            element = block.element
            while element and element not in self.first:
                self.first[element] = block
                self.children[element.parent].append(element)
                element = element.parent
        self.n_blocks = Counter(block.element for block in page.blocks)
        self._n_headings = Counter(
            block.element
            for block in page.blocks
            if block.element.box.tag in HEADING_TAGS
        )
        for element in reversed(page.elements[1:]):
            self.n_blocks[element.parent] += self.n_blocks[element]
            self._n_headings[element.parent] += self._n_headings[element]
        self.outermost: dict[Element, Element] = {}
        for element in page.elements:
            parent = element.parent
            is_wrapped = (
                parent
                and parent.tag == "div"
                and self.n_blocks[parent] == self.n_blocks[element]
            )
            self.outermost[element] = self.outermost[parent] if is_wrapped else element

    def paragraph_wrappers(self, parent: Element) -> set[Element]:
        """Return the child ``div`` elements that wrap a single block and share a class with another such child."""
        wrappers = [
            child
            for child in self.children.get(parent, ())
            if child.tag == "div" and self.n_blocks[child] == 1
        ]
        class_counts = Counter(map(_tag_and_class, wrappers))
        return {
            wrapper
            for wrapper in wrappers
            if "class" in wrapper.attributes
            and class_counts[_tag_and_class(wrapper)] > 1
        }

    def announced_asides(self) -> set[Element]:
        """Find headings such as "5 comments", with the container they start or the lists and containers after them."""
        asides = set()
        for parent, children in self.children.items():
            for index, child in enumerate(children):
                if child.tag not in _SUBHEADINGS or not _ASIDE_HEADING.fullmatch(
                    self.first[child].text
                ):
                    continue
                next_siblings = map(
                    children.__getitem__, range(index + 1, len(children))
                )
                if items := list(
                    takewhile(
                        lambda sibling: sibling.tag not in _RUNNING_TEXT_TAGS,
                        next_siblings,
                    )
                ):
                    asides.update(
                        [
                            child,
                            *takewhile(
                                lambda sibling: _tag_and_class(sibling)
                                == _tag_and_class(items[0]),
                                items,
                            ),
                        ]
                    )
                if (
                    self.first[parent] is self.first[child]
                    and self._n_headings[parent] == 1
                ):
                    asides.add(parent)
        return asides

    def threads(self) -> set[Element]:
        """Find comment threads: siblings with the same tag and class that each start with a short, byline-like line.

        Their parent is included if it has at most one other block.
        """
        thread_elements = set()
        for parent, children in self.children.items():
            posts = list(filter(self._is_signed, children))
            post_counts, sibling_counts = Counter(map(_tag_and_class, posts)), Counter(
                map(_tag_and_class, children if posts else ())
            )
            posts = [
                post
                for post in posts
                if post_counts[_tag_and_class(post)]
                == sibling_counts[_tag_and_class(post)]
                >= _MIN_THREAD_POSTS
            ]
            thread_elements.update(posts)
            if (
                posts
                and self.n_blocks[parent] - sum(map(self.n_blocks.get, posts)) <= 1
            ):
                thread_elements.add(parent)
        return thread_elements

    def _is_signed(self, element: Element) -> bool:
        if (
            element.tag not in _POST_TAGS
            or self.n_blocks[element] < 2
            or self._n_headings[element]
        ):
            return False
        text, text_element, _ = self.first[element]
        has_byline_markup = text_element.box.tag in (*_POST_TAGS, "header") or (
            text_element.box.tag == "p" and text_element is not text_element.box
        )
        return has_byline_markup and len(text) <= _MAX_SIGNATURE_LENGTH


def _tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")
