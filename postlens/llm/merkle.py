"""A Merkle tree over a text, with root, section, paragraph and sentence levels.

Each line is a paragraph. A section ends at a blank line or at a boundary chosen by paragraph digest, which
keeps sections short and confines an insertion to its own section. Long sentences are also split by
content-defined chunking, so edits can be located in text without punctuation. A branch hashes its
children and the whitespace between them, so two roots are equal if and only if the texts are.
"""

import re
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import groupby, pairwise
from typing import NamedTuple
from zlib import crc32

DIGEST_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 8
MAX_LEAF_CHARS = 256
SPLIT_CONTEXT_CHARS = 24

_PARAGRAPH_BREAK = re.compile(r"([\r\n]\s*)")
_SENTENCE_BREAK = re.compile(r"[.!?。！？]((?<![.!?])\s*|\s+)")
_WORD_BREAK = re.compile(r"\s+")
_RECORD_FORMAT = f"<{DIGEST_BYTES}sIII"

Span = tuple[int, int]


class Node(NamedTuple):
    """A tree node whose digest covers the code points in ``[start, end)``."""

    digest: bytes
    start: int
    end: int
    children: Sequence["Node"] = ()


class TreeDiff(NamedTuple):
    """The fraction of two texts covered by matching subtrees, and the unmatched spans of each text."""

    likeness: float
    removed: list[Span]
    added: list[Span]


def build_tree(text: str) -> Node:
    """Build the Merkle tree of a text and return its root."""
    paragraphs = [
        _make_branch(
            b"paragraph",
            text,
            list(_build_leaves(text, _split_spans(text, _SENTENCE_BREAK, start, end))),
        )
        for start, end in _split_spans(text, _PARAGRAPH_BREAK, 0, len(text))
    ]
    sections = [paragraphs[:1]]
    for previous, paragraph in pairwise(paragraphs):
        if (
            text.count("\n", previous.end, paragraph.start) > 1
            or previous.digest[0] % MEAN_SECTION_PARAGRAPHS == 0
        ):
            sections.append([])
        sections[-1].append(paragraph)
    return _make_branch(
        b"root", text, [_make_branch(b"section", text, section) for section in sections]
    )


def _split_spans(
    text: str, separator: re.Pattern, start: int, end: int
) -> Iterator[Span]:
    for match in separator.finditer(text, start, end):
        yield start, match.start(1)
        start = match.end()
    yield start, end


def _build_leaves(text: str, sentences: Iterator[Span]) -> Iterator[Node]:
    for start, end in sentences:
        while end - start > MAX_LEAF_CHARS:
            boundary = _find_chunk_boundary(text, start)
            yield _make_leaf(text, start, boundary)
            start = boundary
        yield _make_leaf(text, start, end)


def _find_chunk_boundary(text: str, start: int) -> int:
    """Return the offset within the leaf size limit whose preceding characters hash lowest, preferring word breaks."""
    min_pos = start + SPLIT_CONTEXT_CHARS
    max_pos = start + MAX_LEAF_CHARS
    candidates = [
        match.end() for match in _WORD_BREAK.finditer(text, min_pos, max_pos)
    ] or range(min_pos, max_pos + 1)
    return min(
        reversed(candidates),
        key=lambda pos: crc32(text[pos - SPLIT_CONTEXT_CHARS : pos].encode()),
    )


def _make_leaf(text: str, start: int, end: int) -> Node:
    return Node(
        blake2b(text[start:end].encode(), digest_size=DIGEST_BYTES).digest(), start, end
    )


def _make_branch(level: bytes, text: str, children: Sequence[Node]) -> Node:
    separators = "|".join(
        [text[left.end : right.start] for left, right in pairwise(children)]
    )
    content = f"{separators}:".encode() + b"".join([child.digest for child in children])
    digest = blake2b(content, digest_size=DIGEST_BYTES, person=level).digest()
    return Node(digest, children[0].start, children[-1].end, children)


def compare(old: Node, new: Node) -> TreeDiff:
    """Diff two trees level by level, descending only into unmatched subtrees. Moved subtrees count as matched."""
    if old.digest == new.digest:
        return TreeDiff(1.0, [], [])
    old_matched, new_matched, old_unmatched, new_unmatched = [], [], [old], [new]
    while any(nodes and nodes[0].children for nodes in (old_unmatched, new_unmatched)):
        old_level, new_level = (
            [child for node in nodes for child in node.children]
            for nodes in (old_unmatched, new_unmatched)
        )
        old_unmatched = _find_unmatched_nodes(old_level, new_level, old_matched)
        new_unmatched = _find_unmatched_nodes(new_level, old_level, new_matched)
    similarity = (
        2 * sum(node.end - node.start for node in old_matched) / (old.end + new.end)
    )
    return TreeDiff(
        similarity,
        _merge_diff_spans(old_unmatched, old_matched),
        _merge_diff_spans(new_unmatched, new_matched),
    )


def _find_unmatched_nodes(
    nodes: Sequence[Node], other_nodes: Sequence[Node], matched: list[Node]
) -> list[Node]:
    """Return the nodes with no one-to-one digest match in ``other_nodes``, and append the rest to ``matched``."""
    remaining_counts = Counter(node.digest for node in other_nodes)
    unmatched = []
    for node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
            matched.append(node)
        else:
            unmatched.append(node)
    return unmatched


def _merge_diff_spans(unmatched: Sequence[Node], matched: Sequence[Node]) -> list[Span]:
    """Return the spans of unmatched sentences, merging those with no matched node between them."""
    spans = [(node.start, node.end, True) for node in unmatched] + [
        (node.start, node.end, False) for node in matched
    ]
    runs = groupby(
        sorted(span for span in spans if span[0] < span[1]), key=lambda span: span[2]
    )
    return [
        (run[0][0], run[-1][1])
        for run in (list(run) for is_unmatched, run in runs if is_unmatched)
    ]


def pack(node: Node) -> bytes:
    """Serialize a tree as fixed-size records in pre-order."""
    record = struct.pack(
        _RECORD_FORMAT, node.digest, node.start, node.end, len(node.children)
    )
    return record + b"".join(map(pack, node.children))


def unpack(data: bytes) -> Node:
    """Deserialize a tree written by ``pack``."""
    records = struct.iter_unpack(_RECORD_FORMAT, data)

    def read_node() -> Node:
        digest, start, end, n_children = next(records)
        return Node(digest, start, end, [read_node() for _ in range(n_children)])

    return read_node()
