"""Main-content extraction from web pages by min-cut labeling of text blocks.

A logistic classifier scores each block with its log odds of being content, which sets the capacity of
its edge from the source or to the sink. Consecutive and sibling blocks are connected by edges whose
weight increases with their proximity in the DOM tree. The minimum cut is the most likely labeling, so
a short line inside an article is kept and a long line inside a menu is dropped.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from postlens.llm.batches import make_text_kernel, map_rows
from postlens.llm.block_features import BlockFeatures, extract_block_features
from postlens.llm.html_blocks import Block, lowest_common_ancestor, parse_page
from postlens.llm.min_cut import minimum_cut
from postlens.llm.training import sigmoid

# Default log-odds weights. Use ``train_block_weights`` to fine-tune them on labeled pages.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-4.0,
    length=0.8,
    links=-8.0,
    ends_sentence=0.5,
    prose_tag=0.5,
    notice_wording=-2.0,
    headline=8.0,
    in_body=4.2,
    in_article=3.5,
    in_main=0.5,
    in_inset=-5.5,
    in_furniture=-14.0,
)
SMOOTHNESS = 2.0
_CAPACITY_SCALE = 100
_NEWTON_STEPS = 50


def extract_article_text(
    html: str, weights: BlockFeatures = PRIOR_WEIGHTS, smoothness: float = SMOOTHNESS
) -> str:
    """Return the text of the blocks labeled as content, in document order, one block per line."""
    page = parse_page(html)
    if not page.blocks:
        return ""
    log_odds = np.array(extract_block_features(page), float) @ weights
    terminal_capacities = np.rint(log_odds * _CAPACITY_SCALE).astype(int).tolist()
    is_content = minimum_cut(
        terminal_capacities,
        _smoothness_edges(page.blocks, smoothness * _CAPACITY_SCALE),
    )
    return "\n".join(block.text for block in compress(page.blocks, is_content))


def _smoothness_edges(
    blocks: Sequence[Block], base_weight: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between consecutive blocks, and between non-adjacent siblings with the same tag and class."""
    boxes = [block.element.box for block in blocks]
    for index, (box, next_box) in enumerate(pairwise(boxes)):
        distance = (
            box.depth + next_box.depth - 2 * lowest_common_ancestor(box, next_box).depth
        )
        yield index, index + 1, round(base_weight / max(distance, 2))
    last_sibling_index = {}
    for index, box in enumerate(boxes):
        sibling_key = (box.parent, box.tag, box.attributes.get("class"))
        if last_sibling_index.get(sibling_key, index) < index - 1:
            yield last_sibling_index[sibling_key], index, round(base_weight / 4)
        last_sibling_index[sibling_key] = index


def extract_main_text(
    pages_df: DataFrame,
    weights: BlockFeatures = PRIOR_WEIGHTS,
    smoothness: float = SMOOTHNESS,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main content of each row's full ``html`` into a ``text`` column. Rows are not deduplicated.

    Character references are decoded and whitespace within a block is collapsed. A null page, or one with
    no main content, yields an empty string. A block is dropped if both labels have the same cost.
    """
    kernel = make_text_kernel(
        lambda html: (extract_article_text(html, weights, smoothness),)
    )
    return map_rows(pages_df, ["html"], kernel, "text string", keep)


def train_block_weights(
    pages_df: DataFrame, max_blocks: int = 200_000, prior_strength: float = 1.0
) -> BlockFeatures:
    """Fit the block classifier on pages with ``html`` and the expected main ``text``, one block per line.

    Trains on a sample of at most ``max_blocks`` blocks, with L2 regularization toward ``PRIOR_WEIGHTS``.
    Returns ``PRIOR_WEIGHTS`` if there are no blocks.
    """

    def label_blocks(html: str, text: str) -> tuple[list]:
        page = parse_page(html)
        content_lines = set(text.split("\n"))
        rows = zip(page.blocks, extract_block_features(page))
        return (
            [
                [float(value) for value in (block.text in content_lines, *features)]
                for block, features in rows
            ],
        )

    keyed_df = pages_df.select("html", "text", xxhash64("html").alias("page"))
    blocks_df = map_rows(
        keyed_df,
        ["html", "text"],
        make_text_kernel(label_blocks),
        "blocks array<array<double>>",
        ["page"],
    )
    blocks_df = blocks_df.select(
        "page", posexplode("blocks").alias("position", "block")
    )
    sample: pa.Table = (
        blocks_df.orderBy(xxhash64("page", "position"), "block")
        .limit(max_blocks)
        .toArrow()
    )
    rows = (
        sample["block"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(PRIOR_WEIGHTS))
    )

    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + prior_strength * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + prior_strength * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1.0)
    return BlockFeatures(*weights.tolist())
