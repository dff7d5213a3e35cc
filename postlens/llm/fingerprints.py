"""Document fingerprints: Merkle root hashes for equality checks, and Merkle trees for locating edits.

Null text is treated as empty, and rows are not deduplicated. The ``likeness`` similarity score ranges
from 0 (no shared sentences) to 1 (identical). Edits are half-open spans of code point offsets.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.batches import ID_COLUMNS, make_text_kernel, map_rows
from postlens.llm.merkle import build_tree, compare, pack, unpack

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def fingerprint_documents(
    docs_df: DataFrame, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute each row's full-text ``fingerprint`` and a serialized ``tree`` to store for later comparison."""

    def compute_fingerprint(text: str) -> tuple[str, bytes]:
        root = build_tree(text)
        return root.digest.hex(), pack(root)

    return map_rows(
        docs_df,
        ["text"],
        make_text_kernel(compute_fingerprint),
        "fingerprint string, tree binary",
        keep,
    )


def compare_trees(
    pairs_df: DataFrame, old_col: str, new_col: str, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Diff two serialized trees per row into ``likeness``, ``removed`` and ``added``, without the source text."""
    empty_tree = pack(build_tree(""))

    def kernel(old_trees: pa.Array, new_trees: pa.Array) -> list[tuple]:
        trees = (
            map(unpack, packed.fill_null(empty_tree).to_pylist())
            for packed in (old_trees, new_trees)
        )
        return list(zip(*map(compare, *trees)))

    return map_rows(
        pairs_df,
        [old_col, new_col],
        kernel,
        f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}",
        keep,
    )


def compare_versions(
    docs_df: DataFrame, version_cols: Sequence[str], keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute the ``fingerprint`` of each row's ``text`` and diff that text against each version column.

    For each column ``v`` in ``version_cols``, adds ``v_fingerprint``, ``v_likeness``, ``v_removed``
    (spans removed from ``text``) and ``v_added`` (spans added in ``v``).
    """

    def diff_versions(text: str, *version_texts: str) -> tuple:
        root = build_tree(text)
        columns = [root.digest.hex()]
        for version_root in map(build_tree, version_texts):
            columns += [version_root.digest.hex(), *compare(root, version_root)]
        return tuple(columns)

    fields = [
        f"`{name}_fingerprint` string, `{name}_likeness` double, `{name}_removed` {_SPANS_TYPE}, `{name}_added` {_SPANS_TYPE}"
        for name in version_cols
    ]
    return map_rows(
        docs_df,
        ["text", *version_cols],
        make_text_kernel(diff_versions),
        ", ".join(["fingerprint string", *fields]),
        keep,
    )
