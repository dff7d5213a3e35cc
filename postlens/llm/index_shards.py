"""An inverted index stored as self-contained shards of bounded size, built without shuffling postings.

Within a shard, documents are numbered by descending length, and consecutive numbers form *ranges*.
The postings of one term in one range form a *block*. Shards store raw counts, so they are independent
of each other; scores and block maxima are computed from corpus statistics when a shard is opened.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from postlens.llm.batches import slice_batches
from postlens.llm.words import find_run_starts, split_terms

DOC_BITS = 16
RANGE_BITS = 8


class Shard(NamedTuple):
    """An index shard. Postings are sorted by term, then by document number. ``terms`` are sorted 64-bit hashes."""

    terms: np.ndarray
    doc_counts: np.ndarray
    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    posting_docs: np.ndarray
    posting_counts: np.ndarray
    block_sizes: np.ndarray


# Spark reads the first two arrays of a shard. The rest are stored as binary columns with these dtypes.
_PACKED_DTYPES = dict(zip(Shard._fields[2:], ["<i8", "<i8", "<u2", "<u4", "<u2"]))
SHARD_SCHEMA = (
    "part int, n_docs bigint, n_words bigint, terms array<bigint>, doc_counts array<bigint>, "
    + ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
)


class _Document(NamedTuple):
    doc_id: int
    length: int
    terms: np.ndarray
    counts: np.ndarray


def build_shards(
    batches: Iterator[pa.RecordBatch], shard_postings: int
) -> Iterator[pa.RecordBatch]:
    """Index a partition's documents into ``SHARD_SCHEMA`` rows of about ``shard_postings`` postings each."""
    documents, n_postings = [], 0
    for batch in slice_batches(batches, ["text"]):
        for doc_id, term_hashes in zip(
            batch["doc_id"].to_pylist(), split_terms(batch["text"]).hashes()
        ):
            sorted_hashes = np.sort(term_hashes.view(np.int64))
            run_starts = find_run_starts(sorted_hashes)
            term_freqs = np.diff(run_starts, append=len(term_hashes)).astype(np.uint32)
            documents.append(
                _Document(
                    doc_id, len(term_hashes), sorted_hashes[run_starts], term_freqs
                )
            )
            n_postings += len(run_starts)
            if n_postings >= shard_postings or len(documents) == 1 << DOC_BITS:
                yield _shard_to_record_batch(_build_inverted_index(documents))
                documents, n_postings = [], 0
    if documents:
        yield _shard_to_record_batch(_build_inverted_index(documents))


def _build_inverted_index(documents: Sequence[_Document]) -> Shard:
    doc_ids, lengths, terms, term_freqs = zip(
        *sorted(documents, key=lambda document: -document.length)
    )
    posting_docs = np.repeat(
        np.arange(len(doc_ids), dtype=np.uint16), list(map(len, terms))
    )
    terms = np.concatenate(terms)
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    posting_docs = posting_docs[order]
    term_freqs = np.concatenate(term_freqs)[order]
    term_starts = find_run_starts(terms)
    is_block_start = np.zeros(len(terms), bool)
    is_block_start[term_starts] = is_block_start[
        find_run_starts(posting_docs >> RANGE_BITS)
    ] = True
    block_starts = np.flatnonzero(is_block_start)
    return Shard(
        terms[term_starts],
        np.diff(term_starts, append=len(terms)),
        np.array(doc_ids),
        np.array(lengths),
        posting_docs,
        term_freqs,
        np.diff(block_starts, append=len(terms)),
    )


def _shard_to_record_batch(shard: Shard) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "n_docs": [len(shard.doc_ids)],
            "n_words": [int(shard.doc_lengths.sum())],
            "terms": [shard.terms],
            "doc_counts": [shard.doc_counts],
            **{
                name: [getattr(shard, name).astype(dtype).tobytes()]
                for name, dtype in _PACKED_DTYPES.items()
            },
        }
    )


def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield a zero-copy ``Shard`` for each ``SHARD_SCHEMA`` row."""
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = (
                np.frombuffer(batch[name][row].as_buffer(), dtype)
                for name, dtype in _PACKED_DTYPES.items()
            )
            yield Shard(
                batch["terms"][row].values.to_numpy(),
                batch["doc_counts"][row].values.to_numpy(),
                *arrays,
            )
