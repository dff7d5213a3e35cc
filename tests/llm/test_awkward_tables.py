"""Test that every row-level operator handles nulls, duplicates, column name collisions and empty input."""

import pytest

from postlens.llm.bpe import encode_documents
from postlens.llm.bpe_codec import Encoder
from postlens.llm.extraction import extract_main_text
from postlens.llm.fingerprints import fingerprint_documents
from postlens.llm.mixing import schedule_sources
from postlens.llm.near_duplicates import near_duplicate_groups
from postlens.llm.quality import score_quality, train_quality_model
from postlens.llm.secret_scan import scan_secrets
from postlens.llm.token_counts import PieceAutomaton, count_tokens
from postlens.llm.tokenizer_files import resolve_tokenizer_path
from postlens.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, values
from tests.support import make_df

CONFLICTING_COLUMNS = "SCORE label features fingerprint n_tokens secrets component_id kept slot size row offset".split()

OPERATORS = {
    "extraction": lambda docs: extract_main_text(docs, keep=docs.columns),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs, "label"), docs.columns
    ),
    "fingerprints": lambda docs: fingerprint_documents(docs, docs.columns),
    "token_counts": lambda docs: count_tokens(
        docs, PieceAutomaton.from_word_pieces(["one"]), docs.columns
    ),
    "near_duplicates": near_duplicate_groups,
    "quality": lambda docs: score_quality(
        docs, train_quality_model(docs, docs, "label"), docs.columns
    ),
    "secrets": lambda docs: scan_secrets(docs, docs.columns),
    "bpe": lambda docs: encode_documents(
        docs, Encoder(resolve_tokenizer_path("word_bpe_49k.json")), docs.columns
    ),
    "mixing": lambda docs: schedule_sources(docs, keep=docs.columns),
}


@pytest.mark.parametrize("empty", [False, True])
@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_one_output_row_per_input_row(spark, operator, empty):
    id_text_pairs = (
        []
        if empty
        else [
            *enumerate(EDGE_CASE_TEXTS),
            (50, "twice"),
            (50, "twice"),
            (50, "other text"),
            (None, "no id"),
        ]
    )
    rows = [
        (doc_id, text, text, text and "web", None, *[1] * len(CONFLICTING_COLUMNS))
        for doc_id, text in id_text_pairs
    ]
    extra_schema = ", ".join(f"`{name}` int" for name in ["a.b", *CONFLICTING_COLUMNS])
    result = OPERATORS[operator](
        make_df(
            spark,
            rows,
            f"doc_id bigint, text string, html string, source string, {extra_schema}",
        )
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert values(result, "doc_id") == [doc_id for doc_id, _ in id_text_pairs]
