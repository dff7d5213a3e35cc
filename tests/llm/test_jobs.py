"""Integration tests for the corpus pipeline stages, using synthetic data and empty sample tables."""

import html
import random
import re
import struct
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postlens.scratch import materialize
from postlens.sources.tables import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_prose,
    values,
)
from tests.support import make_df


def table(tables_dir, name):
    arrow_table = pq.read_table(table_path(tables_dir, name))
    return arrow_table.sort_by(arrow_table.column_names[0])


def test_each_stage_produces_expected_output_on_synthetic_data(spark, tmp_path):
    rng = random.Random(1)
    # The insults and the password are made up for the test.
    texts = [
        random_prose(rng, 4) + " grobnik snarvel" * (doc_id % 8 == 0)
        for doc_id in range(400)
    ]
    texts += [
        texts[1],
        texts[2] + " The end.",
        "My password: hunter2222 is set.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            "web" if doc_id % 5 and doc_id < 400 else None,
            len(text or ""),
            1,
        )
        for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, slot int"
    docs = make_df(spark, rows + rows[3:4], schema)
    labels = pa.table(
        {"doc_id": range(300), "toxic": [int(doc_id % 8 == 0) for doc_id in range(300)]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes[: len(input_df.columns)] == input_df.dtypes and (
            docs.columns == input_df.columns or name == "bpe"
        )
        results[name] = {row["doc_id"]: row for row in collect_sorted_by_id(docs)}
        if name == "mixing":
            source_order = [
                row.source for row in stage(spark, input_df, str(tmp_path)).collect()
            ]

    assert set(range(len(texts))) - set(results["toxicity"]) == set(range(0, 400, 8))
    assert set(results["toxicity"]) - set(results["near_duplicates"]) == {400, 401, 409}
    redacted = {
        doc_id: row
        for doc_id, row in results["secrets"].items()
        if row["text"] != results["near_duplicates"][doc_id]["text"]
    }
    assert [(row["text"], row["n_chars"]) for row in redacted.values()] == [
        ("My password: [REDACTED] is set.", 31)
    ]
    assert results["mixing"] == results["secrets"] and docs.count() == len(
        results["mixing"]
    )
    web_weight = source_order.count("web") ** 0.5
    null_weight = source_order.count(None) ** 0.5
    assert source_order[:160].count("web") == pytest.approx(
        160 * web_weight / (web_weight + null_weight), abs=8
    )
    assert results["bpe"][402]["decoded"] == "my password : [ redacted ] is set . "


def test_pipeline_runs_on_empty_tables(spark, small_tables, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            table(small_tables, name).slice(0, 0), table_path(str(tmp_path), name)
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[-3:] == [
        "n_tokens",
        "token_ids",
        "decoded",
    ]
