"""Check ONNX Runtime batch inference against hand-computed outputs of a tiny model."""

import math
import re

import pytest

from postlens.models.pretrained import PretrainedModel
from postlens.plans.scoring import score_sentiment_pretrained, sentiment_table
from postlens.sources.tables import read_table
from tests.support import make_df, sorted_rows
from tests.tiny_network import write_network


def softmax(*logits):
    return [
        math.exp(logit - max(logits)) / sum(math.exp(x - max(logits)) for x in logits)
        for logit in logits
    ]


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables", "empty_tables"])
def test_every_post_is_scored(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    weights = dict(sorted_rows(read_table(spark, tables_dir, "lexicon")))
    texts = sorted_rows(
        read_table(spark, tables_dir, "stored_posts").select("row_id", "full_text")
    )
    scores = sorted_rows(
        score_sentiment_pretrained(spark, tables_dir, write_network(spark, weights))
    )
    for (row_id, text), (scored_id, _, label, *probabilities) in zip(
        texts, scores, strict=True
    ):
        assert row_id == scored_id and (label is None) == (text is None)
        if text is not None and text.isascii() and len(text) < 512:
            logit = sum(
                weights.get(word, 0) for word in re.findall(r"\w+", text.lower())
            )
            assert probabilities == pytest.approx(softmax(logit, -logit, 0.5))


def test_long_text_is_scored_without_truncation(spark):
    model = PretrainedModel(
        spark, write_network(spark, {"good": 1, "bad": -3}), max_tokens=4, batch_size=2
    )
    posts_df = make_df(spark, [("good x x x  x x x x  bad bad",)], "full_text string")
    ((_, label, *probabilities),) = sorted_rows(model.score(posts_df))
    pooled_logit = 0.4 * 1 + 0.4 * 0 + 0.2 * -6
    assert label == "negative" and probabilities == pytest.approx(
        softmax(pooled_logit, -pooled_logit, 0.5)
    )


def test_model_supports_custom_label_order(spark):
    model = PretrainedModel(
        spark,
        write_network(spark, {"good": 3}),
        labels=["negative", "positive", "neutral"],
    )
    assert (
        model.score(make_df(spark, [("good",)], "full_text string")).first().label
        == "negative"
    )


def test_sentiment_table_accepts_pretrained_model(spark, awkward_tables):
    model = PretrainedModel(spark, write_network(spark, {"quill": 3}))
    positive_df = sentiment_table(spark, awkward_tables, model=model).filter(
        "sentiment_score = 'positive'"
    )
    assert {
        "quill" in text.lower()
        for (text,) in sorted_rows(positive_df.select("text_full"))
    } == {True}
