"""Tests for how ``OnnxClassifierSession`` splits text into token windows and pools their logits."""

from types import SimpleNamespace

import numpy as np
import pytest

from postlens.models.network_task import OnnxClassifierSession

onnxruntime = pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

START, END, GOOD, OTHER = 1, 2, 3, 4


class CountingNetwork:
    """Fake ONNX session that records its input windows and returns the "good" count as the first of two logits."""

    def __init__(self):
        self.windows = []

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, outputs, inputs):
        ids = inputs["input_ids"]
        mask = inputs["attention_mask"]
        self.windows += [
            row[row_mask == 1].tolist() for row, row_mask in zip(ids, mask)
        ]
        return [np.stack([(ids == GOOD).sum(axis=1), np.zeros(len(ids))], axis=1)]


def test_long_text_is_split_into_windows_each_with_special_tokens(
    tmp_path, monkeypatch
):
    vocabulary = {"<pad>": 0, "<s>": START, "</s>": END, "good": GOOD, "<unk>": OTHER}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="<unk>")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.BertProcessing(
        ("</s>", END), ("<s>", START)
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    fake_session = CountingNetwork()
    monkeypatch.setattr(
        onnxruntime, "InferenceSession", lambda model_path, options: fake_session
    )

    classifier = OnnxClassifierSession(
        "unused.onnx", str(tmp_path / "tokenizer.json"), max_tokens=4, batch_size=3
    )
    probabilities = classifier.probabilities(["a b c d good", ""])

    assert fake_session.windows == [
        [START, END],
        [START, GOOD, END],
        *[[START, OTHER, OTHER, END]] * 2,
    ]
    assert probabilities[:, 0] == pytest.approx([1 / (1 + np.exp(-3 / 11)), 0.5])
