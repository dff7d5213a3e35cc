"""Build a minimal synthetic neural network for tests, as a valid ONNX file with a real tokenizer.

The few protobuf messages needed are encoded by hand, using the field numbers from the ONNX specification.
"""

from uuid import uuid4

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from postlens.files import HadoopFileSystem
from postlens.scratch import get_shared_folder

FLOAT, INT64 = 1, 7


def write_network(spark: SparkSession, weights: dict[str, int]) -> str:
    """Write a model and its tokenizer, and return their folder. Logits are (s, -s, 0.5), where s sums the token weights."""
    vocabulary = {word: index for index, word in enumerate(["[UNK]", *weights])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()

    # Use a unique name because a Spark session cannot distribute two different files with the same name.
    model_name = f"network-{uuid4().hex}"
    model_dir = f"{get_shared_folder(spark)}/{model_name}"
    fs = HadoopFileSystem(spark, model_dir)
    fs.write(f"{model_name}-tokenizer.json", tokenizer.to_str().encode())
    fs.write(
        f"{model_name}.onnx",
        _embedding_bag(
            np.outer([0, *weights.values()], [1, -1, 0]), np.array([0, 0, 0.5])
        ),
    )
    return model_dir


def _embedding_bag(embeddings: np.ndarray, bias: np.ndarray) -> bytes:
    nodes = [
        _node("Mul", ["input_ids", "attention_mask"], "ids"),
        _node("Gather", ["embeddings", "ids"], "embedded"),
        _node("ReduceSum", ["embedded", "token_axis"], "summed"),
        _node("Squeeze", ["summed", "token_axis"], "pooled"),
        _node("Add", ["pooled", "bias"], "logits"),
    ]
    initializers = [
        _tensor("embeddings", embeddings.astype("<f4"), FLOAT),
        _tensor("bias", bias.astype("<f4"), FLOAT),
        _tensor("token_axis", np.array([1], "<i8"), INT64),
    ]
    graph = _message(
        *[(1, node) for node in nodes],
        (2, "embedding_bag"),
        *[(5, initializer) for initializer in initializers],
        (11, _value_info("input_ids", INT64)),
        (11, _value_info("attention_mask", INT64)),
        (12, _value_info("logits", FLOAT)),
    )
    return _message((1, 8), (7, graph), (8, _message((2, 13))))


def _node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _message(*[(1, name) for name in inputs], (2, output), (4, op_type))


def _tensor(name: str, values: np.ndarray, data_type: int) -> bytes:
    return _message(
        *[(1, dim) for dim in values.shape],
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _value_info(name: str, data_type: int) -> bytes:
    return _message((1, name), (2, _message((1, _message((1, data_type))))))


def _message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _varint(field_number << 3) + _varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += _varint(field_number << 3 | 2) + _varint(len(payload)) + payload
    return encoded


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _varint(value >> 7)
    )
