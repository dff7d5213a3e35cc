"""Encode documents to BPE token ids and decode them back to text."""

import io
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm.batches import ID_COLUMNS, make_text_kernel, map_rows, share
from postlens.llm.bpe_codec import Decoder, Encoder


def encode_documents(
    docs: DataFrame,
    encoder: Encoder,
    keep: Sequence[str] = ID_COLUMNS,
    packed: bool = False,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Tokenize the full text of every row, including duplicates, adding ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. If a
    ``decoder`` is given, the same pass adds the round-tripped text as ``decoded``. Null text is treated as
    empty and yields no tokens. The broadcast size is bounded by the vocabulary size.
    """
    codec_broadcast = share(docs.sparkSession, (encoder, decoder))

    def encode(text: str) -> tuple:
        task_encoder, task_decoder = codec_broadcast.value
        buffer = io.BytesIO()
        buffer.writelines(task_encoder.encode(text))
        packed_ids = buffer.getvalue()
        token_ids = np.frombuffer(packed_ids, "<i4")
        row = (len(token_ids), packed_ids if packed else token_ids)
        return (*row, "".join(task_decoder.decode(token_ids))) if task_decoder else row

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}{', decoded string' if decoder else ''}"
    return map_rows(docs, ["text"], make_text_kernel(encode), schema, keep)


def decode_documents(
    encoded_df: DataFrame, decoder: Decoder, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Decode ``token_ids`` (array or packed binary) into a ``decoded`` column. Nulls decode to the empty string."""
    decoder_broadcast = share(encoded_df.sparkSession, decoder)

    def decode(scalar: pa.Scalar) -> str:
        if not scalar.is_valid:
            return ""
        is_list = isinstance(scalar, pa.ListScalar)
        token_ids = (
            scalar.values.drop_null().to_numpy()
            if is_list
            else np.frombuffer(scalar.as_buffer(), "<i4")
        )
        return "".join(decoder_broadcast.value.decode(token_ids))

    return map_rows(
        encoded_df,
        ["token_ids"],
        lambda values: [list(map(decode, values))],
        "decoded string",
        keep,
    )
