"""Resolve tokenizer file paths and decode byte-level vocabulary tokens."""

import os

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_SYMBOLS = [
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_SYMBOL_BYTES = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def symbols_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return bytes(map(_SYMBOL_BYTES.__getitem__, token))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``. Executors never open it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
