"""Small synthetic corpora and helpers for the LLM tests."""

import random
from string import ascii_lowercase

from tests.support import make_df

# Null, empty, whitespace-only, punctuation-only, single-word, duplicate, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "same text in two rows",
    "same text in two rows",
    "ΟΔΟΣ İstanbul 漢字 😀 é\x00 \x1c end",
    "word after word. " * 20_000,
    "x" * 70_000,
]


def documents(spark, texts, first_id=0):
    return make_df(
        spark, list(enumerate(texts, first_id)), "doc_id bigint, text string"
    )


def vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))) for _ in range(size)
    ]


WORDS = vocabulary(3000)
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]


def random_words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(WORDS, _ZIPF_WEIGHTS, k=count)


def random_prose(rng: random.Random, n_lines: int) -> str:
    def random_sentence() -> str:
        return " ".join(random_words(rng, rng.randint(5, 14))).capitalize() + "."

    return "\n".join(
        " ".join(random_sentence() for _ in range(rng.randint(1, 4)))
        for _ in range(n_lines)
    )


def collect_sorted_by_id(df, id_col: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[id_col] is None, row[id_col])
    )


def values(df, col_name: str, id_col: str = "doc_id") -> list:
    return [row[col_name] for row in collect_sorted_by_id(df, id_col)]
