"""Test pattern-based and randomness-based secret detection. All keys and passwords here are fake."""

import base64
import random
import re
from itertools import compress
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import col

from postlens.llm.randomness import (
    STEPS_PER_BIT,
    assess_randomness,
    compute_rejection_thresholds,
)
from postlens.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, documents, values
from tests.support import explain_plan

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "state-of-the-art-language-models",
    "com/articles/2020/how-to-bake-bread",
    "MAXIMUM_NUMBER_OF_OPEN_FILES",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aB1aB1aB1aB1aB1aB1aB1aB1",
    "-" * 40,
]


def by_form(text, group=1):
    matches = [
        (match.start(group), rank, kind, match.end(group))
        for rank, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def soups():
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "abc",
        "AKIA",
        "X7" * 8,
        "0a" * 6,
    ]
    fragments += ["😀é", "\n"]
    return [
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
        "token=abcdef é " * 5000,
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def keys():
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "-_",
        ascii_uppercase + "234567",
        digits + "ABCDEF",
    ]
    random_keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 70)))
        for alphabet in alphabets * 300
    ]
    return random_keys + [
        base64.b64encode(rng.randbytes(32)).decode() for _ in range(100)
    ]


def test_pattern_spans_match_python_regex(spark, soups):
    spans_per_doc = values(scan_secrets(documents(spark, soups)), "secrets")
    assert [
        [span for span in spans if span["kind"] != "random"] for spans in spans_per_doc
    ] == list(map(by_form, soups))


def test_detects_random_keys_and_ignores_ordinary_tokens(spark, keys):
    spans_per_doc = values(
        scan_secrets(
            documents(spark, [f"é {token}." for token in keys + NON_SECRETS * 20])
        ),
        "secrets",
    )
    n_detected = sum(
        spans == [{"kind": "random", "start": 2, "end": 2 + len(key)}]
        for key, spans in zip(keys, spans_per_doc)
    )
    assert n_detected >= 0.98 * len(keys)
    assert [
        token for token, spans in zip(NON_SECRETS, spans_per_doc[len(keys) :]) if spans
    ] == []


def test_scans_full_length_of_long_token(spark):
    blob = base64.b64encode(random.Random(3).randbytes(30_000)).decode()
    spans_per_doc = values(
        scan_secrets(documents(spark, [blob, blob[:-400] + "z" * 400])), "secrets"
    )
    assert spans_per_doc == [
        [{"kind": "random", "start": 0, "end": end}]
        for end in (len(blob), len(blob) - 400)
    ]


def test_detects_random_spans_around_non_random_segment(spark):
    blob = "".join(random.Random(4).choices(ascii_letters + digits, k=20_000))
    (spans,) = values(
        scan_secrets(documents(spark, [blob[:9000] + "word" * 250 + blob[10_000:]])),
        "secrets",
    )
    offsets = [offset for span in spans for offset in (span["start"], span["end"])]
    assert offsets == [
        0,
        pytest.approx(9000, abs=63),
        pytest.approx(10_000, abs=63),
        20_000,
    ]


def test_detects_keys_of_16_to_19_characters(spark):
    rng = random.Random(5)
    # The keys are made up for the test.
    short_keys = [
        "".join(rng.choices(ascii_letters + digits, k=length))
        for length in (16, 17, 18, 19) * 50
    ]
    words = ["responsibilities", "misunderstandings", "characteristically"]
    redacted = values(
        redact_secrets(
            documents(spark, [f"é {token}." for token in short_keys + words])
        ),
        "text",
    )
    assert redacted[: len(short_keys)].count("é [REDACTED].") >= 0.98 * len(short_keys)
    assert redacted[len(short_keys) :] == [f"é {word}." for word in words]


def test_detects_full_keys_embedded_in_urls_and_identifiers(spark, keys):
    # The URL and the identifiers are made up for the test.
    affixes = [
        (
            "é https://files.example/downloads/customer/attachments/",
            "/preview/thumbnail",
        ),
        ("é production-service-account-signing-", ""),
        ("é internal_deployment_credential_", "_backup"),
    ]
    cases = [(prefix, key, suffix) for prefix, suffix in affixes for key in keys[::7]]
    docs = documents(spark, ["".join(case) for case in cases])
    covered = [
        any(
            span["start"] <= len(prefix) and len(prefix + key) <= span["end"]
            for span in spans
        )
        for (prefix, key, _), spans in zip(cases, values(scan_secrets(docs), "secrets"))
    ]
    assert sum(covered) >= 0.98 * len(cases)
    redacted = values(redact_secrets(docs), "text")
    assert not any(
        key[:8] in text or key[-8:] in text
        for (_, key, _), text in compress(zip(cases, redacted), covered)
    )


def test_p_values_are_calibrated_for_random_keys(spark, keys):
    p_values_df = documents(spark, keys).select(
        "doc_id", assess_randomness(col("text"))["p_value"].alias("p")
    )
    p_values = np.array(values(p_values_df, "p"))
    assert (
        np.mean(p_values < 0.01) < 0.02
        and np.mean(p_values < 0.1) < 0.13
        and 0.35 < np.mean(p_values < 0.5) < 0.55
    )


def test_rejection_thresholds_match_benjamini_hochberg_per_stratum(spark, keys):
    tokens_df = documents(spark, keys + NON_SECRETS).withColumnRenamed("text", "token")
    surprisals_by_stratum, expected = {}, {}
    for result in values(
        tokens_df.select("doc_id", assess_randomness(col("token")).alias("verdict")),
        "verdict",
    ):
        surprisals_by_stratum.setdefault(result["stratum"], []).append(
            min(int(-STEPS_PER_BIT * np.log2(result["p_value"])), 512)
        )
    for stratum, surprisals in surprisals_by_stratum.items():
        for rank, surprisal in enumerate(sorted(surprisals, reverse=True), 1):
            if 2 ** (-surprisal / STEPS_PER_BIT) <= 0.05 * rank / len(surprisals):
                expected[stratum] = surprisal
    assert compute_rejection_thresholds(tokens_df, 0.05) == expected != {}


def test_redaction_masks_exactly_the_detected_spans(spark, soups):
    docs = documents(spark, [*soups, "0a" * 12])

    def mask_spans(text, spans):
        characters = list(text)
        for span in spans:
            characters[span["start"] : span["end"]] = "█" * (
                span["end"] - span["start"]
            )
        return re.sub("█+", "[REDACTED]", "".join(characters))

    pairs = zip(values(docs, "text"), values(scan_secrets(docs), "secrets"))
    assert values(redact_secrets(docs), "text") == [
        text and mask_spans(text, spans) for text, spans in pairs
    ]


def test_scan_plan_has_no_python_udfs_or_shuffles(spark):
    plan = explain_plan(scan_secrets(documents(spark, NON_SECRETS)), "simple")
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
