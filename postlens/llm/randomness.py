"""Statistical tests, as column expressions, of whether a token was drawn uniformly from its alphabet.

Generated keys pass the tests. Words, names, paths and placeholders fail at least one.
"""

import math
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    cbrt,
    coalesce,
    col,
    concat_ws,
    desc,
    element_at,
    exp,
    expm1,
    flatten,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    log2,
    map_from_arrays,
    octet_length,
    position,
    regexp_extract_all,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from postlens.llm.arrays import bind_once, map_adjacent_pairs, total

# Encodings in order of increasing alphabet size: the regex a whole token must match, and its character classes.
# A token of only same-case letters is treated as a word, so the single-case encodings require a digit.
ENCODINGS = {
    "hex": ("[0-9a-f]+", [digits, "abcdef"]),
    "HEX": ("[0-9A-F]+", [digits, "ABCDEF"]),
    "BASE32": ("[A-Z]*+[2-7][A-Z2-7]*", ["234567", ascii_uppercase]),
    "base36": ("[a-z]*+[0-9][a-z0-9]*", [digits, ascii_lowercase]),
    "BASE36": ("[A-Z]*+[0-9][A-Z0-9]*", [digits, ascii_uppercase]),
    "base62": ("[A-Za-z0-9]+", [digits, ascii_uppercase, ascii_lowercase]),
    "base64": ("[A-Za-z0-9+/]+", ["+/" + digits, ascii_uppercase, ascii_lowercase]),
}
CHUNK_LENGTH = 4096

# A token with surprisal s has a p-value of at most 2 ** (-s / STEPS_PER_BIT).
STEPS_PER_BIT = 8
MAX_SURPRISAL = 64 * STEPS_PER_BIT
_MIN_P_VALUE = 1e-30


def assess_randomness(token: Column) -> Column:
    """Return a struct of the token's ``stratum`` (its encoding and length bucket) and ``p_value``.

    The token must have at least two base64 or base64url symbols and may be padded. To bound memory use, a
    long token is tested in chunks of about ``CHUNK_LENGTH`` symbols, and fails if any chunk does.
    """

    def run_tests(symbols: Column, classes: Column) -> Column:
        alphabet = array_join(classes, "")
        characters = split(symbols, "")
        return array(
            _symbol_uniformity_p_value(symbols, alphabet),
            _class_uniformity_p_value(symbols, classes, alphabet),
            _runs(
                transform(
                    characters, lambda symbol: element_at(classes, -1).contains(symbol)
                )
            ),
            bind_once(
                alphabet,
                lambda bound_alphabet: _serial_correlation_p_value(
                    characters, bound_alphabet
                ),
            ),
        )

    def build_result(symbols: Column, encoding: Column) -> Column:
        chunks = regexp_extract_all(
            symbols, lit(f".{{1,{CHUNK_LENGTH}}}(?:.{{1,{CHUNK_LENGTH // 2}}}$)?"), 0
        )
        p_values = flatten(
            transform(chunks, lambda chunk: run_tests(chunk, encoding["classes"]))
        )
        stratum = concat_ws("/", encoding["name"], floor(2 * log2(length(symbols))))
        return struct(
            stratum.alias("stratum"),
            bind_once(p_values, _combine_p_values).alias("p_value"),
        )

    normalized = translate(token, "-_=", "+/")
    return bind_once(
        normalized,
        lambda symbols: bind_once(
            _infer_encoding(symbols), lambda encoding: build_result(symbols, encoding)
        ),
    )


def compute_rejection_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return each stratum's Benjamini-Hochberg threshold: the minimum surprisal that rejects a ``token`` as non-random.

    Of the tokens rejected in a stratum, the expected fraction that is truly random is at most ``false_discovery_rate``.
    Statistical power grows with length, so stratifying stops long tokens from setting the threshold for short ones.
    The procedure runs on a histogram of all tokens, which has at most a few hundred rows per stratum.
    """
    results = tokens.select(assess_randomness(col("token")).alias("verdict"))
    histogram = results.groupBy(
        "verdict.stratum", _surprisal(col("verdict")).alias("surprise")
    ).count()
    stratum_window = Window.partitionBy("stratum")
    rejected_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("surprise"))
    ) / F.sum("count").over(stratum_window)
    is_significant = (
        F.pow(2, -col("surprise") / STEPS_PER_BIT)
        <= false_discovery_rate * rejected_fraction
    )
    return dict(
        histogram.withColumn("passes", is_significant)
        .filter("passes")
        .groupBy("stratum")
        .min("surprise")
        .collect()
    )


def is_random_token(token: Column, thresholds: Mapping[str, int]) -> Column:
    """Return whether the token's surprisal is below its stratum's rejection threshold, or true if there is none."""
    if not thresholds:
        return lit(True)
    threshold_map = map_from_arrays(
        lit(list(thresholds)), lit(list(thresholds.values()))
    )
    return bind_once(
        assess_randomness(token),
        lambda result: coalesce(
            _surprisal(result) < try_element_at(threshold_map, result["stratum"]),
            lit(True),
        ),
    )


def _surprisal(result: Column) -> Column:
    return least(floor(-STEPS_PER_BIT * log2(result["p_value"])), lit(MAX_SURPRISAL))


def _infer_encoding(symbols: Column) -> Column:
    candidates = (
        when(
            symbols.rlike(f"^{pattern}$"),
            struct(lit(name).alias("name"), lit(classes).alias("classes")),
        )
        for name, (pattern, classes) in ENCODINGS.items()
    )
    return coalesce(*candidates)


def _symbol_uniformity_p_value(symbols: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test on individual symbol frequencies.

    A short token leaves most cells empty, which skews the statistic. It is therefore compared with a
    chi-squared distribution matched to its exact mean, variance and skewness.
    """
    n = octet_length(symbols).cast("double")
    k = octet_length(alphabet)
    sum_of_squares = total(
        split(alphabet, ""),
        lambda symbol: F.pow(n - octet_length(replace(symbols, symbol)), 2),
    )
    z_score = (k * sum_of_squares / n - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)
    degrees_of_freedom = 4 * (k - 1) * (n - 1) * n / F.pow(2 * n + k - 6, 2)
    return bind_once(
        degrees_of_freedom,
        lambda dof: _chi_squared_tail(dof + z_score * sqrt(2 * dof), dof),
    )


def _class_uniformity_p_value(
    symbols: Column, classes: Column, alphabet: Column
) -> Column:
    """Run Pearson's chi-squared test on digit, uppercase and lowercase counts, which has power even for short tokens."""
    n = octet_length(symbols).cast("double")

    def chi_squared_term(char_class: Column) -> Column:
        expected = n * octet_length(char_class) / octet_length(alphabet)
        observed = size(
            F.filter(split(symbols, ""), lambda symbol: char_class.contains(symbol))
        )
        return F.pow(observed - expected, 2) / expected

    return _chi_squared_tail(total(classes, chi_squared_term), size(classes) - 1)


def _runs(flags: Column) -> Column:
    """Return the p-value of the two-sided Wald-Wolfowitz runs test on a boolean array."""

    def p_value(values: Column, true_fraction: Column) -> Column:
        n = size(values)
        transitions = total(
            map_adjacent_pairs(values, lambda left, right: (left != right).cast("int"))
        )
        expected = 2 * n * true_fraction * (1 - true_fraction)
        variance = expected * (expected - 1) / (n - 1)
        z_score = greatest(F.abs(transitions - expected) - 0.5, lit(0.0)) / sqrt(
            variance
        )
        return when(variance > 0, 2 * _normal_tail(z_score)).otherwise(1.0)

    def run_test(values: Column) -> Column:
        return bind_once(
            total(values, lambda flag: flag.cast("int")) / size(values),
            lambda true_fraction: p_value(values, true_fraction),
        )

    return bind_once(flags, run_test)


def _serial_correlation_p_value(characters: Column, alphabet: Column) -> Column:
    """Run a two-sided test for lag-1 autocorrelation of the symbols' ranks in the alphabet."""
    k = octet_length(alphabet)
    centred_ranks = transform(
        characters, lambda symbol: position(symbol, alphabet) - (k + 1) / 2
    )
    sum_of_products = bind_once(
        centred_ranks,
        lambda ranks: total(
            map_adjacent_pairs(ranks, lambda left, right: left * right)
        ),
    )
    return 2 * _normal_tail(
        F.abs(sum_of_products) / ((k * k - 1) / 12 * sqrt(size(characters) - 1))
    )


def _combine_p_values(p_values: Column) -> Column:
    """Return the minimum p-value with the Šidák correction, which also holds for positively dependent tests."""
    min_p_value = greatest(least(array_min(p_values), lit(1 - 1e-9)), lit(_MIN_P_VALUE))
    return -expm1(size(p_values) * log1p(-min_p_value))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail probability using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail probability (Börjesson and Sundberg), to within 0.3% for any z-score."""

    def upper_tail(z: Column) -> Column:
        tail_probability = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    return bind_once(z_score, upper_tail)
