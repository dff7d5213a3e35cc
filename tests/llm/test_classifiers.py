"""Test training of the toxicity and quality classifiers and their accuracy on held-out rows."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postlens.llm.additive_model import BoostingSettings, fit_additive_model
from postlens.llm.quality import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from postlens.llm.toxicity import (
    HASH_BITS,
    FEATURE_KIND_WEIGHTS,
    PASSAGE_WORDS,
    PRIOR_PSEUDOCOUNT,
    MAX_TERM_FREQUENCY,
    FtrlSettings,
    ToxicityModel,
    drop_toxic,
    fit_ftrl,
    extract_hashed_features,
    score_toxicity,
    train_toxicity_model,
)
from postlens.llm.training import sample_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    random_words,
    values,
)
from tests.support import make_df

# Insults made up for the tests.
INSULTS = ["grobnik", "snarvel", "plonkard"]


def make_toxicity_text(rng: random.Random, toxic: bool, max_words: int = 80) -> str:
    words = random_words(rng, rng.randint(10, max_words))
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, label_col, targets):
    return make_df(spark, list(enumerate(targets)), f"doc_id bigint, {label_col} int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    targets = [int(doc_id % 6 == 0) for doc_id in range(600)]
    docs = documents(spark, [make_toxicity_text(rng, target) for target in targets])
    return train_toxicity_model(docs, labels(spark, "toxic", targets))


@pytest.mark.parametrize("l1", [0.6, 1.6])
def test_ftrl_matches_published_update_rule(l1):
    rng = random.Random(2)
    targets = np.arange(30) % 3 == 0
    examples = extract_hashed_features(
        pa.array([make_toxicity_text(rng, target, 15) for target in targets])
    )
    alpha, beta, _, l2, epochs, seed = settings = FtrlSettings(
        alpha=0.5, l1=l1, l2=0.2, epochs=3
    )
    z = {}
    n = {}
    shuffle_rng = np.random.default_rng(seed)

    def compute_weight(key):
        excess = max(abs(z.get(key, 0)) - (0 if key == "intercept" else l1), 0)
        return -math.copysign(excess, z.get(key, 0)) / (
            (beta + math.sqrt(n.get(key, 0))) / alpha + l2
        )

    def compute_feature_scale(key):
        class_counts = Counter(
            bool(target) for example, target in zip(examples, targets) if key in example
        )
        prior = (sum(targets) + 1) / (len(targets) + 2)
        odds = (class_counts[True] + PRIOR_PSEUDOCOUNT * prior) / (
            class_counts[False] + PRIOR_PSEUDOCOUNT * (1 - prior)
        )
        odds_ratio = (
            max(odds / (prior / (1 - prior)), 1) if class_counts.total() > 1 else 1
        )
        return float(FEATURE_KIND_WEIGHTS[key >> HASH_BITS]) * math.log(odds_ratio)

    for index in np.concatenate(
        [shuffle_rng.permutation(len(targets)) for _ in range(epochs)]
    ):
        x = {"intercept": 1.0} | {
            key: count * compute_feature_scale(key)
            for key, count in Counter(examples[index].tolist()).items()
        }
        w = {key: compute_weight(key) for key in x}
        error = 1 / (1 + math.exp(-sum(w[key] * x[key] for key in x))) - targets[index]
        for key, gradient in ((key, error * value) for key, value in x.items()):
            sigma = (
                math.sqrt(n.get(key, 0) + gradient**2) - math.sqrt(n.get(key, 0))
            ) / alpha
            z[key], n[key] = (
                z.get(key, 0) + gradient - sigma * w[key],
                n.get(key, 0) + gradient**2,
            )

    model = fit_ftrl(examples, targets.astype(float), settings)
    expected = {
        key: compute_weight(key) * compute_feature_scale(key)
        for key in z
        if key != "intercept" and compute_weight(key)
    }
    assert expected and dict(
        zip(model.features.tolist(), model.weights)
    ) == pytest.approx(expected, abs=1e-4)
    assert model.intercept == pytest.approx(compute_weight("intercept"), abs=1e-4)


def test_toxicity_model_is_sparse_and_classifies_held_out_texts(spark, toxicity_model):
    rng = random.Random(3)
    targets = [doc_id % 2 == 0 for doc_id in range(200)]
    texts = [make_toxicity_text(rng, target) for target in targets]
    texts.append(" ".join(random_words(rng, 50_000)) + " GROBNIK!! snarvel.")
    scores = values(score_toxicity(documents(spark, texts), toxicity_model), "score")
    assert [score >= 0.5 for score in scores] == [*targets, True]
    assert len(toxicity_model.features) < 50


def test_term_frequency_is_capped():
    texts = [" ".join(["zog"] * count) for count in (1, 2, MAX_TERM_FREQUENCY, 50)]
    counts = [
        np.count_nonzero(features >> HASH_BITS == 0)
        for features in extract_hashed_features(pa.array(texts))
    ]
    assert counts == [1, 2, MAX_TERM_FREQUENCY, MAX_TERM_FREQUENCY]


def test_long_text_gets_max_passage_score_regardless_of_position(spark):
    toxic_when_repeated = ToxicityModel(
        extract_hashed_features(pa.array(["zog"]))[0], np.array([2.0]), -3.0
    )
    length = 5 * PASSAGE_WORDS + 1

    def make_text(*positions):
        return " ".join("zog" if pos in positions else "word" for pos in range(length))

    adjacent_texts = [
        make_text(pos, pos + 1)
        for pos in (0, PASSAGE_WORDS // 2 - 1, PASSAGE_WORDS - 1, length - 2)
    ]
    scattered_text = make_text(*range(0, length, PASSAGE_WORDS))
    scores = values(
        score_toxicity(
            documents(spark, [*adjacent_texts, scattered_text]), toxic_when_repeated
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, True, False]


@pytest.mark.parametrize("gap", [0, 1])
def test_word_order_is_learned_from_bigrams_and_skip_grams(gap):
    rng = random.Random(4)
    targets = np.arange(800) % 2

    def make_text(toxic):
        phrase = ["zog", *random_words(rng, gap), "blat"]
        return " ".join(
            [
                *random_words(rng, 6),
                *(phrase if toxic else phrase[::-1]),
                *random_words(rng, 6),
            ]
        )

    examples = extract_hashed_features(pa.array(list(map(make_text, targets))))
    model = fit_ftrl(examples[:600], targets[:600], FtrlSettings())
    assert [model.score(example) >= 0.5 for example in examples[600:]] == list(
        targets[600:]
    )


def test_drop_toxic_preserves_edge_case_texts_and_all_columns(spark, toxicity_model):
    rows = [
        (doc_id, text, 9.0, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "grobnik plonkard"])
    ]
    docs = make_df(
        spark, rows, "doc_id bigint, text string, toxicity double, `a.b` string"
    )
    filtered_df = drop_toxic(docs, toxicity_model)
    assert (
        filtered_df.columns == docs.columns
        and values(filtered_df, "text") == EDGE_CASE_TEXTS
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    invalid_targets = [None, 7]
    model = train_toxicity_model(docs, labels(spark, "toxic", invalid_targets))
    assert set(values(score_toxicity(docs, model), "score")) == {0.5}
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_TEXTS)
    assert set(
        values(
            score_quality(
                docs,
                train_quality_model(docs, labels(spark, "quality", invalid_targets)),
            ),
            "score",
        )
    ) == {0.5}


def test_sample_is_bounded_and_invariant_to_partitioning_and_duplicates(spark):
    docs = documents(spark, [str(doc_id) for doc_id in range(100)])
    labels_df = labels(spark, "toxic", [doc_id % 2 for doc_id in range(150)])

    def draw_sample(df):
        features, targets = sample_examples(
            df,
            labels_df.union(labels_df),
            "toxic",
            lambda texts: [[[int(text)] for text in texts.to_pylist()]],
            "int",
            20,
        )
        return [(int(row[0]), target) for row, target in zip(features, targets)]

    sample = draw_sample(docs)
    assert len(set(sample)) == 20 and all(
        doc_id % 2 == target for doc_id, target in sample
    )
    assert draw_sample(docs.union(docs).repartition(7)) == sample


def test_additive_model_needs_pairwise_terms_to_learn_interaction():
    features = np.random.default_rng(0).random((3000, 5))
    targets = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:2000], targets[:2000], BoostingSettings(n_pairs=n_pairs)
        )
        return model, np.mean((model.score(features[2000:]) >= 0.5) == targets[2000:])

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables and accuracy > 0.95 and fit_and_evaluate(0)[1] < 0.6


def test_extract_text_features():
    rows = extract_text_features(pa.array([None, "AB ab 1#.\nab"]))
    null_features, text_features = (
        dict(zip(FEATURES, row, strict=True)) for row in rows
    )
    assert set(null_features.values()) == {0}
    expected = {
        "capital_share": 2 / 6,
        "symbol_share": 1 / 12,
        "top_word_share": 3 / 4,
        "finished_line_share": 1 / 2,
    }
    assert {name: text_features[name] for name in expected} == pytest.approx(expected)


def test_quality_model_classifies_held_out_texts(spark):
    rng = random.Random(5)
    # Synthetic corruptions that produce low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ~~ "),
        lambda text: text[:12] * 40,
    ]
    targets = [int(doc_id % 4 != 0) for doc_id in range(400)]
    texts = [
        (str if target else rng.choice(corruptions))(
            random_prose(rng, rng.randint(2, 8))
        )
        for target in targets
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    scores = values(
        score_quality(
            docs, train_quality_model(docs, labels(spark, "quality", targets[:250]))
        ),
        "score",
    )
    assert [int(score >= 0.5) for score in scores[250:400]] == targets[250:]
    assert all(0 <= score <= 1 for score in scores) and scores[400] == scores[401]
