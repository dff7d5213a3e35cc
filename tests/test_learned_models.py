"""Evaluate the sentiment classifier and the part-of-speech tagger on held-out data."""

import logging
import zlib
from collections import Counter

import pytest

from postlens.models.classifier import LearnedModel
from postlens.models.tagger import ContextTagger
from postlens.operators.annotation import tag_pos
from postlens.operators.dictionary import Dictionary
from postlens.plans.inputs import JobInputs
from postlens.plans.learning import score_sentiment_learned, train_sentiment_classifier
from postlens.plans.scoring import sentiment_table
from postlens.plans.sql import load_sql
from postlens.plans.text import tag_pos_in_context, tag_unlisted_words
from postlens.sources.published import VersionedArtifact, Table
from tests.support import (
    assert_results_equal,
    make_df,
    query_duckdb,
    sorted_rows,
    stored_post,
    write_tables,
)


def rating(row_id, label, is_test=False):
    return (row_id, is_test, [{"result": label, "rater": "rater", "confidence": 1.0}])


def test_saved_classifier_beats_majority_baseline_on_held_out_posts(
    spark, medium_tables, output, caplog
):
    caplog.set_level(logging.INFO, "postlens")
    test_rows = sorted_rows(train_sentiment_classifier(spark, medium_tables, output))
    majority_count = max(
        Counter(true_label for _, true_label, _, _ in test_rows).values()
    )
    assert sum(
        true_label == predicted for _, true_label, predicted, _ in test_rows
    ) >= majority_count + 0.3 * len(test_rows)
    assert "accuracy on" in caplog.text and "neutral: precision" in caplog.text

    labels = {
        row[0]: row[2]
        for row in sorted_rows(score_sentiment_learned(spark, medium_tables, output))
    }
    assert all(labels[row_id] == predicted for row_id, _, predicted, _ in test_rows)
    versions_df = (
        Table(spark, f"{output}/scores").read().select("model_version").distinct()
    )
    assert sorted_rows(versions_df) == [
        (VersionedArtifact(spark, f"{output}/model").name,)
    ]

    sentiment_df = sentiment_table(
        spark,
        medium_tables,
        model=LearnedModel.load(VersionedArtifact(spark, f"{output}/model").folder),
    )
    assert dict(sorted_rows(sentiment_df.select("row_id", "sentiment_score"))) == labels


def test_learned_score_depends_only_on_text(spark, awkward_tables):
    texts = dict(
        sorted_rows(
            query_duckdb(awkward_tables, "SELECT row_id, full_text FROM stored_posts")
        )
    )
    scores_by_text = {}
    rows = sorted_rows(score_sentiment_learned(spark, awkward_tables))
    assert [row[0] for row in rows] == list(texts)
    for row_id, _, *result in rows:
        assert scores_by_text.setdefault(texts[row_id], result) == result
    assert scores_by_text.pop(None) == [None] * 4
    for label, *probabilities in scores_by_text.values():
        assert sum(probabilities) == pytest.approx(1)
        assert probabilities[["positive", "negative", "neutral"].index(label)] == max(
            probabilities
        )


def test_held_out_posts_do_not_leak_into_training(spark, tmp_path):
    posts = [
        stored_post(row_id, text)
        for row_id, text in enumerate(["good day", "bad day"] * 6)
    ]
    train_labels = [
        rating(row_id, ["positive", "negative"][row_id % 2]) for row_id in range(6)
    ]
    wrong_test_labels = [
        rating(row_id, "neutral", is_test=True) for row_id in range(6, 12)
    ]
    baseline_dir = write_tables(
        tmp_path / "plain", stored_posts=posts, post_labels=train_labels
    )
    mislabeled_dir = write_tables(
        tmp_path / "misled",
        stored_posts=posts,
        post_labels=train_labels + wrong_test_labels,
    )
    assert_results_equal(
        score_sentiment_learned(spark, mislabeled_dir),
        score_sentiment_learned(spark, baseline_dir),
    )


@pytest.mark.parametrize(
    "training, predicted", [([], None), ([rating(1, "neutral")], "neutral")]
)
def test_training_on_zero_or_one_example(spark, tmp_path, training, predicted):
    ratings = [*training, rating(2, "positive", is_test=True)]
    tables_dir = write_tables(
        tmp_path,
        stored_posts=[stored_post(1, ""), stored_post(2, "good")],
        post_labels=ratings,
    )
    assert [
        row[:3] for row in sorted_rows(train_sentiment_classifier(spark, tables_dir))
    ] == [(2, "positive", predicted)]
    assert [
        row[2] for row in sorted_rows(score_sentiment_learned(spark, tables_dir))
    ] == [predicted] * 2


def test_classifier_learns_from_words_seen_once(spark):
    train_df = make_df(
        spark,
        [("lovely", "positive"), ("awful", "negative")],
        "full_text string, rated string",
    )
    assert (
        LearnedModel.fit(train_df).score(train_df).filter("label = rated").count() == 2
    )


def test_tagger_with_supplied_weights_disambiguates_by_context(spark):
    weights = [("bias", "NN", 1.0), ("lemma=to", "TO", 5.0), ("before=to", "VB", 2.0)]
    tagger = ContextTagger(
        make_df(spark, weights, "feature string, tag string, weight double")
    )
    posts_df = make_df(
        spark,
        [(1, ["plan", "to", "plan"]), (2, []), (3, None)],
        "row_id bigint, lemmas array<string>",
    )
    assert [row[2:4] for row in sorted_rows(tagger.tag(posts_df))] == [
        ("plan", "NN"),
        ("to", "TO"),
        ("plan", "VB"),
    ]


def test_context_tagger_beats_suffix_rules_on_out_of_vocabulary_words(
    spark, medium_tables
):
    inputs = JobInputs(spark, medium_tables)
    tags = dict(sorted_rows(inputs.table("word_tags")))
    held_out_words = {
        word for word in tags if zlib.crc32(word.encode()) % 5 == 0 and len(word) > 5
    }
    train_tags_df = make_df(
        spark,
        [item for item in tags.items() if item[0] not in held_out_words],
        "word string, tag string",
    )
    tag_dictionary = Dictionary(train_tags_df, "word", "tag")

    def compute_accuracy(tagged_df):
        matches = [
            tag == tags[lemma]
            for lemma, tag in sorted_rows(tagged_df)
            if lemma in held_out_words
        ]
        return sum(matches) / len(matches)

    tagger = ContextTagger.fit(
        tag_dictionary.look_up(inputs.lemmatized(), "lemmas", "tags"), "tags"
    )
    context_accuracy = compute_accuracy(
        tagger.tag(inputs.lemmatized()).select("lemma", "tag")
    )
    suffix_accuracy = compute_accuracy(
        tag_pos(inputs.lemmatized(), tag_dictionary).selectExpr(
            "inline(arrays_zip(lemmas, pos))"
        )
    )
    assert context_accuracy > suffix_accuracy + 0.15


@pytest.mark.parametrize("folder", ["awkward_tables", "empty_tables"])
def test_unlisted_lemmas_are_tagged_once_and_saved_tagger_tags_all_lemmas(
    spark, request, output, folder
):
    tables_dir = request.getfixturevalue(folder)
    is_tagged = "tag IS NOT NULL AND confidence BETWEEN 0 AND 1"
    lemmas_sql = (
        f"SELECT row_id, word_index, lemma FROM ({load_sql('lemmatize_and_tag')})"
    )
    unlisted_df = tag_unlisted_words(spark, tables_dir, output).filter(is_tagged)
    assert_results_equal(
        unlisted_df.drop("tag", "confidence"),
        query_duckdb(
            tables_dir, f"{lemmas_sql} ANTI JOIN word_tags t ON t.word = lemma"
        ),
    )
    tagged_df = tag_pos_in_context(spark, tables_dir, f"{output}/tagger").filter(
        is_tagged
    )
    assert_results_equal(
        tagged_df.drop("tag", "confidence"), query_duckdb(tables_dir, lemmas_sql)
    )
