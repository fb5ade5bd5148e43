"""Tests for language identification on synthetic languages and held-out documents."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from hoplake.llm import language_id, queries
from hoplake.llm.language_id import identify_languages, train_language_id_model
from hoplake.llm.viterbi import viterbi
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_document,
    get_id_text_pairs,
    generate_text,
)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(2)
    langs = enumerate([*SYLLABLES] * 20)
    return create_documents_df(
        spark,
        (
            make_document(n, generate_text(rng, 80, lang), lang=lang)
            for n, lang in langs
        ),
    )


@pytest.fixture(scope="module")
def label(spark, training):
    model = train_language_id_model(training)

    def predict(*texts):
        docs = create_documents_df(
            spark, (make_document(n, text) for n, text in enumerate(texts))
        )
        return sorted(identify_languages(docs, model).collect())

    return predict


def test_viterbi_matches_exhaustive_search():
    lengths = np.array([3, 0, 6, 1, 5, 6])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3)) * 2
    scores[4, :2] = -np.inf

    def score_path(emissions, path) -> float:
        switches = sum(a != b for a, b in pairwise(path))
        return emissions[range(len(emissions)), list(path)].sum() - 1.5 * switches

    offsets = np.cumsum(lengths)[:-1]
    for emissions, path in zip(
        np.split(scores, offsets), np.split(viterbi(scores, lengths, 1.5), offsets)
    ):
        best_score = max(
            score_path(emissions, candidate)
            for candidate in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_viterbi_matches_sequential_reference_on_long_sequences(penalty):
    lengths = np.array([700, 64, 65, 1, 129])
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 4))
    offsets = np.cumsum(lengths)[:-1]
    labels = viterbi(scores, lengths, penalty)
    for emissions, path in zip(np.split(scores, offsets), np.split(labels, offsets)):
        best_scores = np.zeros(4)
        for emission in emissions:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + emission
            )
        path_score = emissions[
            range(len(emissions)), path
        ].sum() - penalty * np.count_nonzero(np.diff(path))
        assert path_score == pytest.approx(best_scores.max())


def test_segments_mixed_text_and_predicts_dominant_language(label):
    rng = Random(3)
    segments = [
        (lang, generate_text(rng, n, lang))
        for lang, n in [("hill", 20), ("lake", 70), ("snow", 1)]
    ]
    text = "🙂 " + ". ".join(segment.upper() for _, segment in segments)
    (row,) = label(text)
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in row.spans
    ] == segments
    assert row.lang_pred == "lake" and 0.6 < row.score < 0.9


def test_switch_penalty_prevents_span_for_single_foreign_word(label):
    (row,) = label("thaing ockush eau worght stybre")
    assert [span.lang for span in row.spans] == ["hill"]


def test_script_restricts_candidate_languages(label):
    unseen_letters, unknown_script = label("щъ", "αβγ δε")
    assert (unseen_letters.lang_pred, unseen_letters.score) == ("snow", 1)
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.score == 0


def test_texts_without_letters_are_undetermined(label):
    predictions = label(None, "", "12 + 3", "🙂", "́ा")
    assert {(row.lang_pred, row.score, row.n_letters) for row in predictions} == {
        ("und", 0, 0)
    }


def test_labels_every_row_with_non_null_id(docs, rows):
    predictions = identify_languages(docs, train_language_id_model(docs)).collect()
    assert sorted(
        (row.doc_id, row.lang_pred, row.n_letters) for row in predictions
    ) == sorted(
        (
            doc_id,
            "hill" if (n_letters := sum(map(str.isalpha, text))) else "und",
            n_letters,
        )
        for doc_id, text in get_id_text_pairs(rows)
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_model_is_reduced_to_max_weights(training, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_WEIGHTS", 3_000)
    model = train_language_id_model(training)
    assert model.weights.shape == (1_000, 3)
    predictions_df = identify_languages(training, model).select("doc_id", "lang_pred")
    assert dict(predictions_df.collect()) == dict(
        training.select("doc_id", "lang").collect()
    )


def test_held_out_accuracy_is_at_least_98_percent(spark, sample_dir):
    true_labels = dict(
        queries.read_corpus(spark, sample_dir).select("doc_id", "lang").collect()
    )
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert len(held_out) > len(true_labels) / 5
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
