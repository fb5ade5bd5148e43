"""Test the distributed Katz model against an in-memory reference, verified to be normalised."""

from collections import Counter, defaultdict
from functools import cache
from math import isfinite, log10
from random import Random
from statistics import median
from zlib import crc32

import pytest

from hoplake.llm import queries
from hoplake.llm.katz import RESERVED_PROBABILITY_MASS, score_documents, train_katz
from tests.comparing import to_sorted_rows
from tests.llm.corpora import (
    create_documents_df,
    make_document,
    get_id_text_pairs,
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
)

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, rows: list[dict], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for _, text in get_id_text_pairs(rows):
            for context, word in self.grams(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        self.spectra = defaultdict(Counter)
        for context, counts in self.followers.items():
            self.spectra[len(context)].update(counts.values())
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def grams(self, text: str) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_lowercase_words(text), END]
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*(tokens[n:] for n in range(self.order)))
        ]

    def discount(self, context_length: int, count: int) -> float:
        n = self.spectra[context_length]
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        correction = 6 * n[6] / n[1]
        factor = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return factor if 0 < factor <= 1 else 1

    def seen(self, context: tuple) -> dict[str, float]:
        counts = self.followers[context]
        total = counts.total() + RESERVED_PROBABILITY_MASS
        return {
            word: self.discount(len(context), n) * n / total
            for word, n in counts.items()
        }

    def backoff(self, context: tuple) -> float:
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (
            1 - lower_order_mass if context else 1
        )

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / len(self.followers[()])
        )
        return self.backoff(context) * lower_order_prob

    def scores(self, doc_id: int, text: str) -> tuple:
        ngrams = self.grams(text)
        unigrams = self.followers[()]
        counts = [unigrams[word] for _, word in ngrams]
        smoothed_total = unigrams.total() + 0.1 * (len(unigrams) + 1)
        baseline = sum(log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(log10(self.probability(*ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(map(bool, counts)),
            pytest.approx(baseline),
            pytest.approx(score),
        )


def assert_equal_scores(
    spark, train_rows: list, rows: list, order: int, **options
) -> None:
    model = train_katz(create_documents_df(spark, train_rows), order=order, **options)
    scores = to_sorted_rows(
        score_documents(create_documents_df(spark, rows), model, **options)
    )
    reference = ReferenceKatzModel(train_rows, order)
    assert scores == [reference.scores(*row) for row in sorted(get_id_text_pairs(rows))]
    assert all(isfinite(row[-1]) for row in scores)
    oov_scores = [
        score / n for _, n, n_known, _, score in scores if n_known == 1 and n > 50
    ]
    assert max(oov_scores) < median(score / n for _, n, _, _, score in scores)


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(make_edge_case_documents()[:40], 3)
    words = [*reference.followers[()], *[UNKNOWN] * len(reference.followers[()])]
    for context in [
        *list(reference.followers)[::50],
        (UNKNOWN, UNKNOWN),
        (UNKNOWN, "tha"),
    ]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_reference_model(spark, order):
    rows = [
        *make_edge_case_documents(),
        make_document(1_000, generate_text(Random(7), 50, "lake")),
    ]
    train_rows = [row for row in rows[::2] + rows[:1] if len(row["text"] or "") < 10**5]
    assert_equal_scores(
        spark, train_rows, rows, order, grams_per_task=2_000 * (order - 1)
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = create_documents_df(spark, [])
    model = train_katz(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    scores = score_documents(
        create_documents_df(spark, [make_document(1, "a b")]), model
    )
    assert to_sorted_rows(scores) == [(1, 3, 0, 0, 0)]


def test_query_excludes_held_out_documents_from_training_and_beats_baseline(
    spark, sample_dir
):
    rows = [row.asDict() for row in queries.read_corpus(spark, sample_dir).collect()]
    reference = ReferenceKatzModel(
        [row for row in rows if crc32(str(row["doc_id"]).encode()) % 10], 2
    )
    scores = queries.language_model_scores(spark, sample_dir)
    held_out = to_sorted_rows(
        scores.filter("held_out").drop("held_out", "train_tokens")
    )
    text_by_id = dict(get_id_text_pairs(rows))
    assert held_out == [
        reference.scores(row[0], text_by_id[row[0]]) for row in held_out
    ]
    assert sum(row[-2] for row in held_out) < sum(row[-1] for row in held_out) < 0
    assert to_sorted_rows(scores.select("train_tokens")) == [
        (reference.followers[()].total(),)
    ] * len(rows)
