"""Train a Katz backoff language model on all n-grams of a corpus and use it to score documents.

The probability of an observed n-gram is its Good-Turing discounted count over its context's count.
An unseen n-gram gets the probability of its suffix times the context's backoff weight. That weight
redistributes exactly the discounted probability mass to words never observed after the context.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm import messages
from hoplake.llm.arrays import (
    distinct_rows,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    sum_by_code,
)
from hoplake.llm.corpus import store, stored_result
from hoplake.llm.gram_table import (
    NgramTable,
    ngram_contexts,
    ngram_partition_ids,
    ngram_orders,
    ngram_suffixes,
    pack_ngram_rows,
)
from hoplake.llm.vocabulary import (
    NOTHING,
    START,
    Frequencies,
    Vocabulary,
    as_ids,
    build_vocabulary,
)
from hoplake.scratch import materialize

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5
# Added to every context count. Otherwise, a context with no discounted continuations would have
# no probability mass left for backoff, and a document could score negative infinity.
RESERVED_PROBABILITY_MASS = 0.01
# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDO_COUNT = 0.1

_BYTES_PER_TOKEN = 6
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Estimator:
    """Model parameters sent to every task: word counts by id and ``discounts[order, count]``."""

    frequencies: Frequencies
    discounts: np.ndarray

    def seen(
        self, order: np.ndarray | int, count: np.ndarray, context_count: np.ndarray
    ) -> np.ndarray:
        """Return the discounted conditional probability of observed n-grams."""
        discount = self.discounts[order, np.minimum(count, MAX_DISCOUNTED + 1)]
        return discount * count / (context_count + RESERVED_PROBABILITY_MASS)

    def unknown(self) -> float:
        """Return the probability of a single out-of-vocabulary word.

        The discounted unigram mass is split evenly, assuming as many unseen words as seen ones.
        Assigning the full mass to each unseen word would score gibberish higher than prose.
        """
        counts, n_types = self.frequencies.spectrum()
        discounted_mass = (
            (1 - self.discounts[1, np.minimum(counts, MAX_DISCOUNTED + 1)])
            * counts
            @ n_types
        )
        return (
            (discounted_mass + RESERVED_PROBABILITY_MASS)
            / (self.frequencies.n_tokens + RESERVED_PROBABILITY_MASS)
            / max(n_types.sum(), 1)
        )

    def baseline(self, count: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given word counts, using additive smoothing."""
        vocab_size = self.frequencies.spectrum()[1].sum() + 1
        total = self.frequencies.n_tokens + BASELINE_PSEUDO_COUNT * vocab_size
        return (count + BASELINE_PSEUDO_COUNT) / total


@dataclass(frozen=True)
class KatzModel:
    """A trained model: n-gram ``counts`` (n >= 2) and per-context log10 weights in ``backoffs``."""

    vocabulary: Vocabulary
    estimator: Estimator
    counts: NgramTable
    backoffs: NgramTable


def train_katz(
    docs: DataFrame, *, order: int = 2, grams_per_task: int = 2**20
) -> KatzModel:
    """Train on all rows without pruning words or n-grams, and store the model in shared tables.

    Each text is tokenized into words, with A-Z lowercased, plus an end token. Duplicate rows are
    all counted. Empty input yields an empty vocabulary and probability 1 for unknown words.
    """
    vocabulary = build_vocabulary(docs)
    corpus = as_ids(docs, vocabulary, _block_bytes(order, grams_per_task))
    return _fit(corpus, vocabulary, order, grams_per_task)


@stored_result
def score_documents(
    docs: DataFrame, model: KatzModel, *, grams_per_task: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text including its end token, and ``base_score`` is
    the equivalent under a smoothed unigram baseline. Both are always finite. ``n_known`` counts
    tokens seen in training. Null or empty text consists of just the end token. Duplicate rows are
    preserved. Rows with a null id and extra columns are ignored. Empty input yields empty output.
    """
    corpus = as_ids(
        docs, model.vocabulary, _block_bytes(model.counts.width, grams_per_task)
    )
    return _score_corpus(corpus, model, grams_per_task)


def train_and_score(
    docs: DataFrame, held_out: Column, *, order: int = 2, grams_per_task: int = 2**20
) -> tuple[KatzModel, DataFrame]:
    """Train on rows whose ``doc_id`` does not match ``held_out``, then score all rows.

    Equivalent to ``train_katz`` followed by ``score_documents``, but encodes the texts only once.
    """
    vocabulary = build_vocabulary(docs.filter(~held_out))
    corpus = as_ids(docs, vocabulary, _block_bytes(order, grams_per_task))
    model = _fit(corpus.filter(~held_out), vocabulary, order, grams_per_task)
    compute_scores = partial(_score_corpus, corpus, model, grams_per_task)
    return model, store(docs.sparkSession, "scores", compute_scores)


def good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Compute the Katz discount for each count from the frequency spectrum (counts of counts).

    Counts whose factor falls outside (0, 1], as can happen in a small corpus, are not discounted.
    """
    discounts = np.ones(MAX_DISCOUNTED + 2)
    counts = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (MAX_DISCOUNTED + 1) * spectrum[MAX_DISCOUNTED + 1] / spectrum[1]
        turing_ratios = (
            (counts + 1) * spectrum[counts + 1] / (counts * spectrum[counts])
        )
        factors = (turing_ratios - cutoff_ratio) / (1 - cutoff_ratio)
    discounts[counts] = np.where((factors > 0) & (factors <= 1), factors, 1)
    return discounts


def _block_bytes(order: int, grams_per_task: int) -> int:
    if order < 2:
        raise ValueError("order must be 2 or more.")
    return max(1, grams_per_task * _BYTES_PER_TOKEN // (order - 1))


def _fit(
    corpus: DataFrame, vocabulary: Vocabulary, order: int, grams_per_task: int
) -> KatzModel:
    frequencies = vocabulary.frequencies
    n_partitions = messages.required_partitions(
        frequencies.n_tokens * (order - 1), grams_per_task
    )
    ngram_counts = _gram_counts(corpus, order, n_partitions)

    spectra = np.zeros((order + 1, MAX_DISCOUNTED + 2), np.int64)
    rare_ngrams = ngram_counts.filter(F.col("count") <= MAX_DISCOUNTED + 1)
    for gram_order, count, n_grams in (
        rare_ngrams.groupBy("order", "count").sum("size").collect()
    ):
        spectra[gram_order, count] = n_grams
    counts, n_types = frequencies.spectrum()
    spectra[1] = [n_types[counts == count].sum() for count in range(MAX_DISCOUNTED + 2)]
    estimator = Estimator(
        frequencies, np.array(list(map(good_turing_discounts, spectra)))
    )

    weights = _backoff_weights(ngram_counts, order, n_partitions, estimator)
    tables = (
        NgramTable(table, order, n_partitions) for table in (ngram_counts, weights)
    )
    return KatzModel(vocabulary, estimator, *tables)


def _score_corpus(
    corpus: DataFrame, model: KatzModel, grams_per_task: int
) -> DataFrame:
    """Score in two lookups: counts for all n-grams, then backoff weights for the unseen ones."""
    order = model.counts.width
    n_grams = (corpus.agg(F.sum("n_tokens")).first()[0] or 0) * (order - 1)
    matched = model.counts.consult(
        corpus,
        partial(_extract_ngrams, order),
        partial(_score_matches, model.estimator),
        f"{_SCORES_SCHEMA}, part long, size long, ids binary",
        messages.required_partitions(n_grams, grams_per_task),
    )
    matched = materialize(matched, "matches")
    n_backoffs = matched.agg(F.sum("size")).first()[0] or 0
    return model.backoffs.consult(
        matched,
        lambda rows: messages.unpack(rows["ids"]).reshape(-1, order),
        _add_backoffs,
        _SCORES_SCHEMA,
        messages.required_partitions(n_backoffs, grams_per_task),
    )


def _extract_ngrams(order: int, texts: pa.Table) -> np.ndarray:
    """Return the n-grams ending at each token: all bigrams, then all trigrams, up to ``order``."""
    ids = messages.unpack(texts["ids"])
    position = concat_ranges(0, texts["n_tokens"].to_numpy())
    grams = np.full((order - 1, len(ids), order), NOTHING)
    for lag in range(order):
        lagged_ids = np.where(position < lag, START, np.roll(ids, lag))
        grams[max(lag - 1, 0) :, :, -1 - lag] = lagged_ids
    return grams.reshape(-1, order)


@stored_result
def _gram_counts(corpus: DataFrame, order: int, n_partitions: int) -> DataFrame:
    def count_block(block_id: int, texts: pa.Table) -> pa.Table:
        grams, codes = distinct_rows(_extract_ngrams(order, texts))
        counts = np.bincount(codes)[:, None]
        return messages.scatter(
            block_id, ngram_partition_ids(grams, n_partitions), ids=grams, counts=counts
        )

    def merge_counts(partition_id: int, received: pa.Table) -> pa.Table:
        grams, codes = distinct_rows(
            messages.unpack(received["ids"]).reshape(-1, order)
        )
        counts = sum_by_code(codes, messages.unpack(received["counts"]), len(grams))
        orders = ngram_orders(grams)
        sort_idx = np.argsort(counts * (order + 1) + orders, kind="stable")
        return pack_ngram_rows(
            partition_id,
            grams[sort_idx],
            counts[sort_idx],
            order=orders[sort_idx],
            count=counts[sort_idx],
        )

    partial_counts = messages.apply_per_partition(
        corpus, count_block, f"{messages.HEADER_SCHEMA}, ids binary, counts binary"
    )
    schema = (
        "part long, size long, ids binary, values array<long>, order long, count long"
    )
    return messages.apply_per_partition(partial_counts, merge_counts, schema)


@stored_result
def _backoff_weights(
    counts: DataFrame, width: int, n_partitions: int, estimator: Estimator
) -> DataFrame:
    """Compute log10(leftover probability mass / leftover lower-order mass) for each context."""

    def get_related_ngrams(rows: pa.Table) -> np.ndarray:
        """Stack the n-grams' contexts, suffixes and suffix contexts, in that order."""
        grams = messages.unpack(rows["ids"]).reshape(-1, width)
        suffixes = ngram_suffixes(grams)
        return np.vstack((ngram_contexts(grams), suffixes, ngram_contexts(suffixes)))

    def needs_lookup(grams: np.ndarray) -> np.ndarray:
        """Exclude n-grams with at most one token or only START tokens: their last id's count applies."""
        return (grams[:, -2] != NOTHING) & (grams[:, -1] != START)

    def get_lookup_keys(rows: pa.Table) -> np.ndarray:
        grams = get_related_ngrams(rows)
        return grams[needs_lookup(grams)]

    def sum_continuation_probs(
        partition_id: int, rows: pa.Table, _: np.ndarray, found: np.ndarray
    ) -> pa.Table:
        grams = get_related_ngrams(rows)
        related_counts = estimator.frequencies.of(grams[:, -1])
        related_counts[needs_lookup(grams)] = found
        context_counts, suffix_counts, suffix_context_counts = related_counts.reshape(
            3, -1
        )
        orders = np.repeat(rows["order"].to_numpy(), rows["size"].to_numpy())
        probs = estimator.seen(orders, messages.unpack(rows["values"]), context_counts)
        lower_order_probs = estimator.seen(
            orders - 1, suffix_counts, suffix_context_counts
        )
        contexts, codes = distinct_rows(grams[: len(probs)])
        sums = {
            "own": np.bincount(codes, probs),
            "lower": np.bincount(codes, lower_order_probs),
        }
        return messages.scatter(
            partition_id,
            ngram_partition_ids(contexts, n_partitions),
            ids=contexts,
            **sums,
        )

    def compute_weights(partition_id: int, received: pa.Table) -> pa.Table:
        contexts, codes = distinct_rows(
            messages.unpack(received["ids"]).reshape(-1, width)
        )
        leftover_mass, lower_order_leftover_mass = (
            np.maximum(
                1 - np.bincount(codes, messages.unpack(received[name])), np.spacing(1.0)
            )
            for name in ("own", "lower")
        )
        return pack_ngram_rows(
            partition_id, contexts, np.log10(leftover_mass / lower_order_leftover_mass)
        )

    schema = (
        f"{messages.HEADER_SCHEMA}, ids binary, own array<double>, lower array<double>"
    )
    partial_sums = NgramTable(counts, width, n_partitions).consult(
        counts, get_lookup_keys, sum_continuation_probs, schema, n_partitions
    )
    return messages.apply_per_partition(
        partial_sums,
        compute_weights,
        "part long, size long, ids binary, values array<double>",
    )


def _score_matches(
    estimator: Estimator, _: int, texts: pa.Table, grams: np.ndarray, found: np.ndarray
) -> pa.Table:
    """Score each token by its longest observed n-gram, and list the contexts it backed off from."""
    width = grams.shape[1]
    lengths = texts["n_tokens"].to_numpy()
    text_indices = sizes_to_parent_indices(lengths)
    starts = sizes_to_offsets(lengths)[:-1]
    grams = grams.reshape(width - 1, -1, width)
    frequencies = estimator.frequencies
    counts = dict(
        enumerate((frequencies.of(grams[0, :, -1]), *found.reshape(width - 1, -1)), 1)
    )
    backed_off = np.zeros((len(text_indices), width - 1), bool)

    def compute_probs(order: int, token_indices: np.ndarray) -> np.ndarray:
        count = counts[order][token_indices]
        if order == 1:
            unigram_probs = estimator.seen(order, count, frequencies.n_tokens)
            return np.where(count > 0, unigram_probs, estimator.unknown())
        # A token's context is the (n-1)-gram ending at the previous token.
        context_counts = np.roll(counts[order - 1], 1)
        context_counts[starts] = frequencies.counts[START]
        probs = estimator.seen(order, count, context_counts[token_indices])
        is_unseen = count == 0
        probs[is_unseen] = compute_probs(order - 1, token_indices[is_unseen])
        backed_off[token_indices[is_unseen], order - 2] = True
        return probs

    scores = np.log10(compute_probs(width, np.arange(len(text_indices))))
    token_indices, order_indices = np.nonzero(backed_off)
    backoff_counts = np.bincount(text_indices[token_indices], minlength=len(lengths))
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[1] > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10(estimator.baseline(counts[1])), starts
            ),
            "score": np.add.reduceat(scores, starts),
            "part": texts["part"],
            "size": backoff_counts,
            "ids": messages.pack(
                ngram_contexts(grams[order_indices, token_indices]),
                sizes_to_offsets(backoff_counts),
            ),
        }
    )


def _add_backoffs(
    _: int, texts: pa.Table, __: np.ndarray, weights: np.ndarray
) -> pa.Table:
    backoff_totals = sum_by_code(
        sizes_to_parent_indices(texts["size"].to_numpy()), weights, texts.num_rows
    )
    passthrough = texts.drop_columns(["score", "part", "size", "ids"])
    return passthrough.append_column(
        "score", pa.array(texts["score"].to_numpy() + backoff_totals)
    )
