"""Language ID for mixed-language text: filter candidates by script, then label spans with Viterbi."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplake.llm.arrays import (
    to_list_array,
    run_offsets,
    sum_by_code,
    slice_text_batches,
)
from hoplake.llm.corpus import select_texts
from hoplake.llm.scripts import FEATURE_BITS, N_SCRIPTS, NGRAM_ORDERS, ScriptWords
from hoplake.llm.viterbi import viterbi
from hoplake.scratch import materialize, workspace

UNDETERMINED = "und"

# The model is collected and broadcast. With more than 32 languages, features are hashed into
# fewer buckets to keep the number of weights within this limit.
MAX_WEIGHTS = 2**23

# Cap a single word's evidence against a language, since it may be a proper name or a loanword.
_MAX_WORD_EVIDENCE = 10.0

_N_FEATURES = 2**FEATURE_BITS
_SLICE_BYTES = 3 * 2**20
# Limits on (text bytes * languages) scored per slice, and on per-language counters held in memory.
_SLICE_SCORES = 2**24
_OPEN_LANGUAGES = 32
_PREDICTION_SCHEMA = (
    "doc_id long, lang_pred string, score double, n_letters long, "
    "spans array<struct<start: long, end: long, lang: string>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes over hashed character n-grams. The last axis of each array is the language.

    ``weights`` holds the log probability of each feature, and ``writes`` is a boolean mask of the
    scripts each language uses. Languages are sorted by amount of training text, descending.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray


def train_language_id_model(
    docs: DataFrame,
    *,
    label: str = "lang",
    min_script_share: float = 0.01,
    smoothing: float = 0.01
) -> LanguageModel:
    """Train a model from the n-gram and script counts of documents with a non-null ``label``.

    A language uses a script if it accounts for at least ``min_script_share`` of its letters.
    ``smoothing`` is the fraction of probability mass spread uniformly over all features. If the
    labelled documents contain no letters, the model's only language is ``und``.
    """
    labelled = select_texts(docs, F.col(label).cast("string").alias("lang")).dropna(
        subset="lang"
    )
    with workspace(docs.sparkSession):
        counts = labelled.mapInArrow(
            _count_features, "lang string, feature long, n long"
        )
        counts = materialize(
            counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")), "counts"
        )
        is_script = F.col("feature") >= _N_FEATURES
        script_counts = counts.filter(is_script).withColumn(
            "feature", F.col("feature") - _N_FEATURES
        )
        script_counts = script_counts.toArrow()
        if not script_counts.num_rows:
            empty_mask = np.zeros((N_SCRIPTS, 1), bool)
            return LanguageModel(
                (UNDETERMINED,), np.zeros((1, 1), np.float32), empty_mask
            )
        letter_totals = script_counts.group_by("lang").aggregate([("n", "sum")])
        languages = letter_totals.sort_by(
            [("n_sum", "descending"), ("lang", "ascending")]
        )["lang"]
        n_buckets = max(1, min(_N_FEATURES, MAX_WEIGHTS // len(languages)))
        bucketed = counts.filter(~is_script).withColumn(
            "feature", F.col("feature") % n_buckets
        )
        ngram_counts = (
            bucketed.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
        )

    weights = np.log(
        (1 - smoothing) * _normalize_counts(ngram_counts, languages, n_buckets)
        + smoothing / n_buckets
    )
    script_mask = (
        _normalize_counts(script_counts, languages, N_SCRIPTS) >= min_script_share
    )
    return LanguageModel(
        tuple(languages.to_pylist()), weights.astype(np.float32), script_mask
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``n_letters`` and language ``spans`` per row.

    A word's candidates are the languages that use its script; words in unknown scripts contribute
    no evidence. Word labels maximize the total log probability, minus ``switch_penalty`` for each
    language switch. Spans cover ``[start, end)``, in code points. ``lang_pred`` is the language
    with the most letters, with ties going to the one with more training text. ``score`` is its
    fraction of the letters times the probability that those letters are in that language.

    Null text or text without letters yields ``und`` with score 0. Duplicate rows are preserved.
    Rows with a null id and extra columns are ignored. Empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = min(_SLICE_BYTES, _SLICE_SCORES // len(model.languages) + 1)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield _predict_languages(batch, broadcast_model.value, switch_penalty)

    return select_texts(docs).mapInArrow(predict_batches, _PREDICTION_SCHEMA)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per language: n-grams by feature, followed by letters by script."""
    totals: dict[str, np.ndarray] = {}

    def flush_counts(lang: str) -> pa.RecordBatch:
        counts = totals.pop(lang)
        feature_ids = np.flatnonzero(counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )

    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for lang in pc.unique(batch["lang"]).to_pylist():
            if lang not in totals:
                if len(totals) == _OPEN_LANGUAGES:
                    yield flush_counts(next(reversed(totals)))
                totals[lang] = np.zeros(_N_FEATURES + N_SCRIPTS, np.int64)
            words = ScriptWords.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            form_counts = np.bincount(words.form)
            feature_counts = np.repeat(
                form_counts, np.diff(words.form_feature_offsets())
            )
            for features in words.form_features():
                np.add.at(totals[lang], features, feature_counts)
            np.add.at(
                totals[lang][_N_FEATURES:],
                words.form_scripts(),
                form_counts * words.form_letters(),
            )
    yield from map(flush_counts, list(totals))


def _normalize_counts(
    counts: pa.Table, languages: pa.ChunkedArray, n_features: int
) -> np.ndarray:
    """Pivot counts into a feature-by-language matrix, normalized so each column sums to 1."""
    matrix = np.zeros((n_features, len(languages)))
    columns = pc.index_in(counts["lang"], languages.combine_chunks()).to_numpy()
    matrix[counts["feature"].to_numpy(), columns] = counts["n"].to_numpy()
    return matrix / matrix.sum(axis=0)


def _score_word_forms(
    words: ScriptWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word form's log probability per language, and whether its script is known."""
    weights = model.weights
    n_buckets = len(model.weights)
    ngram_scores = sum(
        weights.take(features % n_buckets, axis=0) for features in words.form_features()
    )
    # Average over n-gram orders, since they all cover the same characters.
    scores = (
        np.add.reduceat(ngram_scores, words.form_feature_offsets()[:-1]) / NGRAM_ORDERS
    )
    candidates = model.writes[words.form_scripts()]
    has_known_script = candidates.any(axis=1)
    scores[~candidates] = -np.inf
    floor = scores.max(axis=1, keepdims=True) - _MAX_WORD_EVIDENCE
    np.maximum(scores, floor, out=scores, where=candidates)
    scores[~has_known_script] = 0
    return scores, has_known_script


def _predict_languages(
    batch: pa.RecordBatch, model: LanguageModel, switch_penalty: float
) -> pa.RecordBatch:
    n_texts = batch.num_rows
    n_languages = len(model.languages)
    words = ScriptWords.of(batch["text"])
    form_scores, has_known_script = _score_word_forms(words, model)
    scores = form_scores.take(words.form, axis=0)
    letter_counts = words.form_letters()[words.form]
    labels = viterbi(scores, np.bincount(words.text, minlength=n_texts), switch_penalty)

    votes = letter_counts * has_known_script[words.form]
    votes = sum_by_code(words.text * n_languages + labels, votes, n_texts * n_languages)
    votes = votes.reshape(n_texts, n_languages)
    top_lang = votes.argmax(axis=1)
    n_letters = sum_by_code(words.text, letter_counts, n_texts)
    is_top_lang = labels == top_lang[words.text]
    log_likelihoods = np.array(
        [
            np.bincount(words.text[is_top_lang], score[is_top_lang], n_texts)
            for score in scores.T
        ]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = odds[top_lang, np.arange(n_texts)] / odds.sum(axis=0)

    lang_names = pa.array(model.languages)
    span_offsets = run_offsets(words.text, labels)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.start[first_word],
            words.end[last_word],
            lang_names.take(labels[first_word]),
        ],
        ["start", "end", "lang"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pc.if_else(
                n_letters > 0, lang_names.take(top_lang), UNDETERMINED
            ),
            "score": confidence * votes.max(axis=1) / np.maximum(n_letters, 1),
            "n_letters": n_letters,
            "spans": to_list_array(
                spans, np.searchsorted(words.text[first_word], np.arange(n_texts + 1))
            ),
        }
    )
