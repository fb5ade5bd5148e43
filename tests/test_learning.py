"""Tests that the models beat simple baselines on held-out data and handle small training sets."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoplake.learning.brewery_type import TypeModel
from hoplake.learning.run_anomalies import rank_runs
from hoplake.learning.segments import segment_locations
from hoplake.learning.task_duration import flag_slow_attempts
from hoplake.queries import listings, monitoring, sql
from hoplake.sources.lake import GOLD_SCHEMA
from tests.comparing import assert_same_result, to_sorted_rows, run_sql
from tests.rows import MONDAY, make_record, snapshot, make_task_attempt


def test_predicts_known_type_for_every_untyped_or_new_record(spark, data_dir):
    predictions_df = listings.predict_brewery_type(spark, data_dir)
    expected = run_sql(data_dir, sql.load_statement("untyped_or_new_records"))
    assert_same_result(predictions_df.select("record_id", "brewery_type"), expected)
    known_types = run_sql(
        data_dir, "SELECT DISTINCT brewery_type FROM silver_breweries"
    )[0].to_pylist()
    for predicted_type, confidence in to_sorted_rows(
        predictions_df.select("predicted_type", "confidence")
    ):
        assert predicted_type and predicted_type in known_types and 0 <= confidence <= 1


def test_type_model_beats_majority_class_baseline_on_unseen_breweries(
    spark, sample_dir
):
    majority_class = run_sql(
        sample_dir, "SELECT mode(brewery_type) FROM silver_breweries"
    )[0][0].as_py()
    predictions_df = listings.predict_brewery_type(spark, sample_dir).filter(
        "brewery_type <> ''"
    )
    pairs = to_sorted_rows(predictions_df.select("brewery_type", "predicted_type"))
    gain = sum(
        (label == prediction) - (label == majority_class) for label, prediction in pairs
    )
    assert len(pairs) >= 100 and gain / len(pairs) >= 0.1


@pytest.mark.parametrize(
    "types, expected",
    [([], None), (["", None], None), (["nano"], "nano"), (["a", "b", "b"], "b")],
)
def test_no_label_or_id_leakage_with_small_training_sets(table, types, expected):
    training_rows = [
        snapshot(str(n), name=None, brewery_type=label) for n, label in enumerate(types)
    ]
    records = [
        make_record(1, "0", name=None, brewery_type="a"),
        make_record(2, None, name=None),
    ]
    model = TypeModel.fit(table("silver_breweries", training_rows))
    predictions_df = model.predict(table("raw_breweries", records))
    first, second = to_sorted_rows(
        predictions_df.select("predicted_type", "confidence")
    )
    assert first == second and first[0] == expected


def test_type_model_uses_full_vocabulary_with_many_tokens_and_classes(spark, table):
    token_id = F.col("id") % 70_000
    training_df = spark.range(140_000).select(
        F.concat(F.lit("word"), token_id).alias("name"),
        (token_id % 14_000).cast("string").alias("brewery_type"),
    )
    model = TypeModel.fit(table("silver_breweries", []).unionByName(training_df, True))
    records = [make_record(n, None, name=f"Word{n}") for n in range(0, 70_000, 97)]
    predictions = model.predict(table("raw_breweries", records)).collect()
    assert all(row.predicted_type == str(row.record_id % 14_000) for row in predictions)


def test_scores_every_recent_attempt(spark, data_dir):
    scored_df = monitoring.predict_task_duration(spark, data_dir)
    expected = run_sql(data_dir, sql.load_statement("recent_tries")).drop_columns(
        "usual_seconds"
    )
    assert_same_result(scored_df.drop("predicted_seconds", "is_slow"), expected)
    for *_, actual, predicted, is_slow in to_sorted_rows(scored_df):
        assert 0 <= predicted < math.inf and is_slow == (actual > 2 * predicted)


def test_duration_model_halves_median_baseline_error_on_holdout_dates(
    spark, sample_dir
):
    recent_attempts = to_sorted_rows(
        run_sql(sample_dir, sql.load_statement("recent_tries"))
    )
    scored_attempts = to_sorted_rows(
        monitoring.predict_task_duration(spark, sample_dir)
    )
    model_error = median(
        abs(actual - predicted) for *_, actual, predicted, _ in scored_attempts
    )
    assert (
        model_error
        <= median(abs(actual - baseline) for *_, actual, baseline in recent_attempts)
        / 2
    )


@pytest.mark.parametrize("n_days, expected", [(7, None), (8, pytest.approx(10))])
def test_duration_model_needs_one_training_attempt_and_allows_null_features(
    table, n_days, expected
):
    days = (MONDAY + timedelta(days=n) for n in range(n_days))
    attempts = [
        make_task_attempt(1, "gold", day, worker_pool=None, rows_in=None)
        for day in days
    ]
    scored_df = flag_slow_attempts(table("task_runs", attempts))
    assert to_sorted_rows(scored_df.select("predicted_seconds")) == [(expected,)] * 7


def test_assigns_each_location_to_nearest_centroid(spark, data_dir):
    counts = defaultdict(Counter)
    for location, brewery_type, n in to_sorted_rows(
        run_sql(data_dir, sql.load_statement("latest_type_counts"))
    ):
        counts[location][brewery_type] = n
    types = sorted(set().union(*counts.values()))
    distributions = {
        loc: np.array([n[t] for t in types]) / n.total() for loc, n in counts.items()
    }
    assignments = to_sorted_rows(listings.location_segments(spark, data_dir))
    assert [row[:2] for row in assignments] == [
        (loc, n.total()) for loc, n in counts.items()
    ]

    members = defaultdict(list)
    for location, _, segment, _ in assignments:
        members[segment].append(distributions[location])
    assert sorted(members) == list(
        range(min(4, len(set(map(tuple, distributions.values())))))
    )
    centroids = np.array(
        [np.mean(members[segment], axis=0) for segment in sorted(members)]
    )
    for location, _, segment, distance in assignments:
        distances = np.linalg.norm(centroids - distributions[location], axis=1)
        assert distance == pytest.approx(distances[segment]) == distances.min()


@pytest.mark.parametrize("n_mixes", [1, 3, 5])
def test_identical_distributions_share_a_segment_and_no_segment_is_empty(
    table, n_mixes
):
    gold_rows = [
        {
            "brewery_type": brewery_type,
            "state_province": f"{micro_weight}:{scale}",
            "qtd_breweries": weight * scale,
        }
        for micro_weight in range(1, n_mixes + 1)
        for scale in range(1, 40 if micro_weight == 1 else 3)
        for brewery_type, weight in (("micro", micro_weight), ("nano", 7))
    ]
    assignments = to_sorted_rows(segment_locations(table(GOLD_SCHEMA, gold_rows)))
    assert (
        len({(location[0], segment) for location, _, segment, _ in assignments})
        == n_mixes
    )
    assert {row[2] for row in assignments} == set(range(min(4, n_mixes)))


def test_segmentation_handles_high_cardinality_types(table):
    gold_rows = [
        {
            "brewery_type": str(type_id),
            "state_province": f"{type_id % 4}:{count}",
            "qtd_breweries": count,
        }
        for type_id in range(12_000)
        for count in (1, 2)
    ]
    assignments = to_sorted_rows(segment_locations(table(GOLD_SCHEMA, gold_rows)))
    assert len({(location[0], segment) for location, _, segment, _ in assignments}) == 4
    assert {row[2:] for row in assignments} == {(segment, 0) for segment in range(4)}


def test_all_runs_are_ranked_by_a_finite_score(spark, data_dir):
    ranked = to_sorted_rows(monitoring.learned_run_anomalies(spark, data_dir))
    runs = run_sql(data_dir, "SELECT DISTINCT feed_id, run_date FROM task_runs")
    assert [row[:2] for row in ranked] == to_sorted_rows(runs)
    scores = dict(sorted(row[2:4] for row in ranked))
    assert list(scores) == list(range(1, len(ranked) + 1))
    assert all(
        0 <= score <= scores.get(rank - 1, 1e9) + 1e-6 for rank, score in scores.items()
    )


def test_anomaly_score_is_relative_to_feed_and_volume(table):
    rng, attempts = Random(6), []
    for feed_id, baseline_rows in enumerate([100, 1_000, 100_000]):
        for n in range(60):
            row_count = (
                baseline_rows
                if n == 30
                else round(baseline_rows * rng.lognormvariate(0, 0.5))
            )
            for task in ("extract", "silver", "gold"):
                slowdown_factor = 2 if (feed_id, n, task) == (1, 30, "silver") else 1
                seconds = row_count * rng.lognormvariate(0, 0.05) * slowdown_factor
                day = MONDAY + timedelta(days=n)
                attempts.append(
                    make_task_attempt(feed_id, task, day, seconds, rows_in=row_count)
                )
    top_run = rank_runs(table("task_runs", attempts)).filter("rank = 1").first()
    assert (top_run.feed_id, (top_run.run_date - MONDAY).days, top_run.main_signal) == (
        1,
        30,
        "silver_time",
    )
