"""Predict task duration from input volume and worker pool, and flag slow task attempts."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.clock import to_seconds
from hoplake.operators.run_calendar import collect_run_dates
from hoplake.operators.task_log import is_successful, get_try_durations
from hoplake.schema import TRY_KEY
from hoplake.scratch import materialize

# The log scale makes the pool a constant multiplier and limits the influence of stragglers.
# Duration is flat for small volumes and proportional for large ones, so each task is fitted with
# a linear spline with two knots.
_FORMULA = "log_seconds ~ pool + step + step:volume + step:bend_0 + step:bend_1"
_KNOT_QUANTILES = [0.5, 0.9]

# Offset that avoids log(0) for zero-duration attempts.
_MIN_DURATION_SECONDS = 0.01

# Cap that keeps predictions finite for extreme volumes.
_MAX_DURATION_SECONDS = 1e12


@dataclass(frozen=True)
class DurationModel:
    """Log-duration regression that imputes missing volumes with the feed's mean log volume."""

    regression: PipelineModel
    usual_volumes: DataFrame
    bends: list[float]

    @classmethod
    def fit(cls, attempts: DataFrame) -> "DurationModel":
        """Fit the model. Requires at least one attempt with ``actual_seconds``."""
        knots = attempts.agg(
            F.percentile_approx(_log_volume(), _KNOT_QUANTILES)
        ).first()[0] or [0.0, 0.0]
        mean_volumes = attempts.groupBy("feed_id").agg(
            F.avg(_log_volume()).alias("usual_volume")
        )
        training_df = _with_features(attempts, mean_volumes, knots).withColumn(
            "log_seconds", F.log(F.col("actual_seconds") + _MIN_DURATION_SECONDS)
        )
        stages = [
            RFormula(formula=_FORMULA, handleInvalid="keep"),
            LinearRegression(regParam=1e-4),
        ]
        return cls(Pipeline(stages=stages).fit(training_df), mean_volumes, knots)

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Handles null or unseen tasks, pools, volumes and feeds."""
        scored = self.regression.transform(
            _with_features(attempts, self.usual_volumes, self.bends)
        )
        seconds = F.exp(F.least("prediction", F.lit(math.log(_MAX_DURATION_SECONDS))))
        predicted = F.greatest(seconds - _MIN_DURATION_SECONDS, F.lit(0.0))
        return scored.select(*attempts.columns, predicted.alias("predicted_seconds"))


def flag_slow_attempts(
    task_runs: DataFrame, recent_dates: int = 7, factor: float = 2.0
) -> DataFrame:
    """Score successful attempts of the last ``recent_dates`` with a model fit on earlier ones."""
    dates = collect_run_dates(task_runs)
    attempts = get_try_durations(
        task_runs.filter(is_successful()), "worker_pool", "rows_in"
    )
    attempts = materialize(
        attempts.withColumn("actual_seconds", to_seconds(F.col("micros"))), "tries"
    )
    is_recent = F.col("run_date").isin(dates[-recent_dates:])
    history = attempts.filter(~is_recent)
    recent = attempts.filter(is_recent)
    if history.isEmpty():
        scored = recent.withColumn("predicted_seconds", F.lit(None).cast("double"))
    else:
        scored = DurationModel.fit(history).predict(recent)
    is_slow = F.col("actual_seconds") > factor * F.col("predicted_seconds")
    return scored.select(
        *TRY_KEY, "actual_seconds", "predicted_seconds", is_slow.alias("is_slow")
    )


def _log_volume() -> Column:
    return F.log1p(F.when(F.col("rows_in") >= 0, F.col("rows_in")))


def _with_features(
    attempts: DataFrame, mean_volumes: DataFrame, knots: list[float]
) -> DataFrame:
    volume = F.coalesce(_log_volume(), F.col("usual_volume"), F.lit(knots[0]))
    hinge_features = {
        f"bend_{i}": F.greatest(volume - knot, F.lit(0.0))
        for i, knot in enumerate(knots)
    }
    categories = {
        "step": _category_label("task"),
        "pool": _category_label("worker_pool"),
    }
    joined = attempts.join(mean_volumes, "feed_id", "left")
    return joined.withColumns({"volume": volume, **hinge_features, **categories})


def _category_label(col_name: str) -> Column:
    """Encode a column's values as category labels, including null and '', which MLlib rejects."""
    return F.to_json(F.array(col_name))
