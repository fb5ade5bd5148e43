"""Brewery type prediction from name tokens and missing-field indicators."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.functions.records import is_missing
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize

# Planned breweries tend to have no address yet, and closed ones no contact details.
_MISSING_INDICATOR_FIELDS = ("address_1", "longitude", "phone", "website_url")

# Additive smoothing: each word and missing-field pattern gets this many pseudo-counts, distributed
# by the class priors, so rare features have little influence.
_PRIOR_LISTINGS = 10

_FEATURE_COLUMNS = ["words", "gaps"]


@dataclass(frozen=True)
class TypeModel:
    """Naive Bayes classifier stored as two tables to support any number of words and types.

    ``by_gaps`` holds each type's probability (``chance``) given a missing-field bitmask (``gaps``).
    ``by_word`` holds the log of the factor by which a word increases that probability, only for
    the word and type pairs seen in training.
    """

    by_gaps: DataFrame
    by_word: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> "TypeModel":
        """Fit the model on the listings that have a brewery type."""
        labeled = listings.filter(~is_missing(F.col("brewery_type"))).withColumns(
            _build_features()
        )
        examples = labeled.select(
            F.col("brewery_type").alias("type"), *_FEATURE_COLUMNS
        )
        examples = materialize(examples, "examples")
        pseudo_count = F.count("*") * _PRIOR_LISTINGS / max(examples.count(), 1)
        priors = examples.groupBy("type").agg(pseudo_count.alias("ordinary"))

        patterns = F.explode(
            F.sequence(F.lit(0), F.lit(2 ** len(_MISSING_INDICATOR_FIELDS) - 1))
        ).alias("gaps")
        weights = (
            examples.select("type", "gaps", F.lit(1.0).alias("weight"))
            .union(priors.select("type", patterns, "ordinary"))
            .groupBy("gaps", "type")
            .agg(F.sum("weight").alias("weight"))
        )
        totals = F.broadcast(
            weights.groupBy("gaps").agg(F.sum("weight").alias("total"))
        )
        probability = (F.col("weight") / F.col("total")).alias("chance")
        by_gaps = weights.join(totals, "gaps").select("gaps", "type", probability)

        word_groups = examples.select("type", F.explode("words").alias("word")).groupBy(
            "word", "type"
        )
        log_gain = F.log1p(F.col("count") / F.col("ordinary")).alias("gain")
        by_word = lookup_join(word_groups.count(), priors, ["type"], spread_by="word")
        by_word = by_word.select("word", "type", log_gain)
        return cls(
            materialize(by_gaps, "type-by-gaps"), materialize(by_word, "type-by-word")
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``predicted_type`` and ``confidence``, both null if the training set was empty.

        A record's existing type is not a feature. Records with identical features are scored once.
        """
        featurized = records.withColumns(
            _build_features() | {"spread": F.xxhash64(*records.columns)}
        )
        featurized = materialize(featurized, "described")
        predictions = self._verdicts(featurized.select(*_FEATURE_COLUMNS).distinct())
        joined = lookup_join(
            featurized, predictions, _FEATURE_COLUMNS, spread_by="spread", how="left"
        )
        return joined.select(*records.columns, "predicted_type", "confidence")

    def _verdicts(self, features: DataFrame) -> DataFrame:
        """Predict among types seen with a row's words and the likeliest for its missing fields."""
        words = features.withColumn("word", F.explode("words"))
        candidates = lookup_join(words, self.by_word, ["word"], spread_by="words").drop(
            "word"
        )
        most_likely_type = F.max(F.struct("chance", "type"))["type"].alias("type")
        baselines = self.by_gaps.groupBy("gaps").agg(
            most_likely_type, F.lit(0.0).alias("gain")
        )
        candidates = candidates.unionByName(
            features.join(F.broadcast(baselines), "gaps")
        )
        log_gains = candidates.groupBy(*_FEATURE_COLUMNS, "type").agg(
            F.sum("gain").alias("gain")
        )
        scored = lookup_join(
            log_gains, self.by_gaps, ["gaps", "type"], spread_by="words"
        )
        predicted_type = F.max(F.struct(F.log("chance") + F.col("gain"), "type"))[
            "type"
        ]
        # Cap the exponent to avoid overflow. Types with no word evidence keep their base probability.
        weight = F.col("chance") * F.exp(F.least("gain", F.lit(700.0)))
        remaining_mass = F.greatest(1 - F.sum("chance"), F.lit(0.0))
        return scored.groupBy(*_FEATURE_COLUMNS).agg(
            predicted_type.alias("predicted_type"),
            (F.max(weight) / (F.sum(weight) + remaining_mass)).alias("confidence"),
        )


def filter_untyped_or_new(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the records that have no brewery type or whose id does not appear in silver."""
    id_flags = records.select("id", F.lit(True).alias("is_new")).union(
        silver.select("id", F.lit(False))
    )
    ids = id_flags.dropna().groupBy("id").agg(F.bool_and("is_new").alias("is_new"))
    flagged = lookup_join(
        records, ids.filter("is_new"), ["id"], spread_by="record_id", how="left"
    )
    return flagged.filter(is_missing(F.col("brewery_type")) | F.col("is_new")).drop(
        "is_new"
    )


def _build_features() -> dict[str, Column]:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    missing_bits = (
        is_missing(F.trim(field)).cast("int") * 2**i
        for i, field in enumerate(_MISSING_INDICATOR_FIELDS)
    )
    return {"words": F.sort_array(F.array_distinct(words)), "gaps": sum(missing_bits)}
