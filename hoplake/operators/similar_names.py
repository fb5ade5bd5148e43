"""Find pairs of listings in the same city with similar names, using trigram Jaccard similarity.

Implements an exact similarity join with prefix filtering (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). With each name's trigrams sorted by ascending
frequency, two similar names must share a trigram in their prefixes. Names are therefore joined only
on trigrams that are rare in their city, not on "ing" or "bre", and there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.operators.skew import with_group_aggregates
from hoplake.scratch import materialize

_CITY_KEY = ("city", "state_province")
_BUCKET_KEY = (*_CITY_KEY, "gram")

# Matches overlapping trigrams: the lookahead captures three code points, the match consumes one.
_TRIGRAM_PATTERN = r"(?s)(?=(...))."

# Stops floating-point error from pushing a product such as 0.7 * 10 across an integer boundary.
_EPSILON = 1e-9


def similar_names(
    listings: DataFrame, threshold: float = 0.7, tile_rows: int = 500
) -> DataFrame:
    """Return same-city pairs ``id_a`` < ``id_b`` with Jaccard ``similarity`` >= ``threshold``.

    ``listings`` must have one row per id. When more than ``tile_rows`` names share a join trigram,
    their comparisons are split into tiles of that many names per side and spread across tasks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    lower_bound = threshold - _EPSILON
    names = materialize(_find_shared_trigrams(listings, lower_bound), "trigrams")
    prefix_index = materialize(
        _build_prefix_index(names, lower_bound, tile_rows), "prefixes"
    )

    # The shorter name in a pair needs a higher overlap ratio, so a shorter prefix is sufficient.
    short_index = prefix_index.filter(
        F.col("rank") < _prefix_length(2 * lower_bound / (1 + lower_bound))
    )
    pairs = _replicate_across_tiles(short_index, "short", "long").join(
        _replicate_across_tiles(prefix_index, "long", "short").hint("merge"),
        [*_BUCKET_KEY, "short_tile", "long_tile"],
    )
    return _verify_candidate_pairs(pairs, threshold)


def _verify_candidate_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``pairs`` that meet ``threshold``, applying cheap filters first."""
    short = F.col("short")
    long = F.col("long")
    lower_bound = threshold - _EPSILON
    total_size = short["size"] + long["size"]
    is_ordered = (short["size"] < long["size"]) | (
        (short["size"] == long["size"]) & (short["id"] < long["id"])
    )
    # Each differing mask bit implies at least one trigram that appears in only one of the names.
    hamming_distance = F.bit_count(short["mask"].bitwiseXOR(long["mask"]))
    passes_prefilter = (short["size"] >= long["size"] * lower_bound) & (
        hamming_distance <= total_size * (1 - lower_bound) / (1 + lower_bound)
    )
    # A pair can join on several trigrams, so keep only the row for the rarest shared one. If both
    # lists start with the same trigram, as duplicates do, prune the rest without an intersection.
    gram = F.col("gram")
    shared_grams = F.col("common")
    rarest_gram = short["grams"][0]
    may_be_rarest_shared = (rarest_gram == gram) | (rarest_gram != long["grams"][0])
    intersection = F.when(short["grams"] == long["grams"], short["grams"]).otherwise(
        F.array_intersect(short["grams"], long["grams"])
    )
    return (
        pairs.filter(is_ordered & passes_prefilter & may_be_rarest_shared)
        # Use explode instead of a projection so Catalyst does not inline it into the filter below.
        .withColumn("common", F.explode(F.array(intersection)))
        .withColumn(
            "similarity", F.size(shared_grams) / (total_size - F.size(shared_grams))
        )
        .filter((F.col("similarity") >= threshold) & (shared_grams[0] == gram))
        .select(
            F.least(short["id"], long["id"]).alias("id_a"),
            F.greatest(short["id"], long["id"]).alias("id_b"),
            "similarity",
        )
    )


def _find_shared_trigrams(listings: DataFrame, lower_bound: float) -> DataFrame:
    """Return each name's trigram count and the ``grams`` shared within its city, rarest first."""
    grams = F.array_distinct(
        F.regexp_extract_all(F.lower("name"), F.lit(_TRIGRAM_PATTERN))
    )
    with_location = listings.filter(
        (F.col("city") != "") & (F.col("state_province") != "")
    )
    occurrences = (
        materialize(
            with_location.select("id", *_CITY_KEY, grams.alias("grams")), "names"
        )
        .withColumn("size", F.size("grams"))
        .select("id", *_CITY_KEY, "size", F.explode("grams").alias("gram"))
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("n_names", "gram")))
    return (
        _drop_singleton_buckets(occurrences)
        .groupBy("id", *_CITY_KEY, "size")
        .agg(
            sorted_by_frequency["gram"].alias("grams"),
            F.bit_or(F.expr("shiftleft(1L, pmod(hash(gram), 64))")).alias("mask"),
        )
        .filter(F.size("grams") >= F.col("size") * lower_bound)
    )


def _prefix_length(overlap_ratio: float) -> Column:
    """Return the shared-trigram prefix length needed to detect any overlap of the given ratio."""
    return F.size("grams") - F.ceil(F.col("size") * overlap_ratio).cast("int") + 1


def _build_prefix_index(
    names: DataFrame, lower_bound: float, tile_rows: int
) -> DataFrame:
    prefix = F.slice("grams", 1, _prefix_length(lower_bound))
    entries = _drop_singleton_buckets(
        names.select("*", F.posexplode(prefix).alias("rank", "gram"))
    )
    return entries.withColumn(
        "n_tiles", F.ceil(F.col("n_names") / tile_rows).cast("int")
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose trigram occurs more than once in their city; add the count as ``n_names``.

    Counting by hash is much faster. A collision only inflates a trigram's frequency equally for
    all names, so no pairs are lost.
    """
    hashed = entries.withColumn("bucket", F.xxhash64(*_BUCKET_KEY))
    bucket_size = F.count("*").alias("n_names")
    is_shared = F.col("n_names") > 1
    return with_group_aggregates(
        hashed, ["bucket"], bucket_size, spread_by="id", having=is_shared
    )


def _replicate_across_tiles(
    entries: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each entry to one tile of ``side`` and replicate it to every tile of ``other_side``."""
    return entries.select(
        *_BUCKET_KEY,
        F.struct("id", "size", "mask", "grams").alias(side),
        F.pmod(F.hash("id"), F.col("n_tiles")).alias(f"{side}_tile"),
        F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias(
            f"{other_side}_tile"
        ),
    )
