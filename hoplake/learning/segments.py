"""K-means segmentation of locations by brewery type distribution, based on gold counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hoplake.errors import LakeError
from hoplake.operators.numbering import with_row_numbers
from hoplake.operators.skew import lookup_join
from hoplake.scratch import materialize

_SEEDS = range(20)
# Each k-means iteration either lowers the cost or terminates, so no iteration limit is needed.
_CONVERGENCE_PARAMS = {"tol": 1e-9, "maxIter": 2**31 - 1}


def segment_locations(gold: DataFrame, k: int = 4, min_breweries: int = 5) -> DataFrame:
    """Return each location's ``segment`` and centroid ``distance`` for one date of ``gold``.

    The number of segments is ``k``, capped at the number of distinct type distributions. Feature
    vectors are sparse to support any number of brewery types.
    """
    counts = gold.dropna(subset=["brewery_type", "state_province"]).filter(
        "qtd_breweries > 0"
    )
    counts = materialize(counts, "counts")
    types = counts.select("brewery_type").distinct()
    types = materialize(
        types.withColumn("tag", F.monotonically_increasing_id()), "types"
    )
    type_index = with_row_numbers(types, [], "tag", "type_no").drop("tag")
    counts = lookup_join(
        counts, type_index, ["brewery_type"], spread_by="state_province"
    )
    distributions = materialize(
        _compute_type_distributions(counts, min_breweries), "mixes"
    )
    return _with_centroid_distances(
        materialize(_assign_segments(distributions, types.count(), k), "segments")
    )


def _compute_type_distributions(counts: DataFrame, min_breweries: int) -> DataFrame:
    type_counts = F.sort_array(F.collect_list(F.struct("type_no", "qtd_breweries")))
    total = F.col("total")
    locations = counts.groupBy("state_province").agg(
        F.sum("qtd_breweries").alias("total"), type_counts.alias("held")
    )
    return locations.filter(total >= min_breweries).select(
        "state_province",
        total.alias("n_breweries"),
        F.col("held.type_no").alias("types"),
        F.transform("held.qtd_breweries", lambda count: count / total).alias("shares"),
    )


def _assign_segments(distributions: DataFrame, n_types: int, k: int) -> DataFrame:
    """Assign each row a ``segment`` with k-means, retrying with a new seed on empty clusters."""
    k = distributions.select("types", "shares").distinct().limit(k).count()
    if k < 2:
        return distributions.withColumn("segment", F.lit(0))
    points = distributions.withColumn(
        "features", _sparse_vector(n_types + 1, "types", "shares")
    )
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, predictionCol="segment", **_CONVERGENCE_PARAMS
        ).fit(points)
        if sum(map(bool, model.summary.clusterSizes)) == k:
            return model.transform(points).drop("features")
    raise LakeError(f"k-means left a segment empty from each of {len(_SEEDS)} starts")


def _sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse vector from its JSON representation, the only way to avoid a Python UDF."""
    fields = {"type": F.lit(0), "size": F.lit(size)}
    fields |= {"indices": F.col(indices_col), "values": F.col(values_col)}
    vector = F.struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def _with_centroid_distances(segments: DataFrame) -> DataFrame:
    """Compute each location's Euclidean distance to its segment centroid.

    Squared differences are summed over the location's own types, then absent types are added.
    """
    sizes = F.broadcast(
        segments.groupBy("segment").agg(F.count("*").alias("n_locations"))
    )
    entries = segments.select(
        "state_province",
        "n_breweries",
        "segment",
        F.inline(F.arrays_zip("types", "shares")),
    )
    sums = entries.groupBy("segment", "types").agg(F.sum("shares").alias("sum"))
    sums = sums.join(sizes, "segment")
    centroids = sums.select(
        "segment", "types", (F.col("sum") / F.col("n_locations")).alias("mean")
    )
    sum_squares = F.sum(F.col("mean") ** 2)
    n_types = F.count("*")
    centroid_stats = centroids.groupBy("segment").agg(
        sum_squares.alias("squares"), n_types.alias("n_types")
    )
    joined = lookup_join(
        entries, centroids, ["segment", "types"], spread_by="state_province"
    )
    present_sq_dist = F.sum((F.col("shares") - F.col("mean")) ** 2)
    absent_sq_dist = F.when(n_types < F.max("n_types"), F.max("squares") - sum_squares)
    return (
        joined.join(F.broadcast(centroid_stats), "segment")
        .groupBy("state_province", "n_breweries", "segment")
        .agg(
            F.sqrt(present_sq_dist + F.greatest(absent_sq_dist, F.lit(0.0))).alias(
                "distance"
            )
        )
    )
