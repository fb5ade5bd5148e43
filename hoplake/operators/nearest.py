"""Exact nearest-neighbor search over listings with a known location, without a cross join.

Coordinates are converted to 3D points and indexed in a grid of cubic cells. Each query point
probes only the cells within its search radius. Points in sparse cells are compared directly. A
dense cell is summarized by its bounding box and a representative point, and its subcells are
probed only by queries for which that box is closer than the best match so far. Listings with
identical coordinates are deduplicated, both as indexed points and as queries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplake.functions.geo import (
    chord_to_arc_km,
    chord_km,
    parse_coordinate,
    to_cartesian,
)
from hoplake.functions.records import is_unknown_location
from hoplake.operators.dedup import keep_first_per_key
from hoplake.operators.skew import lookup_join, salted_join, with_group_aggregates
from hoplake.scratch import materialize

_AXES = "xyz"

# Subdividing a dense cell divides its edge length by this factor.
_SUBDIVISION_FACTOR = 4

# Subdivision stops at this edge length, which is roughly the numeric precision of a point.
_MIN_CELL_SIZE_KM = 1e-11

# Distances equal to the millimetre are ties, so keep candidates up to 2 mm beyond the best match.
_TIE_DIGITS = 6
_TIE_TOLERANCE_KM = 2e-6


def suggest_locations(
    listings: DataFrame, radius_km: float = 10.0, cell_points: int = 128
) -> DataFrame:
    """Match each id without a location to the nearest located id within ``radius_km``, if any.

    ``listings`` must have one row per id. A cell with more than ``cell_points`` points is dense.
    """
    longitude = parse_coordinate("longitude")
    latitude = parse_coordinate("latitude")
    has_coordinates = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    points = listings.withColumns(
        {"longitude": longitude, "latitude": latitude}
    ).select(
        "id",
        "state_province",
        F.when(
            has_coordinates, to_cartesian(F.col("longitude"), F.col("latitude"))
        ).alias("point"),
    )
    points = materialize(points, "places")

    is_unknown = is_unknown_location(F.col("state_province"))
    has_point = F.col("point").isNotNull()
    unlocated = points.filter(is_unknown).select("id", F.col("point").alias("origin"))
    queries = unlocated.select("origin").dropna().distinct()
    located = keep_first_per_key(
        points.filter(~is_unknown & has_point), ["point"], ["id"]
    ).select(
        F.col("id").alias("neighbor_id"),
        F.col("state_province").alias("suggested_location"),
        "point",
    )
    in_radius = (
        _find_nearest_candidates(queries, located, radius_km, cell_points)
        .withColumn(
            "distance_km", chord_to_arc_km(chord_km(F.col("origin"), F.col("point")))
        )
        .filter(F.col("distance_km") <= radius_km)
    )
    nearest = keep_first_per_key(
        in_radius, ["origin"], [F.round("distance_km", _TIE_DIGITS), "neighbor_id"]
    )
    suggestions = nearest.select(
        "origin", "neighbor_id", "suggested_location", "distance_km"
    )
    return lookup_join(
        unlocated, suggestions, ["origin"], spread_by="id", how="left"
    ).drop("origin")


def _find_nearest_candidates(
    queries: DataFrame, points: DataFrame, radius_km: float, cell_points: int
) -> DataFrame:
    """Return candidate (query, point) pairs that include each nearest neighbor and all ties."""
    search_radius = radius_km + _TIE_TOLERANCE_KM
    cell_size = 2 * search_radius
    probes = _explode_neighbor_cells(queries, search_radius, cell_size).withColumn(
        "best", F.lit(radius_km)
    )
    results = []
    while True:
        indexed = materialize(_assign_points_to_cells(points, cell_size), "cells")
        is_dense = (F.col("n_points") > cell_points) & F.lit(
            cell_size > _MIN_CELL_SIZE_KM
        )
        sparse = indexed.filter(~is_dense)
        dense = indexed.filter(is_dense)
        boxes = sparse.withColumns({"low": F.col("point"), "high": F.col("point")})
        boxes = boxes.unionByName(
            _summarize_cells(dense, cell_size), allowMissingColumns=True
        )
        joined = salted_join(probes, boxes, ["cell"], spread_by="origin")
        candidates = materialize(_prune_candidates(joined), "seen")

        is_point = F.col("subcells").isNull()
        results.append(candidates.filter(is_point))
        probes = candidates.select(
            "origin", "best", F.explode("subcells").alias("cell")
        )
        if probes.isEmpty():
            return reduce(DataFrame.unionByName, results)
        points = dense.select(*points.columns)
        cell_size = cell_size / _SUBDIVISION_FACTOR


def _grid_cell(point: Column, cell_size: float) -> Column:
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in _AXES))


def _explode_neighbor_cells(
    queries: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Pair each query point with the cells within ``radius`` along each axis (two per axis)."""
    for axis in _AXES:
        first, last = (
            F.floor((F.col("origin")[axis] + offset) / cell_size)
            for offset in (-radius, radius)
        )
        queries = queries.withColumn(axis, F.explode(F.sequence(first, last)))
    return queries.select("origin", F.struct(*_AXES).alias("cell"))


def _assign_points_to_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Add each point's grid ``cell`` and that cell's point count, ``n_points``."""
    indexed = points.withColumn("cell", _grid_cell(F.col("point"), cell_size))
    n_points = F.count("*").alias("n_points")
    return with_group_aggregates(indexed, ["cell"], n_points, spread_by="neighbor_id")


def _summarize_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's bounding box, non-empty subcells and a representative point."""
    point = F.col("point")
    return points.groupBy("cell").agg(
        F.struct(*(F.min(point[axis]).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(point[axis]).alias(axis) for axis in _AXES)).alias("high"),
        F.collect_set(_grid_cell(point, cell_size / _SUBDIVISION_FACTOR)).alias(
            "subcells"
        ),
        F.min(point).alias("point"),
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Update each query's ``best`` distance and drop candidates that cannot beat or tie it."""
    origin, low, high = map(F.col, ("origin", "low", "high"))
    nearest_in_box = F.struct(
        *(
            F.least(F.greatest(origin[axis], low[axis]), high[axis]).alias(axis)
            for axis in _AXES
        )
    )
    min_distance = F.min(chord_km(origin, F.col("point"))).over(
        Window.partitionBy("origin")
    )
    return (
        candidates.withColumn(
            "at_least", chord_km(origin, nearest_in_box) - _TIE_TOLERANCE_KM
        )
        .filter(F.col("at_least") <= F.col("best"))
        .withColumn("best", F.least("best", min_distance))
        .filter(F.col("at_least") <= F.col("best"))
        .select(
            "origin", "best", "neighbor_id", "suggested_location", "point", "subcells"
        )
    )
