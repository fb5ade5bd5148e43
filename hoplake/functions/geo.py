"""Coordinate parsing and great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Maximum valid absolute value of each coordinate field, in degrees.
COORDINATE_LIMITS = {"longitude": 180, "latitude": 90}

_DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to a double, or null. A plain cast would accept 'NaN' and '1d'."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_coordinate(field: str) -> Column:
    """Parse the 'longitude' or 'latitude' column to degrees; null if malformed or out of range."""
    degrees = parse_decimal(F.col(field))
    return F.when(F.abs(degrees) <= COORDINATE_LIMITS[field], degrees)


def to_cartesian(longitude: Column, latitude: Column) -> Column:
    """Convert to ``x``, ``y`` and ``z`` in km, avoiding pole and antimeridian discontinuities."""
    lon_rad = F.radians(longitude)
    lat_rad = F.radians(latitude)
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def chord_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points, a lower bound on great-circle distance."""
    return F.sqrt(sum((a[axis] - b[axis]) ** 2 for axis in "xyz"))


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to the corresponding great-circle distance in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * F.asin(F.least(chord / diameter, F.lit(1.0)))
