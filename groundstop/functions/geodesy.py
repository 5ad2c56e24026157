"""Geodesic distance on the WGS-84 ellipsoid as a Spark expression, using Vincenty's inverse method (1975).

The method maps the geodesic to a great circle on an auxiliary sphere and solves for the longitude
difference on that sphere. The standard fixed-point iteration diverges for nearly antipodal points, so
for those the same equation is solved by bisection.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

_POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = (EQUATORIAL_RADIUS_KM / _POLAR_RADIUS_KM) ** 2 - 1

# Up to this arc, each iteration gains about two digits of precision, so five are accurate to 0.1 mm.
_MAX_ITERATIVE_ARC = math.radians(150)
_ITERATIONS = 5
_BISECTIONS = 45
# The bearing is indeterminate at exactly opposite latitudes. Perturbing one endpoint by about 1 cm resolves it.
_PERTURBATION_DEGREES = 1e-7


def geodesic_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the geodesic distance in kilometres between any two points given in degrees.

    The result is null if a coordinate is null or a latitude is outside [-90, 90]. The expression is expensive:
    evaluate it once per distinct pair of points, not once per row of a large table.
    """
    lon_diff = F.abs(lon_a - lon_b) % 360
    lon_span = F.least(lon_diff, 360 - lon_diff)
    south = F.least(lat_a, lat_b)
    north = F.greatest(lat_a, lat_b)
    is_near_antipodal = (F.abs(south + north) < _PERTURBATION_DEGREES / 2) & (
        lon_span > 179
    )
    north = F.when(is_near_antipodal, north - _PERTURBATION_DEGREES).otherwise(north)

    reduced_lats = F.struct(
        _reduced_latitude(south).alias("a"), _reduced_latitude(north).alias("b")
    )
    endpoints = _let(
        reduced_lats,
        lambda lats: F.struct(
            F.sin(lats["a"]).alias("sin_a"),
            F.cos(lats["a"]).alias("cos_a"),
            F.sin(lats["b"]).alias("sin_b"),
            F.cos(lats["b"]).alias("cos_b"),
            F.radians(lon_span).alias("span"),
        ),
    )
    distance = _let(
        endpoints,
        lambda pair: _let(
            _great_circle_arc(pair, _solve_longitude(pair)), _geodesic_length_km
        ),
    )
    return F.when(
        (F.abs(lat_a) <= 90) & (F.abs(lat_b) <= 90) & lon_diff.isNotNull(), distance
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _reduced_latitude(degrees: Column) -> Column:
    return F.atan((1 - FLATTENING) * F.tan(F.radians(degrees)))


def _solve_longitude(endpoints: Column) -> Column:
    """Solve for the longitude difference on the auxiliary sphere."""
    lon_span = endpoints["span"]

    def update_longitude(longitude: Column) -> Column:
        return lon_span + _let(
            _great_circle_arc(endpoints, longitude), _longitude_correction
        )

    def bisect(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + F.least(
            F.lit(FLATTENING * math.pi), math.pi - lon_span
        ) * F.pow(0.5, iteration)
        return F.when(update_longitude(midpoint) >= midpoint, midpoint).otherwise(
            lower_bound
        )

    def iterate(
        num_iterations: int, step_fn: Callable[[Column, Column], Column]
    ) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(num_iterations)), lon_span, step_fn
        )

    cos_arc = endpoints["sin_a"] * endpoints["sin_b"] + endpoints["cos_a"] * endpoints[
        "cos_b"
    ] * F.cos(lon_span)
    fixed_point = iterate(_ITERATIONS, lambda longitude, _: update_longitude(longitude))
    return F.when(cos_arc > math.cos(_MAX_ITERATIVE_ARC), fixed_point).otherwise(
        iterate(_BISECTIONS, bisect)
    )


def _great_circle_arc(endpoints: Column, longitude: Column) -> Column:
    """Compute the great-circle arc between endpoints that are ``longitude`` apart on the auxiliary sphere.

    ``bearing`` is the azimuth at the equator crossing, and ``cos_mid`` is the cosine of twice the
    angular distance from that crossing to the midpoint of the arc.
    """
    sin_a, cos_a, sin_b, cos_b = (
        endpoints[name] for name in ("sin_a", "cos_a", "sin_b", "cos_b")
    )

    def solve_spherical_triangle(lon_diff: Column) -> Column:
        east = cos_b * F.sin(lon_diff)
        north = cos_a * sin_b - sin_a * cos_b * F.cos(lon_diff)
        sin_arc = F.hypot(east, north)
        return F.struct(
            sin_arc.alias("sin"),
            (sin_a * sin_b + cos_a * cos_b * F.cos(lon_diff)).alias("cos"),
            _safe_divide(cos_a * east, sin_arc).alias("sin_bearing"),
        )

    def add_derived_terms(arc: Column) -> Column:
        cos2_bearing = 1 - arc["sin_bearing"] * arc["sin_bearing"]
        return F.struct(
            *(arc[name].alias(name) for name in ("sin", "cos", "sin_bearing")),
            F.atan2(arc["sin"], arc["cos"]).alias("angle"),
            cos2_bearing.alias("cos2_bearing"),
            (arc["cos"] - _safe_divide(2 * sin_a * sin_b, cos2_bearing)).alias(
                "cos_mid"
            ),
        )

    return _let(_let(longitude, solve_spherical_triangle), add_derived_terms)


def _longitude_correction(arc: Column) -> Column:
    """Return the arc's longitude difference on the auxiliary sphere minus that on the ellipsoid."""
    cos2_bearing = arc["cos2_bearing"]
    cos_mid = arc["cos_mid"]
    c = FLATTENING / 16 * cos2_bearing * (4 + FLATTENING * (4 - 3 * cos2_bearing))
    series = arc["angle"] + c * arc["sin"] * (
        cos_mid + c * arc["cos"] * (2 * cos_mid * cos_mid - 1)
    )
    return (1 - c) * FLATTENING * arc["sin_bearing"] * series


def _geodesic_length_km(arc: Column) -> Column:
    sin_arc, cos_mid = arc["sin"], arc["cos_mid"]
    u2 = arc["cos2_bearing"] * _SECOND_ECCENTRICITY_SQUARED
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    second_order = arc["cos"] * (2 * cos_mid * cos_mid - 1)
    third_order = (
        b / 6 * cos_mid * (4 * sin_arc * sin_arc - 3) * (4 * cos_mid * cos_mid - 3)
    )
    delta_sigma = b * sin_arc * (cos_mid + b / 4 * (second_order - third_order))
    return _POLAR_RADIUS_KM * a * (arc["angle"] - delta_sigma)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0, as it is for coincident points and along the equator."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
