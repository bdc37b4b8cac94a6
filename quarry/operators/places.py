"""Nearest places on the globe.

Points are placed in space, on a sphere of radius one, and space is cut into
cubes. What is near on the globe is then near in space, also across the date
line and at the poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

EARTH_KM = 6371
FIRST_SIDE = 1 / 16  # about 400 km
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def degrees(col: str, most: int) -> Column:
    """The number in a text if it is a plain decimal from ``-most`` to ``most``, else null."""
    n = F.when(F.col(col).rlike(NUMBER), F.col(col).try_cast("double"))
    return F.when(F.abs(n) <= most, n)


def cube(side: float) -> list[Column]:
    """The cube that holds a point, by number along each axis."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / side).cast("int") for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def half_chord_squared(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """A quarter of the squared straight distance between two points of the sphere."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    return F.least(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2), F.lit(1.0))


def nearest(points: DataFrame, places: DataFrame) -> DataFrame:
    """``points(latitude, longitude, ...)`` with the ``name`` of the nearest of ``places(name, latitude, longitude)`` and ``distance_km``.

    Each point looks in its own cube and the 26 around it. If it finds a place
    no farther away than a cube's side, none can be nearer; otherwise it looks
    again in cubes twice as wide, until they hold the whole globe. At equal
    distances the smallest name wins. Without any places there are no rows.
    """
    left, found, side = cut_lineage(points.distinct()), None, FIRST_SIDE
    around = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    while True:
        near = places.select("name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *(c.alias(a) for c, a in zip(cube(side), "xyz")))
        cubes = left.select("*", *(c.alias(a) for c, a in zip(cube(side), "xyz")))
        for axis in "xyz":
            cubes = cubes.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        chord = half_chord_squared(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        best = cubes.join(near, list("xyz")).groupBy(*points.columns).agg(F.min(F.struct(chord.alias("chord"), "name")).alias("best"))
        if side < 2:
            best = best.where(F.col("best.chord") <= (side * (1 - 1e-9) / 2) ** 2)
        best = cut_lineage(best)
        found = best if found is None else found.unionByName(best)
        if side >= 2:
            break
        left = cut_lineage(left.join(best, points.columns, "left_anti"))
        if left.isEmpty():
            break
        side *= 2
    return found.select(*points.columns, F.col("best.name").alias("name"), (2 * EARTH_KM * F.asin(F.sqrt("best.chord"))).alias("distance_km"))
