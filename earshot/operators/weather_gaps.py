"""Weather for plays whose own grid cell has none: that of the nearest cell with weather for the same hour.

The earth is divided into cubes, so a search reads a cube and the 26 around it
and needs no special case at the poles or the 180th meridian. What is not found
within one cube's width is searched again in cubes four times as wide. Only
distinct cells and hours are searched, never single plays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.session import materialize

EARTH_KM = 6371.0
#: Width of the first cubes. The last are wider than the earth.
FIRST_KM = 25.0
HOUR = ["date", "hour"]


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance of two points, rounded to 0.1 km."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(other_lon) - F.radians(lon)) / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half))), 1)


def _cube(lat: str, lon: str, width: float) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    place = (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))
    return [F.floor(p * EARTH_KM / width).alias(name) for p, name in zip(place, "xyz")]


def nearest_weather(wanted: DataFrame, weather: DataFrame) -> DataFrame:
    """For each ``lat_bucket``, ``lon_bucket``, ``date`` and ``hour`` wanted, the nearest row of ``weather`` at that hour.

    Ties go to the smallest latitude, then longitude. Hours without any weather have no row.
    """
    there = weather.select(*HOUR, F.col("lat_bucket").alias("from_lat"), F.col("lon_bucket").alias("from_lon"), "temperature_f", "weather_code")
    left = materialize(wanted.join(there.select(*HOUR).distinct(), HOUR, "left_semi"), "wanted-weather")
    there = materialize(there.join(left.select(*HOUR).distinct(), HOUR, "left_semi"), "near-weather")
    keys, found, width = ["lat_bucket", "lon_bucket", *HOUR], None, FIRST_KM
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    while not left.isEmpty():
        around = left.select("*", *_cube("lat_bucket", "lon_bucket", width))
        for axis in "xyz":
            around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        near = around.join(there.select("*", *_cube("from_lat", "from_lon", width)), [*HOUR, *"xyz"])
        distance = distance_km("lat_bucket", "lon_bucket", "from_lat", "from_lon").alias("distance_km")
        best = near.groupBy(*keys).agg(F.min(F.struct(distance, "from_lat", "from_lon", "temperature_f", "weather_code")).alias("best"))
        # Everything up to one width away has been seen; a further cell may have a nearer one outside the cubes.
        sure = width - 0.1 if width <= 2 * EARTH_KM else math.inf
        best = materialize(best.select(*keys, "best.*").where(F.col("distance_km") <= sure), "nearest-weather")
        found = best if found is None else found.union(best)
        left, width = materialize(left.join(best, keys, "left_anti"), "wanted-weather"), width * 4
    return found if found is not None else left.join(there.withColumn("distance_km", F.lit(0.0)), HOUR).select(
        *keys, "distance_km", "from_lat", "from_lon", "temperature_f", "weather_code")


def fill_weather_gaps(enriched: DataFrame, bronze_weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Every located play with its own weather or the nearest there is, and how far away that was measured."""
    plays = materialize(enriched.where("lat_bucket is not null and lon_bucket is not null").select(
        "id", "lat_bucket", "lon_bucket", F.col("play_date").alias("date"), "hour", "temperature_f", "weather_code"), "located-plays")
    keys = ["lat_bucket", "lon_bucket", *HOUR]
    lacking = plays.where("temperature_f is null")
    near = nearest_weather(lacking.select(*keys).distinct(), bronze_weather.where("temperature_f is not null"))
    own = plays.where("temperature_f is not null").select(
        "id", "temperature_f", "weather_code", F.col("lat_bucket").alias("from_lat"), F.col("lon_bucket").alias("from_lon"),
        F.lit(0.0).alias("distance_km"))
    filled = own.unionByName(lacking.drop("temperature_f", "weather_code").join(near, keys, "left").select(*own.columns))
    return filled.join(codes.select("weather_code", F.col("category").alias("weather_category")), "weather_code", "left").select(
        "id", "temperature_f", "weather_code", "weather_category", "from_lat", "from_lon", "distance_km")
