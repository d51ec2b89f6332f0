"""Trips: stretches of time that a listener spends away from home, and what was played on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.geo import grid_bucket
from earshot.operators.marts import top_value_by_group
from earshot.operators.timeline import with_latest
from earshot.session import materialize


def _far(a: str, b: str) -> Column:
    """Whether two bucket coordinates lie more than one 0.1-degree step apart."""
    return F.abs(F.round(F.col(a) * 10) - F.round(F.col(b) * 10)) > 1


def listening_trips(plays: DataFrame, accurate_fixes: DataFrame) -> DataFrame:
    """One row per trip: a longest run of consecutive fixes outside the home cell and those next to it.

    Home is the cell with most of the listener's fixes. Of several fixes at one
    instant the most accurate counts. A trip ends with the next fix at home and
    holds the plays committed from its start until then. Fixes without a
    coordinate place nobody and are left out.
    """
    best = accurate_fixes.where("latitude is not null and longitude is not null").groupBy("listener_id", "fixed_at").agg(
        F.min(F.struct("accuracy_m", "latitude", "longitude")).alias("fix"))
    fixes = materialize(best.select("listener_id", F.col("fixed_at").alias("at"), grid_bucket("fix.latitude").alias("lat"),
                                    grid_bucket("fix.longitude").alias("lon")), "fixes")
    homes = fixes.groupBy("listener_id", "lat", "lon").agg(F.count("*").alias("n")).groupBy("listener_id").agg(
        F.min(F.struct(-F.col("n"), F.col("lat").alias("home_lat"), F.col("lon").alias("home_lon"))).alias("home")).select(
        "listener_id", "home.home_lat", "home.home_lon")
    away = fixes.join(homes, "listener_id").withColumn("away", _far("lat", "home_lat") | _far("lon", "home_lon"))
    line = away.select("listener_id", "at", F.lit(0).alias("kind"), "away", "lat", "lon").unionByName(
        plays.select("listener_id", F.col("committed_at").alias("at"), F.lit(1).alias("kind"), "artist_name"), allowMissingColumns=True)

    # A play comes after the fix of the same instant; it belongs to a trip if the last fix was away.
    line = with_latest(line, "away", "was_away", ["at", "kind"], now=False)
    starts = F.col("away") & ~F.coalesce("was_away", F.lit(False))
    line = materialize(with_latest(line.withColumn("start", F.when(starts, F.col("at"))), "start", "trip_start", ["at", "kind"]), "trip-line")
    keys = ["listener_id", "trip_start"]
    line = line.where("trip_start is not null")
    trips = line.groupBy(*keys).agg(
        F.min(F.when(~F.col("away"), F.col("at"))).alias("trip_end"),
        F.count_distinct(F.when(F.col("away"), F.struct("lat", "lon"))).alias("cells"),
        F.count_if((F.col("kind") == 1) & F.col("was_away")).alias("plays"))
    played = line.where("kind = 1 and was_away and artist_name is not null")
    top = top_value_by_group(played, keys, "artist_name", "top_artist")
    return trips.join(homes, "listener_id").join(top, keys, "left").select(
        *keys, "trip_end", "home_lat", "home_lon", "cells", "plays", "top_artist")
