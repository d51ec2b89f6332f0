"""Listening areas: neighbouring grid cells with plays joined together, since a city spans several cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.marts import plays_by_location
from earshot.session import materialize

#: Cells of 0.1 degrees around the globe.
ROUND_THE_GLOBE = 3600


def cell_areas(cells: DataFrame) -> DataFrame:
    """The ``area`` of every distinct cell (``lat_bucket``, ``lon_bucket``): a number that all cells linked to it share.

    Cells touch at sides and corners, also across the 180th meridian. Every pass
    hands each cell the smallest number around it, and then the number that the
    cell of that number has, so long chains shorten to a fraction per pass.
    """
    row, column = F.round(F.col("lat_bucket") * 10).cast("long"), F.round(F.col("lon_bucket") * 10).cast("long")
    number = (row + 900) * ROUND_THE_GLOBE + F.pmod(column, F.lit(ROUND_THE_GLOBE))
    cells = materialize(cells.select("lat_bucket", "lon_bucket", number.alias("cell")).distinct(), "cells")
    nodes = cells.select("cell").distinct()
    around = F.expr(f"flatten(transform(sequence(-1, 1), r -> transform(sequence(-1, 1), c -> (cell div {ROUND_THE_GLOBE} + r) * "
                    f"{ROUND_THE_GLOBE} + pmod(cell + c, {ROUND_THE_GLOBE}))))")
    links = materialize(nodes.select(F.col("cell").alias("a"), F.explode(around).alias("cell")).join(nodes, "cell"), "touching-cells")
    areas = nodes.withColumn("area", F.col("cell"))
    while True:
        near = links.join(areas, "cell").groupBy(F.col("a").alias("cell")).agg(F.min("area").alias("near"))
        further = areas.select(F.col("cell").alias("near"), F.col("area").alias("low"))
        after = materialize(areas.join(near, "cell").join(further, "near").select(
            "cell", F.col("area").alias("before"), F.least("near", "low").alias("area")), "areas")
        areas = after.select("cell", "area")
        if after.where("before <> area").isEmpty():
            return cells.join(areas, "cell").select("lat_bucket", "lon_bucket", "area")


def listening_areas(staged: DataFrame) -> DataFrame:
    """Per area: its most southern, then most western cell, number of cells, plays, minutes, artists and top artist.

    Plays without both coordinates belong to no area.
    """
    located = materialize(staged.where("lat_bucket is not null and lon_bucket is not null").select(
        "lat_bucket", "lon_bucket", "artist_name", "duration_ms"), "located-plays")
    cells = materialize(cell_areas(located.select("lat_bucket", "lon_bucket")), "cell-areas")
    named = cells.groupBy("area").agg(F.min(F.struct("lat_bucket", "lon_bucket")).alias("corner"), F.count("*").alias("cells"))
    placed = located.join(cells, ["lat_bucket", "lon_bucket"]).select(
        F.col("area").alias("lat_bucket"), F.lit(0).alias("lon_bucket"), "artist_name", "duration_ms",
        F.lit(None).cast("double").alias("temperature_f"))
    figures = plays_by_location(placed).withColumnRenamed("lat_bucket", "area")
    return named.join(figures, "area").select(
        F.col("corner.lat_bucket").alias("area_lat"), F.col("corner.lon_bucket").alias("area_lon"), "cells",
        F.col("play_count").alias("plays"), "minutes_listened", "unique_artists", "top_artist")
