"""Rebuild the listening history from the log of posted payloads, beside the tables in use.

Every table is made anew in one build, from validated payloads to marts and data
checks. The build takes the place of the earlier one as a whole at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import enrich, marts, payloads, quality, staging, weather
from earshot.session import use_utc
from earshot.sources.builds import Builds


def rebuild_from_payloads(spark: SparkSession, posted: DataFrame, responses: DataFrame, codes: DataFrame, root: str) -> DataFrame:
    """Publish ``plays``, ``quarantine``, ``weather``, ``enriched_plays``, the four marts and ``checks``; return the enriched plays.

    The order of payloads does not matter, and a body posted again changes
    nothing: each play id keeps its earliest copy. ``checks`` tells which data
    checks the new tables pass.
    """
    use_utc(spark)
    builds = Builds(spark, root)
    build = builds.start()
    landed, rejected = payloads.land_play_payloads(posted)
    plays = build.write("plays", landed.drop("payload_id"))
    build.write("quarantine", rejected)
    hourly = build.write("weather", weather.ingest_weather_responses(responses))
    staged = staging.stage_plays(staging.dedup_plays(plays))
    enriched = build.write("enriched_plays", enrich.enrich_plays(staged, hourly, codes))
    made = {
        "plays_by_artist": build.write("plays_by_artist", marts.plays_by_artist(enriched)),
        "plays_by_weather": build.write("plays_by_weather", marts.plays_by_weather(enriched)),
        "plays_by_location": build.write("plays_by_location", marts.plays_by_location(enriched)),
        "album_rotation": build.write("album_rotation", marts.album_rotation(enriched)),
    }
    build.write("checks", quality.quality_suite(staged, staging.stage_weather(hourly), enriched, made))
    build.publish()
    return builds.tables()["enriched_plays"]
