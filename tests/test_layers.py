"""Published layers hold what the batch jobs return, follow later bronze rows, and change as a whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from earshot.plans import batch, warehouse_layers
from earshot.sources.builds import Builds
from earshot.sources.tables import Tables

JOBS = {
    "silver.stg_plays": batch.stage_plays, "silver.silver_plays_enriched": batch.enrich_plays,
    "gold.mart_plays_by_artist": batch.plays_by_artist, "gold.mart_plays_by_weather": batch.plays_by_weather,
    "gold.mart_plays_by_location": batch.plays_by_location, "gold.mart_new_album_rotation": batch.album_rotation,
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_relations_equal_the_batch_jobs(spark, which, request):
    folder = request.getfixturevalue(which)
    report = {f"{r.schema_name}.{r.relation_name}": (r.kind, r.row_count) for r in batch.materialize_layers(spark, folder).collect()}
    assert len(report) == 7
    for name, job in JOBS.items():
        expected, published = job(spark, folder), spark.table(name)
        assert published.columns == expected.columns
        assert rows(published) == rows(expected)
        assert report[name] == ("view" if name.startswith("silver") else "table", expected.count())
    weather = batch.ingest_weather_responses(spark, folder).withColumnRenamed("date", "weather_date")
    assert rows(spark.table("silver.stg_weather")) == rows(weather)


def test_views_follow_bronze_and_tables_wait_for_a_rebuild(spark, sf0001, tmp_path):
    source = Tables(spark, sf0001)
    bronze = {}
    for name in ("plays", "weather_responses", "weather_codes"):
        bronze[name] = str(tmp_path / name)
        source.read(name).write.parquet(bronze[name])
    root = str(tmp_path / "root")
    warehouse_layers.materialize_layers(spark, bronze, root)
    before = spark.table("silver.stg_plays").count()
    artists = rows(spark.table("gold.mart_plays_by_artist"))
    reader = Builds(spark, f"{root}/marts").tables()["mart_plays_by_artist"]

    later = source.plays().limit(1).withColumns({"id": F.lit("later"), "artist_name": F.lit("Newcomer"),
                                                 "arrived_at": F.lit(dt.datetime(2025, 12, 24))})
    later.write.mode("append").parquet(bronze["plays"])
    assert spark.table("silver.stg_plays").count() == before + 1
    assert spark.table("silver.silver_plays_enriched").where("artist_name = 'Newcomer'").count() == 1
    assert rows(spark.table("gold.mart_plays_by_artist")) == artists

    warehouse_layers.rebuild_gold_tables(spark, root)
    assert len(rows(spark.table("gold.mart_plays_by_artist"))) == len(artists) + 1
    # Who began to read the earlier build can finish.
    assert rows(reader) == artists


def test_an_unfinished_build_is_never_read(spark, tmp_path):
    builds = Builds(spark, str(tmp_path))
    assert builds.tables() == {}
    first = builds.start()
    first.write("a", spark.range(1))
    first.write("b", spark.range(1))
    first.publish()
    second = builds.start()
    second.write("a", spark.range(5))  # stopped before the other table
    assert {name: t.count() for name, t in builds.tables().items()} == {"a": 1, "b": 1}
    second.write("b", spark.range(5))
    second.publish()
    assert {name: t.count() for name, t in builds.tables().items()} == {"a": 5, "b": 5}
