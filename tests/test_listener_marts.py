"""Each listener's marts equal the shared marts' statements over that listener's plays alone; a refresh touches no one else."""

import os
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from earshot.operators.oracle_sql import BY_QUERY
from earshot.plans import batch
from earshot.plans import listener_marts as job
from earshot.sources.listener_store import ListenerStore
from earshot.sources.tables import Tables
from tests.compare import assert_same


def as_table(rows, folder: Path, name: str) -> None:
    """Store rows as one Parquet file that DuckDB reads as table ``name``."""
    rows.coalesce(1).write.parquet(str(folder / f"_{name}"))
    part, = (folder / f"_{name}").glob("part-*.parquet")
    shutil.copy(part, folder / f"{name}.parquet")


def files(root: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names
            if f.endswith(".parquet")}


def test_marts_of_each_listener_and_refresh_of_one(spark, sf0001, tmp_path):
    tables, root = Tables(spark, sf0001), str(tmp_path / "store")
    store = ListenerStore(spark, root)
    schemas = job.refresh_listener_marts(spark, tables, store)
    events = batch.device_play_events(spark, sf0001)
    artists = store.read("plays_by_artist", schemas["plays_by_artist"])
    assert artists.agg(F.sum("total_plays")).first()[0] == events.count()

    listeners = [r.listener_id for r in events.groupBy("listener_id").count().orderBy(F.desc("count"), "listener_id").limit(2).collect()]
    for number, listener in enumerate(listeners):
        folder = tmp_path / str(number)
        folder.mkdir()
        as_table(events.where(F.col("listener_id") == listener).withColumn("arrived_at", F.col("committed_at")), folder, "plays")
        for name in ("weather_responses", "weather_codes"):
            as_table(tables.read(name), folder, name)
        for name in job.MARTS:
            own = store.read_listener(name, schemas[name], listener).drop("listener_id")
            assert_same(own, str(folder), BY_QUERY[name], f"{name} of {listener}")

    before, stored = sorted(map(tuple, artists.collect()), key=repr), files(root)
    job.refresh_listener_marts(spark, tables, store, listeners[0])
    assert sorted(map(tuple, store.read("plays_by_artist", schemas["plays_by_artist"]).collect()), key=repr) == before
    after = files(root)
    assert {path: after.get(path) for path in stored} == stored
    # A refresh that stopped before its end changes nothing.
    build = store.start()
    store.write(build, "plays_by_artist", artists.where(F.col("listener_id") == listeners[0]).limit(1))
    assert store.read_listener("plays_by_artist", schemas["plays_by_artist"], listeners[0]).count() == sum(
        r[0] == listeners[0] for r in before)


def test_a_listener_without_plays_left_has_no_rows(spark, tmp_path):
    store = ListenerStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "listener_id long, artist_name string")
    first = store.start()
    store.write(first, "marts", rows)
    store.finish(first)
    second = store.start()
    store.write(second, "marts", rows.where("false"))
    store.finish(second, 1, everyone=False)
    assert {r.artist_name for r in store.read("marts", rows.schema).collect()} == {"b", "c"}
    assert store.read_listener("marts", rows.schema, 1).isEmpty()
