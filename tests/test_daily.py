"""Warehouse jobs: day replacement, id merge, backfill, daily refresh and run log."""

import datetime as dt

from pyspark.sql import functions as F

from earshot.plans import daily
from earshot.plans.layers import Layers
from earshot.sources import landing
from earshot.sources.tables import Tables
from earshot.sources.warehouse import Warehouse


def _landing(spark, folder, root):
    plays = Tables(spark, folder).plays().withColumn("payload_id", F.lit(None).cast("bigint"))
    landing.write_landed(plays, root)
    return sorted(r.arrival_date for r in landing.read_landed(spark, root).select("arrival_date").distinct().collect())


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replacing_a_day_twice_changes_nothing(spark, sf0001, tmp_path):
    root, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    days = _landing(spark, sf0001, root)
    first = _rows(daily.ingest_arrival_day(spark, root, wh, days[3]))
    again = _rows(daily.ingest_arrival_day(spark, root, wh, days[3]))
    assert first == again and len(first) > 0
    expected = Tables(spark, sf0001).plays().where(F.to_date("arrived_at") == F.lit(days[3])).count()
    assert len(first) == expected
    assert daily.ingest_arrival_day(spark, root, wh, dt.date(1999, 1, 1)).count() == 0
    assert Warehouse(spark, wh).bronze_plays().count() == expected


def test_merging_days_in_any_order_gives_the_same_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "landing")
    days = _landing(spark, sf0001, root)
    forward, backward = str(tmp_path / "fw"), str(tmp_path / "bw")
    for day in days[:12]:
        daily.upsert_bronze_plays(spark, root, forward, day)
    for day in reversed(days[:12]):
        daily.upsert_bronze_plays(spark, root, backward, day)
    daily.upsert_bronze_plays(spark, root, backward, days[5])
    a = _rows(Warehouse(spark, forward).merged_plays())
    b = _rows(Warehouse(spark, backward).merged_plays())
    assert a == b
    plays = Tables(spark, sf0001).plays().where(F.to_date("arrived_at") <= F.lit(days[11]))
    from earshot.operators.staging import dedup_plays

    assert len(a) == dedup_plays(plays).count()


def test_backfill_leaves_marts_equal_to_a_full_rebuild(spark, sf0001, tmp_path):
    root, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    days = _landing(spark, sf0001, root)
    t = Tables(spark, sf0001)
    report = daily.backfill_arrival_days(spark, root, t.weather_responses(), t.weather_codes(), wh, "dag",
                                         days_per_pass=40)
    rows = {r.arrival_date: r for r in report.collect()}
    assert sorted(rows) == days
    assert sum(r.plays_loaded for r in rows.values()) == t.plays().count()
    full = Layers(spark, sf0001).marts()
    store = Warehouse(spark, wh)
    for name, df in full.items():
        stored = spark.read.parquet(store.path(f"gold/{name}"))
        assert _rows(stored.select(*df.columns)) == _rows(df), name
    log = store.run_log().collect()
    assert len(log) == len(days)
    again = daily.backfill_arrival_days(spark, root, t.weather_responses(), t.weather_codes(), wh, "dag")
    assert _rows(again) == _rows(report)
    assert store.run_log().count() == len(days)


def test_daily_refresh_logs_and_skips_empty_days(spark, sf0001, tmp_path):
    root, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    days = _landing(spark, sf0001, root)
    t = Tables(spark, sf0001)
    row = daily.daily_listening_refresh(spark, root, t.weather_responses(), t.weather_codes(), wh, days[0],
                                        "dag", "run-1").first()
    assert row.status in ("success", "failure")
    if row.status == "success":
        assert row.row_counts.startswith('{"plays_by_artist": ')
    else:
        assert (row.task_failed, row.row_counts) == ("quality_checks", "{}")
    store = Warehouse(spark, wh)
    before = (store.bronze_plays().count(), store.bronze_weather().count(), store.run_log().count())
    daily.daily_listening_refresh(spark, root, t.weather_responses(), t.weather_codes(), wh, dt.date(1999, 1, 1),
                                  "dag", "run-2")
    assert (store.bronze_plays().count(), store.bronze_weather().count(), store.run_log().count()) == before
    log = daily.append_run_log(spark, Layers(spark, sf0001).marts(), wh, "dag", "run-3", "load_weather")
    last = log.where("run_id = 'run-3'").first()
    assert (last.status, last.task_failed, last.row_counts) == ("failure", "load_weather", "{}")


def test_load_table_modes(spark, tmp_path):
    import pytest

    from earshot.sources.warehouse import MissingRequiredValues, load_table

    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert load_table(rows, path, ["k"], "append")
    assert not load_table(rows.limit(0), path, ["k"], "truncate")
    assert spark.read.parquet(path).count() == 2
    assert load_table(rows.limit(1), path, ["k"], "truncate")
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(MissingRequiredValues):
        load_table(spark.createDataFrame([(None, "c")], "k int, v string"), path, ["k"], "append")


def test_a_rebuild_deduplicates_once_for_fact_and_checks(spark, tmp_path, monkeypatch):
    from earshot.operators import quality
    from earshot.sources.tables import DECLARED
    from earshot.sources.warehouse import BRONZE_PLAYS

    at = dt.datetime(2025, 10, 1, 12)
    play = {"id": "a", "track_id": "1", "track_name": "t", "artist_name": "b", "duration_ms": 1000, "played_at": at, "arrived_at": at,
            "source": "ios", "arrival_date": at.date()}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.ensure_tables()
    wh.replace_plays_days(spark.createDataFrame([play, play, {**play, "id": "b"}], BRONZE_PLAYS))
    seen, suite = [], quality.quality_suite

    def checked(staged, *others):
        seen.append((staged, staged.storageLevel.useMemory))
        return suite(staged, *others)

    monkeypatch.setattr(quality, "quality_suite", checked)
    _, checks = daily.rebuild(wh, spark.createDataFrame([], DECLARED["weather_codes"]))
    [(staged, kept)] = seen
    assert kept and not staged.storageLevel.useMemory
    assert checks.count() == 24 and checks.where("not passed").isEmpty()
    assert spark.table("enriched_plays").count() == 2
