"""Published results must hold what their job returns, and a new build must leave nothing of the one before."""

from earshot.plans import batch
from earshot.plans.publish import publish_table, with_snapshot


def test_marts_and_the_enriched_view_are_published(spark, sf0001):
    for job, name in ((batch.plays_by_weather, "mart_plays_by_weather"), (batch.album_rotation, "mart_new_album_rotation"),
                      (batch.enrich_plays, "silver_plays_enriched")):
        rows = job(spark, sf0001)
        assert rows.count() > 0
        assert rows.exceptAll(spark.table(name)).isEmpty() and spark.table(name).exceptAll(rows).isEmpty()


def test_a_new_build_replaces_the_whole_table(spark):
    publish_table(spark.range(5), "rebuilt")
    publish_table(spark.range(5, 7), "rebuilt")
    assert sorted(r.id for r in spark.table("rebuilt").collect()) == [5, 6]


def test_snapshots_are_readable_json(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("earshot.plans.publish.fresh_dir", lambda spark, label: str(tmp_path / label))
    rows = with_snapshot(spark.sql("select 1 as id, cast(null as string) as name union all select 2, 'x'"), "made")
    assert rows.count() == 2
    found = spark.read.json(str(tmp_path / "snapshot-made"))
    assert sorted((r.id, r.name) for r in found.collect()) == [(1, None), (2, "x")]
    assert "dt" in found.columns
