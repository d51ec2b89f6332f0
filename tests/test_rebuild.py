"""A rebuild from payloads gives the enriched plays and marts of the accepted payloads, whatever their order."""

import pytest
from pyspark.sql import functions as F

from earshot.operators import payloads
from earshot.operators.oracle_sql import BY_QUERY
from earshot.plans import rebuild
from earshot.sources.builds import Builds
from earshot.sources.tables import Tables
from tests.compare import assert_same, normalized
from tests.test_listener_marts import as_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_tables_equal_their_statements(spark, which, request, tmp_path):
    t = Tables(spark, request.getfixturevalue(which))
    root = str(tmp_path / "built")
    enriched = rebuild.rebuild_from_payloads(spark, t.play_payloads(), t.weather_responses(), t.weather_codes(), root)
    landed, rejected = payloads.land_play_payloads(t.play_payloads())
    as_table(landed.drop("payload_id"), tmp_path, "plays")
    for name in ("weather_responses", "weather_codes"):
        as_table(t.read(name), tmp_path, name)
    assert assert_same(enriched, str(tmp_path), BY_QUERY["enrich_plays"], "enriched") > 0
    tables = Builds(spark, root).tables()
    for name in ("plays_by_artist", "plays_by_weather", "plays_by_location", "album_rotation"):
        assert_same(tables[name], str(tmp_path), BY_QUERY[name], name)
    assert tables["quarantine"].count() == rejected.count() and tables["checks"].count() == 24

    # Other order, and every body posted a second time, a day later.
    again = t.play_payloads().withColumns({"payload_id": -F.col("payload_id") - 1,
                                           "received_at": F.expr("received_at + interval 1 day")})
    mixed = t.play_payloads().unionByName(again).orderBy(F.xxhash64("payload_id"))
    second = rebuild.rebuild_from_payloads(spark, mixed, t.weather_responses(), t.weather_codes(), root)
    assert normalized(map(tuple, second.collect())) == normalized(map(tuple, enriched.collect()))
