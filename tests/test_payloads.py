"""Payload validation, release-date reading and landing, checked row by row against plain Python."""

import json
import os

import pyarrow.parquet as pq
import pytest

from earshot.operators import payloads
from earshot.plans import batch
from tests.payload_rules import check, release_date


def _payloads(folder):
    return pq.read_table(os.path.join(folder, "play_payloads.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = {r["payload_id"]: check(r["body"])[:2] for r in _payloads(folder)}
    got = {r.payload_id: (r.accepted, list(r.errors)) for r in batch.validate_play_payloads(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_release_dates_match_rules(spark, which, request):
    import json

    folder = request.getfixturevalue(which)
    expected = {}
    for r in _payloads(folder):
        try:
            obj = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(obj, dict) and "release_date" in obj:
            expected[r["payload_id"]] = release_date(obj["release_date"])
    got = {r.payload_id: (r.raw, r.release_date, r.valid) for r in batch.normalize_release_dates(spark, folder).collect()}
    assert got == expected


def test_landing_keeps_every_payload_once(spark, odd):
    landed = batch.land_play_payloads(spark, odd)
    rows = {r.payload_id: r for r in landed.collect()}
    for p in _payloads(odd):
        accepted, _, fields = check(p["body"])
        if not accepted:
            assert p["payload_id"] not in rows
            continue
        got = rows[p["payload_id"]]
        assert got.source == p["route"]
        for k, v in fields.items():
            assert getattr(got, k) == v, (k, v, getattr(got, k))
    assert len(rows) == sum(1 for p in _payloads(odd) if check(p["body"])[0])


def test_edge_bodies(spark):
    # Bodies made up for the test: each targets one rule.
    base = {"id": "a", "track_id": "1", "track_name": "t", "artist_name": "x", "album_name": "",
            "duration_ms": 0, "played_at": "2025-12-05T08:15:40Z", "latitude": 90, "longitude": -180}
    import json

    cases = {
        1: json.dumps(base),
        2: json.dumps({**base, "duration_ms": -1}),
        3: json.dumps({**base, "duration_ms": 12.5}),
        4: json.dumps({**base, "latitude": 90.1}),
        5: json.dumps({k: v for k, v in base.items() if k != "id"}),
        6: json.dumps({**base, "album_name": None}),
        7: json.dumps({**base, "track_name": 5}),
        8: json.dumps({**base, "release_date": "2001-06"}),
        9: json.dumps({**base, "release_date": 2001, "latitude": None, "longitude": None}),
        10: json.dumps([base]),
        11: "",
        12: json.dumps({**base, "duration_ms": "212000", "played_at": 1759604619}),
    }
    df = spark.createDataFrame([(k, "ios", None, v) for k, v in cases.items()],
                               "payload_id bigint, route string, received_at timestamp, body string")
    from earshot.operators.payloads import validate_play_payloads

    got = {r.payload_id: list(r.errors) for r in validate_play_payloads(df).collect()}
    assert got == {k: check(v)[1] for k, v in cases.items()}
    assert got[1] == [] and got[9] == [] and got[12] == []
    assert got[2] == ["range:duration_ms"] and got[3] == ["type:duration_ms"]
    assert got[10] == ["not_object"] and got[11] == ["not_object"]


def test_bodies_at_the_edge_of_the_rules(spark):
    # Made-up bodies with the answer written by hand.
    def body(**changed):
        fields = {"id": "x", "track_id": "1", "track_name": "t", "artist_name": "a", "album_name": "", "duration_ms": 1000,
                  "played_at": "2025-10-15T10:00:00Z", **changed}
        return json.dumps(fields)

    cases = [(body(), []), (body() + " tail", ["not_object"]), (body() + body(), ["not_object"]), (body() + "] [{}", ["not_object"]), (body() + ',"end"', ["not_object"]),
             ('{"id": "first", ' + body()[1:], []), (body(duration_ms="1000\n"), ["type:duration_ms"]),
             (body(played_at="2025-10-15T10:00:00+05"), []), (body(release_date="2001\n"), ["type:release_date"]),
             (body(release_date="2001-07-09T00:00:00"), []), (body(release_date="2001-07-09T00:00:01"), ["type:release_date"])]
    rows = [(k, "ios", None, text) for k, (text, _) in enumerate(cases)]
    table = spark.createDataFrame(rows, "payload_id long, route string, received_at timestamp, body string")
    found = {r.payload_id: r.errors for r in payloads.validate_play_payloads(table).collect()}
    assert found == {k: errors for k, (_, errors) in enumerate(cases)}


def test_release_dates_show_their_json_text(spark):
    # Made-up bodies: numbers keep the zeros they were posted with.
    values = {"2001.0": (None, False), "2001": ("2001-01-01", True), "true": (None, False), "null": (None, True), "2001.5": (None, False)}
    rows = [(k, "ios", None, f'{{"release_date": {value}}}') for k, value in enumerate(values)]
    table = spark.createDataFrame(rows, "payload_id long, route string, received_at timestamp, body string")
    found = {r.payload_id: (r.raw, r.release_date and str(r.release_date), r.valid) for r in payloads.normalize_release_dates(table).collect()}
    assert found == {k: (None if value == "null" else value, *rest) for k, (value, rest) in enumerate(values.items())}
