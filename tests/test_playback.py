"""Play detection, skip rates and the as-of fix join against plain Python and hand-made timelines."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from earshot.plans import batch
from tests import playback_rules

OBS = ("listener_id bigint, observed_at timestamp, status string, is_song boolean, logging_enabled boolean, "
       "track_id string, track_name string, artist_name string, album_name string, duration_s double, release_date date")
T0 = dt.datetime(2026, 3, 21, 12, 0, 0)


def _obs(spark, samples):
    rows = []
    for t, status, track, *rest in samples:
        duration = rest[0] if rest else 200.0
        logging = rest[1] if len(rest) > 1 else True
        rows.append((1, T0 + dt.timedelta(seconds=t), status, None if track is None else True, logging,
                     track, None if track is None else f"name {track}", "artist", None, duration, None))
    return spark.createDataFrame(rows, OBS)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _table(folder, name):
    return [{k: _naive(v) for k, v in r.items()} for r in _rows(folder, name)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_qualified_plays_match_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = sorted(playback_rules.qualified(_table(folder, "player_observations")), key=repr)
    got = sorted((tuple(r) for r in batch.qualified_plays(spark, folder).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_skip_rates_match_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    per = playback_rules.runs(_table(folder, "player_observations"))
    expected = {}
    for lid, rs in per.items():
        if rs:
            plays = sum(1 for r in rs if r["committed"] is not None)
            expected[lid] = (len(rs), plays, len(rs) - plays, round(sum(r["banked"] for r in rs) / 1e6, 6))
    got = {r.listener_id: (r.runs, r.plays, r.skipped, round(r.banked_s, 6))
           for r in batch.listener_skip_rates(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_last_fix_matches_rules(spark, which, request):
    folder = request.getfixturevalue(which)
    plays = playback_rules.qualified(_table(folder, "player_observations"))
    expected = playback_rules.last_fix(plays, _table(folder, "location_fixes"))
    got = {(r.listener_id, r.first_seen_at): (r.latitude, r.longitude, r.fixed_at, r.accuracy_m)
           for r in batch.attach_last_fix(spark, folder).collect()}
    assert got == expected


def test_device_events_are_stable_and_shaped(spark, sf0001):
    a = {(r.listener_id, r.committed_at): r for r in batch.device_play_events(spark, sf0001).collect()}
    b = {(r.listener_id, r.committed_at): r for r in batch.device_play_events(spark, sf0001).collect()}
    assert a.keys() == b.keys() and all(a[k].id == b[k].id for k in a)
    assert len({r.id for r in a.values()}) == len(a)
    for r in a.values():
        assert r.played_at.microsecond == 0 and r.album_name is not None and r.source == "ios"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sessions_split_at_silences(spark, which, request):
    folder = request.getfixturevalue(which)
    plays = sorted(playback_rules.qualified(_table(folder, "player_observations")), key=lambda p: (p[0], p[1]))
    gap = dt.timedelta(minutes=30)
    expected, current = [], None
    for lid, first, committed, track, *rest in plays:
        duration = rest[3]
        if current is None or current["lid"] != lid or first >= current["edge"]:
            current = {"lid": lid, "start": first, "end": committed, "n": 0, "tracks": set(), "secs": 0.0,
                       "edge": first + gap, "has": False}
            expected.append(current)
        current["end"] = max(current["end"], committed)
        current["edge"] = max(current["edge"], first + gap)
        current["n"] += 1
        current["tracks"].add(track)
        if duration is not None:
            current["secs"] += duration
            current["has"] = True
    want = sorted((e["lid"], e["start"], e["end"], e["n"], len(e["tracks"])) for e in expected)
    got = sorted((r.listener_id, r.session_start, r.session_end, r.plays, r.distinct_tracks)
                 for r in batch.listening_sessions(spark, folder).collect())
    assert got == want
