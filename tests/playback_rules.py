"""A plain-Python statement of the play-detection rules, one listener timeline at a time."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

ORDER = ["observed_at", "status", "track_id", "is_song", "logging_enabled", "track_name", "artist_name",
         "album_name", "duration_s", "release_date"]


def _key(r):
    # Ascending with NULL first, the order Spark uses for ties in time.
    return tuple((v is not None, v) if not isinstance(v, bool) else (True, int(v)) for v in (r[c] for c in ORDER))


def _us(t: dt.datetime) -> int:
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def runs(rows, share=0.75):
    """Per listener: list of runs (first sample, banked_us, committed_at or None)."""
    kept = {tuple(sorted(r.items())) for r in rows if r["is_song"] is not False}
    by_listener = defaultdict(list)
    for t in kept:
        r = dict(t)
        by_listener[r["listener_id"]].append(r)
    out = {}
    for lid, samples in by_listener.items():
        samples.sort(key=_key)
        result, current = [], None
        for i, s in enumerate(samples):
            nxt = samples[i + 1]["observed_at"] if i + 1 < len(samples) else None
            brk = s["track_id"] is None or not s["logging_enabled"]
            if brk:
                current = None
                continue
            if current is None or current["first"]["track_id"] != s["track_id"]:
                current = {"first": s, "banked": 0, "committed": None, "running": False}
                result.append(current)
            if s["status"] == "playing":
                current["running"] = True
            elif s["status"] in ("paused", "stopped"):
                current["running"] = False
            if not current["running"]:
                continue
            d = current["first"]["duration_s"]
            add = _us(nxt) - _us(s["observed_at"]) if nxt is not None else 0
            if current["committed"] is None:
                if d is None or d <= 0:
                    current["committed"] = s["observed_at"]
                elif current["banked"] + add >= d * share * 1_000_000:
                    need = round(d * share * 1_000_000 - current["banked"])
                    current["committed"] = s["observed_at"] + dt.timedelta(microseconds=need)
            current["banked"] += add
        out[lid] = result
    return out


def qualified(rows, share=0.75):
    plays = []
    for lid, rs in runs(rows, share).items():
        for r in rs:
            if r["committed"] is not None:
                f = r["first"]
                plays.append((lid, f["observed_at"], r["committed"], f["track_id"], f["track_name"], f["artist_name"],
                              f["album_name"], f["duration_s"], f["release_date"]))
    return plays


def last_fix(plays, fixes, bound=500.0):
    """For each (listener, first_seen, committed): the chosen fix (lat, lon, fixed_at, accuracy) or Nones."""
    by_listener = defaultdict(list)
    for f in fixes:
        if f["accuracy_m"] < bound:
            by_listener[f["listener_id"]].append(f)
    out = {}
    for lid, first_seen, committed, *_ in plays:
        cands = [f for f in by_listener[lid] if f["fixed_at"] <= committed]
        if not cands:
            out[(lid, first_seen)] = (None, None, None, None)
            continue
        latest = max(f["fixed_at"] for f in cands)
        best = min((f for f in cands if f["fixed_at"] == latest),
                   key=lambda f: (f["accuracy_m"], f["latitude"], f["longitude"]))
        out[(lid, first_seen)] = (best["latitude"], best["longitude"], best["fixed_at"], best["accuracy_m"])
    return out
