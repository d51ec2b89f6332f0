"""A plain-Python statement of the payload rules, row by row, to check the Spark job against."""

from __future__ import annotations

import datetime as dt
import json
import re

STRING_FIELDS = ["id", "track_id", "track_name", "artist_name", "album_name"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$")
ABSENT = object()


def release_date(value):
    """(raw, date, valid) of a posted release_date value."""
    if value is None:
        return None, None, True
    raw = value if isinstance(value, str) else json.dumps(value)
    day = None
    if isinstance(value, bool):
        day = None
    elif isinstance(value, int):
        day = dt.date(value, 1, 1) if 1 <= value <= 9999 else None
    elif isinstance(value, str):
        m = re.fullmatch(r"(\d{4})", value)
        m2 = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", value)
        m3 = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T00:00:00(\.0+)?(Z|\+00:00)?", value)
        try:
            if m:
                day = dt.date(int(m.group(1)), 1, 1)
            elif m2 or m3:
                g = (m2 or m3).groups()
                day = dt.date(int(g[0]), int(g[1]), int(g[2]))
        except ValueError:
            day = None
    return raw, day, day is not None


def played_at(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(value * 1_000_000))
    if isinstance(value, str):
        m = ISO.fullmatch(value)
        if not m:
            return None
        y, mo, d, h, mi, s, frac, zone = m.groups()
        try:
            t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0),
                            int(((frac or ".0")[1:] + "000000")[:6]))
        except ValueError:
            return None
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            digits = zone[1:].replace(":", "")
            t -= sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
        return t
    return None


def duration(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value == int(value) else None
    if isinstance(value, str) and re.fullmatch(r"[0-9]+", value):
        return int(value)
    return None


def check(body: str):
    """(accepted, errors, fields) of one body."""
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return False, ["not_object"], None
    if not isinstance(obj, dict):
        return False, ["not_object"], None
    errors, fields = set(), {}
    for f in STRING_FIELDS:
        v = obj.get(f, ABSENT)
        if v is ABSENT or v is None:
            errors.add(f"missing:{f}")
        elif not isinstance(v, str):
            errors.add(f"type:{f}")
        fields[f] = v if isinstance(v, str) else None
    v = obj.get("duration_ms", ABSENT)
    if v is ABSENT:
        errors.add("missing:duration_ms")
        fields["duration_ms"] = None
    else:
        d = duration(v)
        if d is None:
            errors.add("type:duration_ms")
        elif d < 0:
            errors.add("range:duration_ms")
        fields["duration_ms"] = d
    v = obj.get("played_at", ABSENT)
    if v is ABSENT:
        errors.add("missing:played_at")
        fields["played_at"] = None
    else:
        t = played_at(v)
        if t is None:
            errors.add("type:played_at")
        fields["played_at"] = t
    if "release_date" in obj:
        raw, day, valid = release_date(obj["release_date"])
        if not valid:
            errors.add("type:release_date")
        fields["release_date"] = day
    else:
        fields["release_date"] = None
    for f, bound in (("latitude", 90), ("longitude", 180)):
        v = obj.get(f)
        if v is None:
            fields[f] = None
        elif isinstance(v, bool) or not isinstance(v, (int, float)):
            errors.add(f"type:{f}")
            fields[f] = None
        else:
            if not -bound <= v <= bound:
                errors.add(f"range:{f}")
            fields[f] = float(v)
    return not errors, sorted(errors), fields
