"""Raw-zone object keys of landed plays.

A key files a play by its arrival time and source:
``bronze/plays/dt=<yyyy-MM-dd>/<source>/hr=<HH>/min=<mm>/plays_<yyyyMMddTHHmmssZ>.json``.
Seconds are the finest unit, so two plays of one source arriving in the
same second share a key; the landing writer therefore uses unique file
names and keeps this key only as a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASET = "plays"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def raw_object_key(arrived_at: Column | str, source: Column | str, dataset: str = DATASET,
                   ext: str = "json", include_minute: bool = True, default_source: str = "ios") -> Column:
    ts = _c(arrived_at)
    src = F.coalesce(_c(source), F.lit(default_source))
    extension = ext.lower().lstrip(".")
    parts = [
        F.lit(f"bronze/{dataset}"),
        F.concat(F.lit("dt="), F.date_format(ts, "yyyy-MM-dd")),
        src,
        F.concat(F.lit("hr="), F.date_format(ts, "HH")),
    ]
    if include_minute:
        parts.append(F.concat(F.lit("min="), F.date_format(ts, "mm")))
    parts.append(F.concat(F.lit(f"{dataset}_"), F.date_format(ts, "yyyyMMdd'T'HHmmss'Z'"), F.lit(f".{extension}")))
    return F.concat_ws("/", *parts)


def parse_raw_object_key(key: Column | str) -> Column:
    """Arrival time (to the second) encoded in a raw object key's file name."""
    stamp = F.regexp_extract(_c(key), r"_(\d{8}T\d{6})Z\.[^/.]+$", 1)
    return F.to_timestamp(stamp, "yyyyMMdd'T'HHmmss")
