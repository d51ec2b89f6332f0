"""Validation and landing of posted play payloads.

Bodies are parsed once into Spark's VARIANT type. Each field's JSON type is
read with ``schema_of_variant`` before its value is taken, so a number is
never silently read as a string or a fraction as an integer. Every check is
a column expression; the whole job is one map-only pass over the payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.release_dates import INTEGER_TYPES, normalize_release_date

STRING_FIELDS = ["id", "track_id", "track_name", "artist_name", "album_name"]
ALL_FIELDS = STRING_FIELDS + ["duration_ms", "played_at", "release_date", "latitude", "longitude"]
COORDINATE_RANGES = {"latitude": 90.0, "longitude": 180.0}

# An ISO-8601 date-time: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional zone ('Z' or an offset). Naive means UTC.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
# Latest instant that epoch seconds may name (end of year 9999).
MAX_EPOCH_SECONDS = 253402300799

LANDED_COLUMNS = [
    "payload_id", "id", "track_id", "track_name", "artist_name", "album_name", "duration_ms", "played_at",
    "release_date", "latitude", "longitude", "source", "arrived_at",
]


def _get(field: str, target: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{field}', '{target}')")


def _is_number(t: Column) -> Column:
    return t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed body ``_v``, ``_object`` and each field's JSON type ``_t_<field>`` (NULL when absent)."""
    # Of a repeated key the last value counts, as in other JSON readers.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = payloads.withColumn("_v", F.expr("try_parse_json(body)"))
    # The parser ignores what follows the first value; in a list it cannot. A single value leaves
    # the closing mark in the second place, and nothing in a third.
    alone = F.expr("""try_variant_get(try_parse_json('[' || body || ',"end"]'), '$[1]', 'string') = 'end'
                      AND try_variant_get(try_parse_json('[' || body || ',"end"]'), '$[2]', 'variant') IS NULL""")
    parsed = parsed.withColumn(
        "_object", F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT<") & alone, F.lit(False))
    )
    return parsed.select(
        "*",
        *[
            F.when(F.col("_object"), F.expr(f"schema_of_variant(variant_get(_v, '$.{f}'))")).alias(f"_t_{f}")
            for f in ALL_FIELDS
        ],
    )


def _duration() -> Column:
    t = F.col("_t_duration_ms")
    as_text = _get("duration_ms", "string")
    as_double = _get("duration_ms", "double")
    json_text = F.expr("to_json(variant_get(_v, '$.duration_ms'))")
    return (
        F.when(t.isin(INTEGER_TYPES), _get("duration_ms", "bigint"))
        .when(t.startswith("DECIMAL") & json_text.rlike(r"^-?[0-9]+(\.0+)?$"),
              F.expr("try_cast(regexp_extract(to_json(variant_get(_v, '$.duration_ms')), '^(-?[0-9]+)', 1) AS BIGINT)"))
        .when((t == "DOUBLE") & (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.0e18)),
              as_double.cast("bigint"))
        .when((t == "STRING") & as_text.rlike(r"^[0-9]+\z"), F.expr("try_cast(try_variant_get(_v, '$.duration_ms', 'string') AS BIGINT)"))
    )


def _played_at() -> Column:
    t = F.col("_t_played_at")
    text = _get("played_at", "string")
    seconds = _get("played_at", "decimal(38,6)")
    return (
        F.when((t == "STRING") & text.rlike(ISO_DATETIME), F.expr("try_cast(try_variant_get(_v, '$.played_at', 'string') AS TIMESTAMP)"))
        .when(_is_number(t) & (F.abs(seconds) <= F.lit(MAX_EPOCH_SECONDS)), F.timestamp_seconds(seconds))
    )


def _coordinate(field: str) -> Column:
    return F.when(_is_number(F.col(f"_t_{field}")), _get(field, "double"))


def _release() -> Column:
    t = F.col("_t_release_date")
    # A parsed decimal forgets its zeros: 2001.0 would read 2001.
    decimal = ~t.isin(INTEGER_TYPES) & ~t.isin("BOOLEAN", "VOID")
    text = (F.when(t == "STRING", _get("release_date", "string")).when(decimal, F.get_json_object("body", "$.release_date"))
            .otherwise(F.expr("to_json(variant_get(_v, '$.release_date'))")))
    return normalize_release_date(t, text, _get("release_date", "bigint"))


def with_checks(payloads: DataFrame) -> DataFrame:
    """Parsed payloads with typed field values (``_f_<field>``) and the sorted list of ``errors``."""
    p = parse_payloads(payloads)
    p = p.select(
        "*",
        *[F.when(F.col(f"_t_{f}") == "STRING", _get(f, "string")).alias(f"_f_{f}") for f in STRING_FIELDS],
        _duration().alias("_f_duration_ms"),
        _played_at().alias("_f_played_at"),
        _release().alias("_release"),
        *[_coordinate(f).alias(f"_f_{f}") for f in COORDINATE_RANGES],
    )
    codes = []
    for f in STRING_FIELDS:
        t = F.col(f"_t_{f}")
        codes.append(F.when(t.isNull() | (t == "VOID"), F.lit(f"missing:{f}")))
        codes.append(F.when(t.isNotNull() & (t != "VOID") & (t != "STRING"), F.lit(f"type:{f}")))
    td = F.col("_t_duration_ms")
    codes.append(F.when(td.isNull(), F.lit("missing:duration_ms")))
    codes.append(F.when(td.isNotNull() & F.col("_f_duration_ms").isNull(), F.lit("type:duration_ms")))
    codes.append(F.when(F.col("_f_duration_ms") < 0, F.lit("range:duration_ms")))
    tp = F.col("_t_played_at")
    codes.append(F.when(tp.isNull(), F.lit("missing:played_at")))
    codes.append(F.when(tp.isNotNull() & F.col("_f_played_at").isNull(), F.lit("type:played_at")))
    codes.append(F.when(F.col("_t_release_date").isNotNull() & ~F.col("_release.valid"), F.lit("type:release_date")))
    for f, bound in COORDINATE_RANGES.items():
        t = F.col(f"_t_{f}")
        value = F.col(f"_f_{f}")
        codes.append(F.when(t.isNotNull() & (t != "VOID") & ~_is_number(t), F.lit(f"type:{f}")))
        codes.append(F.when(value.isNotNull() & ((value < -bound) | (value > bound) | F.isnan(value)), F.lit(f"range:{f}")))
    errors = F.when(~F.col("_object"), F.array(F.lit("not_object"))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))
    )
    # spark_partition_id() >= 0 always holds. It only marks the column as
    # nondeterministic, which stops the optimizer from copying the checks (and
    # the JSON parse inside them) into every filter or grouping that uses the
    # result; the checks are then evaluated once per row in one generated
    # projection.
    errors = F.when(F.spark_partition_id() >= 0, errors)
    return p.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)


def validate_play_payloads(payloads: DataFrame) -> DataFrame:
    """payload_id, accepted and the sorted distinct error codes of every payload."""
    return with_checks(payloads).select("payload_id", "accepted", "errors")


def normalize_release_dates(payloads: DataFrame) -> DataFrame:
    """Release dates of object bodies that carry the key: raw text, date and whether it is valid."""
    checked = with_checks(payloads)
    return checked.where(F.col("_object") & F.col("_t_release_date").isNotNull()).select(
        "payload_id", F.col("_release.raw").alias("raw"), F.col("_release.release_date").alias("release_date"),
        F.col("_release.valid").alias("valid"),
    )


def landed_plays(checked: DataFrame) -> DataFrame:
    """Typed plays of accepted payloads; the source is the route they were posted to."""
    return checked.where(F.col("accepted")).select(
        "payload_id",
        *[F.col(f"_f_{f}").alias(f) for f in STRING_FIELDS],
        F.col("_f_duration_ms").alias("duration_ms"),
        F.col("_f_played_at").alias("played_at"),
        F.col("_release.release_date").alias("release_date"),
        F.col("_f_latitude").alias("latitude"),
        F.col("_f_longitude").alias("longitude"),
        F.col("route").alias("source"),
        F.col("received_at").alias("arrived_at"),
    )


def quarantined_payloads(checked: DataFrame) -> DataFrame:
    """Rejected payloads with their reasons."""
    return checked.where(~F.col("accepted")).select("payload_id", "route", "received_at", "body", "errors")


def land_play_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed plays, quarantine) of a batch of payloads; together they hold every payload once."""
    checked = with_checks(payloads)
    return landed_plays(checked), quarantined_payloads(checked)


def payload_rejection_summary(payloads: DataFrame) -> DataFrame:
    """Rejected payloads per UTC day, route and error code.

    Payloads are first counted per (day, route, list of codes): there are
    few distinct lists, so this pre-aggregation shrinks the data before the
    codes are exploded. Accepted payloads have an empty list and vanish in
    the explode.
    """
    per_list = with_checks(payloads).groupBy(
        F.to_date("received_at").alias("received_date"), "route", "errors"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_list.select("received_date", "route", F.explode("errors").alias("error"), "_n")
        .groupBy("received_date", "route", "error")
        .agg(F.sum("_n").cast("bigint").alias("payloads"))
    )
