"""Release dates as posted: a year, a year string, a date or a midnight timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Accepted text forms: a bare year, a calendar date, and a date at exactly
# midnight UTC (optional fractional zeros, zone 'Z' or '+00:00'; none means UTC). \z is the very end: $ would let a final newline pass.
YEAR_TEXT = r"^[0-9]{4}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MIDNIGHT_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T00:00:00(\.0+)?(Z|\+00:00)?\z"


def _year_start(year: Column) -> Column:
    return F.when(year.between(1, 9999), F.make_date(year.cast("int"), F.lit(1), F.lit(1)))


def release_date_from_text(text: Column) -> Column:
    """Date of a release-date string, NULL when it is not one of the accepted forms."""
    return (
        F.when(text.rlike(YEAR_TEXT), _year_start(text.cast("int")))
        .when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(MIDNIGHT_TEXT), F.try_to_date(F.regexp_extract(text, MIDNIGHT_TEXT, 1), "yyyy-MM-dd"))
    )


def normalize_release_date(value_type: Column, text: Column, integer: Column) -> Column:
    """Struct(raw, release_date, valid) of one posted release_date value.

    ``value_type`` is the JSON type name of the value (``STRING``, ``BIGINT``,
    ``VOID`` for JSON null, ...), ``text`` its string value (for strings) or
    JSON text (otherwise), ``integer`` its value read as a bigint.
    JSON null is valid and gives NULL; a JSON integer y gives y-01-01; a
    string is read by :func:`release_date_from_text`; anything else is invalid.
    """
    is_null = value_type == "VOID"
    is_int = value_type.isin(INTEGER_TYPES)
    is_str = value_type == "STRING"
    date = F.when(is_int, _year_start(integer)).when(is_str, release_date_from_text(text))
    return F.struct(
        F.when(is_null, F.lit(None).cast("string")).otherwise(text).alias("raw"),
        date.alias("release_date"),
        (is_null | date.isNotNull()).alias("valid"),
    )
