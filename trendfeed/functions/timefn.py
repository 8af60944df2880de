"""Publication times and UTC calendar arithmetic.

Day and hour boundaries are computed from epoch seconds, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 forms accepted as publication times.
_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
_DATE = r"^\d{4}-\d{2}-\d{2}\z"

# Textual forms reported by the publication format audit.
_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
_UTC_FRACTION = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z\z"
_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}\z"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def iso_instant(text: Column) -> Column:
    """UTC instant named by an ISO 8601 text, or NULL.

    Accepts 'YYYY-MM-DDTHH:MM:SS' with an optional fraction and a 'Z' or numeric
    '+HH:MM' suffix (converted to UTC), or a bare 'YYYY-MM-DD' (midnight UTC). Anything
    else, impossible dates included, gives NULL and never an error.
    """
    return F.when(text.rlike(_DATE_TIME), text.try_cast("timestamp")).when(
        text.rlike(_DATE), F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp")
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(_SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast("int"))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_SECONDS_PER_HOUR * 1_000_000))
    return F.timestamp_seconds(hours * F.lit(_SECONDS_PER_HOUR))


def published_form(text: Column) -> Column:
    """Name of the textual form of a publication time: null, utc, utc_fraction,
    offset, date_only or other (blanks around a valid form count as other)."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(_UTC), F.lit("utc"))
        .when(text.rlike(_UTC_FRACTION), F.lit("utc_fraction"))
        .when(text.rlike(_OFFSET), F.lit("offset"))
        .when(text.rlike(_DATE), F.lit("date_only"))
        .otherwise(F.lit("other"))
    )
