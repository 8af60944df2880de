"""Reading message bytes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_text(value: Column) -> Column:
    """UTF-8 text of a message value.

    Each invalid byte sequence becomes U+FFFD, so decoding never fails, and a NULL value
    stays NULL. ``cast`` alone would keep the invalid bytes inside the string.
    """
    return F.make_valid_utf8(value.cast("string"))
