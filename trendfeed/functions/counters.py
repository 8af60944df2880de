"""Lenient casting of counter text to 64-bit integers.

The stored counters follow a non-failing cast: blanks around the text are ignored, an
optional sign and digits are read, and a fraction is truncated toward zero
('12.7' gives 12, '-12.7' gives -12, '.5' gives 0). Empty text, thousands separators,
exponents, hex and values outside the signed 64-bit range give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"
_SIGN = r"^\s*([+-]?)"
_INTEGER_DIGITS = r"^\s*[+-]?(\d*)"


def lenient_long(text: Column) -> Column:
    """BIGINT value of counter text by the rules above; NULL stays NULL."""
    whole = F.concat(
        F.regexp_extract(text, _SIGN, 1),
        F.lit("0"),
        F.regexp_extract(text, _INTEGER_DIGITS, 1),
    )
    return F.when(text.rlike(_NUMBER), whole.try_cast("bigint"))


def counter_class(readable: Column, text: Column) -> Column:
    """Quality class of one counter: unreadable, missing, valid or invalid."""
    return (
        F.when(~readable, F.lit("unreadable"))
        .when(text.isNull(), F.lit("missing"))
        .when(lenient_long(text).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
