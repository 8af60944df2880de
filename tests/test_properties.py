"""Property checks of the lenient column rules against plain-Python versions of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendfeed.functions import iso_instant, lenient_long, message_text

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_NUMBER = re.compile(r"[ \t\n\r\f\v]*([+-]?)(\d*)(?:\.(\d*))?[ \t\n\r\f\v]*")


def python_lenient_long(text):
    if text is None:
        return None
    match = _NUMBER.fullmatch(text)
    if not match or not (match.group(2) or match.group(3)):
        return None
    value = int(match.group(2) or "0")
    value = -value if match.group(1) == "-" else value
    return value if -(2**63) <= value < 2**63 else None


counter_text = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789+-.e,x\t", max_size=12),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.tuples(st.integers(min_value=-(10**6), max_value=10**6), st.integers(min_value=0, max_value=999)).map(
        lambda t: f" {t[0]}.{t[1]} "
    ),
)


@SETTINGS
@given(st.lists(counter_text, min_size=1, max_size=60))
def test_lenient_long_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_long(F.col("t"))).collect()]
    assert got == [python_lenient_long(t) for t in texts]


@SETTINGS
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=60))
def test_message_text_matches_python_decoding(spark, values):
    # Random bytes, many of them deliberately not valid UTF-8.
    df = spark.createDataFrame([(bytearray(v),) for v in values], "v binary")
    got = [r[0] for r in df.select(message_text(F.col("v"))).collect()]
    assert got == [v.decode("utf-8", errors="replace") for v in values]


def python_iso_instant(text):
    if text is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        try:
            return dt.datetime.fromisoformat(text)
        except ValueError:
            return None
    match = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})", text)
    if not match:
        return None
    fraction = (match.group(2) or ".0")[1:7].ljust(6, "0")
    zone = "+00:00" if match.group(3) == "Z" else match.group(3)
    try:
        local = dt.datetime.fromisoformat(f"{match.group(1)}.{fraction}{zone}")
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


iso_text = st.one_of(
    st.none(),
    st.builds(
        lambda d, t, frac, zone: f"{d.isoformat()}T{t.strftime('%H:%M:%S')}{frac}{zone}",
        st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)),
        st.times(),
        st.sampled_from(["", ".5", ".123", ".000", ".123456789"]),
        st.sampled_from(["Z", "+05:30", "-08:00", "+00:00", "", "+0530", " Z"]),
    ),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["unknown", "", "2024-02-30", "2024-13-01T00:00:00Z", " 2024-01-02", "2024-01-02 "]),
)


@SETTINGS
@given(st.lists(iso_text, min_size=1, max_size=60))
def test_iso_instant_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_instant(F.col("t"))).collect()]
    assert got == [python_iso_instant(t) for t in texts]
