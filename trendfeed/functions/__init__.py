"""Column-level functions: message text, JSON parsing, counters and timestamps.

All of them are compositions of Spark's built-in expressions, so they run inside the
JVM and stay eligible for whole-stage code generation where Spark supports it.
"""

from trendfeed.functions.counters import lenient_long, counter_class
from trendfeed.functions.jsonfn import (
    is_json_object,
    parse_item,
    parse_response,
    response_item_structs,
    response_items,
    top_level_values,
)
from trendfeed.functions.text import message_text
from trendfeed.functions.timefn import (
    hour_start,
    iso_instant,
    published_form,
    utc_date,
)

__all__ = [
    "counter_class",
    "hour_start",
    "is_json_object",
    "iso_instant",
    "lenient_long",
    "message_text",
    "parse_item",
    "parse_response",
    "published_form",
    "response_item_structs",
    "response_items",
    "top_level_values",
    "utc_date",
]
