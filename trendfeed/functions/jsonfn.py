"""JSON parsing of items and chart responses.

Spark's ``from_json`` is permissive and keeps partial results: a leaf of the wrong type
becomes NULL while the other leaves parse, which is the behaviour the ingest wants. Truncated
text must count as unparseable, though. Parsing therefore adds a corrupt-record column, and
only rows flagged there pay for a second, validating pass.

A message is read as the object that it starts with, whatever follows. A response body, and a
message under audit, must be exactly one object (:func:`is_json_object`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, VariantType

from trendfeed.schemas import ITEM_SCHEMA

_CORRUPT = "_corrupt_record"
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

_RESPONSE_PARSE_SCHEMA = StructType(
    [StructField("items", ArrayType(StringType())), StructField(_CORRUPT, StringType())]
)


# Whitespace JSON allows around a value.
_JSON_BLANKS = " \t\r\n"


def _ends_as_object(text: Column) -> Column:
    # Trimming goes through the whole text, so only one that ends otherwise is trimmed.
    return text.endswith("}") | F.rtrim(text, F.lit(_JSON_BLANKS)).endswith("}")


def _begins_as_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(_JSON_BLANKS)).startswith("{")


def _stands_alone(text: Column) -> Column:
    """True when nothing follows the text's first JSON value. JSON readers stop after one
    complete value, so '{"id":"a"} x' reads as an object; inside an array and inside an
    object, whatever follows is a syntax error or a second entry."""
    as_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_value = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))))
    return F.coalesce((as_element == 1) & (as_value == 1), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object, false otherwise (NULL for NULL)."""
    return _begins_as_object(text) & _ends_as_object(text) & _stands_alone(text)


def object_keys(text: Column) -> Column:
    """The keys of a JSON object, NULL for any other text. Text that begins otherwise isn't
    given to the parser, whose errors cost far more than its reading."""
    return F.when(_begins_as_object(text), F.json_object_keys(text))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _permissive(text: Column, schema: StructType) -> Column:
    # A corrupt flag comes from either a syntax error (drop everything) or a leaf of the
    # wrong type (keep the partial result); only flagged rows are validated in full.
    def checked(parsed: Column) -> Column:
        valid = F.when(parsed[_CORRUPT].isNull(), _stands_alone(text)).otherwise(is_json_object(text))
        return F.when(_ends_as_object(text) & valid, parsed.dropFields(_CORRUPT))

    return _once(F.from_json(text, schema, _PERMISSIVE), checked)


def parse_item(text: Column) -> Column:
    """Parse item JSON text against the fixed item schema.

    Keys are case-sensitive and other keys are ignored. A number or boolean leaf is kept
    as its JSON text. A snippet or statistics value that is not an object gives NULL
    leaves there while the rest parses. Text that follows a complete object is ignored.
    NULL, non-object and unparseable text (truncated text included) give a NULL struct,
    hence NULL in every leaf.
    """
    return _first_object(text, ITEM_SCHEMA)


def _first_object(text: Column, schema: StructType) -> Column:
    def checked(parsed: Column) -> Column:
        # The flag means a syntax error or only a leaf of another type; few rows have it.
        whole = parsed[_CORRUPT].isNull() | F.json_object_keys(text).isNotNull()
        return F.when(whole, parsed.dropFields(_CORRUPT))

    flagged = StructType([*schema.fields, StructField(_CORRUPT, StringType())])
    return _once(F.from_json(text, flagged, _PERMISSIVE), checked)


def parse_response(body: Column) -> Column:
    """A response body parsed to a struct with one field, ``items``: the array's elements,
    each as its JSON text.

    The struct is NULL exactly when the body is not one complete JSON object, so the
    validity of a large body is learnt from the same parse that reads its items. A JSON null
    element stays a NULL element, and a string element keeps its quotes.
    """

    def quoted(parsed: Column) -> Column:
        # The parser gives a string element without its quotes, so a body that may hold one
        # is read again with the elements' types.
        items = parsed["items"]
        typed = F.from_json(body, _TYPED_RESPONSE_SCHEMA)["items"]
        is_string = F.transform(typed, lambda x: F.schema_of_variant(x) == "STRING")
        again = F.transform(items, lambda x, i: F.when(F.get(is_string, i), F.to_json(F.get(typed, i))).otherwise(x))
        suspect = F.exists(items, lambda x: ~x.startswith("{")) | body.contains('"{')
        return F.when(suspect, parsed.withField("items", again)).otherwise(parsed)

    return _once(_permissive(body, _RESPONSE_PARSE_SCHEMA), quoted)


def response_items(body: Column) -> Column:
    """The ``items`` array of a response body, one JSON text per element (see
    :func:`parse_response`).

    NULL when the body does not parse, is not an object, or its ``items`` is absent,
    JSON null or not an array.
    """
    return parse_response(body)["items"]


_TYPED_RESPONSE_SCHEMA = StructType([StructField("items", ArrayType(VariantType()))])


def response_item_structs(body: Column, schema: StructType = ITEM_SCHEMA) -> Column:
    """The ``items`` of a response body, each element parsed against an item schema.

    A clean body is parsed in one pass straight into structs. A body flagged by the
    parser (a syntax error, or an element or leaf of an unexpected type, which would
    null the whole array) takes the element-by-element path instead, so every element
    gets the same permissive treatment as a single item: a JSON null element stays
    NULL, and a non-object element gives a NULL struct.
    """
    per_element = F.transform(response_items(body), lambda item: _first_object(item, schema))
    flagged = StructType([StructField("items", ArrayType(schema)), StructField(_CORRUPT, StringType())])

    def checked(nested: Column) -> Column:
        clean = nested[_CORRUPT].isNull() & _ends_as_object(body) & _stands_alone(body)
        return F.when(clean, nested["items"]).otherwise(per_element)

    return _once(F.from_json(body, flagged, _PERMISSIVE), checked)


def top_level_values(text: Column) -> Column:
    """Map from each top-level key of a JSON object to its value as JSON text."""
    return F.from_json(text, MapType(StringType(), StringType()))


# A string value that may hold the text of an object: it starts with a brace or an escape.
_OBJECT_IN_STRING = r':\s*"\s*[{\\]'


def top_level_strings(text: Column) -> Column:
    """The keys of a JSON object whose value is a string that may read as an object. Only
    texts that can hold one are parsed again with the values' types."""
    typed = F.map_entries(F.from_json(text, MapType(StringType(), VariantType())))
    strings = F.filter(typed, lambda entry: F.schema_of_variant(entry["value"]) == "STRING")
    found = F.when(text.rlike(_OBJECT_IN_STRING), F.transform(strings, lambda entry: entry["key"]))
    return F.coalesce(found, F.array().cast("array<string>"))
