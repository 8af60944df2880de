"""DuckDB expressions shared by the reference SQL of the jobs.

The reference SQL states, independently of Spark, what each job returns. It runs on
DuckDB over the same tables registered as views under their names, and the test suite
compares each job with it. These fragments mirror the ingest rules: lenient UTF-8
decoding, JSON leaves as text, the lenient counter cast and ISO 8601 instants.
"""

from __future__ import annotations

# Hex pairs of one well-formed UTF-8 sequence, and of a truncated prefix of one.
_UTF8_SEQUENCE = (
    "([0-7][0-9A-F]|[C-D][2-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])"
)
_UTF8_PREFIX = (
    "(E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F]([89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F]([89AB][0-9A-F])?|F48[0-9A-F]([89AB][0-9A-F])?)"
)


def utf8_text(value: str) -> str:
    """Text of a BLOB with each ill-formed sequence replaced by U+FFFD."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN try(decode({value})) IS NOT NULL THEN decode({value}) "
        f"ELSE decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({value}), "
        f"'{_UTF8_SEQUENCE}|{_UTF8_PREFIX}|..'), lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_SEQUENCE}') "
        f"THEN t ELSE 'EFBFBD' END), ''))) END"
    )


def is_object(text: str) -> str:
    """True when the text is one JSON object (a CASE, so invalid text is never
    handed to the other JSON functions)."""
    return f"CASE WHEN coalesce(json_valid({text}), false) THEN json_type({text}) = 'OBJECT' ELSE false END"


def items_type(body: str) -> str:
    """JSON type of a response body's items, NULL when the body is not an object."""
    return f"CASE WHEN {is_object(body)} THEN json_type({body}, '$.items') END"


def leaf(text: str, path: str) -> str:
    """A JSON leaf as text (numbers and booleans as their JSON text)."""
    return f"json_extract_string({text}, '{path}')"


def lenient_long(text: str) -> str:
    """The lenient counter cast: sign, digits, fraction truncated, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') THEN "
        f"TRY_CAST(regexp_extract({text}, '^\\s*([+-]?)', 1) || '0' || "
        f"regexp_extract({text}, '^\\s*[+-]?(\\d*)', 1) AS BIGINT) END"
    )


def iso_instant(text: str) -> str:
    """UTC instant (as a naive UTC TIMESTAMP) of ISO 8601 text, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, "
        f"'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})') "
        f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) "
        f"WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(TRY_CAST({text} AS DATE) AS TIMESTAMP) END"
    )


def utc_ts(column: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC TIMESTAMP."""
    return f"timezone('UTC', {column})"


# Messages with their position, timestamp, text and the item leaves (NULL when the
# text is not one JSON object).
PARSED_MESSAGES = f"""
parsed_messages AS (
  SELECT "partition", "offset", "timestamp", value, json_str,
         {is_object('json_str')} AS readable,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.id')} END AS video_id,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.snippet.title')} END AS title,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.snippet.channelTitle')} END AS channel_title,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.snippet.publishedAt')} END AS published_at,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.statistics.viewCount')} END AS view_count,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.statistics.likeCount')} END AS like_count,
         CASE WHEN {is_object('json_str')} THEN {leaf('json_str', '$.statistics.commentCount')} END AS comment_count
  FROM (SELECT *, {utf8_text('value')} AS json_str FROM trend_messages)
),
flat_messages AS (
  SELECT "partition", "offset", "timestamp", value, readable, video_id, title, channel_title, published_at,
         {lenient_long('view_count')} AS views,
         {lenient_long('like_count')} AS likes,
         {lenient_long('comment_count')} AS comments,
         view_count, like_count, comment_count
  FROM parsed_messages
)"""

OBSERVATION_LIST = "video_id, title, channel_title, published_at, views, likes, comments"

# Items of saved responses: one row per element of a well-formed items array.
RESPONSE_ITEMS = f"""
good_polls AS (
  SELECT * FROM chart_polls
  WHERE CASE WHEN status IS NOT NULL AND status < 400 THEN {items_type('body')} = 'ARRAY' ELSE false END
),
response_items AS (
  SELECT poll_id, {utc_ts('polled_at')} AS polled_at, chart, region_code, max_results,
         CAST(unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS INTEGER) AS pos,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item_json
  FROM good_polls
),
chart_items AS (
  SELECT poll_id, polled_at, chart, region_code, max_results, pos,
         CASE WHEN json_type(item_json) <> 'NULL' THEN item_json END AS item,
         {leaf('item_json', '$.id')} AS video_id,
         {leaf('item_json', '$.snippet.channelTitle')} AS channel_title,
         {leaf('item_json', '$.snippet.publishedAt')} AS published_at
  FROM response_items
)"""

RECENCY_ORDER = (
    "published_at DESC NULLS FIRST, video_id ASC NULLS LAST, views DESC NULLS LAST, likes DESC NULLS LAST, "
    "comments DESC NULLS LAST, title ASC NULLS LAST, channel_title ASC NULLS LAST"
)
