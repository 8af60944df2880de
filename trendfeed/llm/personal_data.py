"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass finds every anchor: at-signs, plus signs before a digit, digits joined
by a dot, blank or hyphen, ``://`` and words like IBAN. At each anchor a parser for that
kind of data walks to the left as far as its characters reach, reads one candidate from
there and validates it. Text without anchors is never looked at twice.

Kinds, in the order of the result:

- ``email``: an address with a dotted domain;
- ``ip``: four numbers of at most 255;
- ``card``: 13 to 19 digits with a right Luhn digit, single blanks or hyphens between them;
- ``phone``: an international number of 9 to 15 digits;
- ``login``: a web address that names a user before its host;
- ``account``: the identifier that follows a cue such as ``IBAN``, ``SSN`` or ``account no.``,
  in upper or lower case;
- ``secret``: the value that a text sets a name such as ``token`` or ``api_key`` to, like
  ``token = "..."``, if it has 16 characters or more, digits and letters among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trendfeed.llm.words import sliced

KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
CUES = ("iban", "ssn", "social security", "passport", "account", "acct")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey", "access_key")

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^\s/?#@:]+(:[^\s/?#@]*)?@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"(?: ?(?i:no\.?|number|nr\.?|#))?[ :=#]{1,3}([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
_SECRET = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?([A-Za-z0-9+/_.=-]{16,})""")

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = str.maketrans(_LETTERS[26:], _LETTERS[:26])
# Characters that a candidate may have to the left of its anchor.
_LEFT = {
    "email": frozenset(_LETTERS + _DIGITS + "._%+-"),
    "ip": frozenset(_DIGITS),
    "login": frozenset(_LETTERS + _DIGITS + "+.-"),
}


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, in lower case; each value is the anchor's kind and length."""
    found = ahocorasick.Automaton()
    patterns: dict[str, list[str]] = {"email": ["@"], "login": ["://"], "phone": [f"+{d}" for d in _DIGITS]}
    patterns["ip"] = [f"{a}.{b}" for a in _DIGITS for b in _DIGITS]
    patterns["card"] = [f"{a}{gap}{b}" for a in _DIGITS for b in _DIGITS for gap in ("", " ", "-")]
    patterns["account"], patterns["secret"] = list(CUES), list(SECRET_CUES)
    for kind, words in patterns.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(number: str) -> bool:
    """Whether the last of the digits is their right Luhn check digit."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    count = sum(c in _DIGITS for c in value)
    if kind == "card":
        return 13 <= count <= 19 and luhn(value)
    if kind == "phone":
        return 9 <= count <= 15
    if kind == "account":
        return count >= 4 and not value.isalpha()
    if kind == "secret":
        return 0 < count < len(value) and any(c.isalpha() for c in value)
    return True


_PARSERS = {"email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE, "login": _LOGIN, "account": _ACCOUNT, "secret": _SECRET}


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in characters, by kind and start; spans of a kind don't overlap.

    A candidate that fails its validation is passed over as a whole.
    """
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters become two, which would move the positions
        lowered = text.translate(_LOWER)
    for last, (kind, length) in automaton.iter(lowered):
        start = last + 1 - length
        if start < done[kind]:
            continue
        after_cue = kind in ("account", "secret")
        if after_cue:
            match = _PARSERS[kind].match(text, last + 1)
        else:
            left = _LEFT.get(kind, ())
            while start > done[kind] and text[start - 1] in left:
                start -= 1
            match = _PARSERS[kind].match(text, start)
        if match:
            start, end = match.span(1 if after_cue else 0)
            done[kind] = end
            if _valid(kind, text[start:end]):
                found[kind].append((kind, start, end))
    return [span for kind in KINDS for span in found[kind]]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in every text, as an array of
    (kind, start, end), by kind and start.

    Positions count characters from 0, the end is exclusive. A null or empty text has none.
    Repeated rows are each searched; other columns are ignored.
    """
    span = T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
    schema = T.StructType([documents.schema["doc_id"], T.StructField("spans", T.ArrayType(span))])
    arrow_span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in sliced(batches):
            found = [
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans(text or "", automaton)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(arrow_span))], names=schema.names
            )

    return documents.select("doc_id", "text").mapInArrow(search, schema)
