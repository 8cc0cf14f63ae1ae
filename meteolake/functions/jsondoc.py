"""Column expressions for strict JSON documents.

All work is done by Spark's JSON reader inside the JVM; nothing here runs
Python per row.

* ``strict_value_count`` tells whether a text is exactly one JSON value with
  nothing after it, which Spark's reader alone does not check.
* ``document_kind`` classifies a document as empty, malformed, object, array
  or scalar (``null`` included).
* ``last_wins_entries`` gives the entries of a parsed JSON object with a
  repeated key reduced to its last occurrence, as a JSON object means.
* ``typed_number`` turns a scalar text into a number, treating object and
  array values as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reader options that make Spark's JSON parsing follow RFC 8259: no single
# quotes, no NaN or Infinity, no comments, no unquoted names or control
# characters, no leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
}

# Strict parsing that raises on malformed input instead of returning NULL.
STRICT_JSON_FAILFAST = {**STRICT_JSON, "mode": "FAILFAST"}

# JSON's insignificant white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def json_trim(text: Column) -> Column:
    """Remove JSON white space around a text."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def is_single_strict_value(trimmed: Column) -> Column:
    """True when ``trimmed`` is exactly one strict JSON value.

    The text is parsed twice as the first element of an array: once closed
    right after it and once followed by another element. Spark's reader stops
    at the end of the first complete array, so text after the value either
    breaks a parse or changes an element count. Only a lone value gives one
    element and then two.
    """
    closed = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<string>", STRICT_JSON)
    extended = F.from_json(F.concat(F.lit("["), trimmed, F.lit(",0]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(closed) == 1) & (F.size(extended) == 2), F.lit(False))


def document_kind(text: Column) -> Column:
    """'empty', 'malformed', 'object', 'array' or 'scalar' for a raw document."""
    trimmed = json_trim(text)
    first = F.substring(trimmed, 1, 1)
    return (
        F.when(F.length(trimmed) == 0, F.lit("empty"))
        .when(~is_single_strict_value(trimmed), F.lit("malformed"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def last_wins_entries(parsed_map: Column) -> Column:
    """Entries (key, value) of a parsed object, a repeated key kept at its last position.

    Spark's JSON reader keeps every occurrence of a repeated key. The common
    case has no repeats and passes through; only objects with repeats pay for
    the positional filter.
    """
    keys = F.map_keys(parsed_map)
    entries = F.map_entries(parsed_map)
    n = F.size(keys)
    deduped = F.filter(
        entries,
        lambda e, i: (i + F.array_position(F.reverse(keys), e["key"])) == n,
    )
    return F.when(F.size(F.array_distinct(keys)) == n, entries).otherwise(deduped)


def strict_cast(text: Column, to: str, what: str) -> Column:
    """Cast text to ``to``; a non-NULL text that does not convert raises an error.

    The check is explicit, so it holds whatever the session's ANSI setting.
    """
    value = text.try_cast(to)
    return F.when(
        text.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), text))
    ).otherwise(value)


# A number as JSON writes it, white space around it allowed.
JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
INT_RANGE = (-(2**31), 2**31 - 1)


def typed_number(text: Column, integer: bool = False, what: str = "number", required: bool = False) -> Column:
    """A JSON scalar's text as a number.

    Numbers and strings that spell a JSON number convert; NULL stays NULL; an
    object or array value counts as absent unless ``required``. Any other
    string, and for integers a fraction or a value outside the 32-bit range,
    raises an error.
    """
    first = F.substring(text, 1, 1)
    structured = first.isin("{", "[") & F.coalesce(is_single_strict_value(text), F.lit(False))
    scalar = text if required else F.when(first.isin("{", "["), F.when(~structured, text)).otherwise(text)
    spelled = F.when(scalar.rlike(JSON_NUMBER), scalar.try_cast("double"))
    value = F.when(scalar.isNotNull() & spelled.isNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), scalar))).otherwise(spelled)
    if not integer:
        return value
    lo, hi = INT_RANGE
    in_range = F.when(
        (value < lo) | (value > hi) | (value != F.floor(value)), F.raise_error(F.concat(F.lit(f"{what} out of range: "), scalar))
    ).otherwise(value)
    return in_range.cast("int")
