"""Strict validation and parsing of JSON payloads from API responses and saved dumps.

Spark's JSON parser ignores everything after the first value, so concatenated documents would pass
validation. The checks here parse `[payload, sentinel]` instead, using the payload's hash as the
sentinel. The sentinel is the second element only if the payload is exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    equal_null,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    size,
    when,
    xxhash64,
)

from quotemill.schema import TICKER_FIELDS

ACCEPTED = "accepted"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TICKER_FIELDS_DDL = ", ".join(
    f"`{field.json_name}`: {field.sql_type}" for field in TICKER_FIELDS
)
_STRING_FIELDS_PATTERN = "|".join(
    field.json_name for field in TICKER_FIELDS if field.sql_type == "string"
)
_JSON_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_JSON_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'


def strip_trailer(column: str) -> Column:
    """Strip trailing whitespace and then one trailing `%`, an artifact of captured shell output."""
    # Backtrack to the last non-whitespace character, excluding it from the match only if it is `%`.
    return regexp_extract(column, r"(?sU)\A.*(?:(?=%)|[^\s\x1c-\x1f])", 0)


def is_json(column: str) -> Column:
    """Check whether the string is exactly one valid JSON value. Returns false for null."""
    sentinel = _checksum(column)
    parsed = from_json(
        concat(lit("["), column, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return equal_null(get(parsed, 1), sentinel)


def payload_status(column: str) -> Column:
    """Return `accepted` for a non-empty JSON array of objects, otherwise the first rejection reason.

    The reasons are `unreadable` (null), `bad_json`, `not_array`, `empty_array` and `bad_element`.
    Valid payloads need only one parse with a minimal schema; only rejected payloads are checked further.
    """
    return (
        when(isnull(column), "unreadable")
        .when(_is_array_of_objects(column), ACCEPTED)
        .when(~is_json(column), "bad_json")
        .when(~rlike(column, lit(r"\A\s*+\[")), "not_array")
        .when(rlike(column, lit(r"\A\s*+\[\s*+\]")), "empty_array")
        .otherwise("bad_element")
    )


def parse_ticker_array(column: str) -> Column:
    """Parse an accepted payload into an array of ticker structs, keeping the JSON field names.

    Unquoted prices are quoted first, because the parser would otherwise reformat `0.00001230`
    as `1.23E-5`. Non-integer values in integer fields become null.
    """
    quoted_json = regexp_replace(
        column, rf'("(?:{_STRING_FIELDS_PATTERN})"\s*+:\s*+)({_JSON_NUMBER})', '$1"$2"'
    )
    return from_json(quoted_json, f"array<struct<{_TICKER_FIELDS_DDL}>>")


def parse_tagged_objects(column: str) -> Column:
    """Parse an accepted payload into an array of maps from field name to string value.

    Every JSON string, including keys, is prefixed with `s`. The first character of a value then
    identifies its JSON type, which distinguishes `"12"` from `12`.
    """
    tagged_json = regexp_replace(column, f'"({_JSON_STRING_BODY})"', '"s$1"')
    return from_json(tagged_json, "array<map<string, string>>")


def tagged_type(column: str) -> Column:
    """Infer the type of a value from `parse_tagged_objects`. Returns null for JSON null."""
    value = col(column)
    return (
        when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull(), "long"
        )
        .when(value.isNotNull(), "double")
    )


def _is_array_of_objects(column: str) -> Column:
    sentinel = _checksum(column)
    wrapped_json = concat(lit("["), column, lit(',[{"seal":"'), sentinel, lit('"}]]'))
    parsed = from_json(
        wrapped_json, "array<array<struct<seal: string>>>", _STRICT_JSON_OPTIONS
    )

    def is_valid_payload(parts: Column) -> Column:
        items = get(parts, 0)
        return (
            (get(get(parts, 1), 0)["seal"] == sentinel)
            & (size(items) > 0)
            & forall(items, isnotnull)
        )

    # `exists` on a one-element array binds the value to a lambda variable, so the optimizer cannot duplicate the parse.
    return exists(array(parsed), is_valid_payload)


def _checksum(column: str) -> Column:
    return F.hex(xxhash64(column))
