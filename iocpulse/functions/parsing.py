"""Message parsing: JSON guard, API-error test, created_at validation.

A landed line becomes a post only when it passes every rule below, first rule
first; the first rule it fails is its reject reason.

1. ``not_json``: value is null or its first character is not ``{``.
2. ``malformed``: no JSON object parses from its start.  Single quotes fail;
   anything after the first complete object is ignored.
3. ``api_error``: the object has a top-level ``errors`` key, whatever its value.
4. ``missing_field``: the object lacks a ``created_at`` or a ``text`` key.
5. ``bad_timestamp``: created_at is not a valid timestamp string.

The message is parsed once into a VARIANT with ``try_parse_json``, which
reads exactly one JSON value from the start of the string and returns NULL
for anything that does not parse; every field is then read from the variant.
``try_variant_get(v, path, 'variant')`` is NULL when a key is absent and a
variant null when the key holds JSON null, which separates the two cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fixed message schema: output column -> (JSON path, type the value must have).
# created_at and text are required keys; the others are optional and become NULL
# when missing or of another JSON type.
MESSAGE_FIELDS = {
    "created_at": ("$.created_at", "string"),
    "text": ("$.text", "text"),
    "post_id": ("$.id", "bigint"),
    "user_id": ("$.user.id", "bigint"),
    "reply_to_user_id": ("$.in_reply_to_user_id", "bigint"),
    "reposted_user_id": ("$.retweeted_status.user.id", "bigint"),
    "lang": ("$.lang", "string"),
}
REQUIRED_KEYS = ("created_at", "text")

# Reject reasons, in rule order.
NOT_JSON = "not_json"
MALFORMED = "malformed"
API_ERROR = "api_error"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (NOT_JSON, MALFORMED, API_ERROR, MISSING_FIELD, BAD_TIMESTAMP)

# English weekday and month abbreviations, in the case of 'Mon' and 'Mar'.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Exact shape of created_at: 'EEE MMM dd HH:mm:ss +hhmm yyyy'.
CREATED_AT_SHAPE = (
    r"\A(?:" + "|".join(WEEKDAYS) + r") (?:" + "|".join(MONTHS) + r") "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)


def starts_json(value: Column) -> Column:
    """True when the line is non-null and its first character is '{'."""
    return value.isNotNull() & (F.substring(value, 1, 1) == F.lit("{"))


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """`df`, with its session set to read objects that repeat a key; the last value wins."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def message_variant(value: Column) -> Column:
    """The first JSON value of the line as a VARIANT, NULL when it does not parse."""
    return F.try_parse_json(value)


def has_key(msg: Column, key: str) -> Column:
    """True when the top-level object has `key`, whatever its value (JSON null included)."""
    return F.try_variant_get(msg, f"$.{key}", "variant").isNotNull()


def json_text(msg: Column, key: str) -> Column:
    """The value at `key` rendered as text: strings as is, numbers as digits, JSON null as NULL."""
    return F.try_variant_get(msg, f"$.{key}", "string")


def json_bigint(msg: Column, path: str) -> Column:
    """The value at `path` when it is a JSON integer that fits a bigint, else NULL."""
    raw = F.try_variant_get(msg, path, "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("BIGINT"), F.try_variant_get(raw, "$", "bigint"))


def json_string(msg: Column, path: str) -> Column:
    """The value at `path` when it is a JSON string, else NULL."""
    raw = F.try_variant_get(msg, path, "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("STRING"), F.try_variant_get(raw, "$", "string"))


def post_text(msg: Column) -> Column:
    """Post body: the string itself, NULL for JSON null, empty for an object or array.

    Numbers and booleans are kept as their JSON text.
    """
    raw = F.try_variant_get(msg, "$.text", "variant")
    kind = F.schema_of_variant(raw)
    return (
        F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(F.try_variant_get(raw, "$", "string"))
    )


def created_at_instant(created_at: Column) -> Column:
    """UTC instant of a created_at string, NULL unless it is valid.

    Valid means: the exact shape above, a real local date and time (no Feb 30,
    no 24:00:00, offset minutes below 60) and a weekday equal to that of the
    local date written in the string.  Spark refuses the weekday field when
    parsing, so it is cut off and checked separately.
    """
    rest = F.substring(created_at, 5, 26)
    instant = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss xx yyyy"))
    local_date = F.try_to_date(
        F.concat_ws(" ", F.substring(created_at, 5, 6), F.substring(created_at, 27, 4)),
        "MMM dd yyyy",
    )
    weekday_ok = F.date_format(local_date, "EEE") == F.substring(created_at, 1, 3)
    return F.when(created_at.rlike(CREATED_AT_SHAPE) & weekday_ok, instant)


def message_field(msg: Column, name: str) -> Column:
    """A field of the fixed message schema, typed as declared in ``MESSAGE_FIELDS``."""
    path, kind = MESSAGE_FIELDS[name]
    if kind == "bigint":
        return json_bigint(msg, path)
    if kind == "text":
        return post_text(msg)
    return json_string(msg, path)


def reject_reason(value: Column, msg: Column, ts: Column) -> Column:
    """First failed rule of a line, NULL for a valid post.

    `msg` is ``message_variant(value)`` and `ts` is ``created_at_instant`` of
    its created_at string, computed once by the caller.  A line that starts
    with '{' and parses is a JSON object, so no type test is needed.
    """
    return (
        F.when(~starts_json(value), F.lit(NOT_JSON))
        .when(msg.isNull(), F.lit(MALFORMED))
        .when(has_key(msg, "errors"), F.lit(API_ERROR))
        .when(~has_key(msg, REQUIRED_KEYS[0]) | ~has_key(msg, REQUIRED_KEYS[1]), F.lit(MISSING_FIELD))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
    )
