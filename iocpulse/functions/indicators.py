"""Token rules: which whitespace-separated tokens are security indicators.

A token is lower-cased text between delimiters.  It is an indicator mention
when it is a *candidate* (at least five UTF-16 code units, first character
neither '#' nor '@'), matches at least one *kind* rule, and is not a forum
name.  Every rule must match the whole token, so each pattern is anchored
with ``\\A`` and ``\\z`` (``rlike`` searches, and ``$`` would also match before
a final line terminator).  In these Java patterns '.' matches any character
except the line terminators LF, CR, U+0085, U+2028 and U+2029, and ``\\w`` is
ASCII ``[a-zA-Z0-9_]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, line feed, carriage return, form feed (not vertical tab, not U+2028).
DELIMITERS = "[ \\t\\n\\r\\f]+"

# Kind rules, each matching a whole lower-cased token.
HASH_RULE = r"\A[0-9a-f]{64}\z"
LINK_RULE = r"\A.*(?:app.any.run|virustotal.com|github.com)/.*\z"
WINDOWS_PATH_RULE = r"\A[a-z]:(?:\\|//).*\w\z"
UNIX_PATH_RULE = r"\A/\w+/.*\z"
# Unix paths starting with this prefix are user handles, not paths.
USER_HANDLE_PREFIX = "/u/"
# Forum names: this prefix with no further slash after it.
FORUM_PREFIX = "/r/"

# Kind names, in the order used by reports.
KINDS = ("hash", "link", "windows_path", "unix_path")

MIN_UTF16_LENGTH = 5

_ASTRAL = "[\\x{10000}-\\x{10FFFF}]"


def lowered_tokens(text: Column) -> Column:
    """Array of the lower-cased, non-empty tokens of `text` (NULL for NULL text).

    Delimiter runs split the text, so an empty piece can only come from a
    leading or trailing run (or an empty text) and removing empty pieces
    keeps every token's position.
    """
    return F.array_remove(F.split(F.lower(text), DELIMITERS), "")


def utf16_length(token: Column) -> Column:
    """Length in UTF-16 code units: code points, plus one for each character outside the BMP."""
    return F.length(token) + F.regexp_count(token, F.lit(_ASTRAL))


def is_candidate(token: Column) -> Column:
    first = F.substring(token, 1, 1)
    # UTF-16 length is at least the code-point length, so the regex count runs only for short tokens.
    long_enough = F.when(F.length(token) >= MIN_UTF16_LENGTH, F.lit(True)).otherwise(
        utf16_length(token) >= MIN_UTF16_LENGTH)
    return ~first.isin("#", "@") & long_enough


def may_be_indicator(token: Column) -> Column:
    """Cheap necessary condition for every kind rule.

    A hash has exactly 64 characters, links and Unix paths contain '/', and a
    Windows path has ':' as its second character; most words fail all three
    and never reach a regular expression.
    """
    return (F.length(token) == 64) | (F.instr(token, "/") > 0) | (F.substring(token, 2, 1) == F.lit(":"))


def is_hash(token: Column) -> Column:
    return (F.length(token) == 64) & token.rlike(HASH_RULE)


def is_link(token: Column) -> Column:
    return token.rlike(LINK_RULE)


def is_windows_path(token: Column) -> Column:
    return (F.substring(token, 2, 1) == F.lit(":")) & token.rlike(WINDOWS_PATH_RULE)


def is_unix_path(token: Column) -> Column:
    return token.startswith("/") & ~token.startswith(USER_HANDLE_PREFIX) & token.rlike(UNIX_PATH_RULE)


def is_forum_name(token: Column) -> Column:
    """'/r/<name>' with no '/' after the prefix."""
    return token.startswith(FORUM_PREFIX) & (F.instr(F.substring(token, 4, 1 << 30), "/") == 0)


def is_indicator_kind(token: Column) -> Column:
    return is_hash(token) | is_link(token) | is_windows_path(token) | is_unix_path(token)


def is_mention(token: Column) -> Column:
    """Candidate, of at least one kind, and not a forum name; cheap tests first."""
    return may_be_indicator(token) & is_candidate(token) & is_indicator_kind(token) & ~is_forum_name(token)


def kind_flags(token: Column) -> list[Column]:
    """The four kind tests as named boolean columns."""
    return [
        is_hash(token).alias("is_hash"),
        is_link(token).alias("is_link"),
        is_windows_path(token).alias("is_windows_path"),
        is_unix_path(token).alias("is_unix_path"),
    ]


def kinds_array(token: Column) -> Column:
    """Array of the kind names a token matches, in ``KINDS`` order."""
    return F.filter(
        F.array(
            F.when(is_hash(token), F.lit("hash")),
            F.when(is_link(token), F.lit("link")),
            F.when(is_windows_path(token), F.lit("windows_path")),
            F.when(is_unix_path(token), F.lit("unix_path")),
        ),
        lambda k: k.isNotNull(),
    )
