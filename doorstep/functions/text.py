"""Text helpers for labels and identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    substring,
    try_url_decode,
    when,
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces.

    Most values start and end with visible ASCII. Checking that is ten times faster than trimming.
    """
    starts_visible, ends_visible = (
        substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(starts_visible & ends_visible, text).otherwise(
        btrim(text, lit(WHITESPACE))
    )


def padded_id(prefix: str, number: Column, digits: int) -> Column:
    """Format a zero-padded identifier such as ``D00042``. Longer numbers are never truncated."""
    return concat(lit(prefix), format_string(f"%0{digits}d", number))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, returning ``text`` unchanged if they are malformed."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
