"""Typed values from JSON text and lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a lookup key: space, tab, carriage return, line feed.
KEY_PADDING = " \t\r\n"
# A lookup key: an optional sign, then ASCII digits only.
ORDER_KEY_PATTERN = r"^[+-]?[0-9]+$"


# A numeric string: JSON number syntax, or NaN / Infinity words.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NON_FINITE_WORDS = ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def whole_number(text: Column) -> Column:
    """A 64-bit integer from JSON number text or a numeric string.

    ``43``, ``"43"``, ``43.0`` and ``"43.0"`` all give 43; fractions, words and
    values outside the 64-bit range give null.
    """
    t = F.btrim(text, F.lit(KEY_PADDING))
    integer_text = t.rlike(r"^[+-]?[0-9]+$")
    dec = t.try_cast("decimal(38,18)")
    # The decimal must hold the number exactly (a tiny fraction such as 1e-30
    # would round to a whole 0), so it has to agree with the double reading.
    exact = dec.cast("double") == t.try_cast("double")
    whole = F.when(t.rlike(NUMBER_TEXT_PATTERN) & (dec == F.floor(dec)) & exact, dec.try_cast("bigint"))
    return F.when(integer_text, t.try_cast("bigint")).otherwise(whole)


def json_double(text: Column) -> Column:
    """A double from JSON number text or a numeric string; bare NaN and
    Infinity tokens (which Spark renders as quoted text) count as numbers.
    Text that is not number syntax gives null, even where Spark's own cast
    would accept it (control characters, ``1d``)."""
    unquoted = F.when(text.isin('"NaN"', '"Infinity"', '"-Infinity"'),
                      F.regexp_replace(text, '"', "")).otherwise(text)
    trimmed = F.btrim(unquoted, F.lit(KEY_PADDING))
    numeric = trimmed.rlike(NUMBER_TEXT_PATTERN) | F.lower(trimmed).isin(*NON_FINITE_WORDS)
    return F.when(numeric, trimmed.try_cast("double"))


def order_key(key: Column) -> Column:
    """The order id a lookup key names, or null when the key is not one.

    Valid keys, after trimming spaces, tabs and line breaks, are an optional
    sign followed by ASCII digits (leading zeros allowed) within the signed
    64-bit range. Empty text, decimals such as ``43.0``, full-width digits and
    overflowing values give null.
    """
    trimmed = F.btrim(key, F.lit(KEY_PADDING))
    return F.when(trimmed.rlike(ORDER_KEY_PATTERN), trimmed.try_cast("bigint"))
