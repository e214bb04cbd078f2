"""Parsing expressions.  All are built-in Spark SQL expressions, so they run
inside whole-stage code generation with no Python on the row path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnpulse.schemas import MONEY

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# An ISO-8601 instant: date, 'T', time with an optional fraction, and a zone
# of 'Z' or +HH:mm / -HH:mm.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Four dot-separated groups of digits.
IPV4_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"

TWELVE_DIGITS = r"^[0-9]{12}\z"


def is_plain_decimal(text: Column) -> Column:
    """True when the text is a plain decimal number (null stays false)."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def money_cents(text: Column) -> Column:
    """Plain decimal text rounded half up to cents, as DECIMAL(18,2).

    Null when the text is not a plain decimal or the amount does not fit.
    Rounding half up to cents depends on no digit after the third decimal, so
    the others are cut off and the amount is rounded once.
    """
    to_third = F.regexp_extract(text, r"^[+-]?[0-9]+(?:\.[0-9]{1,3})?", 0)
    return F.when(
        is_plain_decimal(text),
        F.round(to_third.try_cast(T.DecimalType(38, 3)), 2).try_cast(MONEY),
    )


def compact_minute_instant(text: Column) -> Column:
    """A ``yyyyMMddHHmm`` text as the UTC instant it names.

    Exactly twelve digits are required, and the date must be real: month 13,
    30 February or hour 24 give null.  The zone is part of the pattern, so the
    result does not depend on the session time zone.
    """
    return F.when(
        F.coalesce(text.rlike(TWELVE_DIGITS), F.lit(False)),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyyMMddHHmmZ")),
    )


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant with a zone, such as ``2024-01-01T09:04:04.097Z``
    or ``2024-01-01T09:04:04+08:00``, as a UTC instant; null if the text has
    another shape or names no real time."""
    return F.when(
        F.coalesce(text.rlike(ISO_INSTANT_PATTERN), F.lit(False)),
        text.try_cast(T.TimestampType()),
    )


# A decimal or scientific number, such as 32.19, -7, .5 or 1e-3.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_double(text: Column) -> Column:
    """A number read from text; null when empty, not numeric or not finite."""
    trimmed = F.trim(text)
    d = trimmed.try_cast(T.DoubleType())
    ok = F.coalesce(trimmed.rlike(NUMBER_PATTERN), F.lit(False)) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(ok, d)


def ipv4_to_number(ip: Column) -> Column:
    """A dotted IPv4 address folded into its 32-bit unsigned number.

    Each of the four groups must be digits only, none empty, 0 to 255;
    anything else gives null.
    """
    parts = F.split(ip, r"\.", -1)
    # Leading zeros are dropped first, so any number of them is allowed;
    # more than three significant digits can never be 0 to 255.
    octets = [
        F.regexp_extract(F.get(parts, i), r"^0*([0-9]{1,3})\z", 1).try_cast(T.LongType()) for i in range(4)
    ]
    all_in_range = octets[0] <= 255
    for o in octets[1:]:
        all_in_range = all_in_range & (o <= 255)
    number = octets[0] * F.lit(16777216) + octets[1] * F.lit(65536) + octets[2] * F.lit(256) + octets[3]
    return F.when(F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False)) & all_in_range, number)


def line_tokens(text: Column) -> Column:
    """Split a message on each single space, then drop trailing empty tokens.

    An empty message gives one empty token, and a message of only spaces
    gives none: ``'a  b  '`` gives ``a, '', b`` and ``' a'`` gives ``'', a``.
    Only the space character separates tokens; tabs and newlines stay
    inside them.
    """
    trimmed = F.rtrim(text)
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, " ", -1))
    )


def _unquoted_number(depth: int = 4) -> str:
    """Pattern of a field's number in a JSON object, after everything since the last one.

    Numbers inside a field's own objects and lists, down to ``depth`` levels,
    are passed over: they stay numbers there, written in their shortest form.
    A comma or closing bracket must follow, so no number becomes a key.
    Possessive quantifiers keep the match linear and free of recursion.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    nested = ""
    for _ in range(depth):
        nested = rf'|[{{\[](?:[^"{{}}\[\]]++|{string}{nested})*+[}}\]]'
    before = rf'\G((?:^\s*+\{{)?+(?:[^"0-9{{\[-]++|{string}{nested}|[{{\[])*+)'
    return before + r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"


UNQUOTED_NUMBER = _unquoted_number()


def json_object(text: Column, schema: T.StructType) -> Column:
    """A JSON object's fields as text, in an array of one element to explode.

    The element is null unless the text is exactly one object in strict JSON:
    no single quotes, no ``NaN``, nothing before or after it.  Numbers are
    quoted before parsing, so they keep the digits they are written with.
    The object is parsed as the only element of a list inside a larger object,
    whose keys show whether text behind it closed that list.
    """
    whole = T.StructType(
        [
            T.StructField("value", T.ArrayType(schema)),
            T.StructField("complete", T.StringType()),
            T.StructField("_corrupt_record", T.StringType()),
        ]
    )
    quoted = F.regexp_replace(F.concat(text, F.lit(" ")), UNQUOTED_NUMBER, '$1"$2"')
    wrapped = F.concat(F.lit('{"value":['), quoted, F.lit('],"complete":"yes"}'))
    parsed = F.from_json(
        wrapped,
        whole,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_corrupt_record",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    # Only a text with a closing bracket can end the list early, so few texts are read twice.
    alone = ~F.contains(text, F.lit("]")) | (F.size(F.json_object_keys(wrapped)) == 2)
    one = lambda p: p["_corrupt_record"].isNull() & p["complete"].isNotNull() & (F.size(p["value"]) == 1) & alone
    return F.transform(F.array(parsed), lambda p: F.when(one(p), F.get(p["value"], F.lit(0))))
