"""Column expressions shared by the decoders and operators."""

from txnpulse.functions.parsing import (
    compact_minute_instant,
    ipv4_to_number,
    is_plain_decimal,
    iso_instant,
    json_object,
    line_tokens,
    money_cents,
    finite_double,
)

__all__ = [
    "compact_minute_instant",
    "ipv4_to_number",
    "is_plain_decimal",
    "iso_instant",
    "json_object",
    "line_tokens",
    "money_cents",
    "finite_double",
]
