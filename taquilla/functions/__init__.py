"""Column expressions shared by every job (all JVM-side, no Python UDFs)."""

from taquilla.functions.text import clean_text, strip_outer, match_key, null_tokens
from taquilla.functions.parse import (
    is_decimal_text,
    to_double,
    to_whole,
    to_date_ts,
    date_key,
    normalize_room_type,
    stem,
)

__all__ = [
    "clean_text",
    "strip_outer",
    "match_key",
    "null_tokens",
    "is_decimal_text",
    "to_double",
    "to_whole",
    "to_date_ts",
    "date_key",
    "normalize_room_type",
    "stem",
]
