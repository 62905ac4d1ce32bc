"""Column expressions shared by the operators; all run inside the JVM."""

from tallyclean.functions.numbers import (
    guarded_value,
    is_plain_digits,
    lenient_int,
    ratio,
    rounded_ratio,
    salvage_digits_value,
    signed_int,
)
from tallyclean.functions.text import (
    WHITESPACE,
    csv_quote,
    split_fields,
    strip_ws,
    topic_slug,
)

__all__ = [
    "WHITESPACE",
    "csv_quote",
    "guarded_value",
    "is_plain_digits",
    "lenient_int",
    "ratio",
    "rounded_ratio",
    "salvage_digits_value",
    "signed_int",
    "split_fields",
    "strip_ws",
    "topic_slug",
]
