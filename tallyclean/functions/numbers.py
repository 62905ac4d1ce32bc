"""Number expressions: strict and lenient integer parsing, salvage, ratios.

Spark 4 runs with ANSI mode on, so bad casts and division by zero would throw.
Every parse here is a pattern guard followed by ``try_cast``, and every ratio
uses ``try_divide``; a value that does not fit a 64-bit integer becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyclean.functions.text import strip_ws

# One or more ASCII digits and nothing else (``\z``: no trailing newline either).
PLAIN_DIGITS = "^[0-9]+\\z"
# An optional sign followed by ASCII digits.
SIGNED_DIGITS = "^[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_value(c: Column | str) -> Column:
    """Value of a cell that is solely ASCII digits within 64-bit range, else null."""
    col = _col(c)
    return F.when(col.rlike(PLAIN_DIGITS), col.try_cast("long"))


def is_plain_digits(c: Column | str) -> Column:
    """True when the cell is solely ASCII digits within 64-bit range; never null."""
    return guarded_value(c).isNotNull()


def signed_int(c: Column | str) -> Column:
    """Value of a cell that is an optional sign then ASCII digits, else null."""
    col = _col(c)
    return F.when(col.rlike(SIGNED_DIGITS), col.try_cast("long"))


def lenient_int(c: Column | str) -> Column:
    """Like :func:`signed_int`, but surrounding white space is allowed."""
    return signed_int(strip_ws(c))


def salvage_digits_value(c: Column | str) -> Column:
    """Keep only ASCII digits; nothing left, null or out of range gives 0.

    So ``8x00`` gives 800, ``12.5`` gives 125 and ``-7`` gives 7.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ratio as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def rounded_ratio(
    num: Column | str, den: Column | str, decimals: int | None = 4, rounding: str = "half_up"
) -> Column:
    """Ratio rounded to ``decimals`` places (None leaves it unrounded).

    ``rounding`` is ``half_up`` (ties away from zero, on the decimal value) or
    ``numpy`` (``rint(x * 10**d) / 10**d``: ties to even on the binary value, as
    NumPy's ``round`` does).  They differ only on ties, by one unit in the last
    place.
    """
    r = ratio(num, den)
    if decimals is None:
        return r
    if rounding == "numpy":
        scale = float(10**decimals)
        return F.rint(r * scale) / scale
    if rounding != "half_up":
        raise ValueError(f"unknown rounding: {rounding}")
    return F.round(r, decimals)
