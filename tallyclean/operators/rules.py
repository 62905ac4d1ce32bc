"""Validation rules on raw returns and the classification they add up to.

Every rule is a boolean Column that is never null, so a row falls on exactly
one side of a filter and of its negation.  :func:`classify` labels each row
with the first rule it fails, in a fixed order that recovery relies on:

1. ``unknown_region``, ``blank_town`` (strict reading only)
2. ``dirty``: a guarded count (electors, male electors, voters) is null or not
   plain ASCII digits within 64-bit range
3. ``missing``: a name is null or another count is not an integer
4. ``checksum``: voters differ from the sum of the five ballot counts
5. ``zero``: voters, male voters, yes or no votes are 0
6. ``clean``
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.numbers import is_plain_digits, signed_int
from tallyclean.spec import (
    BALLOTS,
    BLANK_TOWN,
    CHECKSUM,
    CLEAN,
    COUNTS,
    DIRTY,
    GUARDED,
    MISSING,
    NON_ZERO,
    OUTLIER_BOUNDS,
    PROVINCE,
    ROW_ID,
    TOWN,
    UNGUARDED,
    UNKNOWN_REGION,
    VOTERS,
    VOTERS_M,
    VOTES_BLANK,
    VOTES_CONTESTED,
    VOTES_INVALID,
    VOTES_NO,
    ZERO,
)

STATUS = "status"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _sum_exact(values: list[Column]) -> Column:
    """Sum of 64-bit values; null only if an input is null.

    Adds in 64 bits and only falls back to decimal arithmetic when that
    overflows, so the common case stays on fast long arithmetic.
    """
    fast = reduce(lambda a, b: F.try_add(a, b), values)
    wide = reduce(lambda a, b: a + b, [v.cast("decimal(20,0)") for v in values])
    return F.coalesce(fast.cast("decimal(24,0)"), wide.cast("decimal(24,0)"))


# --- single rules -------------------------------------------------------------


def dirty_condition(cols: tuple[str, ...] = GUARDED) -> Column:
    """A guarded cell is null or not solely ASCII digits within 64-bit range."""
    return ~_all([is_plain_digits(c) for c in cols])


def readable_condition(cols: tuple[str, ...]) -> Column:
    """Every listed cell is an integer (optional sign, ASCII digits, 64-bit)."""
    return _all([signed_int(c).isNotNull() for c in cols])


def checksum_differs(values: dict[str, Column] | None = None) -> Column:
    """Voters differ from the sum of the five ballots (inputs must be readable).

    ``values`` may hold the already built integer columns, keyed by name.
    """
    v = values or {c: signed_int(c) for c in (VOTERS, *BALLOTS)}
    ballots = _sum_exact([v[c] for c in BALLOTS])
    return v[VOTERS].cast("decimal(24,0)") != ballots


def zero_condition(cols: tuple[str, ...] = NON_ZERO, values: dict[str, Column] | None = None) -> Column:
    """Any listed cell is an integer equal to 0; never null."""
    v = values or {c: signed_int(c) for c in cols}
    return _any([F.coalesce(v[c] == 0, F.lit(False)) for c in cols])


def status_column(
    region_known: Column | None = None,
    check_blank_town: bool = False,
    names_required: tuple[str, ...] = (PROVINCE, TOWN),
) -> Column:
    """The first failing rule of a row, or ``clean``.

    ``region_known`` (a boolean) and ``check_blank_town`` switch on the two
    checks of the strict reading.  ``names_required`` lists the name columns
    whose null makes a row ``missing``.  Each cell's integer value is built
    once and shared by the rules that read it.
    """
    values = {c: signed_int(c) for c in COUNTS}
    false = F.lit(False)
    status = F
    if region_known is not None:
        status = status.when(~F.coalesce(region_known, false), F.lit(UNKNOWN_REGION))
    if check_blank_town:
        status = status.when(F.coalesce(F.length(F.col(TOWN)) == 0, F.lit(True)), F.lit(BLANK_TOWN))
    missing = _any([F.col(n).isNull() for n in names_required] + [values[c].isNull() for c in UNGUARDED])
    return (
        status.when(dirty_condition(), F.lit(DIRTY))
        .when(missing, F.lit(MISSING))
        .when(checksum_differs(values), F.lit(CHECKSUM))
        .when(zero_condition(NON_ZERO, values), F.lit(ZERO))
        .otherwise(F.lit(CLEAN))
    )


def classify(conformed: DataFrame, **rules) -> DataFrame:
    """Add the ``status`` column to conformed returns (names trimmed, regions set)."""
    return conformed.withColumn(STATUS, status_column(**rules))


def typed_counts(df: DataFrame) -> DataFrame:
    """Replace the nine count texts by their integer values (null if unreadable)."""
    return df.withColumns({c: signed_int(c) for c in COUNTS})


# --- row filters over raw returns ---------------------------------------------


def dirty_rows(df: DataFrame) -> DataFrame:
    """Rows with a guarded cell that is null or not plain digits."""
    return df.where(dirty_condition())


def drop_dirty(df: DataFrame) -> DataFrame:
    """Rows whose three guarded cells are plain digits; the complement of :func:`dirty_rows`."""
    return df.where(~dirty_condition())


def cast_counts(df: DataFrame) -> DataFrame:
    """Rows kept by :func:`drop_dirty`, with the nine counts as integers.

    Guarded cells are plain digits here; other cells give their value when
    they are an integer (optional sign) and null otherwise.
    """
    return typed_counts(drop_dirty(df)).select(ROW_ID, *COUNTS)


def fill_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """All nine counts as integers, with ``value`` for a missing or unreadable cell."""
    return df.select(ROW_ID, *[F.coalesce(signed_int(c), F.lit(value).cast("long")).alias(c) for c in COUNTS])


def null_rows(df: DataFrame, cols: tuple[str, ...] = GUARDED) -> DataFrame:
    """Rows with a null in any of ``cols``; empty or blank text is not null."""
    return df.where(_any([F.col(c).isNull() for c in cols]))


def drop_nulls(df: DataFrame) -> DataFrame:
    """Rows with a value in every column."""
    return df.dropna(how="any")


def checksum_violations(df: DataFrame) -> DataFrame:
    """Readable rows whose voters differ from the sum of the five ballots.

    Returns ``row_id``, ``voters`` and ``ballot_sum``.  Rows with an unreadable
    voters or ballot cell are not considered.  A sum beyond 64 bits is null.
    """
    values = {c: signed_int(c) for c in (VOTERS, *BALLOTS)}
    considered = df.where(readable_condition((VOTERS, *BALLOTS)))
    ballots = _sum_exact([values[c] for c in BALLOTS])
    return considered.where(checksum_differs(values)).select(
        ROW_ID, values[VOTERS].alias(VOTERS), ballots.try_cast("long").alias("ballot_sum")
    )


def enforce_checksum(df: DataFrame) -> DataFrame:
    """Readable rows whose voters equal the sum of the five ballots exactly."""
    return df.where(readable_condition((VOTERS, *BALLOTS))).where(~checksum_differs())


def drop_zero_rows(df: DataFrame, cols: tuple[str, ...] = NON_ZERO) -> DataFrame:
    """Rows whose ``cols`` are all readable integers and none is 0."""
    return df.where(_all([F.coalesce(signed_int(c) != 0, F.lit(False)) for c in cols]))


def all_zero_ballots(df: DataFrame) -> DataFrame:
    """Rows with no blank, invalid or contested ballots at all (reported, not rejected)."""
    cols = (VOTES_BLANK, VOTES_INVALID, VOTES_CONTESTED)
    return df.where(_all([F.coalesce(signed_int(c) == 0, F.lit(False)) for c in cols]))


def outlier_rows(df: DataFrame, bounds: dict[str, int] = OUTLIER_BOUNDS) -> DataFrame:
    """Rows tripping a threshold screen, with the values and the three flags.

    An unreadable cell gives a null value and trips no screen.
    """
    no, vm, con = signed_int(VOTES_NO), signed_int(VOTERS_M), signed_int(VOTES_CONTESTED)
    flagged = df.select(
        ROW_ID,
        no.alias(VOTES_NO),
        vm.alias(VOTERS_M),
        con.alias(VOTES_CONTESTED),
        F.coalesce(no > bounds["votes_no_above"], F.lit(False)).alias("no_high"),
        F.coalesce(vm < bounds["voters_m_below"], F.lit(False)).alias("voters_m_low"),
        F.coalesce(con > bounds["contested_above"], F.lit(False)).alias("contested_high"),
    )
    return flagged.where(F.col("no_high") | F.col("voters_m_low") | F.col("contested_high"))


def flagged_rows(df: DataFrame) -> DataFrame:
    """Rows hit by the guarded-cell check or the zero rule, each once, with both flags.

    One filter with OR keeps rows that merely look alike apart, which a union
    followed by ``distinct`` would merge.
    """
    flags = df.select(ROW_ID, dirty_condition().alias("dirty"), zero_condition().alias("zero"))
    return flags.where(F.col("dirty") | F.col("zero"))


def quarantine(raw: DataFrame, **rules) -> DataFrame:
    """Rejected rows, all raw columns unchanged, with their status as ``reason``.

    Under the default rules the status depends only on the counts and on which
    names are null, and trimming or repairing a name never changes whether it
    is null; so the status is computed on the raw row itself, with no join.
    """
    return raw.withColumn("reason", status_column(**rules)).where(F.col("reason") != CLEAN)


def checksum_summary(df: DataFrame) -> DataFrame:
    """Counts of readable rows passing the checksum and whether all of them pass.

    Checked rows have plain-digit guarded cells and six readable other counts.
    """
    checked = ~dirty_condition() & readable_condition(UNGUARDED)
    passing = checked & ~checksum_differs()
    out = df.agg(
        F.count_if(checked).alias("checked_rows"),
        F.count_if(passing).alias("passing_rows"),
    )
    failing = F.col("checked_rows") - F.col("passing_rows")
    return out.select("checked_rows", "passing_rows", failing.alias("failing_rows"), (failing == 0).alias("all_pass"))


__all__ = [
    "STATUS",
    "all_zero_ballots",
    "cast_counts",
    "checksum_differs",
    "checksum_summary",
    "checksum_violations",
    "classify",
    "dirty_condition",
    "dirty_rows",
    "drop_dirty",
    "drop_nulls",
    "drop_zero_rows",
    "enforce_checksum",
    "fill_nulls",
    "flagged_rows",
    "null_rows",
    "outlier_rows",
    "quarantine",
    "readable_condition",
    "status_column",
    "typed_counts",
    "zero_condition",
]
