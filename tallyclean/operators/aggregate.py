"""Grouped totals, ratios and the share report.

Every aggregation here is a plain ``groupBy().agg()``: Spark computes partial
sums inside each task before the shuffle, so a region holding a large share of
the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.numbers import ratio
from tallyclean.functions.numbers import rounded_ratio as _rounded
from tallyclean.operators.rules import STATUS
from tallyclean.spec import (
    CLEAN,
    COUNTS,
    ELECTORS,
    ELECTORS_M,
    VOTERS,
    VOTERS_M,
    VOTES_BLANK,
    VOTES_CONTESTED,
    VOTES_INVALID,
    VOTES_NO,
    VOTES_YES,
)


def count_sums(cols: Sequence[str] = COUNTS) -> list:
    """Sum expressions of the count columns; a sum past 64 bits becomes null."""
    return [F.try_sum(c).alias(c) for c in cols]


def share_columns(decimals: int | None = 4, rounding: str = "half_up") -> list:
    """The report columns over a row of region sums.

    Ratios of sums, never clamped; a zero denominator gives null.
    """

    def rounded_ratio(num: str, den: str, places: int | None) -> Column:
        return _rounded(num, den, places, rounding)

    return [
        F.col(ELECTORS_M),
        F.try_subtract(F.col(ELECTORS), F.col(ELECTORS_M)).alias("electors_f"),
        F.col(ELECTORS),
        rounded_ratio(VOTERS, ELECTORS, decimals).alias("turnout"),
        rounded_ratio(VOTES_YES, VOTERS, decimals).alias("yes_share"),
        rounded_ratio(VOTES_NO, VOTERS, decimals).alias("no_share"),
        rounded_ratio(VOTES_BLANK, VOTERS, decimals).alias("blank_share"),
        rounded_ratio(VOTES_INVALID, VOTERS, decimals).alias("invalid_share"),
        rounded_ratio(VOTES_CONTESTED, VOTERS, decimals).alias("contested_share"),
    ]


def totals_where(df: DataFrame, keys: Sequence[str], counted: Column, values: dict[str, Column]) -> DataFrame:
    """Per group: ``rows`` where ``counted`` holds, and the sums of ``values`` over those rows.

    The condition goes inside the aggregation instead of a filter before it.
    A filter would be pushed down to the scan, ahead of any repartitioning
    that spreads the per-row parsing over the cores; a conditional sum keeps
    the parsing where the rows are spread.  Groups without a counted row are
    dropped.

    The condition and the values are first computed as columns of one
    projection, so each is evaluated once per row (shared parts once, too);
    the aggregation then only refers to those columns.
    """
    prepared = df.select(*keys, counted.alias("_counted"), *[v.alias(name) for name, v in values.items()])
    aggs = [F.count_if(F.col("_counted")).alias("rows")] + [
        F.try_sum(F.when(F.col("_counted"), F.col(name))).alias(name) for name in values
    ]
    return prepared.groupBy(*keys).agg(*aggs).where(F.col("rows") > 0)


def share_report_where(
    df: DataFrame,
    keys: Sequence[str],
    counted: Column,
    values: dict[str, Column],
    decimals: int | None = 4,
    rounding: str = "half_up",
) -> DataFrame:
    """The share report over the rows where ``counted`` holds (see :func:`totals_where`)."""
    totals = totals_where(df, keys, counted, values)
    return totals.select(*keys, *share_columns(decimals, rounding)).orderBy(*keys)


def ratio_columns() -> list[Column]:
    """Unrounded turnout, male-voter and male-elector ratios over a row of sums."""
    return [
        ratio(VOTERS, ELECTORS).alias("turnout"),
        ratio(VOTERS_M, VOTERS).alias("male_voter_ratio"),
        ratio(ELECTORS_M, ELECTORS).alias("male_elector_ratio"),
    ]


def status_counts(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group and status."""
    return classified.groupBy(*keys, STATUS).agg(F.count(F.lit(1)).alias("rows"))


def loss_ratio(classified: DataFrame) -> DataFrame:
    """One row: all rows, clean rows and the unrounded share rejected."""
    counts = classified.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col(STATUS) == CLEAN).alias("clean_rows")
    )
    lost = ratio(F.col("total_rows") - F.col("clean_rows"), F.col("total_rows"))
    return counts.select("total_rows", "clean_rows", lost.alias("loss_ratio"))
