"""Town-level checks: which listed towns have reported, and which results stand out in their province."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclean.functions.numbers import ratio, rounded_ratio
from tallyclean.functions.text import strip_ws
from tallyclean.operators.aggregate import totals_where
from tallyclean.operators.rules import STATUS
from tallyclean.spec import CLEAN, ELECTORS, PROVINCE, REGION, TOWN, VOTERS, VOTES_YES

TOWN_FLAGS = ("listed", "reported", "counted")


def town_status(classified: DataFrame, records: DataFrame) -> DataFrame:
    """Every town of the official list or the returns: is it listed, has it reported, was a return counted?

    A town is a pair of province and town name, trimmed and in upper case; pairs with a
    null or empty name are left out.  ``records`` has one row per record of the list.
    """

    def named(df: DataFrame, *flags: Column) -> DataFrame:
        names = [F.upper(strip_ws(c)).alias(c) for c in (PROVINCE, TOWN)]
        return df.select(*names, *[f.alias(n) for f, n in zip(flags, TOWN_FLAGS, strict=True)])

    no, yes = F.lit(False), F.lit(True)
    both = named(records, yes, no, no).union(named(classified, no, yes, F.col(STATUS) == CLEAN))
    both = both.where((F.length(PROVINCE) > 0) & (F.length(TOWN) > 0))
    return both.groupBy(PROVINCE, TOWN).agg(*[F.bool_or(f).alias(f) for f in TOWN_FLAGS])


def coverage(towns: DataFrame) -> DataFrame:
    """Per province: listed, reported, counted and unlisted towns, and the share of listed towns counted."""
    listed = F.col("listed")
    per_province = towns.groupBy(PROVINCE).agg(
        F.count_if(listed).alias("listed_towns"),
        F.count_if(listed & F.col("reported")).alias("reported_towns"),
        F.count_if(listed & F.col("counted")).alias("counted_towns"),
        F.count_if(~listed).alias("unlisted_towns"),
    )
    return per_province.withColumn("coverage", rounded_ratio("counted_towns", "listed_towns"))


def _score(value: str) -> Column:
    """Distance from the mean of the province's towns in sample deviations; null where all are equal."""
    province = Window.partitionBy(REGION, PROVINCE)
    spread = F.min(value).over(province) < F.max(value).over(province)
    apart = F.col(value) - F.avg(value).over(province)
    return F.when(spread, F.try_divide(apart, F.stddev_samp(value).over(province)))


def town_shares(classified: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Each town with its voters and yes votes, turnout and yes share over the clean rows that name it."""
    counted = (F.col(STATUS) == CLEAN) & (F.length(TOWN) > 0)
    sums = totals_where(classified, [REGION, PROVINCE, TOWN], counted, {c: values[c] for c in (ELECTORS, VOTERS, VOTES_YES)})
    shares = (ratio(VOTERS, ELECTORS).alias("turnout"), ratio(VOTES_YES, VOTERS).alias("yes_share"))
    return sums.select(REGION, PROVINCE, TOWN, VOTERS, VOTES_YES, *shares)


def town_deviation(classified: DataFrame, values: dict[str, Column]) -> DataFrame:
    """How far each town's turnout and yes share lie from those of the other towns of its province.

    Clean rows with a town name count.  Each town weighs the same in its province,
    whatever its size.  A town without electors has no turnout and takes no part in
    that mean.  The returns are summed by town first, so the windows hold towns, not rows.
    """
    scored = town_shares(classified, values).withColumns({"turnout_score": _score("turnout"), "yes_score": _score("yes_share")})
    figures = ("turnout", "yes_share", "turnout_score", "yes_score")
    return scored.select(REGION, PROVINCE, TOWN, VOTERS, *[F.round(c, 4).alias(c) for c in figures])
