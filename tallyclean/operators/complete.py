"""Completing returns whose ballot counts are missing, from the checksum and the trend of their province."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.numbers import ratio
from tallyclean.operators.rules import STATUS, typed_counts
from tallyclean.spec import BALLOTS, COUNTS, MISSING, PROVINCE, REGION, ROW_ID, TOWN, VOTERS, VOTERS_M


def _total(values: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, values)


def complete_ballots(classified: DataFrame, clean_sums: DataFrame) -> DataFrame:
    """Returns rejected as ``missing`` with their unreadable counts filled in, so that the checksum holds.

    What the voters leave after the readable ballots is the rest.  One missing ballot
    count takes all of it.  Several share it in proportion to their sums over the clean
    returns of the province, rounded down, and the last one gets the remainder.
    Missing male voters follow the province's ratio.

    ``clean_sums`` has the count sums of the clean returns of each province.  Left out are
    rows without a province or town name, rows that need a trend their province lacks, rows
    whose ballots are all readable but do not add up, and rows with a negative count.
    """
    rows = classified.where((F.col(STATUS) == MISSING) & F.col(PROVINCE).isNotNull() & F.col(TOWN).isNotNull())
    rows = typed_counts(rows).select(ROW_ID, REGION, PROVINCE, TOWN, *COUNTS)
    trend = clean_sums.select(
        F.col(PROVINCE).alias("_province"),
        ratio(VOTERS_M, VOTERS).alias("_male"),
        *[F.col(c).cast("decimal(19,0)").alias(f"_sum_{c}") for c in BALLOTS],
    )
    rows = rows.join(trend, F.col(PROVINCE) == F.col("_province"), "left")

    zero = F.lit(0).cast("long")
    gap = {c: F.col(c).isNull() for c in BALLOTS}
    known = reduce(F.try_add, [F.coalesce(c, zero) for c in BALLOTS])
    rows = rows.withColumns(
        {
            "_gaps": _total([gap[c].cast("int") for c in BALLOTS]),
            "_rest": F.try_subtract(F.col(VOTERS), known),
            "_sums": _total([F.when(gap[c], F.col(f"_sum_{c}")).otherwise(F.lit(0)) for c in BALLOTS]),
        }
    )
    usable = (F.col("_rest") >= 0) & F.when(F.col("_gaps") == 0, F.col("_rest") == 0).when(F.col("_gaps") > 1, F.col("_sums") > 0).otherwise(True)
    rows = rows.where(usable)

    # Each gap but the last gets its share; the last one gets what is left of the rest.
    shares = {}
    for i, c in enumerate(BALLOTS[:-1]):
        later = reduce(lambda a, b: a | b, [gap[d] for d in BALLOTS[i + 1 :]])
        part = F.call_function("div", F.col("_rest").cast("decimal(19,0)") * F.col(f"_sum_{c}"), F.nullif("_sums", F.lit(0)))
        shares[f"_share_{c}"] = F.when(gap[c] & later, part)
    rows = rows.withColumns(shares)
    rows = rows.withColumn("_left", F.col("_rest") - _total([F.coalesce(s, zero) for s in shares]))
    filled = {c: F.coalesce(c, f"_share_{c}", "_left") for c in BALLOTS[:-1]} | {BALLOTS[-1]: F.coalesce(BALLOTS[-1], "_left")}
    filled[VOTERS_M] = F.coalesce(VOTERS_M, F.floor(F.col(VOTERS).cast("double") * F.col("_male")))
    done = rows.withColumns(filled).select(ROW_ID, REGION, PROVINCE, TOWN, *COUNTS)
    return done.where(reduce(lambda a, b: a & b, [F.col(c) >= 0 for c in COUNTS]))
