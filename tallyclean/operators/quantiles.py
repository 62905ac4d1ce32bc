"""Exact quantiles of 64-bit integers without gathering a column's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = (42, 21, 0)  # a value is found by its upper bits, then the middle ones, then all


def exact_quantiles(counts: DataFrame, keys: Sequence[str], shares: Sequence[float]) -> DataFrame:
    """Per group the list ``quantiles``, interpolated linearly between the two nearest ranks.

    ``counts`` has the ``keys``, a ``value`` and ``n``, how often it occurs.  Each step
    counts ranges of values and goes on with those that hold a wanted rank, so a running
    count never covers more than four million ranges, whatever the number of values.
    """
    keys = list(keys)
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("rows") - 1)).alias("at")) for i, p in enumerate(shares)]))
    wanted = counts.groupBy(*keys).agg(F.sum("n").alias("rows")).select(*keys, place.alias("q")).select(*keys, "q.*")
    ranks = F.explode(F.array(F.floor("at"), F.ceil("at")))
    wanted = wanted.select(*keys, "i", "at", ranks.alias("rank")).distinct().withColumn("left", F.col("rank"))
    upper: list[str] = []
    for step in STEPS:
        within = counts.withColumn("range", F.shiftright("value", step))
        if upper:
            within = within.withColumn("upper", F.shiftright("value", above)).join(wanted.select(*keys, "upper").distinct(), [*keys, "upper"], "left_semi")
        ranges = within.groupBy(*keys, *upper, "range").agg(F.sum("n").alias("n"))
        before = Window.partitionBy(*keys, *upper).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        found = wanted.join(ranges, [*keys, *upper]).where("left >= before and left < before + n")
        wanted = found.select(*keys, "i", "at", "rank", (F.col("left") - F.col("before")).alias("left"), F.col("range").alias("upper"))
        upper, above = ["upper"], step
    value = F.col("upper").cast("double")
    weight = F.when(F.floor("at") == F.ceil("at"), 1.0).otherwise(1 - F.abs(F.col("at") - F.col("rank")))
    each = wanted.groupBy(*keys, "i").agg(F.sum(value * weight).alias("quantile"))
    ordered = F.sort_array(F.collect_list(F.struct("i", "quantile")))
    return each.groupBy(*keys).agg(ordered.alias("all")).select(*keys, F.col("all.quantile").alias("quantiles"))
