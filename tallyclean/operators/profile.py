"""Profiling of raw returns: the checks that motivate the cleaning rules.

Each profile is computed in a single pass: all columns are aggregated side by
side into one row (or one row per group), and only that small result is
turned into one row per column with ``stack``.  Only exact quartiles and the
text profile count single values, with partial sums before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.numbers import guarded_value, signed_int
from tallyclean.functions.text import strip_ws
from tallyclean.operators.ordering import with_positions
from tallyclean.operators.quantiles import exact_quantiles
from tallyclean.session import stored
from tallyclean.spec import COUNTS, GUARDED, NAMES, ROW_ID, TOWN, PROVINCE, VOTES_CONTESTED


def _stack(df: DataFrame, keys: Sequence[str], per_column: dict[str, list[Column]], names: Sequence[str]) -> DataFrame:
    """Turn a wide row of per-column statistics into one row per column.

    ``per_column`` maps a column name to its statistics, all in ``names`` order.
    """
    structs = [
        F.struct(F.lit(col).alias("column"), *[v.alias(n) for v, n in zip(values, names, strict=True)])
        for col, values in per_column.items()
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def _numeric_stats(cols: Sequence[str]) -> tuple[list[Column], dict[str, list[Column]]]:
    aggs: list[Column] = []
    per: dict[str, list[Column]] = {}
    for c in cols:
        v = signed_int(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.sum(v.cast("decimal(38,0)")).alias(f"{c}__sum"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
        n = F.col(f"{c}__n")
        mean = F.try_divide(F.col(f"{c}__sum").cast("double"), n.cast("double"))
        per[c] = [n, mean, F.col(f"{c}__std"), F.col(f"{c}__min"), F.col(f"{c}__max")]
    return aggs, per


def _describe(df: DataFrame, keys: list[str], cols: Sequence[str]) -> DataFrame:
    aggs, per = _numeric_stats(cols)
    stats = _stack(df.groupBy(*keys).agg(*aggs), keys, per, ("count", "mean", "std", "min", "max"))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), signed_int(c).alias("value")) for c in cols]))
    counts = df.select(*keys, cells).where(F.col("value").isNotNull()).groupBy(*keys, "column", "value").agg(F.count("*").alias("n"))
    quartiles = exact_quantiles(stored(counts, "value-counts"), [*keys, "column"], (0.25, 0.5, 0.75))
    each = [F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    return stats.join(quartiles, [*keys, "column"], "left").select(*keys, "column", "count", "mean", "std", "min", *each, "max")


def describe_numeric(df: DataFrame, cols: Sequence[str] = COUNTS) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each count column.

    Only cells that are integers count.  Quartiles interpolate linearly between
    the two nearest ranks; they are found from stored counts per value (see
    :func:`tallyclean.operators.quantiles.exact_quantiles`).  The mean sums in exact
    decimals before dividing.
    """
    return _describe(df, [], cols)


def describe_where(df: DataFrame, group: Column, name: str = "grp", cols: Sequence[str] = COUNTS) -> DataFrame:
    """:func:`describe_numeric` per value of ``group`` (rows where it is null are left out)."""
    return _describe(df.select(group.alias(name), *cols).where(F.col(name).isNotNull()), [name], cols)


def describe_contested(df: DataFrame) -> DataFrame:
    """Count statistics split by whether a return has contested ballots."""
    v = signed_int(VOTES_CONTESTED)
    group = F.when(v > 0, F.lit("contested")).when(v.isNotNull(), F.lit("none"))
    return describe_where(df, group, "grp")


def describe_text(df: DataFrame, cols: Sequence[str] = NAMES) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its frequency of raw names.

    Values are counted per (column, value) first, with partial aggregation, so a
    very frequent name costs one row per task.  Ties for the most frequent
    value go to the smallest in code-point order.
    """
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]))
    ).where(F.col("value").isNotNull())
    counted = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    best = F.min(F.struct((-F.col("freq")).alias("neg"), F.col("value").alias("value")))
    per = counted.groupBy("column").agg(
        F.sum("freq").alias("count"), F.count(F.lit(1)).alias("distinct"), best.alias("_best")
    )
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = present.join(per, "column", "left").select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        F.col("_best.value").alias("top"),
        (-F.col("_best.neg")).cast("long").alias("freq"),
    )
    return out


def column_info(df: DataFrame) -> DataFrame:
    """Type, position and non-null count of every column, in one pass."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    structs = [
        F.struct(
            F.lit(name).alias("column"),
            F.lit(dtype).alias("data_type"),
            F.lit(i + 1).alias("position"),
            F.col(name).alias("non_null"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return counts.select(F.inline(F.array(*structs)))


def _kind(c: str) -> Column:
    return (
        F.when(F.col(c).isNull(), F.lit("null"))
        .when(F.col(c).rlike("^[0-9]+\\z"), F.lit("digits"))
        .otherwise(F.lit("other"))
    )


def type_census(df: DataFrame, cols: Sequence[str] = COUNTS) -> DataFrame:
    """How many cells of each count column are null, plain digits or other text."""
    kinds = ("null", "digits", "other")
    counts = df.agg(*[F.count_if(_kind(c) == k).alias(f"{c}__{k}") for c in cols for k in kinds])
    structs = [
        F.struct(F.lit(c).alias("column"), F.lit(k).alias("kind"), F.col(f"{c}__{k}").alias("cells"))
        for c in cols
        for k in kinds
    ]
    return counts.select(F.inline(F.array(*structs))).where(F.col("cells") > 0)


def dirty_values(df: DataFrame, cols: Sequence[str] = GUARDED) -> DataFrame:
    """Offending values of each guarded column with their counts (null for null cells)."""
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), guarded_value(c).isNull().alias("bad"))
                    for c in cols
                ]
            )
        )
    ).where(F.col("bad"))
    return pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cells"))


def name_length_profile(df: DataFrame, cols: Sequence[str] = NAMES) -> DataFrame:
    """Name lengths before and after trimming, and how many names carry padding."""
    aggs: list[Column] = []
    per: dict[str, list[Column]] = {}
    for c in cols:
        raw, trimmed = F.length(F.col(c)), F.length(strip_ws(c))
        aggs += [
            F.count(F.col(c)).alias(f"{c}__n"),
            F.min(raw).alias(f"{c}__minr"),
            F.max(raw).alias(f"{c}__maxr"),
            F.min(trimmed).alias(f"{c}__mint"),
            F.max(trimmed).alias(f"{c}__maxt"),
            F.count_if(raw != trimmed).alias(f"{c}__pad"),
        ]
        per[c] = [F.col(f"{c}__{s}") for s in ("n", "minr", "maxr", "mint", "maxt", "pad")]
    names = ("cells", "min_raw", "max_raw", "min_trimmed", "max_trimmed", "padded")
    return _stack(df.agg(*aggs), [], per, names)


def zero_counts(df: DataFrame, cols: Sequence[str] = COUNTS) -> DataFrame:
    """Number of integer cells equal to 0 in each count column."""
    counts = df.agg(*[F.count_if(signed_int(c) == 0).alias(c) for c in cols])
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("zeros")) for c in cols]
    return counts.select(F.inline(F.array(*structs)))


def approx_quartiles(df: DataFrame, cols: Sequence[str] = COUNTS, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each count column with bounded memory.

    ``percentile_approx`` returns values of the column whose rank is within
    ``1 / accuracy`` of the exact rank; with the default, well inside 1%.
    """
    aggs: list[Column] = []
    per: dict[str, list[Column]] = {}
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    for c in cols:
        v = signed_int(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.percentile_approx(v, probs, accuracy).alias(f"{c}__q")]
        q = F.col(f"{c}__q")
        per[c] = [F.col(f"{c}__n"), F.get(q, 0), F.get(q, 1), F.get(q, 2)]
    return _stack(df.agg(*aggs), [], per, ("cells", "q25", "q50", "q75"))


def approx_distinct_towns(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trimmed town names per trimmed province (HyperLogLog++)."""
    names = df.select(strip_ws(PROVINCE).alias(PROVINCE), strip_ws(TOWN).alias(TOWN))
    named = names.where(F.col(PROVINCE).isNotNull() & (F.length(F.col(TOWN)) > 0))
    return named.groupBy(PROVINCE).agg(F.approx_count_distinct(TOWN, rsd).alias("towns"))


def measure_series(df: DataFrame, bucket_size: int = 1000, cols: Sequence[str] = COUNTS) -> DataFrame:
    """Min and max of each count column per block of ``bucket_size`` consecutive returns.

    A row's position is the number of rows with a smaller ``row_id``; it is
    computed without a global sort into one task (see
    :func:`tallyclean.operators.ordering.with_positions`).
    """
    typed = df.select(ROW_ID, *[signed_int(c).alias(c) for c in cols])
    placed = with_positions(typed, ROW_ID).withColumn("bucket", F.floor(F.col("position") / bucket_size))
    measures = {"cells": F.count, "min_value": F.min, "max_value": F.max}
    per_bucket = placed.groupBy("bucket").agg(*[f(c).alias(f"{c}__{m}") for c in cols for m, f in measures.items()])
    series = _stack(per_bucket, ["bucket"], {c: [F.col(f"{c}__{m}") for m in measures] for c in cols}, tuple(measures))
    return series.where(F.col("cells") > 0).select("column", "bucket", *measures)


def profile_returns(df: DataFrame) -> dict[str, DataFrame]:
    """The whole profiling pass: every profile above, by name."""
    return {
        "column_info": column_info(df),
        "type_census": type_census(df),
        "dirty_values": dirty_values(df),
        "describe_numeric": describe_numeric(df),
        "describe_text": describe_text(df),
        "name_length_profile": name_length_profile(df),
        "zero_counts": zero_counts(df),
        "describe_contested": describe_contested(df),
        "measure_series": measure_series(df),
    }
