"""Picking rows of a large table by a list of keys, without moving the rows that have none of them.

A bitmap of the keys' hashes has a fixed size and travels with the plan.  It lets the
listed rows through and a few others; only these take part in the exact join.  The more
keys, the more others pass, which costs time but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 14  # of 64 bits: a million bits


def marks(values: DataFrame) -> Column:
    """The bitmap of all numbers in the column ``value``."""
    slot = F.pmod("value", F.lit(WORDS * 64))
    bits = values.select(F.shiftright(slot, 6).alias("at"), F.expr("1L << cast(pmod(value, 64) as int)").alias("bit"))
    found = {r.at: r.bits for r in bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect()}
    return F.split(F.lit(",".join(str(found.get(i, 0)) for i in range(WORDS))), ",").cast("array<long>")


def marked(value: Column, bitmap: Column) -> Column:
    """Whether ``value`` may be one of the numbers in the bitmap; true for all that are."""
    word = F.get(bitmap, F.shiftright(F.pmod(value, F.lit(WORDS * 64)), 6).cast("int"))
    return F.getbit(word, F.pmod(value, F.lit(64)).cast("int")) == 1


def _perhaps(keys: DataFrame) -> Column:
    return marked(F.xxhash64(*keys.columns), marks(keys.select(F.xxhash64(*keys.columns).alias("value"))))


def rows_with(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose key is in ``keys``, which has the key columns only."""
    return table.where(_perhaps(keys)).join(keys, keys.columns, "left_semi")


def rows_without(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The other rows of ``table``, those with a null in the key included."""
    perhaps = _perhaps(keys)
    return table.where(~perhaps).union(table.where(perhaps).join(keys, keys.columns, "left_anti"))
