"""Order-dependent operators: positional slices and row positions.

Spark keeps no file order, so every operator here takes an explicit ordering
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Ids in a block when ranking rows: a block is sorted by one task.
BLOCK_IDS = 1_000_000


def preview(df: DataFrame, order_by: str, n: int = 20, offset: int = 0, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` in ``order_by`` order, columns unchanged.

    A slice near the start is planned as a top-k, in which each task keeps at most
    ``offset + n`` rows.  Further on (beyond ``block_ids`` rows) the slice is found by
    position, so a task never holds more than a block; the key must then be a unique integer.
    """
    if offset + n <= block_ids:
        return df.orderBy(order_by).offset(offset).limit(n)
    return with_positions(df, order_by, block_ids, (offset, offset + n)).drop("position").orderBy(order_by)


def with_positions(df: DataFrame, key: str, block_ids: int = BLOCK_IDS, wanted: tuple[int, int] | None = None) -> DataFrame:
    """Add ``position``: the number of rows whose integer ``key`` is smaller (keys unique).

    Keys are cut into fixed blocks.  As they are unique, a block never holds more
    than ``block_ids`` rows, whatever gaps the keys have.  A block starts after the
    rows of all earlier ones (one row per block), and a window ranks the rows inside it.
    With ``wanted`` only the rows from its first to before its second position are kept,
    and only the blocks that hold them are ranked.
    """
    blocked = df.withColumn("_block", F.floor(F.col(key) / block_ids))
    sizes = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    if wanted:
        starts = starts.where((F.col("_start") < wanted[1]) & (F.col("_start") + F.col("_size") > wanted[0]))
    rank = F.row_number().over(Window.partitionBy("_block").orderBy(key)) - 1
    placed = blocked.join(starts, "_block").withColumn("position", F.col("_start") + rank)
    if wanted:
        placed = placed.where((F.col("position") >= wanted[0]) & (F.col("position") < wanted[1]))
    return placed.drop("_block", "_size", "_start")
