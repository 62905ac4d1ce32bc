"""Checks of a message log against what its consumer received, and how far it stood at given times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclean.operators.quantiles import exact_quantiles
from tallyclean.session import stored

PARTITION = ("topic", "partition")
MESSAGE = (*PARTITION, "offset")
BLOCK = 100_000  # offsets that one task ranks


def matched_receipts(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every message of the log or the receipts: ``in_log``, ``receipts`` (their number), and ``sent`` and ``got`` in microseconds.

    Both tables are stacked and grouped by message, so each is shuffled once and a topic
    partition of any size is spread over all tasks.
    """
    none = F.lit(None).cast("long")
    log = messages.select(*MESSAGE, F.unix_micros("timestamp").alias("sent"), none.alias("got"))
    got = receipts.select(*MESSAGE, none.alias("sent"), F.unix_micros("received_at").alias("got"))
    found = log.union(got).groupBy(*MESSAGE).agg(F.min("sent").alias("sent"), F.min("got").alias("got"), F.count("got").alias("receipts"))
    return found.withColumn("in_log", F.col("sent").isNotNull())


def delivery_audit(matched: DataFrame) -> DataFrame:
    """Per topic partition: messages received, missed, repeated and unknown, and the delay of the first receipt in seconds."""
    matched = stored(matched, "matched-receipts")
    received = F.col("in_log") & (F.col("receipts") > 0)
    delay = F.when(received, F.col("got") - F.col("sent"))
    counts = matched.withColumn("delay", delay).groupBy(*PARTITION).agg(
        F.count_if("in_log").alias("messages"),
        F.count_if(received).alias("received"),
        F.count_if(F.col("in_log") & ~received).alias("missed"),
        F.coalesce(F.sum(F.when(received, F.col("receipts") - 1)), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum(F.when(~F.col("in_log"), F.col("receipts"))), F.lit(0)).alias("unknown"),
        (F.max("delay") / 1e6).alias("max_delay"),
    )
    delays = matched.where(received).groupBy(*PARTITION, delay.alias("value")).agg(F.count("*").alias("n"))
    medians = exact_quantiles(stored(delays, "delays"), PARTITION, [0.5])
    medians = medians.select(*PARTITION, (F.get("quantiles", F.lit(0)) / 1e6).alias("median_delay"))
    figures = ("messages", "received", "missed", "repeated", "unknown", "median_delay", "max_delay")
    return counts.join(medians, [*PARTITION], "left").select(*PARTITION, *figures)


def missed_messages(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """The messages of the log without a receipt, as they are, ready to be sent again."""
    return messages.join(receipts.select(*MESSAGE).distinct(), [*MESSAGE], "left_anti").select(messages.columns)


def offset_gaps(matched: DataFrame, block: int = BLOCK) -> DataFrame:
    """Longest runs of missed messages of a topic partition: ``first_offset, last_offset, messages``.

    Two missed messages lie in the same run if as many received ones come before either.
    That number is counted within blocks of offsets, and over one row per block before
    them, so runs may cross blocks of which no task holds more than one.
    """
    log = matched.where("in_log").select(*MESSAGE, (F.col("receipts") == 0).alias("missed"), F.floor(F.col("offset") / block).alias("block"))
    log = stored(log, "log-offsets")
    blocks = log.groupBy(*PARTITION, "block").agg(F.count_if(~F.col("missed")).alias("n"))
    earlier = Window.partitionBy(*PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*PARTITION, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy(*PARTITION, "block").orderBy("offset")
    ranked = log.withColumn("within", F.count_if(~F.col("missed")).over(inside)).where("missed").join(blocks, [*PARTITION, "block"])
    runs = ranked.groupBy(*PARTITION, (F.col("before") + F.col("within")).alias("received"))
    offsets = runs.agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages"))
    return offsets.drop("received")


def hourly_deadlines(messages: DataFrame) -> list[datetime]:
    """Every full UTC hour after the log's first timestamp, up to the first one after its last."""
    hours = F.sequence(F.floor(F.min(F.unix_seconds("timestamp")) / 3600) + 1, F.floor(F.max(F.unix_seconds("timestamp")) / 3600) + 1)
    found = messages.agg(F.transform(hours, lambda h: F.timestamp_seconds(h * 3600)).alias("hours")).first()
    return found.hours or []


def _next_deadline(time: Column, deadlines: Sequence[Column]) -> Column:
    """The first of the ascending ``deadlines`` that lies after ``time``, found by halving; null if there is none."""
    if not deadlines:
        return F.lit(None).cast("timestamp")
    middle = len(deadlines) // 2
    later = _next_deadline(time, deadlines[middle + 1 :])
    if not middle:
        return F.when(time < deadlines[0], deadlines[0]).otherwise(later)
    return F.when(time < deadlines[middle - 1], _next_deadline(time, deadlines[:middle])).when(time < deadlines[middle], deadlines[middle]).otherwise(later)


def standing_at_deadlines(messages: DataFrame, deadlines: Sequence[datetime] | None = None) -> DataFrame:
    """The last message of each topic partition before each deadline: ``topic, partition, deadline, offset, sent_at``.

    By default the deadlines are those of :func:`hourly_deadlines`.  The latest timestamp decides, then
    the highest offset; both are null where the partition was still silent.  Only one message for each
    partition and pair of neighbouring deadlines is shuffled; the running maximum is taken over these.
    """
    times = sorted(set(hourly_deadlines(messages) if deadlines is None else deadlines))
    marks = [F.lit(t).cast("timestamp") for t in times]
    last = F.max(F.struct(F.col("timestamp").alias("sent_at"), "offset"))
    spans = messages.groupBy(*PARTITION, _next_deadline(F.col("timestamp"), marks).alias("deadline")).agg(last.alias("last"))
    spans = stored(spans, "last-messages")
    every = F.explode(F.array(*marks)) if marks else F.explode(F.array().cast("array<timestamp>"))
    grid = spans.select(*PARTITION).distinct().select(*PARTITION, every.alias("deadline")).join(spans, [*PARTITION, "deadline"], "left")
    so_far = F.max("last").over(Window.partitionBy(*PARTITION).orderBy("deadline"))
    return grid.withColumn("last", so_far).select(*PARTITION, "deadline", "last.offset", "last.sent_at")
