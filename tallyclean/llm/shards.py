"""Shards of near-equal size: best-fit-decreasing packing of groups that must stay together."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyclean.session import stored
from tallyclean.sources.tables import read_table

PARCELS = 16_384  # groups too small to matter are packed in so many parcels
ROWS_IN_BLOCK = 100_000


class _Node:
    __slots__ = ("key", "order", "left", "right")

    def __init__(self, key: tuple[int, int], order: float):
        self.key, self.order, self.left, self.right = key, order, None, None


class Bins:
    """Open bins in a balanced search tree (a treap) by room left, so that the tightest fit is found in few steps."""

    def __init__(self) -> None:
        self.root: _Node | None = None
        self.random = random.Random(5)

    def add(self, room: int, shard: int) -> None:
        key = (room, shard)
        left, right = self._split(self.root, key)
        self.root = self._join(self._join(left, _Node(key, self.random.random())), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that holds ``size``, or None."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        node = right
        while node.left:
            node = node.left
        _, rest = self._split(right, (node.key[0], node.key[1] + 1))
        self.root = self._join(left, rest)
        return node.key

    def _split(self, node: _Node | None, key: tuple[int, int]):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, right = self._split(node.right, key)
            return node, right
        left, node.left = self._split(node.left, key)
        return left, node

    def _join(self, left: _Node | None, right: _Node | None) -> _Node | None:
        if left is None or right is None:
            return left or right
        if left.order < right.order:
            left.right = self._join(left.right, right)
            return left
        right.left = self._join(left, right.left)
        return right


def pack(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """A shard for each size, and how many shards there are: the largest first, each where it fits tightest.

    A size above the capacity gets a shard of its own.
    """
    bins, shards, used = Bins(), [0] * len(sizes), 0
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = bins.take_tightest(sizes[k])
        room, shard = found or (max(capacity, sizes[k]), used)
        used += found is None
        shards[k] = shard
        bins.add(room - sizes[k], shard)
    return shards, used


def level(sizes: list[int], n: int) -> list[int]:
    """A shard for each size, with ``n`` shards of the smallest capacity into which the sizes can be packed.

    A size above what the shards have to hold on average gets one to itself, and the rest is
    levelled over the others.
    """
    order, rest, alone = sorted(range(len(sizes)), key=lambda k: -sizes[k]), sum(sizes), 0
    while alone < min(n - 1, len(sizes)) and sizes[order[alone]] * (n - alone) > rest:
        rest -= sizes[order[alone]]
        alone += 1
    shards = [0] * len(sizes)
    for shard, k in enumerate(order[:alone]):
        shards[k] = shard
    for k, shard in zip(order[alone:], _levelled([sizes[k] for k in order[alone:]], n - alone), strict=True):
        shards[k] = alone + shard
    return shards


def _evened(sizes: list[int], shards: list[int], n: int) -> list[int]:
    """Move sizes from the fullest shard to the emptiest while that brings the two closer."""
    members: list[list[int]] = [[] for _ in range(n)]
    for k, shard in enumerate(shards):
        members[shard].append(k)
    loads = [sum(sizes[k] for k in found) for found in members]
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        k = min(members[full], key=lambda k: abs(2 * sizes[k] - gap), default=None)
        if k is None or sizes[k] >= gap:
            return shards
        members[full].remove(k)
        members[empty].append(k)
        loads[full] -= sizes[k]
        loads[empty] += sizes[k]
        shards[k] = empty


def _levelled(sizes: list[int], n: int) -> list[int]:
    low = max([-(-sum(sizes) // n), *sizes], default=0)
    high = 2 * low
    best = pack(sizes, high)[0]
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        shards, used = pack(sizes, middle)
        if used <= n:
            best, high = shards, middle
        else:
            low = middle
    shards, used = pack(sizes, low)
    return _evened(sizes, shards if used <= n else best, n)


def sharded(docs: DataFrame, n: int = 16) -> DataFrame:
    """Documents in ``n`` shards of near-equal size: ``doc_id, size, text_crc32, shard, slot``.

    A document's size is the UTF-8 length of its text plus one.  Equal texts (null ones
    count as equal) form a group, which is never divided; one that is larger than a
    shard should be gets a shard to itself, and the other shards stay even.  ``slot`` numbers the documents of a
    shard from 0 without gaps.  Every row of ``docs`` is placed, repeated ones too.

    The large groups, of which there can be only a few thousand for a given number of
    shards, are packed one by one.  The others are first gathered in a fixed number of
    parcels, each a small part of a shard, so the packing itself takes no longer for more documents.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text", F.col("text").isNull()).alias("code"),
    )
    rows = stored(rows, "sizes")
    group = ["code", "size", "text_crc32"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("total"))
    everything = rows.agg(F.sum("size")).first()[0] or 0
    parcel = F.when(F.col("total") * PARCELS >= everything, F.xxhash64(*group)).otherwise(F.pmod(F.xxhash64(*group), F.lit(PARCELS)))
    groups = stored(groups.withColumn("parcel", parcel), "groups")
    units = groups.groupBy("parcel").agg(F.sum("total").alias("total")).orderBy("parcel").collect()  # 2 * PARCELS rows at most
    shards = level([u.total for u in units], n)
    placed = docs.sparkSession.createDataFrame([(u.parcel, s) for u, s in zip(units, shards, strict=True)], "parcel long, shard int")

    where = groups.join(F.broadcast(placed), "parcel").select(*group, "shard")
    blocks = max(1, rows.count() // (n * ROWS_IN_BLOCK) + 1) * 8
    rows = stored(rows.join(where, group).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(blocks))), "placed")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return rows.withColumn("place", place).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sixteen shards of near-equal bytes."""
    found = sharded(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), 16)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
