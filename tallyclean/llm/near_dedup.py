"""Near-duplicate documents: MinHash bands, checks on signatures and full sets, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm.components import connected_components
from tallyclean.llm.lookup import rows_with, rows_without
from tallyclean.llm.wordhash import by_bytes, mix, shingles, word_hashes
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

BANDS, ROWS = 32, 5  # a pair at similarity 0.8 shares no band with probability (1 - 0.8**5)**32 = 3e-6
_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(1, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def _signature(items: np.ndarray) -> np.ndarray:
    """For each universal hash function, the smallest value over the set."""
    low = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    items = items.astype(np.uint32)
    for i in range(0, len(items), 512):
        values = _FACTORS * items[i : i + 512]
        values += _TERMS
        np.minimum(low, values.min(axis=1), out=low)
    return low


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words, at = word_hashes(batch.column("text"), lower=True)
            counts, sums, xors = [], [], []
            low = np.empty((len(batch), BANDS * ROWS), np.uint32)
            for i in range(len(batch)):
                items = shingles(words[at[i] : at[i + 1]], size)
                low[i] = _signature(items)
                counts.append(len(items))
                sums.append(items.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(items))
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(batch), 1))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + low[:, k::ROWS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(xors, np.uint64).view(np.int64)),
                    pa.array([row.tobytes() for row in low], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "signature", "bands"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            words, at = word_hashes(batch.column("text"), lower=True)
            sets = [shingles(words[at[i] : at[i + 1]], size).tobytes() for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "items"])

    return run


def _similar_signatures(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(batch), -1)
                for c in ("signature_a", "signature_b")
            )
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return run


def _similar_sets(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the column of either document."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _still_split(members: DataFrame) -> DataFrame:
    """The buckets (``band``) whose documents lie in more than one component."""
    ends = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where("low != high").select("band"), "band", "left_semi")


def _pairs(table: DataFrame, one: str, other: str) -> DataFrame:
    return table.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Every document with its bucket's weightiest one, and with the weightiest outside that one's component."""
    top = F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "component"))
    first = members.groupBy("band").agg(top.alias("first"))
    beside = members.join(first, "band").where(F.col("component") != F.col("first.component"))
    second = beside.groupBy("band").agg(top.alias("second"))
    hubs = first.join(second, "band").select("band", F.explode(F.array("first", "second")).alias("hub"))
    hubs = hubs.select("band", (-F.col("hub.id")).alias("hub"), F.col("hub.component").alias("hub_component"))
    return _pairs(members.join(hubs, "band").where("component != hub_component"), "doc_id", "hub")


def _hubs_of_split(members: DataFrame) -> DataFrame:
    """Every document of a bucket that the hubs left split, with the weightiest document of that bucket."""
    hubs = members.groupBy("band").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("hub"))
    hubs = hubs.select("band", (-F.col("hub.id")).alias("hub"))
    return members.join(hubs, "band").where("doc_id != hub").select("doc_id", "component", "hub").distinct()


def _differences(percent: int):
    """The shingles in which a document differs from its hub, as far as they can show a similar document.

    Let d be the number of shingles that only one of two sets has.  Sets x and y are similar if
    d(x, y) is at most q times their sizes together, q = (100 - percent) / (100 + percent).  If y is not similar
    to the hub, then d(y, hub) is more than q times their sizes, so x and y have more than
    (d(x, hub) + q (size of hub - size of x)) / 2 of these differences in common.  The first of them in a fixed
    order thus stands early in the list of x.  In any case all but q' = (100 - percent) / percent of
    the size of a set are in common, which bounds its place in both lists.  Shingles that the hub
    lacks come first, since they are seldom shared by chance.
    """
    less, more = 100 - percent, 100 + percent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                tokens, early, rows, facts = [], [], [], []
                for x, hub in zip(part.column("items"), part.column("hub_items"), strict=True):
                    x, hub = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(hub.as_py(), np.uint64)
                    apart = np.concatenate((np.setdiff1d(x, hub, True), np.setdiff1d(hub, x, True)))
                    d, room = len(apart), less * len(x) // percent + 1
                    far = more * d > less * (len(x) + len(hub))
                    head = min(room, d - (more * d + less * (len(hub) - len(x))) // (2 * more))
                    apart = apart[: room if far else head]
                    facts.append((len(x), d, far))
                    tokens.append(apart)
                    early.append(np.arange(len(apart)) < head)
                    rows.append(len(apart))
                places = pa.array(np.concatenate([np.arange(n) for n in rows]))
                rows = pa.array(np.repeat(np.arange(len(part)), rows))
                columns = [part.column(c).take(rows) for c in ("hub", "doc_id", "component")]
                columns += [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(early)), places]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array(f).take(rows) for f in zip(*facts, strict=True)]], DIFFERENCE)

    return run


DIFFERENCE = ["hub", "doc_id", "component", "token", "early", "place", "n", "apart", "far"]


def _pairs_by_difference(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Documents of a split bucket that may be similar though one of them is not similar to the hub."""
    pairs = _hubs_of_split(members).join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("hub"), F.col("items").alias("hub_items")), "hub")
    kinds = "hub long, doc_id long, component long, token long, early boolean, place long, n long, apart long, far boolean"
    found = stored(pairs.mapInArrow(_differences(percent), kinds), "differences")
    own = ("doc_id", "component", "place", "n", "apart")
    far = found.where("far").select("hub", "token", *[F.col(c).alias(f"other_{c}") for c in own])
    # From the first difference in common on, both lists must be long enough to hold all of them.
    room = F.least(F.col("apart") - F.col("place"), F.col("other_apart") - F.col("other_place"))
    needed = (F.col("apart") + F.col("other_apart")) * (100 + percent) - (F.col("n") + F.col("other_n")) * (100 - percent)
    split = F.col("component") != F.col("other_component")
    return _pairs(found.where("early").join(far, ["hub", "token"]).where(split & (2 * (100 + percent) * room >= needed)), "doc_id", "other_doc_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent``.

    Returns ``doc_id, n_shingles, component_id, kept`` with one row per row of
    ``docs`` (``doc_id``, ``text``).  A component is named by its smallest
    ``doc_id``, whose document is the one kept.

    Documents with equal sets form a class of which one stands for all, so exact
    copies never meet each other.  Classes that share a band of their MinHash
    signatures are first compared with the hub of their bucket, the document with
    the most neighbours, which for edited copies is the original.  Where the hubs
    leave a bucket split, documents meet only if they share a shingle in which both differ
    from the hub, as similar ones must (see :func:`_differences`).  So no link between components is lost,
    and a large bucket of copies costs no more than its number of rows.  Signatures sort out the pairs whose
    estimate lies more than four standard deviations below the threshold; full sets decide.

    Fewer words than ``shingle_words`` make one shingle of the whole text.  A null
    or blank text has no shingles and is linked with nothing, and neither is a
    null ``doc_id``, whose row is kept with a null component.  Rows that repeat
    a ``doc_id`` share its component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    kinds = "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary, bands array<long>"
    signed = stored(docs.mapInArrow(_signed(shingle_words), kinds), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("n_shingles", "set_sum", "set_xor").agg(F.min("doc_id").alias("class_id"))
    heads = full.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    bands = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"), "buckets")
    weight = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    members = stored(members.select("band", "doc_id").join(weight, "doc_id"), "buckets")
    sets = rows_with(docs, stored(weight.select("doc_id"), "wanted")).mapInArrow(_sets(shingle_words), "doc_id long, items binary")
    sets = stored(sets.dropDuplicates(["doc_id"]), "sets")
    share = percent / 100
    least = share - 4 * math.sqrt(share * (1 - share) / (BANDS * ROWS))

    def links_among(pairs: DataFrame) -> DataFrame:
        likely = _with_both(pairs, heads, "signature").mapInArrow(_similar_signatures(least), "a long, b long")
        return stored(_with_both(likely, sets, "items").mapInArrow(_similar_sets(percent), "a long, b long"), "links")

    links, tried, found = None, None, None
    by_difference = lambda members: _pairs_by_difference(members, sets, percent)
    for pairs_of in (_hub_pairs, by_difference):
        named = members.withColumn("component", F.col("doc_id"))
        if found is not None:
            named = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            named = named.withColumn("component", F.coalesce("component", "doc_id"))
        pairs = pairs_of(_still_split(named))
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "pairs")
        more = links_among(pairs)
        tried = tried.union(pairs) if tried else pairs
        if links is None or not more.isEmpty():
            links = links.union(more) if links else more
            found = connected_components(links)

    by_class = classes.join(found.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "n_shingles", "set_sum", "set_xor", F.coalesce("component", "class_id").alias("component_id")
    )
    result = signed.select("doc_id", "n_shingles", "set_sum", "set_xor").join(
        by_class, ["n_shingles", "set_sum", "set_xor"], "left"
    )
    own = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), shingle_words=2)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, on shingles of five words.

    Rows that repeat a ``doc_id`` stay or go together.
    """
    return rows_without(docs, stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies"))
