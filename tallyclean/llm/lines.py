"""Repeated lines across documents: an exact set-similarity join with prefix, position and length filters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclean.llm.lookup import marked, marks, rows_with, rows_without
from tallyclean.llm.shingles import let, word_codes, words
from tallyclean.llm.wordhash import mix
from tallyclean.session import discard, stored
from tallyclean.sources.tables import read_table

COUNTERS = 1 << 16
AT_ONCE = 14  # bits for the number of a line among those summarised together
ROUNDS = 4  # parts of the join on rare words, so that only one part's rows are on disk at a time
CROWD = 8  # near copies of one line that make it worth looking for more of them
LINE = ["doc_id", "line"]
FACTS = [*LINE, "n", "odd0", "odd1"]
Pair = dict[str, Column]


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _commonness(docs: DataFrame) -> Column:
    """How often words occur in all documents, as steps of a quarter power of two in the high byte.

    Words share a fixed number of counters by hash, so the counts have the same size for any number of words.
    """
    code = F.xxhash64("word")
    counts = docs.select(F.explode(words(F.lower("text"))).alias("word")).groupBy(F.pmod(code, F.lit(COUNTERS)).alias("at")).count()
    step = F.least(F.floor(4 * F.log2(F.col("count"))), F.lit(127))
    steps = {r.at: r.step for r in counts.select("at", step.alias("step")).collect()}
    return F.split(F.lit(",".join(str(steps.get(i, 0) << 56) for i in range(COUNTERS))), ",").cast("array<long>")


def _summary(lists: pa.ListArray, steps: np.ndarray, percent: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Which lines have words, and for each of them the columns ``n, whole, keys, odd0, odd1, rare``.

    ``lists`` has the word hashes of each line.  ``n`` is the size of its set and ``whole`` a hash
    of the set.  ``keys`` are hashes of the two smallest and of the two largest members.  The bits
    of ``odd0`` and ``odd1`` tell for 128 groups of hashes whether an odd number of words is in it.
    ``rare`` has the rarest words, rarest first, as many as one of which two similar sets must share.
    """
    low = np.uint64(64 - AT_ONCE)
    codes = lists.flatten().to_numpy().view(np.uint64)
    line = np.repeat(np.arange(len(lists), dtype=np.uint64), np.diff(lists.offsets.to_numpy())) << low
    key = line | (codes & np.uint64((1 << int(low)) - 1))
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.zeros(0, bool)
    codes, line = codes[order][new], line[order][new]
    filled, first, n = np.unique(line, return_index=True, return_counts=True)
    if not len(filled):
        return filled.astype(np.int64), []
    last, several = first + n - 1, n > 1
    ends = [(first, first + several), (last, last - several)]
    keys = np.stack([mix(mix(codes[i] + np.uint64(k)) + codes[j]) for k, (i, j) in enumerate(ends)], axis=1)
    bit = np.uint64(1) << (codes & np.uint64(63))
    upper = codes >> np.uint64(63) == 1
    odd = [np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), first) for half in (upper, ~upper)]
    rank = np.sort(line | steps[codes & np.uint64(COUNTERS - 1)] << (low - np.uint64(7)) | codes >> np.uint64(AT_ONCE + 7))
    count = n - -(-n * percent // 100) + 1
    rarest = rank[np.arange(len(rank)) - np.repeat(first, n) < np.repeat(count, n)] << np.uint64(AT_ONCE)
    tokens = (mix(rarest) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    lists_of = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))
    longs = [x.view(np.int64) for x in (np.add.reduceat(mix(codes), first), *odd)]
    columns = [pa.array(n, pa.int32()), pa.array(longs[0]), lists_of(keys.ravel().view(np.int64), np.full(len(n), 2))]
    return (filled >> low).astype(np.int64), [*columns, pa.array(longs[1]), pa.array(longs[2]), lists_of(tokens, count)]


def _summaries(docs: DataFrame, percent: int) -> DataFrame:
    """All lines with a word, as :func:`_summary` describes them."""
    # The counts go to the tasks once, not with every plan that reads the lines.
    steps = docs.sparkSession.range(1).select(_commonness(docs).alias("steps")).head().steps
    steps = np.array(steps, np.uint64) >> np.uint64(56)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1 << AT_ONCE):
                some = batch.slice(start, 1 << AT_ONCE)
                filled, columns = _summary(some.column("codes"), steps, percent)
                if columns:
                    ids = [some.column(c).take(pa.array(filled)) for c in LINE]
                    yield pa.RecordBatch.from_arrays([*ids, *columns], [*LINE, "n", "whole", "keys", "odd0", "odd1", "rare"])

    kinds = "line int, n int, whole long, keys array<long>, odd0 long, odd1 long, rare array<int>"
    codes = _lines(docs).select(*LINE, word_codes(F.col("content")).alias("codes"))
    return codes.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {kinds}")


def _pair(line: str = "", first: str = "first_") -> Pair:
    """The columns of a line, and those of another one under names with ``first_``."""
    return {c: F.col(line + c) for c in FACTS} | {f"first_{c}": F.col(first + c) for c in FACTS}


def _least_common(pair: Pair, percent: int) -> Column:
    """The fewest common tokens of two sets at the similarity asked for."""
    return F.ceil(percent * (pair["n"] + pair["first_n"]) / (100 + percent))


def _earlier(pair: Pair) -> Column:
    same = pair["first_doc_id"] == pair["doc_id"]
    return (pair["first_doc_id"] < pair["doc_id"]) | same & (pair["first_line"] < pair["line"])


def _possible(pair: Pair, percent: int) -> Column:
    """Whether sizes and parities leave room for enough common tokens.

    Each bit in which the parities differ stands for a token that only one set has.
    """
    apart = sum(F.bit_count(pair[c].bitwiseXOR(pair[f"first_{c}"])) for c in ("odd0", "odd1"))
    fits = 100 * F.least(pair["n"], pair["first_n"]) >= percent * F.greatest(pair["n"], pair["first_n"])
    return fits & (pair["n"] + pair["first_n"] - apart >= 2 * _least_common(pair, percent))


def _room(pair: Pair, place: Column, first_place: Column, percent: int) -> Column:
    """Whether the tokens from a common one on can be enough, as they are from the first common one of a similar pair."""
    return F.least(pair["n"] - place, pair["first_n"] - first_place) >= _least_common(pair, percent)


def _as_first(table: DataFrame, *names: str) -> DataFrame:
    return table.select(*[F.col(c).alias(f"first_{c}") for c in FACTS], *names)


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that repeat an earlier line of any document: ``doc_id, line, first_doc_id, first_line, words``.

    Lines are numbered from 0 and ordered by ``doc_id`` and number.  A line is listed once,
    with an earlier line whose set of words has a Jaccard similarity of at least ``percent``
    with its own.  ``words`` is the size of its set.  Case is ignored, and lines without a word are never listed.

    Lines with equal sets are matched by a hash of the set.  Of the others, most near
    copies are found by the first line that shares two of their smallest or largest token hashes.
    Where many are found, the shortest of them meet the rest of their group, so that few lines
    of a large group have to meet all others.
    What is left meets every earlier line with a common token among its rarest ones, as
    two sets this similar must have; sizes, the place of that token and parity bits rule
    out nearly all pairs before the full sets are compared.

    Null texts have no lines.  Rows without ``doc_id`` are ignored, and rows that repeat a
    ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    lines = stored(_summaries(docs, percent), "lines")

    heads = lines.groupBy("whole", "n").agg(F.min(F.struct(*LINE)).alias("head"))
    heads = heads.select("whole", F.col("head.doc_id").alias("first_doc_id"), F.col("head.line").alias("first_line"))
    by_whole = lines.select(*LINE, "n", "whole").join(heads, "whole")
    earlier = _earlier(_pair())
    equal = stored(by_whole.where(earlier).select(*LINE, "first_doc_id", "first_line", F.col("n").alias("words")).distinct(), "repeats")
    single = stored(lines.drop("whole").join(heads.select(F.col("first_doc_id").alias("doc_id"), F.col("first_line").alias("line")), LINE, "left_semi"), "lines")
    discard(lines)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """One earlier line for each line of ``pairs`` whose full sets are similar enough."""
        pairs = stored(pairs.select(*LINE, "first_doc_id", "first_line").distinct(), "pairs")
        wanted = stored(pairs.select(*LINE).union(pairs.select("first_doc_id", "first_line")).distinct(), "wanted")
        sets = rows_with(_lines(docs), wanted).dropDuplicates(LINE).select(*LINE, F.array_distinct(word_codes(F.col("content"))).alias("words"))
        sets = stored(sets, "sets")
        firsts = sets.select(F.col("doc_id").alias("first_doc_id"), F.col("line").alias("first_line"), F.col("words").alias("first_words"))
        both = F.size(F.array_intersect("words", "first_words"))
        alike = 100 * both >= percent * (F.size("words") + F.size("first_words") - both)
        found = pairs.join(sets, LINE).join(firsts, ["first_doc_id", "first_line"]).where(alike)
        first = F.min(F.struct("first_doc_id", "first_line")).alias("first")
        found = found.groupBy(*LINE).agg(first, F.max(F.size("words")).alias("words"))
        found = stored(found.select(*LINE, "first.*", "words"), "repeats")
        for table in (pairs, wanted, sets):
            discard(table)
        return found

    keyed = single.select(*FACTS, F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min(F.struct(*FACTS)).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    near = keyed.join(_as_first(first.select("first.*", "key"), "key"), "key").where(earlier & _possible(_pair(), percent))
    near = confirmed(near)

    # Lines around one common passage share its rare tokens, and the shortest of them resemble most others.
    crowds = near.groupBy("first_doc_id", "first_line").count().where(F.col("count") >= CROWD).drop("count")
    crowd = stored(near.join(crowds, ["first_doc_id", "first_line"]).select(*LINE), "crowd")
    if not crowd.isEmpty():
        edges = crowd.agg(F.percentile_approx("doc_id", [0.25, 0.5, 0.75])).head()[0]
        quarter = sum((F.col("doc_id") > edge).cast("int") for edge in edges)
        tokens = lambda some: some.select(*FACTS, F.explode("rare").alias("token"))
        short = tokens(single.join(crowd, LINE)).groupBy("token", quarter.alias("quarter")).agg(F.min(F.struct("n", *[c for c in FACTS if c != "n"])).alias("first"))
        short = stored(_as_first(short.select("first.*", "token"), "token"), "short")
        left = tokens(single.join(near.select(*LINE), LINE, "left_anti"))
        likely = left.where(marked(F.col("token"), marks(short.select(F.col("token").alias("value")))))
        near = near.union(confirmed(likely.join(short, "token").where(earlier & _possible(_pair(), percent))))

    # Lines that are matched already can only be the earlier one of a pair; their places count down from -1.
    # Both sides of the join are the same table, so it is shuffled once.
    done = near.select(*LINE, F.lit(True).alias("done"))
    left = stored(single.join(done, LINE, "left").select(*FACTS, "done", "rare"), "left")
    discard(single)
    rare = left.select(*FACTS, "done", F.posexplode("rare").alias("place", "token"))
    place = F.when(F.col("done"), -1 - F.col("place")).otherwise(F.col("place")).alias("place")
    rare = rare.select("token", place, *FACTS)
    sides = _pair("x.", "y.")
    first_place = F.greatest(F.col("y.place"), -1 - F.col("y.place"))

    def open_pairs(part: int) -> DataFrame:
        some = rare.where(F.pmod("token", F.lit(ROUNDS)) == part)
        x, y = some.alias("x"), some.alias("y")
        pairs = x.join(
            y,
            (F.col("x.token") == F.col("y.token"))
            & (F.least(F.col("x.place"), first_place) >= 0)
            & _earlier(sides)
            & _possible(sides, percent)
            & _room(sides, F.col("x.place"), first_place, percent),
        )
        return stored(pairs.select(*[sides[c].alias(c) for c in (*LINE, "first_doc_id", "first_line")]), "open")

    parts = [open_pairs(part) for part in range(ROUNDS)]
    discard(left)
    last = confirmed(reduce(DataFrame.union, parts))
    for part in parts:
        discard(part)
    return equal.union(near).union(last)


def repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the ascending places ``gone``: the stretches between them, put together."""
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))

    def stretches(e: Column) -> Column:
        between = lambda k: F.slice(lines, F.get(e, k) + 2, F.get(e, k + 1) - F.get(e, k) - 1)
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(e) - 2), between))

    return let(edges, stretches)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str, least_words: int = 5) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and without documents that have no word left by that.

    Repeated lines in a row go together if they have ``least_words`` words or more; a lone
    shorter one, such as a heading, carries no passage and stays.  ``n_chars`` follows the
    text.  All other columns stay as they are.  Null texts and rows without ``doc_id`` are kept.
    """
    found = repeated_lines(docs).groupBy(*LINE).agg(F.max("words").alias("words"))
    run = F.col("line") - F.row_number().over(Window.partitionBy("doc_id").orderBy("line"))
    found = found.withColumn("run", run).withColumn("together", F.sum("words").over(Window.partitionBy("doc_id", "run")))
    gone = found.where(F.col("together") >= least_words).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("gone"))
    gone = stored(gone.withColumnRenamed("doc_id", "gone_doc_id"), "gone")
    listed = gone.select(F.col("gone_doc_id").alias("doc_id"))
    joined = rows_with(docs, listed).select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("gone_doc_id"))
    # Rows that repeat a doc_id may have fewer lines than the one that was looked at.
    lines = let(F.split("row.text", "\n"), lambda x: _without(x, F.filter("gone", lambda i: i < F.size(x))))
    joined = joined.withColumn("left", F.array_join(lines, "\n")).where(F.col("left").rlike("[^ \\t-\\r]"))
    new = {"text": F.col("left"), "n_chars": F.length("left")}
    columns = [new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    return rows_without(docs, listed).union(joined.select(*columns))
