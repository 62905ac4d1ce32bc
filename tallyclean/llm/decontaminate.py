"""Benchmark passages in documents: SimHash of item-sized windows, Hamming blocks, exact check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm.lookup import rows_without
from tallyclean.llm.shingles import let, passages_like, runs, with_shingles, word_codes, words
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

# A fingerprint has four blocks of 16 bits.  An item is listed under every value that differs from its own
# block in this many bits at most, so two fingerprints within the radius meet in a block at least.
REACH = (3, 3, 3, 4)
RADIUS = sum(REACH) + len(REACH) - 1
# Two shingle lists with similarity 0.8 differ in 10 of 64 bits on average, and in more than 16 in about 2 of 100 cases.


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles, repeats included."""

    def majority(items: Column, place: Column) -> Column:
        ones = F.aggregate(items, F.lit(0), lambda n, s: n + F.getbit(s, place).cast("int"))
        return F.when(2 * ones > F.size(items), F.call_function("shiftleft", F.lit(1).cast("long"), place)).otherwise(F.lit(0))

    places = F.sequence(F.lit(0), F.lit(63))
    start = F.lit(0).cast("long")
    return let(shingles, lambda items: F.aggregate(places, start, lambda bits, p: bits.bitwiseOR(majority(items, p))))


def _blocks(value: Column) -> list[Column]:
    return [F.shiftrightunsigned(value, 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(len(REACH))]


def _neighbours(value: Column) -> Column:
    """For each block, all values within its reach."""

    def near(block: Column, reach: int) -> Column:
        changes = ",".join(str(m) for m in range(1 << 16) if m.bit_count() <= reach)
        return F.transform(F.split(F.lit(changes), ",").cast("array<long>"), lambda change: block.bitwiseXOR(change))

    return F.array(*[near(block, reach) for block, reach in zip(_blocks(value), REACH, strict=True)])


def _common(a: Column, b: Column) -> Column:
    """How many shingles two lists have in common, each as often as in both."""
    times = lambda items, s: F.size(F.filter(items, lambda x: x == s))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))


def _short_items(docs: DataFrame, items: DataFrame, below: int) -> list[DataFrame]:
    """Where whole items of fewer than ``below`` words stand in documents, one table for each length."""
    lengths = items.select(F.size("codes").alias("n")).where(F.col("n").between(1, below - 1)).distinct().collect()
    found = []
    for n in sorted(r.n for r in lengths):
        few = items.where(F.size("codes") == n).select("item_id", runs(F.col("codes"), n).alias("shingles"))
        places = with_shingles(passages_like(docs, items.where(F.size("codes") == n), n), docs, n)
        found.append(places.join(few, "shingles").groupBy("doc_id", "item_id").agg(F.min("first").alias("first_word"), F.lit(n).alias("n_words"), F.lit(1.0).alias("similarity")))
    return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, least: float = 0.8) -> DataFrame:
    """Where documents repeat a benchmark item, verbatim or nearly so.

    Returns ``doc_id, item_id, first_word, n_words, similarity``, one row for each
    document and item, at the best place.  The similarity is the weighted Jaccard
    similarity of word shingles, each weighted by how often it occurs; it is at
    least ``least``.  Case is ignored.

    Windows as long as an item are fingerprinted wherever a document shares a shingle
    with the benchmark, in the same place.  Fingerprints within the Hamming radius of an
    item of the same length meet in a block, and about one in fourteen others; the full
    shingle lists decide.

    Items of fewer than ``shingle_words`` words have no shingle and are found where all
    their words stand in a row.  Null texts and items without a word match nothing.
    Repeated rows give no more rows.
    """
    docs = docs.select("doc_id", "text")
    items = stored(benchmark.select("item_id", word_codes(F.col("text")).alias("codes")), "items")
    short = _short_items(docs, items, shingle_words)
    items = items.where(F.size("codes") >= shingle_words)
    windows = stored(passages_like(docs, items, shingle_words), "windows")
    windows = with_shingles(windows, docs, shingle_words).where(F.size("shingles") > 0)
    windows = stored(windows.dropDuplicates(["doc_id", "first", "length", "shingles"]).withColumn("print", fingerprint(F.col("shingles"))), "windows")
    known = items.select("item_id", F.xxhash64("codes").alias("item"), F.size("codes").alias("length"), runs(F.col("codes"), shingle_words).alias("item_shingles"))
    index = known.dropDuplicates(["item"]).select("item", "length", fingerprint(F.col("item_shingles")).alias("item_print"))
    index = index.select("*", F.posexplode(_neighbours(F.col("item_print"))).alias("block", "values"))
    # Stored, so that Spark knows its size, which is thousands of rows for an item.
    index = stored(index.select("item", "length", "item_print", "block", F.explode("values").alias("bits")), "index")
    left = windows.select("*", F.posexplode(F.array(*_blocks(F.col("print")))).alias("block", "bits"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    found = left.join(index, ["length", "block", "bits"]).where(near).join(known.drop("length"), "item")
    both = _common(F.col("shingles"), F.col("item_shingles"))
    found = found.withColumn("similarity", both / (F.size("shingles") + F.size("item_shingles") - both)).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("first")).alias("at"), "length")).alias("best")
    found = found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        F.greatest(-F.col("best.at"), F.lit(0)).alias("first_word"),
        F.col("best.length").alias("n_words"),
        F.col("best.similarity").alias("similarity"),
    )
    return reduce(DataFrame.union, short, found)


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return benchmark_passages(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str, least_words: int = 5) -> DataFrame:
    """``docs`` without those that repeat an item of the ``benchmark`` table.

    Items of fewer than ``least_words`` words are common phrases and cost no document.
    Rows with a null text or ``doc_id`` are kept, and so are all columns.
    """
    items = read_table(spark, tables_dir, "benchmark", ["item_id", "text"]).where(F.size(words(F.col("text"))) >= least_words)
    return rows_without(docs, stored(benchmark_passages(docs, items).select("doc_id").distinct(), "leaks"))
