"""How filters overlap: what each removes, and costs, in every order in which they could be applied."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclean.llm.shingles import let, words
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

RANGE = 2048  # ids in a range: the longest list that is merged at once
NOTES = ("good", "toxic")  # lists of labelled documents that are merged with those of the filters


def _gallop(ids: Sequence[int], start: int, bound: int) -> int:
    """The first place after ``start`` whose id is at least ``bound``: steps that double, then a search in the last one."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        step *= 2
    return bisect_left(ids, bound, start + step // 2 + 1, min(len(ids), start + step))


def stretches(lists: Sequence[Sequence[int]]) -> Iterator[tuple[int, int]]:
    """Merge sorted lists without repeats: ``(members, n)`` for ``n`` ids in a row that lie in the same lists.

    Bit ``k`` of ``members`` stands for list ``k``.  Where only one list goes on, its ids up to
    the next one of any other list are passed over in one search.
    """
    end = 1 << 63
    at = [0] * len(lists)
    heads = [ids[0] if len(ids) else end for ids in lists]
    while (low := min(heads)) < end:
        holders = [k for k, head in enumerate(heads) if head == low]
        n = 1
        if len(holders) == 1:
            k = holders[0]
            others = min((head for j, head in enumerate(heads) if j != k), default=end)
            n = _gallop(lists[k], at[k], others) - at[k]
        for k in holders:
            at[k] += n
            heads[k] = lists[k][at[k]] if at[k] < len(lists[k]) else end
        yield sum(1 << k for k in holders), n


def _steps(n: int) -> list[tuple[int, int]]:
    """Every filter with every set of other filters that may come before it."""
    return [(f, before) for f in range(n) for before in range(1 << n) if not before >> f & 1]


def _sizes(n: int):
    """Sizes of unions and differences of the lists in each row, summed by part."""
    steps, every = _steps(n), np.arange(1 << (n + len(NOTES)))
    earlier = np.array([every & before != 0 for _, before in steps])
    removed = np.array([every >> f & 1 != 0 for f, _ in steps]) & ~earlier
    tables = [earlier, removed, *[removed & (every >> (n + k) & 1 != 0) for k in range(len(NOTES))]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            for part, *lists in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                found = counts.setdefault(part, np.zeros(len(every), np.int64))
                for members, ids in stretches(lists):
                    found[members] += ids
            for part, found in counts.items():
                columns = [pa.array([part] * len(steps)), *[pa.array([s[i] for s in steps], pa.int32()) for i in (0, 1)]]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(table @ found) for table in tables], SIZES)

    return run


SIZES = ["part", "filter", "earlier", "before", "removed", "good_lost", "toxic_lost"]


def filter_interactions(failed: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Apply ``filters`` in every order: one row per part, order and step.

    ``failed`` has one row per document: ``doc_id``, ``part``, a boolean for each filter (true
    if the document fails it), ``good`` and ``toxic``.  Returns ``part, filter_order, step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``: how many documents
    the step's filter removes and leaves, how many that fail it were gone before, how many fail
    no other filter, and the sum of what it removes over all orders.

    Each part keeps, for every range of ids, a sorted list of the failing ids of each filter.
    Merging the lists of a range gives the sizes of all their unions and differences, and
    sizes add up over ranges, so no list is longer than a range whatever the number of
    documents.  An empty table gives no rows.
    """
    n = len(filters)
    lists = [F.sort_array(F.collect_list(F.when(F.col(c), F.col("doc_id")))).alias(c) for c in (*filters, *NOTES)]
    any_failed = F.greatest(*[F.col(c) for c in filters])
    postings = failed.where(any_failed).groupBy("part", F.floor(F.col("doc_id") / RANGE).alias("range")).agg(*lists).drop("range")
    kinds = ", ".join(f"{c} {t}" for c, t in zip(SIZES, ["string", "int", "int", *["long"] * 4], strict=True))
    sizes = postings.mapInArrow(_sizes(n), kinds).groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in SIZES[3:]])

    orders = [
        F.struct(
            F.lit("".join(filters[f] for f in order)).alias("filter_order"),
            F.lit(k + 1).alias("step"),
            F.lit(order[k]).alias("filter"),
            F.lit(sum(1 << f for f in order[:k])).alias("earlier"),
        )
        for order in permutations(range(n))
        for k in range(n)
    ]
    parts = failed.groupBy("part").agg(F.count("*").alias("documents"))
    rows = parts.select("part", "documents", F.inline(F.array(*orders))).join(sizes, ["part", "filter", "earlier"], "left").fillna(0)
    # A filter removes most where it comes first and least where it comes last.
    same = Window.partitionBy("part", "filter")
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.col("before") - F.col("removed")).alias("kept"),
        "removed",
        (F.max("removed").over(same) - F.col("removed")).alias("redundant"),
        F.min("removed").over(same).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(same).alias("shapley"),
    )


def text_filters(text: Column) -> dict[str, Column]:
    """Filters on one text: under 200 words, half of the words repeated, many capitals, any symbol."""
    figures = let(words(text), lambda w: F.struct(F.size(w).alias("words"), F.size(F.array_distinct(w)).alias("distinct")))
    few = let(figures, lambda f: F.struct((f.words < 200).alias("short"), (100 * f.distinct < 50 * f.words).alias("repeated")))
    return {"few": few, "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, by language: those of :func:`text_filters`, and copies.

    A copy (filter E) has the text of a document with a smaller ``doc_id``.  Null texts are
    taken as empty ones and a null ``lang`` as an empty name.  Rows without ``doc_id`` are left
    out; rows that repeat one count as one document, as do repeated labels.

    The first document of each text is looked up by its ``doc_id``, so a text with any number of
    copies weighs no more than others in that join.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    facts = docs.where("doc_id is not null").select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        filters["few"].alias("few"),
        filters["C"].alias("C"),
        filters["D"].alias("D"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    facts = facts.groupBy("doc_id").agg(F.min(F.struct("part", "few", "C", "D", "digest")).alias("f")).select("doc_id", "f.*")
    facts = stored(facts, "filter-facts")
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(False).alias("E"))
    yes = lambda c: F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False))
    marks = labels.groupBy("doc_id").agg(yes("quality").alias("good"), yes("toxic").alias("toxic"))
    rows = facts.join(firsts, "doc_id", "left").join(marks, "doc_id", "left")
    return rows.select(
        "doc_id",
        "part",
        F.col("few.short").alias("A"),
        F.col("few.repeated").alias("B"),
        "C",
        "D",
        F.coalesce("E", F.lit(True)).alias("E"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in NOTES],
    )


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of the five filters over all documents, by language."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    return filter_interactions(failed_filters(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"])), "ABCDE")
