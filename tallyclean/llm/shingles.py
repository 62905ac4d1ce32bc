"""Word hashes, shingles and passage search as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.llm.lookup import marked, marks, rows_with

BETWEEN_WORDS = "[ \\t-\\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for a null or blank text.

    Nearly all texts have no white space but blanks and line breaks, and splitting at
    a single character is several times as fast as at a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    rare = [F.contains(text, F.lit(c)) for c in "\t\x0b\f\r"]
    plain = F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " ")
    return F.array_remove(F.when(rare[0] | rare[1] | rare[2] | rare[3], F.split(text, BETWEEN_WORDS)).otherwise(plain), "")


def word_codes(text: Column, trim: str = "") -> Column:
    """A 64-bit hash of each lower-case word, without the characters of ``trim`` at its ends.

    Words of such characters only are left out.
    """
    found = words(F.lower(text))
    if trim:
        found = F.array_remove(F.transform(found, lambda w: F.btrim(w, F.lit(trim))), "")
    return F.transform(found, lambda w: F.xxhash64(w))


def runs(codes: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, in order, repeats included; none if there are fewer words."""
    return let(
        codes,
        lambda c: F.when(F.size(c) < size, F.array().cast("array<long>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(c) - size, F.lit(0))),
                lambda i: F.xxhash64(*[F.get(c, i + k) for k in range(size)]),
            )
        ),
    )


def passages_like(docs: DataFrame, items: DataFrame, size: int, trim: str = "") -> DataFrame:
    """Windows of ``docs`` that may hold an item: ``doc_id, first, length``.

    ``items`` has ``codes``, an item's word hashes.  A window has the length of an
    item and lies where one of its shingles of ``size`` words stands in an item of
    that length.  No other window shares a shingle with an item, so none that could
    resemble one is left out.  Windows are cut at the ends of the text.
    """
    seeds = items.select(F.size("codes").alias("length"), F.posexplode(runs(F.col("codes"), size)).alias("offset", "shingle"))
    seeds = seeds.distinct()
    wanted = marks(seeds.select(F.col("shingle").alias("value")))
    found = F.transform(
        runs(word_codes(F.col("text"), trim), size),
        lambda run, i: F.when(marked(run, wanted), F.struct(i.alias("at"), run.alias("shingle"))),
    )
    hits = docs.select("doc_id", F.inline(F.filter(found, F.isnotnull)))
    return hits.join(seeds, "shingle").select("doc_id", (F.col("at") - F.col("offset")).alias("first"), "length").distinct()


def with_shingles(windows: DataFrame, docs: DataFrame, size: int, trim: str = "") -> DataFrame:
    """``windows`` with the ``shingles`` of their words, read from the texts of the documents they lie in."""
    texts = rows_with(docs.select("doc_id", "text"), windows.select("doc_id").distinct())
    texts = texts.select("doc_id", word_codes(F.col("text"), trim).alias("codes"))
    start = F.greatest("first", F.lit(0))
    cut = F.slice("codes", start + 1, F.greatest(F.col("first") + F.col("length") - start, F.lit(0)))
    return windows.join(texts, "doc_id").select(*windows.columns, runs(cut, size).alias("shingles"))
