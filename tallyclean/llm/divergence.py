"""How the sources of a language differ in their words, and which words set each source apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyclean.llm.wordhash import text_bytes
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

LEAST_DOCS = 10
TOP = 10
HELD_TERMS = 300_000  # counts that a task gathers before it hands them on
SCALE = 1_000_000_000

# Bytes of terms: letters, the capitals A to Z as small ones, and all of other characters than ASCII.  The rest separates them.
_TERM_BYTES = bytes(c if 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents that hold it, by language and source, combined within a task."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            terms = pa.array(list(n), pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), terms]
            figures = [pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + figures, ["lang", "source", "term", "n", "docs"])
        groups.clear()

    for batch in batches:
        data, at = text_bytes(batch.column("text"))
        texts, at = data.tobytes().translate(_TERM_BYTES), at.tolist()
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for i, name in enumerate(names):
            n, docs = groups.setdefault(name, (Counter(), Counter()))
            terms = texts[at[i] : at[i + 1]].split()
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in groups.values()) > HELD_TERMS:
            yield from handed_on()
    yield from handed_on()


def skyband(rows: Rows, k: int) -> Rows:
    """The terms that fewer than ``k`` others dominate.

    ``rows`` holds counts in the group, counts in the language, and terms.  A term dominates
    another if its group count is not lower, its language count not higher, and it comes
    earlier.  Terms are visited so that all that dominate one come before it; comparing it
    with the ones retained so far is enough, as ``k`` of its dominators are among them.
    """
    n, total, terms = rows
    place = np.empty(len(terms), np.int64)
    place[np.argsort(terms, kind="stable")] = np.arange(len(terms))
    kept: list[int] = []
    totals, places = np.empty(len(n), np.int64), np.empty(len(n), np.int64)
    for i in np.lexsort((place, total, -n)).tolist():
        m = len(kept)
        if m < k or np.count_nonzero((totals[:m] <= total[i]) & (places[:m] < place[i])) < k:
            totals[m], places[m] = total[i], place[i]
            kept.append(i)
    return n[kept], total[kept], terms[kept]


def _skybands(k: int):
    """The skyband of each language and source over the rows of a task, renewed with every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple[str, str], Rows] = {}
        for batch in batches:
            names = pa.table({c: batch.column(c) for c in ("lang", "source")}).append_column("at", pa.array(range(len(batch))))
            figures = [batch.column(c).to_numpy() for c in ("n", "lang_n")]
            terms = np.array([t.encode() for t in batch.column("term").to_pylist()], object)
            for group in names.group_by(["lang", "source"]).aggregate([("at", "list")]).to_pylist():
                at, name = np.array(group["at_list"]), (group["lang"], group["source"])
                rows = tuple(column[at] for column in (*figures, terms))
                if name in bands:
                    rows = tuple(np.concatenate(pair) for pair in zip(bands[name], rows, strict=True))
                bands[name] = skyband(rows, k)
        for (lang, source), (n, total, terms) in bands.items():
            names = [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string())]
            columns = [pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(total, pa.int64())]
            yield pa.RecordBatch.from_arrays(names + columns, ["lang", "source", "term", "n", "lang_n"])

    return run


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language, by number, the sum of the divergences of their shares of each term."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        of = langs.indices.to_numpy()
        shares = batch.column("shares")
        first = shares.offsets.to_numpy()
        flat = shares.values.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(of == code)
            sources = first[rows[0] + 1] - first[rows[0]]
            p = flat[first[rows][:, None] + np.arange(sources)]
            sums = np.stack([((p - p[:, [i]]) ** 2 // (p + p[:, [i]])).sum(axis=0) for i in range(sources)])
            i, j = np.indices(sums.shape, np.int32)
            columns = [pa.array([lang] * sums.size, pa.string()), pa.array(i.ravel()), pa.array(j.ravel()), pa.array(sums.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "i", "j", "value"])


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one."""
    return 1 + F.call_function("div", SCALE * (n.cast("decimal(20,0)") + 2), total.cast("decimal(20,0)") + 2 * terms)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """Compare the term shares of all sources of each language: ``lang, source, part, item, value, rank``.

    A language keeps the terms that occur in at least ``least_docs`` of its documents.  For two
    shares p and q of a term, the divergence is (p - q)^2 / (p + q), rounded down.  Rows of part
    ``pair`` rank the other sources of the language by the sum over all kept terms, those of part
    ``term`` the ``top`` terms that the source uses more than the language as a whole.

    For the terms, every task keeps only those that could still be among the ``top``: a term with
    as many better ones in both counts and in order can't be, whatever the totals turn out to
    be.  These few are merged for each source and ranked exactly.

    A null text, language or source counts as an empty one, and an empty text still makes its
    source appear.  Repeated rows count each time.  An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    found = F.collect_list(F.struct("source", "n")).alias("found")  # no longer than the list of sources
    terms = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), found)
    terms = stored(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0), "sources")

    lists = groups.groupBy("lang", "terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    n_of = lambda s: F.coalesce(F.try_element_at(F.map_from_entries("found"), s.source), F.lit(0))
    shares = F.transform("sources", lambda s: _share(n_of(s), s.total, F.col("terms")))
    sums = terms.join(lists, "lang").select("lang", shares.alias("shares")).mapInArrow(_pair_sums, "lang string, i int, j int, value long")
    sums = sums.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    pairs = lists.select("lang", "sources", F.posexplode("sources").alias("i", "one"))
    pairs = pairs.select("lang", "i", "one", F.posexplode("sources").alias("j", "other")).where("i != j")
    pairs = pairs.join(sums, ["lang", "i", "j"], "left").fillna(0, ["value"])
    pairs = pairs.select("lang", F.col("one.source").alias("source"), F.col("other.source").alias("item"), "value")

    kinds = "lang string, source string, term string, n long, lang_n long"
    bands = terms.select("lang", F.inline("found"), "term", "lang_n").select("lang", "source", "term", "n", "lang_n").mapInArrow(_skybands(top), kinds)
    bands = bands.repartition("lang", "source").mapInArrow(_skybands(top), kinds).join(groups, ["lang", "source"])
    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    telling = bands.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    telling = telling.select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return _ranked(pairs, "pair").union(_ranked(telling, "term").where(F.col("rank") <= top))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the ``documents`` table."""
    return source_divergence(read_table(spark, tables_dir, "documents", ["text", "lang", "source"]))
