"""Document quality by co-training: a content view and a page view teach each other, then vote."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm.wordhash import by_bytes, text_bytes, word_hashes
from tallyclean.sources.tables import read_table

SAMPLE = 12_000  # labelled documents to learn from at most, and as many without a label
WORD_BITS = 18
CONTENT_WORDS = 400
ROUNDS = 3
CONFIDENT = 0.97
BINS = 12
NAMES = 61  # columns that sources, and languages, are hashed to
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!^~=_{}[]\\", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)


def _per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[at[1:]] - sums[at[:-1]]


def _named(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A small number for each value of a text column, the same in every process."""
    values = batch.column(name).cast(pa.string()).fill_null("").dictionary_encode()
    codes = np.array([sum(c * 31**i for i, c in enumerate(v.encode()[:64])) % NAMES for v in values.dictionary.to_pylist()], np.int64)
    return codes[values.indices.to_numpy()] if len(codes) else np.zeros(len(batch), np.int64)


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all texts in a row, where each text begins, and a row of page figures for each text.

    Page figures describe where a page comes from and its form, not what it says:
    source, language, characters, lines, words a line, shares of symbols, capitals,
    digits and immediately repeated words.
    """
    data, at = text_bytes(batch.column("text"))
    words, first = word_hashes(batch.column("text"), lower=True)
    size, n_words = np.maximum(np.diff(at), 1), np.maximum(np.diff(first), 1)
    again = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    lines = _per_text(data == 10, at) + 1
    page = np.stack(
        [
            _named(batch, "source"),
            _named(batch, "lang"),
            np.log(size),
            np.log(lines),
            np.log(n_words / lines),
            size / n_words,
            *[_per_text(kind[data], at) / size for kind in (_SYMBOLS, _CAPITALS, _DIGITS)],
            _per_text(again, first) / n_words,
        ],
        axis=1,
    )
    return (words >> np.uint64(64 - WORD_BITS)).astype(np.int32), first, page


def _chances(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 2.0) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton steps; the first column is the intercept."""
    beta, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(12):
        p = _chances(x @ beta.astype(x.dtype)).astype(float)
        curve = (x * (p * (1 - p)).astype(x.dtype)[:, None]).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), x.T @ (y - p).astype(x.dtype) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-3:
            break
    return beta


@dataclass
class Views:
    """What both classifiers need to score a batch."""

    column_of: np.ndarray  # content column of each word bucket, or -1
    edges: np.ndarray  # bin edges of the page figures after source and language
    content: np.ndarray | None = None
    page: np.ndarray | None = None
    vote: np.ndarray | None = None

    def content_rows(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which of the telling words each text has."""
        x = np.zeros((len(first) - 1, self.column_of.max() + 2), np.float32)
        x[:, 0] = 1
        columns = self.column_of[buckets]
        told = np.flatnonzero(columns >= 0)
        x[np.searchsorted(first, told, "right") - 1, columns[told] + 1] = 1
        return x

    def page_rows(self, page: np.ndarray) -> np.ndarray:
        """One column for each source, language and bin of a figure."""
        columns = [page[:, 0], NAMES + page[:, 1]]
        for k, edges in enumerate(self.edges):
            columns.append(2 * NAMES + k * (BINS + 1) + np.searchsorted(edges, page[:, k + 2]))
        x = np.zeros((len(page), 2 * NAMES + 1 + len(self.edges) * (BINS + 1)), np.float32)
        x[:, 0] = 1
        x[np.arange(len(page))[:, None], 1 + np.stack(columns, axis=1).astype(np.int64)] = 1
        return x

    def score(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of being good by content, by page, and by both."""
        buckets, first, page = _features(batch)
        a, b = self.content_rows(buckets, first) @ self.content, self.page_rows(page) @ self.page
        return _chances(a), _chances(b), _chances(np.stack([np.ones_like(a), a, b], axis=1) @ self.vote)


def _telling_words(words: np.ndarray, first: np.ndarray, good: np.ndarray, taught: np.ndarray) -> np.ndarray:
    """The word buckets that mark bad documents most, by chi-squared.

    Words that mark good ones are left out: a short text has few of them and would seem bad.
    """
    seen = np.bincount(words[np.repeat(taught, np.diff(first))], minlength=1 << WORD_BITS).astype(float)
    bad = np.bincount(words[np.repeat(taught & (good == 0), np.diff(first))], minlength=1 << WORD_BITS)
    good = good[taught]
    share = 1 - good.mean()
    strength = np.where((seen >= 5) & (bad > seen * share), (bad - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9), 0)
    best = np.argsort(-strength, kind="stable")[:CONTENT_WORDS]
    column_of = np.full(1 << WORD_BITS, -1, np.int32)
    best = best[strength[best] > 10]
    column_of[best] = np.arange(len(best))
    return column_of


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct word buckets and page figures of each text, which is all that learning needs."""
    for batch in by_bytes(batches):
        buckets, first, page = _features(batch)
        words = [np.unique(buckets[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        columns = [pa.array(words, pa.list_(pa.int32())), pa.array(list(page), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([*columns, batch.column("good"), batch.column("aside"), batch.column("doc_id")], ["words", "page", "good", "aside", "doc_id"])


def learn(sample: pa.Table) -> Views | None:
    """Co-train both views on summarised documents; None unless both labels occur.

    ``good`` is 1, 0 or null for no label.  In each round either classifier labels the
    unlabelled documents that it is sure of for the other one.  Labelled documents marked
    ``aside`` calibrate both and weigh their votes.
    """
    if not len(sample):
        return None
    lists = sample.column("words").combine_chunks()
    buckets, first = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    first = first - first[0]
    page = sample.column("page").combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    good = sample.column("good").cast(pa.float64()).to_numpy()
    known = ~np.isnan(good)
    aside = known & sample.column("aside").to_numpy()
    taught = known & ~aside
    if min(len(np.unique(good[taught])), len(np.unique(good[aside]))) < 2:
        return None
    figures = np.quantile(page[taught, 2:], np.linspace(0, 1, BINS + 2)[1:-1], axis=0).T
    views = Views(_telling_words(buckets, first, good, taught), figures)
    rows = [views.content_rows(buckets, first), views.page_rows(page)]
    labels = [np.where(taught, good, np.nan) for _ in rows]
    for left in range(ROUNDS, -1, -1):
        models = [_fit(x[~np.isnan(y)], y[~np.isnan(y)]) for x, y in zip(rows, labels, strict=True)]
        if left:
            sure = [_chances(x @ m) for x, m in zip(rows, models, strict=True)]
            for mine, theirs in ((0, 1), (1, 0)):
                new = ~known & (np.maximum(sure[mine], 1 - sure[mine]) >= CONFIDENT) & np.isnan(labels[theirs])
                labels[theirs][new] = sure[mine][new] > 0.5
    logits = np.stack([np.ones(aside.sum()), *[x[aside] @ m for x, m in zip(rows, models, strict=True)]], axis=1)
    calibrated = [_fit(logits[:, [0, k]], good[aside], 0.1) for k in (1, 2)]
    for model, (shift, scale) in zip(models, calibrated, strict=True):
        model *= scale
        model[0] += shift
        logits[:, 1 + (model is models[1])] *= scale
        logits[:, 1 + (model is models[1])] += shift
    views.content, views.page = models
    views.vote = _fit(logits, good[aside], 0.1)
    return views


def _learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What :func:`learn` makes of all summarised documents."""
    if found := list(batches):
        sample = pa.Table.from_batches(found).sort_by("doc_id")
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn(sample))])], ["views"])


def train(docs: DataFrame, labels: DataFrame) -> Views | None:
    """Learn from up to ``SAMPLE`` labelled documents and as many others, chosen by a hash of ``doc_id``.

    A document is good if its ``quality`` is 1 and it is not ``toxic``, and bad if
    either says otherwise; a null that leaves this open is no label.
    """
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0).when((F.col("quality") == 1) & (F.col("toxic") == 0), 1)
    labels = labels.select("doc_id", good.alias("good")).where("good is not null").dropDuplicates(["doc_id"])
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    order = F.xxhash64("doc_id", F.lit(1))
    known = ids.join(labels, "doc_id").orderBy(order, "doc_id").limit(SAMPLE)
    other = ids.join(labels, "doc_id", "left_anti").withColumn("good", F.lit(None).cast("int")).orderBy(order, "doc_id").limit(SAMPLE)
    chosen = F.broadcast(known.union(other))  # at most 2 * SAMPLE rows of two numbers
    sample = docs.select("doc_id", "text", "source", "lang").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    sample = sample.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(3)) == 0)
    sample = sample.mapInArrow(_summarised, "words array<int>, page array<double>, good int, aside boolean, doc_id long")
    # The sample has a fixed size; a task gives its memory back, which the driver would keep for all later work.
    found = sample.repartition(1).mapInArrow(_learnt, "views binary").collect()
    return pickle.loads(found[0].views) if found else None


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is good: ``doc_id, content_score, page_score, score, kept``, one row for each row.

    ``kept`` is true from a score of one half.  Without labels of both kinds there is
    nothing to learn: scores are null and every row is kept.  Null texts are scored as
    empty ones, and a null source or language as a value of its own.
    """
    views = train(docs, labels)
    if views is None:
        empty = [F.lit(None).cast("double").alias(c) for c in ("content_score", "page_score", "score")]
        return docs.select("doc_id", *empty, F.lit(True).alias("kept"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            scores = views.score(batch)
            columns = [batch.column("doc_id"), *[pa.array(s.astype(float)) for s in scores], pa.array(scores[2] >= 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content_score", "page_score", "score", "kept"])

    kinds = "doc_id long, content_score double, page_score double, score double, kept boolean"
    return docs.select("doc_id", "text", "source", "lang").mapInArrow(run, kinds)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the ``labels`` table."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source", "lang"])
    return quality_scores(docs, read_table(spark, tables_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` keeps, with all their columns."""
    views = train(docs, read_table(spark, tables_dir, "labels"))
    if views is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            yield batch.filter(pa.array(views.score(batch)[2] >= 0.5))

    return docs.mapInArrow(run, docs.schema)
