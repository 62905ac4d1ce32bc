"""Removal of every passage that occurs again anywhere in the corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm.suffixes import common_lengths, suffix_array
from tallyclean.llm.wordhash import mix, text_bytes
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

GRAM = 160  # bytes that mark an extract
SEGMENT = 1 << 20  # window starts of a text that are looked at in one go
BLOCK_BYTES = 1 << 22  # of extracts whose suffixes are sorted together
GROUP = 8192  # extracts of one mark that a task compares; larger groups are divided
PHRASE_BITS = 6  # phrases have 2**6 bytes on average
_RANDOM = np.random.default_rng(400)
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_LOW = np.uint64(2**32 - 1)
_WHOLE = 1 << 30  # past the last window of any extract


class Hashed:
    """Bytes with running sums that give the hash of any stretch of them at once."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Hashed._up):
            n = 2 * len(data) + 1
            powers = [np.full(n, base, np.uint64) for base in (_BASE, pow(_BASE, -1, 2**64))]
            for p in powers:
                p[0] = 1
            Hashed._up, Hashed._down = (np.multiply.accumulate(p) for p in powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * Hashed._up[: len(data)], out=self.sums[1:])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * Hashed._down[first])

    def every(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` bytes."""
        return mix((self.sums[size:] - self.sums[:-size]) * Hashed._down[: len(self.sums) - size])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def extracts(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Divide the windows of ``length`` bytes among extracts: mark, hash, first and last window of each.

    A window belongs to the stretch of ``GRAM`` bytes in it with the lowest hash, its mark;
    the windows of one such stretch lie in a row and form an extract.  Equal windows
    have equal marks, so they need be looked for only among the extracts of their mark.
    """
    found = []
    gram = min(GRAM, length)
    for begin in range(0, len(data) - length + 1, SEGMENT):
        part = Hashed(data[begin : begin + SEGMENT + length - 1])
        grams = part.every(gram)
        at = (_lowest(grams & ~_LOW | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.append(first[1:], len(at)) - 1
        found.append((grams[at[first]].view(np.int64), part.between(first, last + length).view(np.int64), first + begin, last + begin))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _marked(length: int):
    """The distinct extracts of each text and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            rows, found = [], []
            for i in np.flatnonzero(np.diff(at) >= length):
                marks, hashes, _, _ = extracts(data[at[i] : at[i + 1]], length)
                hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
                rows.append(np.full(len(n), i))
                found.append((marks[first], hashes, n))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(np.concatenate(rows))), *columns], ["doc_id", "mark", "extract", "n"])

    return run


def _cut_out(length: int):
    """The bytes of the extracts that are ``wanted`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            for i, (doc_id, wanted) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("wanted").to_pylist(), strict=True)):
                text = data[at[i] : at[i + 1]]
                _, hashes, first, last = extracts(text, length)
                wanted = {w["extract"]: w for w in wanted}
                rows = [(wanted.pop(h), a, b) for h, a, b in zip(hashes.tolist(), first, last, strict=True) if h in wanted]
                if rows:
                    columns = [pa.array([w[c] for w, _, _ in rows]) for c in ("mark", "extract", "single", "parts", "part")]
                    cut = pa.array([text[a : b + length].tobytes() for _, a, b in rows], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id] * len(rows), pa.int64()), *columns, cut], CUT)

    return run


CUT = ["doc_id", "mark", "extract", "single", "parts", "part", "bytes"]


def _repeated_phrases(text: Hashed, starts: np.ndarray, length: int) -> np.ndarray:
    """Windows of the texts in a row that may occur twice: all whose phrases do.

    Texts are cut into phrases where the eight bytes ahead have a certain hash, so equal
    passages have equal phrases.  The suffix array of the phrases brings the suffixes with most
    phrases in common together.  A window can occur again only if the suffix from its
    first cut shares with a neighbour in that order all phrases that lie in the window.
    """
    own = np.flatnonzero(text.every(8) & np.uint64(2**PHRASE_BITS - 1) == 0)
    cuts = np.union1d(own, starts)
    hashes = text.between(cuts[:-1], cuts[1:])
    codes = np.unique(hashes, return_inverse=True)[1]
    last = np.isin(cuts[1:], starts)
    codes[last] = len(codes) + np.arange(last.sum())  # the end of a text is like nothing else
    codes = codes.tolist()
    suffixes = suffix_array(codes)
    shared = np.array([*common_lengths(codes, suffixes), 0])
    reach = np.empty(len(codes), np.int64)
    reach[suffixes] = np.maximum(shared[:-1], shared[1:])
    windows = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(starts[:-1], starts[1:], strict=True)])
    # Where a text begins says nothing about its passages, so only cuts made by content count.
    place = np.concatenate(([-1], np.searchsorted(cuts, own), [len(codes)]))
    first = place[np.searchsorted(own, windows) + 1]
    end = place[np.searchsorted(own, windows + length - 8, "right")]
    return windows[(end <= first) | (reach[np.minimum(first, len(reach) - 1)] >= end - first)]


def _compared(length: int):
    """Windows of single extracts that occur in another extract of the same mark.

    Yields runs of windows, counted from the start of their extract.  Where a mark's
    extracts were divided, also yields the hash of each different window, to be found in the other parts.
    """

    def compare(rows: list[dict]) -> pa.RecordBatch:
        starts = np.cumsum([0, *[len(r["bytes"]) for r in rows]])
        text = Hashed(np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8))
        windows = _repeated_phrases(text, starts, length)
        single, parts = np.array([r["single"] for r in rows]), np.array([r["parts"] for r in rows])
        if (parts > 1).any():
            more = [np.arange(a, b - length + 1) for a, b, p in zip(starts[:-1], starts[1:], parts, strict=True) if p > 1]
            windows = np.union1d(windows, np.concatenate(more))
        codes, kind, n = np.unique(text.between(windows, windows + length), return_inverse=True, return_counts=True)
        row = np.searchsorted(starts, windows, "right") - 1
        again = (n[kind] > 1) & single[row]
        hits, of = windows[again], row[again]
        begins = np.concatenate(([True], (np.diff(hits) != 1) | (np.diff(of) != 0)))[: len(hits)]
        ends = np.append(begins[1:], True)[: len(hits)]
        _, lead = np.unique(kind, return_index=True)
        lead = lead[parts[row[lead]] > 1]
        open_too = single[row[lead]] & (n[kind[lead]] == 1)
        of = np.concatenate((of[begins], row[lead]))
        first = np.concatenate((hits[begins], windows[lead])) - starts[of]
        last = np.concatenate((hits[ends], windows[lead])) - starts[of]
        code = np.concatenate((np.zeros(begins.sum(), np.int64), codes[kind[lead]].view(np.int64)))
        columns = [pa.array([rows[i]["doc_id"] for i in of], pa.int64()), pa.array([rows[i]["extract"] for i in of], pa.int64())]
        columns += [pa.array(first, pa.int32()), pa.array(last, pa.int32())]
        across = np.arange(len(of)) >= begins.sum()
        open_row = np.concatenate((np.ones(begins.sum(), bool), open_too))
        return pa.RecordBatch.from_arrays([*columns, pa.array(open_row), pa.array(code, mask=~across)], RUN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                new = not held or (row["mark"], row["part"]) != (held[-1]["mark"], held[-1]["part"])
                if new and size > BLOCK_BYTES:
                    yield compare(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield compare(held)

    return run


RUN = ["doc_id", "extract", "first", "last", "open", "code"]


def _without(length: int):
    """The text of each document without the windows listed in ``again``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column("text"))
            spans, kept = [], []
            for i, again in enumerate(batch.column("again").to_pylist()):
                text = data[at[i] : at[i + 1]]
                edges = np.zeros(len(text) + 1, np.int64)
                if again and len(text) >= length:
                    _, hashes, first, last = extracts(text, length)
                    listed = np.array([(r["extract"], r["first"], r["last"]) for r in again], np.int64)
                    listed = listed[np.argsort(listed[:, 0], kind="stable")]
                    low, high = np.searchsorted(listed[:, 0], hashes), np.searchsorted(listed[:, 0], hashes, "right")
                    own = np.repeat(np.arange(len(hashes)), high - low)
                    runs = listed[np.arange(len(own)) - np.repeat(np.cumsum(high - low) - high, high - low)]
                    np.add.at(edges, first[own] + runs[:, 1], 1)
                    np.add.at(edges, np.minimum(first[own] + runs[:, 2], last[own]) + length, -1)
                gone = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
                turns = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                spans.append([{"start": a, "end": b} for a, b in turns.tolist()])
                kept.append(text[~gone[1:-1]].tobytes())
            columns = [pa.array(np.diff(at)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400, group: int = GROUP) -> DataFrame:
    """Each text without the bytes covered by a string of ``length`` bytes that also starts elsewhere.

    Returns ``doc_id, n_bytes, removed, kept``, one row per row of ``docs``: the length in UTF-8,
    the removed spans (``start``, ``end``), and the remaining bytes, which may begin or end within a character.
    "Elsewhere" is any other place of any text, the same one included; strings overlap and
    are judged on the texts as given, so no copy of a passage is left.

    Texts are divided into extracts such that equal strings lie in extracts of the same mark.  An extract
    that occurs twice is repeated as a whole, so copies of a text cost one row each time.  Single
    extracts whose mark occurs again are compared with the others of that mark, one of each
    kind: a suffix array finds the repeated phrases, and hashes of the whole strings decide.
    Marks with more than ``group`` kinds are divided among tasks, which then compare hashes.

    A null text counts as an empty one.  Repeated rows count as copies, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = stored(docs.mapInArrow(_marked(length), "doc_id long, mark long, extract long, n long"), "extracts")
    kinds = found.groupBy("mark", "extract").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
    kinds = stored(kinds, "extract-kinds")
    marks = kinds.groupBy("mark").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    parts = F.ceil(F.col("kinds") / group)
    wanted = kinds.join(marks.select("mark", parts.alias("parts")), "mark")
    wanted = wanted.select("doc_id", F.struct("mark", "extract", (F.col("n") == 1).alias("single"), "parts", F.pmod("extract", "parts").alias("part")).alias("w"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("w").alias("wanted"))  # no longer than the document
    types = ("long", "long", "long", "boolean", "long", "long", "binary")
    cut = docs.join(wanted, "doc_id").mapInArrow(_cut_out(length), ", ".join(f"{c} {t}" for c, t in zip(CUT, types, strict=True)))
    cut = cut.repartition("mark", "part").sortWithinPartitions("mark", "part")
    types = ("long", "long", "int", "int", "boolean", "long")
    runs = stored(cut.mapInArrow(_compared(length), ", ".join(f"{c} {t}" for c, t in zip(RUN, types, strict=True))), "repeated-windows")

    across = runs.where("code is not null").groupBy("code").agg(F.count("*").alias("n")).where("n > 1")
    across = runs.join(across, "code", "left_semi").where("open")
    whole = found.join(kinds.where("n > 1"), ["mark", "extract"], "left_semi")
    again = runs.where("code is null").select("doc_id", "extract", "first", "last").union(across.select("doc_id", "extract", "first", "last"))
    again = again.union(whole.select("doc_id", "extract", F.lit(0), F.lit(_WHOLE)))
    again = again.groupBy("doc_id").agg(F.collect_list(F.struct("extract", "first", "last")).alias("again"))
    again = again.withColumnRenamed("doc_id", "of")
    rows = docs.join(again, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "again")
    return rows.mapInArrow(_without(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without their repeated passages of 400 bytes and more."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
