"""SentencePiece encoding and decoding: the n best segmentations of whole texts over the piece lattice."""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyclean.sources.tables import read_table

SPACE = "▁"  # stands for a space in the model's pieces
MODEL_FILE = "piece_bpe_32k.model"
CACHED_UNITS = 300_000
# A piece cannot cross the ends of these units: it holds no line break, and spaces only at its start.
_UNITS = re.compile("\n| *[^ \n]+| +")

KINDS = (
    "doc_id long, ids array<int>, unchanged boolean, score double, "
    "others array<struct<score: double, changes: array<struct<at: int, length: int, ids: array<int>>>>>"
)


class Pieces:
    """The pieces of a SentencePiece model with a log probability for each.

    A merge model ranks its pieces but gives no probabilities; Zipf's law turns the
    rank into one.  Characters without a piece are spelt in bytes.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        harmonic = math.log(size) + 0.5772
        self.spelt: list[bytes] = [b""] * size
        self.known: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.spelt[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.spelt[i] = piece.encode()
                if " " not in piece.lstrip(" ") and "\n" not in piece:
                    self.known[piece] = (i, -math.log(i + 1) - math.log(harmonic))
        self.longest = max(map(len, self.known))
        self.letters = {piece for piece in self.known if len(piece) == 1}
        self.automaton = None
        self.byte_score = -math.log(size) - math.log(harmonic) - 1
        self.cache: dict[str, tuple[tuple[int, ...], float, float]] = {}

    def _byte_arc(self, character: str) -> tuple[tuple[int, ...], float]:
        codes = character.encode()
        return tuple([self.bytes[c] for c in codes]), self.byte_score * len(codes)

    def _search(self):
        """An automaton that finds all pieces in a unit, made once in each process."""
        if self.automaton is None:
            from ahocorasick import Automaton

            self.automaton = Automaton()
            for piece, (i, score) in self.known.items():
                self.automaton.add_word(piece, (len(piece), i, score))
            self.automaton.make_automaton()
        return self.automaton.iter

    def best(self, unit: str) -> tuple[tuple[int, ...], float, float]:
        """Viterbi: the best segmentation of a unit, its score, and what the second best loses.

        The second best path leaves the best one at some position by the second best
        piece that ends there.
        """
        if not self.letters.issuperset(unit):
            parts = []
            for known, run in groupby(unit, self.letters.__contains__):
                parts += [self.best("".join(run))] if known else [(*self._byte_arc(c), math.inf) for c in run]
            ids, scores, losses = zip(*parts, strict=True)
            return tuple(chain.from_iterable(ids)), math.fsum(scores), min(losses)
        size = len(unit) + 1
        scores, seconds, arcs = [-math.inf] * size, [-math.inf] * size, [None] * size
        scores[0] = 0.0
        for end, (length, i, score) in self._search()(unit):
            end += 1
            score += scores[end - length]
            if score > scores[end]:
                seconds[end], scores[end], arcs[end] = scores[end], score, (length, i)
            elif score > seconds[end]:
                seconds[end] = score
        at, ids, loss = size - 1, [], math.inf
        while at:
            loss = min(loss, scores[at] - seconds[at])
            length, i = arcs[at]
            ids.append(i)
            at -= length
        return tuple(ids[::-1]), scores[-1], loss

    def segment(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a unit with their scores, best first.

        A forward Viterbi pass gives the best score up to every position.  The A-star
        search runs from the end to the start and takes that score for what is still to
        come.  As it is exact, paths leave the queue in the order of their full scores.
        Each open path stands for one segmentation at least, so no more need to stay open
        than are still to be found; else a run of one letter would have the search try all
        orders of its pieces.
        """
        forward, into = [0.0], [[]]
        for end in range(1, len(unit) + 1):
            spans = ((start, self.known.get(unit[start:end])) for start in range(max(0, end - self.longest), end))
            arcs = [(start, (piece[0],), piece[1]) for start, piece in spans if piece]
            if unit[end - 1] not in self.known:
                arcs.append((end - 1, *self._byte_arc(unit[end - 1])))
            forward.append(max(forward[start] + score for start, _, score in arcs))
            into.append(arcs)
        order, found = count(1), []
        queue = [(-forward[-1], 0, len(unit), 0.0, None)]
        while queue and len(found) < n:
            _, _, at, behind, path = queue.pop(0)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((behind, tuple(ids)))
            for start, ids, score in into[at]:
                total = -(forward[start] + score + behind)
                queue.append((total, next(order), start, score + behind, (ids, path)))
            queue = heapq.nsmallest(n - len(found), queue)
        return found

    def encode(self, text: str, n: int) -> tuple[list[int], float, list[dict]]:
        """Ids and score of the best segmentation, and what the next ``n - 1`` change in it.

        Units are independent, so the best of the whole text joins the best of each.
        The next ones change only the ``n - 1`` units that lose least by it.
        """
        if not text:
            return [], 0.0, []
        cache = self.cache
        units = _UNITS.findall(" " + text)
        ways = list(map(cache.get, units))
        if None in ways:
            if len(cache) >= CACHED_UNITS:
                cache.clear()
            for k in [k for k, way in enumerate(ways) if way is None]:
                ways[k] = cache.get(units[k]) or cache.setdefault(units[k], self.best(units[k]))
        parts, scores, losses = zip(*ways, strict=True)
        score = math.fsum(scores)
        combined = [(0.0, ())]
        for k in sorted(range(len(losses)), key=losses.__getitem__)[: n - 1]:
            if losses[k] < math.inf:
                more = [(scores[k] - s, ids) for s, ids in self.segment(units[k], n)[1:]]
                joined = [(a + b, (*changes, (k, ids))) for a, changes in combined for b, ids in more]
                combined = heapq.nsmallest(n, combined + joined)
        others = []
        for loss, changes in combined[1:]:
            made = [{"at": sum(map(len, parts[:k])), "length": len(parts[k]), "ids": ids} for k, ids in sorted(changes)]
            others.append({"score": score - loss, "changes": made})
        return list(chain.from_iterable(parts)), score, others

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.spelt.__getitem__, ids))[1:].decode("utf-8", "replace")


_loaded: dict[str, Pieces] = {}


def _pieces(shared) -> Pieces:
    """The pieces of a broadcast model, kept with their cache between the tasks of a worker."""
    key = str(shared.id) if hasattr(shared, "id") else str(id(shared))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = shared.value
    return _loaded[key]


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(docs: DataFrame, model_file: str, n_best: int = 3) -> DataFrame:
    """Piece ids of whole texts: ``doc_id, ids, unchanged, score, others``, one row for each row of ``docs``.

    ``ids`` is the best segmentation and ``score`` its log probability.  The ids are decoded
    again, and ``unchanged`` tells whether that gives back the text.  ``others``
    lists the next best ones, each by its score and the pieces that it replaces:
    ``length`` ids from index ``at`` by ``ids``.  Ties are broken the same way each time.
    A null or empty text has no ids.  The model is read on the driver and broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = [pieces.encode(t, n_best) for t in texts]
                same = [pieces.decode(r[0]) == t for r, t in zip(rows, texts, strict=True)]
                ends = np.cumsum([0, *[len(r[0]) for r in rows]]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable([r[0] for r in rows]), np.int32, ends[-1])
                change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
                other = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])
                columns = [
                    part.column("doc_id"),
                    pa.ListArray.from_arrays(ends, flat),
                    pa.array(same, pa.bool_()),
                    pa.array([r[1] for r in rows], pa.float64()),
                    pa.array([r[2] for r in rows], pa.list_(other)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "unchanged", "score", "others"])

    return docs.select("doc_id", "text").mapInArrow(run, KINDS)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Texts of encoded documents: ``doc_id, text``.  No ids give an empty text, null ids a null one."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best segmentations of every document."""
    return encode(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), default_model())


def encode_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as piece ids, ready for training."""
    return encode(docs, default_model())
