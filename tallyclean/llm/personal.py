"""Personal data: fixed patterns, and a semi-Markov conditional random field for what they miss."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
# None of these tries a long run of characters again from its middle, so they take linear time.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Examples of credentials to learn from: a name for one, a sign of assignment, and a value with a digit.
CREDENTIAL = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?=[^\s\"']*[0-9])[^\s\"']{8,}")
SAMPLE = 4_000  # documents with a digit or an at sign to learn from at most
SNIPPETS = 20  # of each of these documents at most
EXAMPLES = 3_000  # runs of tokens to learn from at most
LONGEST = 6  # tokens in a segment
EPOCHS = 6
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_SIGN = re.compile(r"[0-9@]")
_EDGE = ".,;:!?\"'()[]{}<>|*#&%$="
LENGTHS = {"card": (16, 19), "phone": (8, 15)}  # fewest and most digits
Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _sized(kind: str, found: str) -> bool:
    least, most = LENGTHS.get(kind, (0, len(found)))
    return least <= len(_digits(found)) <= most


def checked(kind: str, found: str) -> bool:
    """Whether a match of a pattern passes its check."""
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in found.split("."))
    return _sized(kind, found) and (kind != "card" or luhn(_digits(found)))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """A mailbox name, an at sign, and a domain with a dot."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > last and text[start - 1] in _MAILBOX:
            start -= 1
        if start < at:
            last = domain.end()
            yield start, last
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start; those that fail their check are dropped."""
    spans = [("email", *found) for found in _emails(text)]
    for kind, pattern in PATTERNS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if checked(kind, m[0])]
    return spans


def _features(segment: str, before: str, n_tokens: int) -> list[str]:
    """What a whole segment looks like, and the last word before it."""
    digits = _digits(segment)
    shape = re.sub("[0-9]+", "0", re.sub("[^\\W\\d_]+", "a", segment))
    groups = [len(g) for g in re.findall("[0-9]+", segment)]
    changes = len(re.findall("[0-9][A-Za-z]|[A-Za-z](?=[0-9])", segment))
    return [
        "shape " + shape[:24],
        f"digits {min(len(digits), 20)}",
        f"groups {','.join(map(str, groups[:6]))}",
        f"single digits {min(groups.count(1), 3)}",
        f"tokens {n_tokens}",
        f"at {segment.count('@')} dots {min(segment.count('.'), 4)}",
        f"start {segment[:1] if not segment[:1].isalnum() else 'word'}",
        f"letters {any(map(str.isalpha, segment))}",
        f"luhn {len(digits) >= 12 and luhn(digits)}",
        f"bytes {len(groups) == 4 and max(groups) <= 3 and max(map(int, re.findall('[0-9]+', segment))) <= 255}",
        f"mixed {min(changes, 4)} long {len(segment) >= 12}",
        "before " + before.lower()[-12:],
    ]


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that could hold personal data: start and end of each, without outer punctuation.

    A token is a run of characters without white space, and belongs to one if it has a digit or an at sign.
    """
    run, last = [], 0
    for found in _SIGN.finditer(text):
        if found.start() < last:
            continue
        start = max(text.rfind(c, last, found.start()) for c in " \t\n\v\f\r") + 1
        token = _TOKEN.search(text, start or last)
        last = token.end()
        piece = token[0]
        left = len(piece) - len(piece.lstrip(_EDGE))
        bounds = (token.start() + left, token.start() + max(left + 1, len(piece.rstrip(_EDGE))))
        if run and text[run[-1][1] : bounds[0]].strip(_EDGE + " ") == "":
            run.append(bounds)
        else:
            if run:
                yield run
            run = [bounds]
    if run:
        yield run


class SegmentField:
    """A semi-Markov conditional random field over the tokens of a stretch.

    A segment of one kind spans up to ``LONGEST`` tokens and is scored as a whole; a token
    outside any entity is a segment of its own.  Dynamic programming over the ends of
    segments finds the boundaries and kinds together.
    """

    labels = ("", *KINDS, "secret")

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}

    def _scores(self, text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray, list[str]]]:
        """All segments by their first token: its place, the place after the last one, a score for each label, features."""
        for i in range(len(tokens)):
            before = re.findall(r"[^\W\d_]+", text[max(0, tokens[i][0] - 40) : tokens[i][0]])
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1):
                names = _features(text[tokens[i][0] : tokens[j - 1][1]], before[-1] if before else "", j - i)
                score = sum((self.weights[n] for n in names if n in self.weights), np.zeros(len(self.labels)))
                if j > i + 1:
                    score[0] = -np.inf
                yield i, j, score, names

    def learn(self, text: str, tokens: list[tuple[int, int]], truth: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the log likelihood of the true segments, by forward and backward sums."""
        scores, n = {(i, j): (score, names) for i, j, score, names in self._scores(text, tokens)}, len(tokens)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        total = {span: np.logaddexp.reduce(score) for span, (score, _) in scores.items()}
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[i] + total[i, j] for i in range(max(0, j - LONGEST), j)])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([total[i, j] + behind[j] for j in range(i + 1, min(i + LONGEST, n) + 1)])
        for (i, j), (score, names) in scores.items():
            step = -np.exp(ahead[i] + score + behind[j] - ahead[n])
            if (i, j) in truth:
                step[truth[i, j]] += 1
            if np.abs(step).max() > 1e-3:
                for name in names:
                    self.weights[name] = self.weights.get(name, 0) + rate * step

    def find(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The entities of the best segmentation."""
        best = [(0.0, 0, 0)] + [(-np.inf, 0, 0)] * len(tokens)
        for i, j, score, _ in self._scores(text, tokens):
            label = int(score.argmax())
            best[j] = max(best[j], (best[i][0] + float(score[label]), i, label))
        spans, j = [], len(tokens)
        while j:
            _, i, label = best[j]
            if label:
                spans.append((self.labels[label], tokens[i][0], tokens[j - 1][1]))
            j = i
        return spans[::-1]


def _truth(tokens: list[tuple[int, int]], spans: list[Span]) -> dict[tuple[int, int], int]:
    """Segments of a stretch that the patterns found, and single tokens for the rest."""
    truth, i = {}, 0
    while i < len(tokens):
        for kind, start, end in spans:
            j = i
            while start < tokens[i][1] and tokens[i][0] < end and j < len(tokens) and tokens[j][0] < end:
                j += 1
            if i < j <= i + LONGEST:
                truth[i, j] = SegmentField.labels.index(kind)
                i = j
                break
        else:
            truth[i, i + 1] = 0
            i += 1
    return truth


def _rewritten(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """``text`` with each phone and card number in forms that the fixed patterns miss, and as a row of small numbers, which is none."""
    for kind, start, end in spans:
        found = text[start:end]
        forms = []
        if kind == "phone":
            forms = [found[1:], "00" + found[1:], re.sub("[^0-9]+", "/", found[1:])]
        elif kind == "card":
            forms = [sign.join(re.findall("[0-9]{1,4}", _digits(found))) for sign in "./"]
        rows = [" ".join(_digits(found)), " ".join(re.findall("[0-9]{1,2}(?=(?:[0-9]{3})*$)|[0-9]", _digits(found)))] if forms else []
        for form in forms + rows:
            moved = [(k, a + len(form) - len(found), b + len(form) - len(found)) for k, a, b in spans if a >= end]
            yield text[:start] + form + text[end:], [*([(kind, start, start + len(form))] if form in forms else []), *moved, *[s for s in spans if s[2] <= start]]


def examples(snippets: Iterable[str]) -> list[tuple[str, list[tuple[int, int]], dict[tuple[int, int], int]]]:
    """Runs of tokens with their true segments: matches of the patterns, the same in other forms, and credentials.

    Runs with long numbers outside any of these may be personal data or not, and teach nothing.
    """
    found = []
    for snippet in dict.fromkeys(snippets):
        spans = base_spans(snippet)
        spans += [("secret", m.start(), m.end()) for m in CREDENTIAL.finditer(snippet) if not any(a < m.end() and m.start() < b for _, a, b in spans)]
        for text, truth in [(snippet, spans), *_rewritten(snippet, spans)]:
            for tokens in stretches(text):
                outside = [_digits(text[a:b]) for a, b in tokens if not any(start < b and a < end for _, start, end in truth)]
                if len(tokens) <= 20 and sum(len(d) for d in outside if len(d) > 2) < 8:
                    found.append((text, tokens, _truth(tokens, truth)))
    return found


def train(docs: DataFrame) -> SegmentField:
    """Learn from up to ``SNIPPETS`` pieces of each of up to ``SAMPLE`` documents, chosen by a hash of ``doc_id``.

    Of the runs of tokens in them, ``EXAMPLES`` are used, spread evenly.
    """
    field = SegmentField()
    some = docs.where("doc_id is not null and text rlike '[0-9@]'").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    around = F.regexp_extract_all("text", F.lit(r"(?s).{0,60}[0-9@].{0,60}"), F.lit(0))
    rows = docs.join(F.broadcast(some), "doc_id").select("doc_id", F.slice(around, 1, SNIPPETS).alias("parts")).orderBy("doc_id").collect()
    known = examples(part for row in rows for part in row.parts)
    known = known[:: -(-len(known) // EXAMPLES) or 1]
    for epoch in range(EPOCHS):
        for text, tokens, truth in known:
            field.learn(text, tokens, truth, 0.2 / (1 + epoch))
    return field


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, field: SegmentField) -> DataFrame:
    """Personal data in whole texts, one row for each row of ``docs``.

    ``n_email, n_ip, n_card, n_phone`` and ``base_sha256`` (of ``kind:start:end``, joined by
    commas) tell what the fixed patterns find.  ``spans`` lists that and what the field adds:
    entities that overlap none of the pattern's: numbers in an unusual form, and credentials
    (``secret``).  Spans are
    ordered by kind, then start; places are code points and the end is exclusive.  ``n_found``
    counts them all.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text) if _SIGN.search(text) else []
                taken = sorted((start, end) for _, start, end in base)
                more = []
                for tokens in stretches(text):
                    more += [s for s in field.find(text, tokens) if _sized(s[0], text[s[1] : s[2]]) and not any(a < s[2] and s[1] < b for a, b in taken)]
                spans = sorted(base + more, key=lambda s: (field.labels.index(s[0]), *s[1:]))
                counts = [sum(s[0] == kind for s in base) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans), len(spans)))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans", "n_found"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string, n_found long")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return personal_data(docs, train(docs))
