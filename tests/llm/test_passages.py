"""Removal of repeated passages against a search for every string, and suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tallyclean.llm import passages
from tallyclean.llm.suffixes import common_lengths, suffix_array
from tests.conftest import data_dir


def _expected(texts, length):
    """What is left of each text, and how many stretches are gone."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(c for c, g in zip(t, gone, strict=True) if not g), len(bytes(gone).replace(b"\0", b" ").split())


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(3000):
        codes = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 25))] * rng.randint(1, 3)
        suffixes = suffix_array(codes)
        assert suffixes == sorted(range(len(codes)), key=lambda i: codes[i:])
        shared = common_lengths(codes, suffixes)
        for k in range(1, len(codes)):
            a, b = codes[suffixes[k - 1] :], codes[suffixes[k] :]
            assert a[: shared[k]] == b[: shared[k]] and a[: shared[k] + 1] != b[: shared[k] + 1]


def _made_up_texts():
    """Made-up letters, put together from shared stretches that begin and end anywhere."""
    rng = random.Random(7)
    pool = ["".join(rng.choices("abcdé ", k=3000)) for _ in range(4)]
    texts = []
    for _ in range(60):
        text = ""
        for _ in range(rng.randint(1, 5)):
            source, at = rng.choice(pool), rng.randrange(2800)
            text += source[at : at + rng.choice([20, 150, 300, 700])] + "".join(rng.choices("xyz", k=rng.randint(0, 200)))
        texts.append(text)
    return texts + ["q" * 1500, "q" * 399, "ab" * 500, texts[0], "", None, texts[1][:400], texts[1][5:404]]


@pytest.mark.parametrize(("length", "group"), [(400, passages.GROUP), (400, 3), (200, 2)])
def test_equals_search_for_every_string(spark, length, group):
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = passages.remove_repeated_passages(docs, length, group).orderBy("doc_id").collect()
    assert [(bytes(r.kept), len(r.removed)) for r in got] == list(_expected(texts, length))
    assert all(r.n_bytes == len((t or "").encode()) for r, t in zip(got, texts, strict=True))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_documents(spark, name):
    docs = spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()
    left = list(_expected([r.text for r in docs], 400))
    want = Counter((r.doc_id, spans, hashlib.sha256(kept).hexdigest()) for r, (kept, spans) in zip(docs, left, strict=True))
    assert Counter((r.doc_id, r.n_spans, r.kept_sha256) for r in passages.document_passages(spark, data_dir(name)).collect()) == want


def test_odd_rows(spark):
    text = _made_up_texts()[0][:600]
    docs = spark.createDataFrame([(None, text, 1), (1, text, 1), (1, text, 1), (2, None, 1)], "doc_id long, text string, mark int")
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in passages.remove_repeated_passages(docs).collect()) == [(0, b""), (1, b""), (1, b""), (2, b"")]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
