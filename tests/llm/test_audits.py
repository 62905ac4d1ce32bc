"""Filter interactions and source divergence against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyclean.llm import divergence, filter_audit
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _tables(spark, name):
    read = lambda table: spark.read.parquet(f"{data_dir(name)}/{table}.parquet")
    return read("documents"), read("labels")


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_filter_interactions(spark, name):
    docs, labels = _tables(spark, name)
    texts = {r.doc_id: (r.text or "", r.lang or "") for r in docs.orderBy("doc_id").collect() if r.doc_id is not None}
    marks = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in labels.collect()}
    seen, parts = set(), defaultdict(list)
    for doc_id, (text, lang) in sorted(texts.items()):
        found = WORD.findall(text)
        fails = {
            "A": len(found) < 200,
            "B": 100 * len(set(found)) < 50 * len(found),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        parts[lang].append(({f for f in fails if fails[f]}, *marks.get(doc_id, (False, False))))
    want = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                failing = [r for r in rows if f in r[0]]
                lost = [sum(r[k] for r in gone) for k in (1, 2)]
                only = sum(len(r[0]) == 1 for r in failing)
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), only, *lost, f]
        for key, row in want.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    got = filter_audit.document_filters(spark, data_dir(name)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want and len(got) == len(want)


def test_merged_lists():
    rng = random.Random(2)
    for _ in range(200):
        lists = [sorted(rng.sample(range(300), rng.randint(0, 100) // rng.choice([1, 10]))) for _ in range(rng.randint(1, 6))]
        want = Counter()
        for i in set().union(*lists):
            want[sum(1 << k for k, ids in enumerate(lists) if i in ids)] += 1
        got = Counter()
        for members, n in filter_audit.stretches(lists):
            got[members] += n
        assert got == want


def test_filters_of_no_documents(spark):
    docs, labels = _tables(spark, "odd")
    assert filter_audit.filter_interactions(filter_audit.failed_filters(docs.limit(0), labels), "ABCDE").count() == 0


def _expected(rows, least_docs=10):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    want = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())
        shares = {}
        for source, c in [*groups.items(), (None, whole)]:
            n = sum(c[t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups:
            pairs = [(-sum(f(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            p, q = shares[s], shares[None]
            terms = [(-f(p[t], q[t]), t.encode()) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                want |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return want


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_source_divergence(spark, name):
    docs, _ = _tables(spark, name)
    got = divergence.document_sources(spark, data_dir(name)).collect()
    want = _expected([(r.text, r.lang, r.source) for r in docs.collect()])
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_divergence_of_odd_texts(spark):
    rows = [("Été ÉTÉ été a-b", "fr", "x"), ("", "fr", "y"), (None, None, None), ("a a b", "fr", "x"), ("...", "xx", "s"), ("A a é", "fr", "z")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1))
    assert {tuple(r) for r in divergence.source_divergence(docs, least_docs=2).collect()} == _expected(rows, 2)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband():
    rng = np.random.default_rng(5)
    for size in (1, 30, 400):
        n, total = rng.integers(0, 9, size), rng.integers(0, 9, size)
        terms = np.array([str(t).encode() for t in rng.permutation(size)], object)
        better = lambda i, j: n[j] >= n[i] and total[j] <= total[i] and terms[j] < terms[i]
        want = {terms[i] for i in range(size) if sum(better(i, j) for j in range(size)) < 3}
        assert set(divergence.skyband((n, total, terms), 3)[2]) == want
