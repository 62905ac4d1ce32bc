"""Benchmark passages against a scan of all windows, and how selective the fingerprint index is."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyclean.llm.decontaminate import REACH, benchmark_passages, fingerprint


def _prose(rng: random.Random, n: int) -> list[str]:
    """Made-up words."""
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 6))) for _ in range(n)]


def _runs(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def _best(words: list[str], item: list[str]) -> float:
    """The greatest similarity of a window that has a shingle where the item has it."""
    wanted, n, best = _runs(item), len(item), 0.0
    for first in range(1 - n, len(words)):
        if any(words[first + k : first + k + 5] == item[k : k + 5] for k in range(max(0, -first), n - 4)):
            found = _runs(words[max(first, 0) : first + n])
            best = max(best, (found & wanted).total() / (found | wanted).total())
    return best


def test_same_as_a_scan_of_all_windows(spark):
    rng = random.Random(11)
    items = [_prose(rng, rng.randint(20, 90)) for _ in range(30)] + [["small", "talk"], ["one"]]
    texts = []
    for i in range(240):
        copy = list(items[i % 30])
        for _ in range(rng.randint(0, 2)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(_prose(rng, rng.randint(0, 20)) + copy + _prose(rng, rng.randint(0, 20)))
    texts += [["some", "small", "talk", "here"], ["small", "one"]]
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{name} long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_passages(table(texts, "doc_id"), table(items, "item_id")).collect()}
    want = {(i, i % 30): _best(words, items[i % 30]) for i, words in enumerate(texts[:240])}
    want = {pair: best for pair, best in want.items() if best >= 0.8} | {(240, 30): 1.0, (241, 31): 1.0}
    assert found.keys() <= want.keys() and all(found[pair] == want[pair] for pair in found)
    missed = [want[pair] for pair in want.keys() - found.keys()]
    assert len(missed) <= 0.02 * len(want) and max(missed, default=0) < 0.9


def test_few_unrelated_fingerprints_meet(spark):
    shingles = F.transform(F.sequence(F.lit(0), F.lit(40)), lambda i: F.xxhash64("id", i))
    prints = [r.print % 2**64 for r in spark.range(300).select(fingerprint(shingles).alias("print")).collect()]
    block = lambda a, b, k: ((a ^ b) >> (16 * k) & 0xFFFF).bit_count()
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[:i]]
    met = sum(any(block(a, b, k) <= reach for k, reach in enumerate(REACH)) for a, b in pairs)
    assert met < 0.1 * len(pairs)
