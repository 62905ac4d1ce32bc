"""Near copies that are similar to each other but not to the original they come from."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyclean.llm import near_dedup


@pytest.mark.parametrize("percent", [80, 90])
def test_links_beside_the_hub_are_kept(spark, percent):
    # Made-up words: an original, copies with a fifth of it changed or cut off, and light edits of those.
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = [base]
    for _ in range(40):
        copy = list(base)
        if rng.random() < 0.3:
            copy = copy[: rng.randint(90, 140)]
        for _ in range(rng.randint(5, 22)):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
        for _ in range(rng.randint(1, 3)):
            near = list(copy)
            for _ in range(rng.randint(0, 7)):
                near[rng.randrange(len(near))] = f"m{rng.randrange(10**6)}"
            texts.append(near)
    sets = [{(a, b) for a, b in itertools.pairwise(t)} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_dedup.near_duplicates(docs, 2, percent).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root and 5 < len(set(root)) < len(root)


@pytest.mark.parametrize("percent", [60, 80, 95])
def test_similar_sets_share_an_early_difference(percent):
    rng = np.random.default_rng(percent)
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
    tried = 0
    for _ in range(4000):
        hub = np.unique(rng.integers(0, 300, rng.integers(5, 80)).astype(np.uint64))
        y = np.setdiff1d(np.union1d(hub, rng.integers(0, 400, rng.integers(0, 30)).astype(np.uint64)), rng.choice(hub, rng.integers(0, len(hub))))
        x = np.setdiff1d(np.union1d(y, rng.integers(0, 400, rng.integers(0, 9)).astype(np.uint64)), rng.choice(y, rng.integers(0, 1 + len(y) // 4)))
        if not len(x) or similar(y, hub) or not similar(x, y):
            continue
        tried += 1
        columns = {"hub": [0, 0], "doc_id": [1, 2], "component": [1, 2], "items": [x.tobytes(), y.tobytes()], "hub_items": [hub.tobytes()] * 2}
        found = next(near_dedup._differences(percent)(iter([pa.RecordBatch.from_pydict(columns)]))).to_pylist()
        early = {r["token"]: r for r in found if r["doc_id"] == 1 and r["early"]}
        pairs = [(early[r["token"]], r) for r in found if r["doc_id"] == 2 and r["far"] and r["token"] in early]
        need = lambda a, b: (a["apart"] + b["apart"]) * (100 + percent) - (a["n"] + b["n"]) * (100 - percent)
        assert any(2 * (100 + percent) * min(a["apart"] - a["place"], b["apart"] - b["place"]) >= need(a, b) for a, b in pairs)
    assert tried > 200
