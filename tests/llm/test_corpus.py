"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tallyclean.llm import decontaminate, language, licenses, lines, near_dedup, outliers, personal, pieces, quality, shards
from tallyclean.llm.components import connected_components
from tallyclean.session import SHUFFLE_CLEANUP, stored
from tests.conftest import data_dir

DDL = "doc_id long, text string, lang string, source string, n_chars long, band string, gone string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed: int, n: int = 60) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, first: int = 0):
    rows = [(first + i, t, "en", "s", None if t is None else len(t), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DDL)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and blank texts, repeated rows, a long text without a space."""
    rows = [(None, "no id here at all", None, None, None, None, None), (1, None, None, "s", None, "b", "g")]
    rows += [(2, "", "en", None, 0, "b", "g"), (3, " \n\t", "en", "s", 3, None, None), (4, "x" * 50_000, "en", "s", 1, "b", "g")]
    rows += [(5, _text(5), "en", "s", 1, "b", "g")] * 2 + [(6, _text(5), "en", "s", 1, "b", "g")]
    return spark.createDataFrame(rows, DDL)


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5), (21, 20)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 9: 1, 20: 20, 21: 20}


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for family in range(6):
        base = _text(family, 80).split()
        for _ in range(7):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(1000))
            texts.append(" ".join(copy).title() if rng.random() < 0.3 else " ".join(copy))
    texts += ["one", "One", "", None, "two words", "two\twords"]
    lower = [WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) for t in texts]
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in lower]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = near_dedup.near_duplicates(_docs(spark, texts), shingle_words=2).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [(len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_repeated_lines_equal_all_pairs(spark):
    rng, texts = random.Random(4), []
    for _ in range(30):
        found = []
        for _ in range(4):
            words = _text(rng.randrange(12), rng.choice([4, 12, 40])).split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(99)}"
            found.append(" ".join(words))
        texts.append("\n".join(found))
    sets = [((d, k), set(line.split())) for d, t in enumerate(texts) for k, line in enumerate(t.split("\n"))]
    alike = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    want = {at for i, (at, s) in enumerate(sets) if any(alike(s, other) for _, other in sets[:i])}
    known = dict(sets)
    got = lines.repeated_lines(_docs(spark, texts)).collect()
    assert len(got) == len(want) and {(r.doc_id, r.line) for r in got} == want
    assert all(alike(known[r.doc_id, r.line], known[r.first_doc_id, r.first_line]) and r.words == len(known[r.doc_id, r.line]) for r in got)


def test_repeated_lines_are_dropped_in_runs(spark):
    menu = "home\nabout us\nour news\ncontact"
    texts = [f"{menu}\n{_text(1)}\nSummary\n{_text(2)}", f"{menu}\n{_text(3)}\nSummary\n{_text(4)}", _text(1), f"{_text(5)}\n{_text(2)}\n\n{menu}", None]
    got = {r.doc_id: (r.text, r.n_chars) for r in lines.drop_repeats(spark, _docs(spark, texts), "").collect()}
    left = {0: texts[0], 1: f"{_text(3)}\nSummary\n{_text(4)}", 3: f"{_text(5)}\n", 4: None}
    assert got == {k: (t, None if t is None else len(t)) for k, t in left.items()}


def test_leaks_and_licences(spark):
    items = spark.createDataFrame([(0, _text(100, 30)), (1, _text(101, 50)), (2, "too short"), (3, None)], "item_id long, text string")
    near = _text(101, 50).split()
    near[0], near[-1] = "other", "end"
    texts = [_text(1), f"{_text(2)} {_text(100, 30)}\n{_text(3)}", " ".join(near), "too short", " ".join(_text(101, 50).split()[:25])]
    got = decontaminate.benchmark_passages(_docs(spark, texts), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in got] == [(1, 0, 60), (2, 1, 0), (3, 2, 0)]
    assert got[0].similarity == 1 and 0.8 <= got[1].similarity < 1
    notes = [f"{_text(1)}\nReleased under the MIT license", "(All rights reserved)", _text(2), None, "under the license of rights"]
    found = licenses.license_notices(_docs(spark, notes), licenses.notice_templates(spark)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, r.first_word) for r in found] == [(0, "MIT", 60), (1, "all-rights-reserved", 0)]


def test_quality_learns_from_labels(spark):
    good, bad = [_text(i) for i in range(150)], [_text(i) + " junk&&&" for i in range(150, 300)]
    docs = _docs(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 300, 2)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = quality.quality_scores(docs, labels).collect()
    assert sum(r.kept == (r.doc_id < 150) for r in got) >= 295
    assert quality.quality_scores(docs, labels.limit(0)).where("kept and score is null").count() == 300


def test_languages_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    truth = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    held = language.document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.9 * held.count()


def test_shards(spark):
    sizes = [random.Random(1).randrange(1, 1000) for _ in range(500)]
    placed, used = shards.pack(sizes, 5000)
    loads = [sum(s for s, p in zip(sizes, placed, strict=True) if p == k) for k in range(used)]
    assert max(loads) <= 5000 and used == -(-sum(sizes) // 5000)
    sizes = [sum(sizes) // 2, sum(sizes) // 5, *sizes]  # half and a fifth as much as all others, so above the average of 16 shards
    placed = shards.level(sizes, 16)
    loads = sorted(sum(s for s, p in zip(sizes, placed, strict=True) if p == k) for k in range(16))
    assert loads[-2:] == sorted(sizes[:2]) and loads[13] - loads[0] <= max(sizes[2:])
    texts = [_text(i % 90, 5 + i % 70) if i % 9 else "same" for i in range(400)] + ["", None, None]
    rows = shards.sharded(_docs(spark, texts), 16).collect()
    assert sorted(r.doc_id for r in rows) == list(range(403))
    by_text = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        by_text.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(found) == 1 for found in by_text.values())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_text_figures(spark):
    texts = [_text(1), "a b c a b c a b", "x x x x x", "l m\nl m\n\n \nl m ", "#a |b|\t&\x0bc", "é ñ", None, "", _text(3) + " " + _text(3)]
    got = {r.doc_id: r for r in outliers.quality_rules(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        filled = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(covered))
        assert tuple(got[i][c] for c in outliers.FIGURES) == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (got[i].kept and got[i].base_failed)


def test_personal_data_patterns():
    # Made-up addresses and numbers.
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("a.@1+2 -(9.)\n\tb@") for _ in range(rng.randint(1, 40)))
        found = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if k == "email" or personal.checked(k, m[0])]
        assert found == personal.base_spans(text)
    assert personal.base_spans("call +1 (555) 010-9999, 4111 1111 1111 1111") == [("card", 24, 43), ("phone", 5, 22)]


def test_personal_data_columns(spark):
    # Made-up addresses and numbers.
    texts = ["write to a.b@example.org or +1 (555) 010-9999", "nothing", None, "10.0.0.1 and 10.0.0.2"]
    untaught = personal.SegmentField()  # adds nothing to the patterns
    got = personal.personal_data(_docs(spark, texts), untaught).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone, r.n_found) for r in got] == [(1, 0, 0, 1, 2), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (0, 2, 0, 0, 2)]
    assert [r.spans for r in got] == ["email:9:24,phone:28:45", "", "", "ip:0:8,ip:13:21"]


def test_field_finds_what_the_patterns_miss(spark):
    # Made-up numbers and credentials.
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for i in range(160):
        secret = "".join(rng.choices("0123456789abcdef", k=20))
        found = [f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", f"password={secret}", f"in {digits(4)} about {digits(2)} of", "4111 1111 1111 1111"]
        texts.append(f"{_text(i, 12)} {found[i % 4]} {_text(i + 999, 12)}")
    field = personal.train(_docs(spark, texts))
    new = ["reach me at 555 010 9999 today", "use 4111.1111.1111.1111 to pay", "password=0a1b2c3d4e5f6a7b8c9d", "in 2024 about 12 of 300", "1 " * 5000, "12 7 31 9 18 4 22 6 15"]
    rows = personal.personal_data(_docs(spark, new), field).orderBy("doc_id").collect()
    assert [r.spans for r in rows] == ["phone:12:24", "card:4:23", "secret:0:29", "", "", ""]
    assert all(r.n_phone + r.n_card + r.n_email + r.n_ip == 0 for r in rows)


def test_sparse_groups_lean_on_all_texts(spark):
    texts = [_text(i, 80 + i % 40) for i in range(200)]
    docs = _docs(spark, texts).union(_docs(spark, [_text(900, 90), "#&| " * 60 + _text(901, 70)], 500).withColumn("source", F.lit("rare")))
    half = _text(950, 30)  # occurs twice among other words, which makes 46 % of the text
    docs = docs.union(_docs(spark, [f"{half} {_text(951, 35)} {half} {_text(952, 35)}"], 600))
    kept = {r.doc_id: r.kept for r in outliers.quality_rules(docs).collect()}
    assert {d for d, k in kept.items() if not k} == {501, 600}


def test_piece_segmentations_are_the_best_ones():
    model = pieces.Pieces(pieces.default_model())
    for text in ["ab ae", " the  the", "日本 x\n", "nothing▁here\0"]:
        ids, score, others = model.encode(text, 3)
        assert model.decode(ids) == text

        def ways(rest: str):
            if not rest:
                yield 0.0
            for k in range(1, len(rest) + 1):
                known = model.known.get(rest[:k])
                arc = known[1] if known else model.byte_score * len(rest[0].encode()) if k == 1 else None
                if arc is not None:
                    yield from (arc + more for more in ways(rest[k:]))

        best = sorted(ways(" " + text), reverse=True)[:3]
        assert [score, *[o["score"] for o in others]] == pytest.approx(best)
        for other in others:
            changed = list(ids)
            for c in sorted(other["changes"], key=lambda c: -c["at"]):
                changed[c["at"] : c["at"] + c["length"]] = c["ids"]
            assert model.decode(changed) == text


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(5, 1, 0), (None, 0, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, _text(5))], "item_id long, text string")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert near_dedup.near_duplicates(docs).count() == n
        assert quality.quality_scores(docs, labels).count() == n
        assert shards.sharded(docs).count() == n
        assert outliers.quality_rules(docs).count() == n
        assert language.predict(docs, language.dictionaries(docs)).count() == n
        assert personal.personal_data(docs, personal.train(docs)).count() == n
        encoded = pieces.encode(docs, pieces.default_model())
        assert encoded.where("unchanged").count() == n
        texts = pieces.decode(encoded, pieces.default_model())
        assert sorted(r.text for r in texts.collect()) == sorted(r.text or "" for r in docs.collect())
        assert licenses.license_notices(docs, licenses.notice_templates(spark)).count() == 0
        assert decontaminate.benchmark_passages(docs, items).count() == (2 if n else 0)
        assert {(r.doc_id, r.line) for r in lines.repeated_lines(docs).collect()} == ({(6, 0)} if n else set())


def test_stages_keep_columns(spark, odd_docs):
    for stage in (lines.drop_repeats, near_dedup.keep_one_of_each, decontaminate.drop_leaks, quality.keep_good):
        kept = stage(spark, odd_docs, data_dir("sf0.001"))
        assert kept.columns == odd_docs.columns
        ids = [r.doc_id for r in kept.select(F.col("doc_id")).collect()]
        assert None in ids and 5 in ids
        assert (6 in ids) == (stage not in (lines.drop_repeats, near_dedup.keep_one_of_each))


def test_word_counts_cover_all_documents(spark):
    texts = [f"Common common word{i} only{i // 8}" for i in range(64)] + [None]
    table = _docs(spark, texts)
    words = ["common", *[f"word{i}" for i in range(64)], *[f"only{i}" for i in range(8)]]
    at = {r.word: r.at for r in spark.createDataFrame([(w,) for w in words], "word string").select("word", F.pmod(F.xxhash64("word"), F.lit(lines.COUNTERS)).alias("at")).collect()}
    steps = spark.range(1).select(lines._commonness(table).alias("steps")).head().steps
    counts = {"common": 128} | {f"word{i}": 1 for i in range(64)} | {f"only{i}": 8 for i in range(8)}
    assert len(set(at.values())) == len(words)
    assert {w: steps[at[w]] >> 56 for w in words} == {w: 4 * (n.bit_length() - 1) for w, n in counts.items()}


def test_dropping_repeats_counts_words_of_all_documents(spark, monkeypatch):
    count, seen = lines._commonness, []

    def commonness(docs):
        seen.append(docs.sparkSession.range(1).select(F.get(count(docs), F.pmod(F.xxhash64(F.lit("common")), F.lit(lines.COUNTERS)).cast("int")).alias("step")).head().step)
        return count(docs)

    monkeypatch.setattr(lines, "_commonness", commonness)
    lines.drop_repeats(spark, _docs(spark, [f"common word{i}" for i in range(64)]), "")
    assert [step >> 56 for step in seen] == [4 * 6]


def test_lines_around_a_common_passage_rarely_meet_each_other(spark, monkeypatch):
    """Made-up lines with one passage and a few words of their own, many of them too few to be near copies of the first."""
    rng, stored, pairs = random.Random(8), lines.stored, []

    def counted(df, name):
        table = stored(df, name)
        if name == "pairs":
            pairs.append(table.count())
        return table

    monkeypatch.setattr(lines, "stored", counted)
    passage = [f"p{i}" for i in range(50)]
    texts = [" ".join([*(f"{rng.choice('aqz')}{rng.randrange(10**6)}" for _ in range(rng.randint(0, 11))), *passage]) for _ in range(300)]
    sets = [set(t.split()) for t in texts]
    want = {i for i, s in enumerate(sets) if any(100 * len(s & other) >= 80 * len(s | other) for other in sets[:i])}
    got = [r.doc_id for r in lines.repeated_lines(_docs(spark, texts)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert sum(pairs) < 10 * len(texts)


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(1000).repartition(4, "id"), "numbers")
    end = time.monotonic() + 20
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_rare_words_are_joined_in_parts(spark, monkeypatch):
    parts, write = [], lines.stored
    monkeypatch.setattr(lines, "stored", lambda df, name: parts.append(name) or write(df, name))
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words), " ".join(["a", *words[1:]]), _text(7)]
    assert [r.doc_id for r in lines.repeated_lines(_docs(spark, texts)).collect()] == [1]
    assert parts.count("open") == lines.ROUNDS > 1


def test_quality_is_learnt_in_a_task(spark, monkeypatch):
    """With made-up labels; the driver's own process never learns, so it keeps no memory from it."""
    docs = _docs(spark, [_text(i) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    monkeypatch.setattr(quality, "learn", None)
    assert quality.train(docs, labels) is not None
