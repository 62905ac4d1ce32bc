"""Town names, corrected files and the stored profile against plain Python versions."""

from __future__ import annotations

import os
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyclean.functions.text import WHITESPACE
from tallyclean.operators import deliveries, matching
from tallyclean.plans import jobs
from tallyclean.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_town_jobs import _int, _round

SETS = ("odd", "sf0.001")


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def _returns(spark, tables):
    """The returns of every delivery of every file."""
    return [r.asDict() for r in deliveries.read_deliveries(jobs.load_deliveries(spark, tables)).collect()]


def _town(row):
    names = [(row[c] or "").strip(WHITESPACE).upper() for c in ("province", "town")]
    return tuple(names) if all(names) else None


@pytest.mark.parametrize("name", SETS)
def test_town_name_matches_equal_all_pairs(spark, name):
    tables = data_dir(name)
    listed = defaultdict(set)
    for record in jobs.load_records(spark, tables).collect():
        if town := _town(record):
            listed[town[0]].add(town[1])
    rows = [r.asDict() for r in jobs.load_returns(spark, tables).collect()] + [r for r in _returns(spark, tables) if r["delivery"] > 1]
    counts = Counter(t for r in rows if (t := _town(r)))
    want = set()
    for (province, town), n in counts.items():
        if town in listed[province]:
            continue
        near = sorted((_edits(town, t), t) for t in listed[province] if abs(len(t) - len(town)) <= 2)
        near = [x for x in near if x[0] == near[0][0] <= 2]
        want.add((province, town, n, *((near[0][1], near[0][0]) if len(near) == 1 else (None, None))))
    got = jobs.town_name_matches(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_near_names_of_any_length(spark):
    # Made-up names: short ones, repeated letters, and one of several hundred characters.
    listed = ["A", "AB", "AAAA", "ÀÉÎÕÜ", "X" * 300 + "Y", "SAN PAOLO", "SAN PIERO"]
    names = ["", "B", "ABCD", "AAAAAA", "ÀÉÕÜ", "X" * 299 + "ZY", "SAN PALO", "SAN PIAOLO", "NAS PAOLO", "PAOLO", "AOLO SAN P"]
    table = lambda towns: spark.createDataFrame([("P", t) for t in towns], "province string, town string")
    got = {tuple(r)[1:] for r in matching.near_names(table(names), table(listed)).collect()}
    assert got == {(a, b, _edits(a, b)) for a in names for b in listed if _edits(a, b) <= 2}


def test_file_differences_mirror_each_other(spark):
    tables = data_dir("sf0.001")
    there = {(r.file_name, r.line): (r.old_copies, r.new_copies) for r in jobs.file_differences(spark, tables, 1, 2).collect()}
    back = {(r.file_name, r.line): (r.new_copies, r.old_copies) for r in jobs.file_differences(spark, tables, 2, 1).collect()}
    assert there == back and there
    absent = jobs.file_differences(spark, tables, 1, 9)
    assert absent.where("new_copies != 0").count() == 0
    lines = read_table(spark, tables, "return_lines").join(read_table(spark, tables, "resent_lines").select("file_name").distinct(), "file_name")
    assert absent.agg(F.sum("old_copies")).first()[0] == lines.count()


@pytest.mark.parametrize("name", SETS)
def test_corrected_report(spark, name, scratch):
    tables = data_dir(name)
    lines = jobs.load_deliveries(spark, tables)
    returns = deliveries.read_deliveries(lines).withColumnRenamed("line_id", "row_id")
    rows = jobs.reports.classified_returns(returns, jobs.load_regions(spark, tables)).where("status = 'clean'").collect()
    latest = dict(lines.groupBy("file_name").agg(F.max("delivery")).collect())
    first, final = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        values = {c: int(r[c]) for c in ("electors", "voters", "votes_yes", "votes_no")}
        if r.delivery == 1:
            first[r.region].update(values)
        if r.delivery == latest[r.file_name]:
            final[r.region].update(values)
    want = set()
    for region in first.keys() | final.keys():
        n, old = final[region], first[region]
        share = lambda a, b: _round(n[a] / n[b]) if n[b] else None
        shares = (share("voters", "electors"), share("votes_yes", "voters"), share("votes_no", "voters"))
        changes = [n[c] - old[c] for c in ("voters", "votes_yes", "votes_no")]
        want.add((region, n["electors"], n["voters"], n["votes_yes"], n["votes_no"], *shares, *changes))
    path = os.path.join(scratch, f"{uuid.uuid4().hex}.csv")
    for _ in range(2):  # the second report replaces the first
        assert {tuple(r) for r in jobs.corrected_report(spark, tables, path).collect()} == want
    written = open(path).read().splitlines()
    assert written[0].startswith("region,electors,voters") and len(written) == len(want) + 1


@pytest.mark.parametrize("name", SETS)
def test_stored_profile(spark, name, scratch):
    tables = data_dir(name)
    rows = _returns(spark, tables)
    latest = dict(jobs.load_deliveries(spark, tables).groupBy("file_name").agg(F.max("delivery")).collect())
    provinces = defaultdict(list)
    for r in rows:
        if r["delivery"] == latest[r["file_name"]] and r["province"] is not None:
            provinces[r["province"].strip(WHITESPACE)].append(r)
    got = {r.province: r for r in jobs.stored_profile(spark, tables).collect()}
    assert {p: (r["files"], r["rows"]) for p, r in got.items()} == {p: (len({r["file_name"] for r in rs}), len(rs)) for p, rs in provinces.items()}
    close = 0
    for province, found in got.items():
        names = {(r["town"] or "").strip(WHITESPACE) for r in provinces[province]} - {""}
        close += abs(found.towns - len(names)) <= 0.05 * len(names)
        voters = sorted(v for r in provinces[province] if (v := _int(r["voters"])) is not None)
        for share in (25, 50, 75):
            value, room = found[f"q{share}"], max(1, 0.02 * len(voters))
            assert (value is None) == (not voters)
            if voters:
                assert value in voters
                assert bisect_left(voters, value) - room <= share / 100 * len(voters) <= bisect_right(voters, value) + room
    assert close >= 0.95 * len(got)


def test_profile_of_any_order_of_arrival(spark, scratch):
    # Made-up returns: file b loses its province when it is sent again.
    head = "DESCREGIONE;DESCPROVINCIA;DESCCOMUNE;ELETTORI;ELETTORI_M;VOTANTI"
    lines = [("a", 1, 0, head), ("a", 1, 1, "R;P;T;1;1;5"), ("b", 1, 2, head), ("b", 1, 3, "R;P;U;1;1;7"), ("a", 2, 0, head), ("a", 2, 1, "R;Q;T;1;1;9")]
    lines = spark.createDataFrame([*lines, ("b", 2, 0, head)], "file_name string, delivery int, line_id long, line string")
    for order in ((1, 2), (2, 1), (1, 2, 2)):
        summaries = os.path.join(scratch, uuid.uuid4().hex)
        for number in order:
            deliveries.add_to_profile(lines.where(F.col("delivery") == number), summaries)
        assert [tuple(r) for r in deliveries.stored_profile(spark, summaries).collect()] == [("Q", 1, 1, 1, 9, 9, 9)]
