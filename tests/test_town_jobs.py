"""Town checks, ballot completion, file audit and hourly streams against plain Python versions."""

from __future__ import annotations

import os
import re
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyclean.operators.complete import complete_ballots
from tallyclean.operators.quantiles import exact_quantiles
from tallyclean.plans import jobs
from tallyclean.spec import BALLOTS, COUNTS, FIELDS
from tests.conftest import assert_same_rows, data_dir

SETS = ("odd", "sf0.001")


def _int(cell):
    if cell is None or not re.fullmatch(r"[+-]?[0-9]+", cell, re.ASCII):
        return None
    value = int(cell)
    return value if -(2**63) <= value < 2**63 else None


def _round(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP))


@pytest.fixture(scope="module", params=SETS)
def returns(request, spark):
    """The folder, and each return as its classified names and status with the raw counts."""
    tables = data_dir(request.param)
    rows = jobs._classified(spark, tables).select("row_id", *FIELDS, "status").collect()
    return tables, [r.asDict() for r in rows]


def test_completed_ballots(spark, returns):
    tables, rows = returns
    sums = defaultdict(Counter)
    for r in rows:
        if r["status"] == "clean":
            sums[r["province"]].update({c: int(r[c]) for c in COUNTS})
    expected = []
    for r in rows:
        if r["status"] != "missing" or r["province"] is None or r["town"] is None:
            continue
        n, trend = {c: _int(r[c]) for c in COUNTS}, sums.get(r["province"])
        gaps = [c for c in BALLOTS if n[c] is None]
        rest = n["voters"] - sum(n[c] or 0 for c in BALLOTS)
        if not gaps and rest or (len(gaps) > 1 or n["voters_m"] is None) and not trend:
            continue
        if len(gaps) > 1:
            total = sum(trend[c] for c in gaps)
            if not total:
                continue
            for c in gaps[:-1]:
                n[c] = rest * trend[c] // total
        if gaps:
            n[gaps[-1]] = n["voters"] - sum(n[c] or 0 for c in BALLOTS)
        if n["voters_m"] is None:
            n["voters_m"] = int(n["voters"] * (trend["voters_m"] / trend["voters"]))
        if min(n.values()) >= 0:
            expected.append((r["row_id"], r["region"], r["province"], r["town"], *n.values()))
    assert expected
    assert_same_rows(jobs.complete_ballots(spark, tables).collect(), expected)


def test_several_gaps_share_the_rest(spark):
    names = "row_id long, region string, province string, town string, status string, " + ", ".join(f"{c} string" for c in COUNTS)
    rows = [
        (1, "R", "P", "T", "missing", "200", "90", "100", "40", "x", None, "3", "0", "0"),
        (2, "R", "P", "T", "missing", "200", "90", "9", "4", None, None, "10", "0", "0"),  # more ballots than voters
        (3, "R", "Q", "T", "missing", "200", "90", "100", "40", None, None, "0", "0", "0"),  # a province without a trend
    ]
    sums = spark.createDataFrame([("P", 0, 0, 100, 50, 2, 1, 0, 0, 0)], "province string, " + ", ".join(f"{c} long" for c in COUNTS))
    found = complete_ballots(spark.createDataFrame(rows, names), sums).collect()
    assert [(r.row_id, r.votes_yes, r.votes_no) for r in found] == [(1, 64, 33)]


def test_town_deviation(spark, returns):
    tables, rows = returns
    towns = defaultdict(Counter)
    for r in rows:
        if r["status"] == "clean" and r["town"]:
            towns[r["region"], r["province"], r["town"]].update({c: int(r[c]) for c in COUNTS})
    groups = defaultdict(list)
    for key, n in towns.items():
        turnout = n["voters"] / n["electors"] if n["electors"] else None
        groups[key[:2]].append((key, n["voters"], turnout, n["votes_yes"] / n["voters"]))
    expected = {}
    for members in groups.values():
        scores = []
        for k in (2, 3):
            values = [m[k] for m in members if m[k] is not None]
            spread = len(set(values)) > 1
            scores.append([(m[k] - statistics.fmean(values)) / statistics.stdev(values) if spread and m[k] is not None else None for m in members])
        for m, a, b in zip(members, *scores, strict=True):
            expected[m[0]] = (m[1], m[2], m[3], a, b)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.town_deviation(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for key, values in found.items():
        assert values == pytest.approx(expected[key], abs=5.1e-5), key


def test_coverage(spark, returns):
    tables, rows = returns
    key = lambda p, t: (p.strip().upper(), t.strip().upper()) if p and t and p.strip() and t.strip() else None
    pages = spark.read.parquet(os.path.join(tables, "region_registry.parquet")).collect()
    listed = {key(r.province, r.town) for p in pages if p.result for r in p.result.records or []} - {None}
    reported = {key(r["province"], r["town"]) for r in rows} - {None}
    counted = {key(r["province"], r["town"]) for r in rows if r["status"] == "clean"} - {None}
    expected = []
    for province in {p for p, _ in listed | reported}:
        of = lambda towns: sum(p == province for p, _ in towns)
        share = of(listed & counted) / of(listed) if of(listed) else None
        expected.append((province, of(listed), of(listed & reported), of(listed & counted), of(reported - listed), _round(share)))
    assert_same_rows(jobs.coverage_report(spark, tables).collect(), expected)


def test_coverage_lists_towns(spark, returns, scratch):
    tables, _ = returns
    for _ in range(2):  # the second run replaces the lists of the first
        report = jobs.coverage_report(spark, tables, f"{scratch}/coverage").collect()
    silent, unlisted = (spark.read.parquet(f"{scratch}/coverage/{name}").groupBy("province").count().collect() for name in ("silent", "unlisted"))
    assert {r.province: r["count"] for r in silent} == {r.province: n for r in report if (n := r.listed_towns - r.reported_towns)}
    assert {r.province: r["count"] for r in unlisted} == {r.province: r.unlisted_towns for r in report if r.unlisted_towns}


def test_curated_returns(spark, returns, scratch):
    tables, rows = returns
    for _ in range(2):  # the second run replaces the table of the first
        found = jobs.curated_returns(spark, tables, f"{scratch}/curated")
    table = spark.read.parquet(f"{scratch}/curated")
    clean = table.where("origin = 'clean'").groupBy("region").agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in COUNTS])
    assert_same_rows(clean.collect(), jobs.region_totals(spark, tables).collect())
    for origin, job in (("recovered", jobs.recover_rows), ("completed", jobs.complete_ballots)):
        assert_same_rows(table.where(F.col("origin") == origin).drop("origin").collect(), job(spark, tables).collect())
    assert found.select("row_id").distinct().count() == table.count() > sum(r["status"] == "clean" for r in rows)


def test_file_audit_kinds(spark):
    good = "R;P;T;10;5;8;4;5;3;0;0;0"
    lines = [good, good, good + "\r", "ELETTORI;x", " ; ; ;", "", "R;P;T;1", good + ";9", 'R;P;"T;1";10;5;8;4;5;3;0;0;0', good.replace("8", "9"), "R;NA" + good[3:]]
    table = spark.createDataFrame([(i, f, t) for i, t in enumerate(lines) for f in ("a", "b")] + [(99, "c", "")], "line_id long, file_name string, line string")
    found = {r.file_name: tuple(r)[1:] for r in jobs.audit.file_audit(table).collect()}
    assert found["a"] == found["b"] == (11, 2, 2, 1, 1, 2, 3)
    assert found["c"] == (1, 1, 0, 0, 0, 0, 0)


@pytest.mark.parametrize("name", SETS)
def test_file_audit_adds_up(spark, name):
    found = jobs.file_audit(spark, data_dir(name)).collect()
    assert sum(r.lines for r in found) == jobs.load_lines(spark, data_dir(name)).count()
    assert all(r.lines == sum(tuple(r)[2:]) for r in found)


def test_recounted_partitions(spark):
    tables = data_dir("sf0.001")
    messages = jobs.load_messages(spark, tables)
    some = messages.select("topic", "partition").first()
    found = jobs.recount_partitions(spark, tables, [tuple(some), tuple(some), ("NO SUCH TOPIC", 0)]).collect()
    counts = {(r.topic, r.partition): (r.messages, r.good_messages, r.electors_f) for r in found}
    here = lambda df: df.where((F.col("topic") == some.topic) & (F.col("partition") == some.partition))
    good = here(jobs.decode_messages(spark, tables))
    women = good.agg(F.sum(F.col("electors") - F.col("electors_m"))).first()[0]
    assert counts == {tuple(some): (here(messages).count(), good.count(), women), ("NO SUCH TOPIC", 0): (0, 0, 0)}


def test_recount_of_all_partitions(spark):
    tables = data_dir("sf0.001")
    found = jobs.recount_partitions(spark, tables)
    routes = jobs.partition_map(spark, tables).select("topic", "partition").distinct()
    assert_same_rows(found.select("topic", "partition").collect(), routes.collect())
    inside = jobs.decode_messages(spark, tables).join(routes, ["topic", "partition"], "left_semi")
    sums = lambda df: [df.agg(F.sum(c)).first()[0] for c in COUNTS]
    assert sums(found) == sums(inside)
    totals = {r.topic: r.messages for r in jobs.running_totals(spark, tables).collect()}
    counted = found.groupBy("topic").agg(F.sum("good_messages").alias("n")).collect()
    assert all(r.n <= totals.get(r.topic, 0) for r in counted)


def test_exact_quantiles_of_sparse_and_repeated_values(spark):
    values = [-(2**62), -5, -5, 0, 1, 2**21, 2**21 + 1, 2**42, 2**42, 2**62]
    table = spark.createDataFrame([(g, v) for g, n in (("a", 10), ("b", 3), ("c", 1)) for v in values[:n]], "g string, value long")
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    found = {r.g: r.quantiles for r in exact_quantiles(table.groupBy("g", "value").agg(F.count("*").alias("n")), ["g"], shares).collect()}
    for g, n in (("a", 10), ("b", 3), ("c", 1)):
        for p, q in zip(shares, found[g], strict=True):
            at = Fraction(str(p)) * (n - 1)
            low, part = int(at), at - int(at)
            exact = values[low] + (part * (values[min(low + 1, n - 1)] - values[low]))
            assert q == pytest.approx(float(exact), rel=1e-12)
