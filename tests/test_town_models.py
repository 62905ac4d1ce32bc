"""Intervals, fitted lines and digit tests against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyclean.functions.stats import chi_squared_tail
from tallyclean.operators import log_checks, town_models
from tallyclean.plans import jobs
from tests.conftest import data_dir

TOWNS = "region string, province string, town string, voters long, votes_yes long, turnout double, yes_share double"


def _nine_degrees(x: float) -> float:
    """The closed form of the tail for nine degrees of freedom."""
    root = math.sqrt(x)
    return math.erfc(root / math.sqrt(2)) + math.sqrt(2 / math.pi) * math.exp(-x / 2) * (root + root**3 / 3 + root**5 / 15 + root**7 / 105)


def test_chi_squared_tail(spark):
    values = [0.0, 1e-9, 0.5, 3.3, 8.343, 16.919, 21.666, 60.0, 150.0, 1e6]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(chi_squared_tail(F.col("x"), 9), chi_squared_tail(F.col("x"), 2)).collect()
    assert [r[0] for r in rows] == pytest.approx([_nine_degrees(v) for v in values], abs=1e-12)
    assert [r[1] for r in rows] == pytest.approx([math.exp(-v / 2) for v in values], abs=1e-12)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_last_digits(spark, name):
    digits = defaultdict(Counter)
    for r in jobs._classified(spark, data_dir(name)).where("status = 'clean'").collect():
        for value in (int(r.votes_yes), int(r.votes_no)):
            if value >= 100:
                digits[r.region, r.province][value % 10] += 1
    got = {(r.region, r.province): r for r in jobs.last_digit_test(spark, data_dir(name)).collect()}
    assert got.keys() == digits.keys()
    for key, counts in digits.items():
        n = sum(counts.values())
        chi = sum((counts[d] - n / 10) ** 2 / (n / 10) for d in range(10))
        assert got[key].digits == n and got[key].chi_square == pytest.approx(chi) and got[key].p_value == pytest.approx(_nine_degrees(chi), abs=6e-7)


def _made_up_towns(rng, region, n, line=(0.2, 0.4)):
    for i in range(n):
        voters, turnout = int(rng.lognormvariate(6, 1)) + 10, rng.uniform(0.4, 0.9)
        yes = min(voters, max(0, int(voters * (line[0] + line[1] * turnout + rng.gauss(0, 0.03)))))
        yield (region, f"P{i % 3}", f"T{i}", voters, yes, turnout, yes / voters)


def test_share_intervals(spark):
    rng = random.Random(3)
    towns = [t for region, n in (("A", 400), ("B", 60), ("C", 5), ("D", 1)) for t in _made_up_towns(rng, region, n)]
    got = {r.region: r for r in town_models.share_intervals(spark.createDataFrame(towns, TOWNS)).collect()}
    again = town_models.share_intervals(spark.createDataFrame(towns[::-1], TOWNS).repartition(7)).collect()
    assert {r.region: r for r in again} == got
    draw = np.random.default_rng(1)
    for region, found in got.items():
        voters, yes = (np.array([t[k] for t in towns if t[0] == region]) for k in (3, 4))
        assert found.towns == len(voters) and found.yes_share == pytest.approx(yes.sum() / voters.sum())
        if len(voters) >= 30:
            picks = draw.integers(0, len(voters), (20_000, len(voters)))
            low, high = np.quantile(yes[picks].sum(axis=1) / voters[picks].sum(axis=1), [0.025, 0.975])
            assert abs(found.low - low) < 0.1 * (high - low) and abs(found.high - high) < 0.1 * (high - low)
        else:
            assert (yes / voters).min() <= found.low <= found.high <= (yes / voters).max()
    assert got["D"].low == got["D"].high == got["D"].yes_share


def _penalty(x, y, a, b):
    off = np.abs(y - a - b * x)
    return np.where(off <= 0.02, off**2, 0.04 * off - 0.0004).sum()


def test_turnout_fit(spark):
    rng = random.Random(4)
    towns = [t for region, n in (("A", 300), ("B", 40), ("C", 9)) for t in _made_up_towns(rng, region, n)]
    towns += [("A", "P", "full", 10, 5, 1.2, 0.5), ("A", "P", "none", 10, 5, None, 0.5), ("A", "P", "odd", 10, 10, 0.9, 1.0)]
    got = {(r.region, r.town): r for r in town_models.turnout_fit(spark.createDataFrame(towns, TOWNS)).collect()}
    assert len(got) == len(towns)
    assert all(got[key].expected is None for key in (("A", "full"), ("A", "none"), ("C", "T0")))
    for region in ("A", "B"):
        rows = [r for r in got.values() if r.region == region and r.expected is not None]
        x, y, e = (np.array([r[c] for r in rows]) for c in ("turnout", "yes_share", "expected"))
        b, a = np.polyfit(x, e, 1)
        assert np.abs(a + b * x - e).max() < 1e-9
        found = _penalty(x, y, a, b)
        # The penalty is convex, so a line that no small step improves is the best one.
        assert all(_penalty(x, y, a + 1e-5 * math.cos(t), b + 1e-5 * math.sin(t)) >= found for t in np.linspace(0, 2 * math.pi, 48))
    further = [t if t[2] != "odd" else (*t[:6], 5.0) for t in towns]
    moved = {(r.region, r.town): r.expected for r in town_models.turnout_fit(spark.createDataFrame(further, TOWNS)).collect()}
    assert moved == pytest.approx({key: r.expected for key, r in got.items()}, abs=1e-6)


def test_gaps_across_blocks(spark):
    rng = random.Random(5)
    rows, want = [], []
    for partition in range(3):
        run = None
        for offset in sorted(rng.sample(range(200), 120)):
            missed = rng.random() < 0.6
            rows.append(("t", partition, offset, missed))
            if not missed:
                run = None
            elif run is None:
                want.append(run := ["t", partition, offset, offset, 1])
            else:
                run[3:] = offset, run[4] + 1
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, missed boolean")
    matched = log.select("topic", "partition", "offset", F.lit(True).alias("in_log"), F.when(F.col("missed"), 0).otherwise(1).alias("receipts"))
    for block in (1, 7, 1000):
        assert sorted(list(r) for r in log_checks.offset_gaps(matched, block).collect()) == want


def test_missed_messages_are_kept_for_replay(spark, scratch):
    tables, path = data_dir("odd"), f"{scratch}/replay"
    audit = jobs.delivery_audit(spark, tables, path)
    total = audit.agg(*[F.sum(c) for c in ("missed", "received", "repeated", "unknown")]).first()
    replay = spark.read.parquet(path)
    assert replay.count() == total[0] and replay.columns == jobs.load_messages(spark, tables).columns
    assert total[1] + total[2] + total[3] == jobs.read_table(spark, tables, jobs.RECEIPTS).count()
    gaps = jobs.offset_gaps(spark, tables).agg(F.sum("messages")).first()[0]
    assert gaps == total[0]
