"""The hand-made returns file: statuses, recovery and every report profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyclean.operators import conform
from tallyclean.plans import reports
from tests import golden

X1 = [
    ("SICILIA", 2090, 2310, 4400, 0.5455, 0.325, 0.6492, 0.0154, 0.01, 0.0004),
    ("UMBRIA", 1460, 1540, 3000, 0.6667, 0.45, 0.545, 0.0025, 0.002, 0.0005),
    ("VALLE D'AOSTA", 500, 500, 1000, 0.8, 0.4688, 0.5, 0.0313, 0.0, 0.0),
]
X2 = [
    ("SICILIA", 2720, 2980, 5700, 0.5526, 0.3333, 0.6441, 0.0133, 0.0089, 0.0003),
    ("UMBRIA", 2811, 2951, 5762, 0.6598, 0.4211, 0.5721, 0.0037, 0.0029, 0.0003),
    ("VALLE D'AOSTA", 525, 525, 1050, 0.7905, 0.4518, 0.5181, 0.0301, 0.0, 0.0),
]
X3 = [
    ("SICILIA", 1400, 1600, 3000, 0.5333, 0.3125, 0.6563, 0.0188, 0.0119, 0.0006),
    ("UMBRIA", 1460, 1540, 3000, 0.6667, 0.45, 0.545, 0.0025, 0.002, 0.0005),
    ("VALLE D'AOSTA", 500, 500, 1000, 0.8, 0.4688, 0.5, 0.0313, 0.0, 0.0),
]
X4 = [
    ("SICILIA", 2630, 2870, 5500, 0.5, 0.3455, 0.6742, 0.0142, 0.0095, 0.0004),
    ("UMBRIA", 1700, 1800, 3500, 0.6571, 0.4348, 435.2561, 0.003, 0.0022, 0.0004),
    ("VALLE_DAOSTA", 525, 525, 1050, 0.7905, 0.4518, 0.5181, 0.0301, 0.0, 0.0),
]
# row_id -> electors, electors_m, voters, voters_m after recovery
RECOVERED = {
    4: (800, 390, 500, 250),
    5: (601, 300, 401, 200),
    6: (910, 442, 600, 300),
    10: (700, 340, 400, 200),
    11: (600, 290, 350, 176),
    15: (50, 25, 30, 15),
    18: (451, 219, 301, 148),
}


@pytest.fixture(scope="module")
def raw(spark):
    return golden.returns(spark)


@pytest.fixture(scope="module")
def regions(spark):
    return golden.regions(spark)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_statuses(raw, regions):
    classified = reports.classified_returns(raw, regions, golden.FALLBACK)
    got = dict(classified.select("row_id", "status").collect())
    assert [got[i] for i in range(1, 19)] == golden.STATUSES


def test_statuses_partition_the_input(raw, regions):
    classified = reports.classified_returns(raw, regions, golden.FALLBACK)
    counts = dict(classified.groupBy("status").count().collect())
    assert sum(counts.values()) == raw.count()


def test_clean_report(raw, regions):
    assert _rows(reports.clean_report(raw, regions, fallback=golden.FALLBACK)) == X1


def test_recovered_report_and_gate(raw, regions):
    gate = reports.recovery_gate(raw, regions, fallback=golden.FALLBACK).first()
    assert gate["loss_ratio"] == pytest.approx(round(12 / 18, 4))
    assert gate["recovered_rows"] == 7
    assert gate["gate_open"] is True
    summary = reports.recovery_summary(raw, regions, fallback=golden.FALLBACK)
    assert _rows(reports.recovered_from_summary(summary)) == X2


def test_gate_stays_closed_below_the_least_loss(raw, regions):
    gate = reports.recovery_gate(raw, regions, min_loss=0.9, fallback=golden.FALLBACK).first()
    assert gate["recovered_rows"] == 7 and gate["gate_open"] is False


def test_lenient_report(raw, regions):
    assert _rows(reports.lenient_report(raw, regions, fallback=golden.FALLBACK)) == X4


def test_explore_reports(raw):
    out = reports.explore_reports(raw)
    clean = {r["region"]: r for r in out.where(F.col("report") == "clean").collect()}
    assert set(clean) == {"SICILIA", "SICLIA", "UMBRIA", "VALLE D'AOSTA"}
    assert clean["SICILIA"]["turnout"] == pytest.approx(1800 / 3400)
    assert clean["SICLIA"]["electors"] == 1000


def test_region_checks(raw, regions):
    assert [r[0] for r in conform.unknown_regions(raw, regions).collect()] == ["SICLIA"]
    assert [r[0] for r in conform.missing_regions(raw, regions).collect()] == ["LAZIO"]


def test_province_ratios(raw, regions):
    classified = reports.classified_returns(raw, regions, golden.FALLBACK)
    got = {r[0]: tuple(r[1:]) for r in reports.recovery_ratios(classified).collect()}
    assert got["TERNI"] == pytest.approx((2000 / 3000, 990 / 2000, 1460 / 3000))
    assert got["ENNA"] == pytest.approx((2400 / 4400, 1210 / 2400, 2090 / 4400))
    assert got["AOSTA"] == pytest.approx((0.8, 0.5, 0.5))


def test_numpy_rounding_differs_only_on_ties(raw, regions):
    numpy_rows = {r[0]: r for r in reports.clean_report(raw, regions, fallback=golden.FALLBACK, rounding="numpy").collect()}
    # 25/800 = 0.03125 is a tie: half up gives 0.0313, ties-to-even on the binary value 0.0312.
    assert numpy_rows["VALLE D'AOSTA"]["blank_share"] == 0.0312
    for expected in X1:
        got = numpy_rows[expected[0]]
        assert all(abs(a - b) <= 0.0001 + 1e-12 for a, b in zip(got[4:], expected[4:], strict=True))
