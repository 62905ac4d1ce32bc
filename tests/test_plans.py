"""Plan shape and whole-result properties of the main jobs."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from tallyclean.plans import jobs, reports
from tests import golden
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
LAZY_JOBS = (
    "classify_rows", "lenient_report", "strict_report", "province_share_report", "status_counts",
    "decode_messages", "describe_numeric", "partition_map", "read_returns_file", "repeated_returns",
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [word for word in FORBIDDEN if word in plan]


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.repair_regions(spark, data_dir("sf0.001")))
    returns_scan = plan.split("town_returns.parquet", 1)[1].split("ReadSchema:", 1)[1].splitlines()[0]
    assert "electors" not in returns_scan and "region" in returns_scan


def test_report_ignores_partitioning(spark):
    raw, regions = golden.returns(spark), golden.regions(spark)
    once = sorted(map(tuple, reports.clean_report(raw, regions, fallback=golden.FALLBACK).collect()))
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    again = sorted(map(tuple, reports.clean_report(shuffled, regions, fallback=golden.FALLBACK).collect()))
    assert once == again


def test_quarantine_and_clean_partition_the_input(spark):
    tables = data_dir("sf0.001")
    total = jobs.load_returns(spark, tables).count()
    clean = jobs.classify_rows(spark, tables).where("status = 'clean'").count()
    assert jobs.quarantine_rows(spark, tables).count() + clean == total
