"""Readers of raw lines, the region list, and report writers."""

from __future__ import annotations

import pytest

from tallyclean.plans import reports
from tests import golden

HEADER = golden.HEADER


def _lines(spark, texts, file_name="f.csv"):
    rows = [(i, file_name, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_reference_regions_upper_cases_and_adds(spark):
    got = sorted(r[0] for r in golden.regions(spark).collect())
    assert got == ["LAZIO", "SICILIA", "UMBRIA", "VALLE D'AOSTA"]
