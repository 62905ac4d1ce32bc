"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

import pytest

from tallyclean.functions.text import WHITESPACE
from tallyclean.plans import jobs
from tests.conftest import data_dir, duck

SETS = ("sf0.01", "odd")
COUNTS = ("electors", "electors_m", "voters", "voters_m", "votes_yes", "votes_no", "votes_blank",
          "votes_invalid", "votes_contested")


@pytest.mark.parametrize("table_set", SETS)
def test_distinct_towns_within_five_percent(spark, table_set):
    tables = data_dir(table_set)
    exact = dict(
        duck(tables).sql(
            f"""SELECT trim(province, '{WHITESPACE}') AS p, count(DISTINCT trim(town, '{WHITESPACE}'))
            FROM town_returns
            WHERE province IS NOT NULL AND length(trim(town, '{WHITESPACE}')) > 0 GROUP BY p"""
        ).fetchall()
    )
    got = dict(jobs.approx_distinct_towns(spark, tables).collect())
    assert set(got) == set(exact)
    close = sum(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("table_set", SETS)
def test_quartiles_rank_within_one_percent(spark, table_set):
    tables = data_dir(table_set)
    con = duck(tables)
    got = {r["column"]: r for r in jobs.approx_quartiles(spark, tables).collect()}
    assert set(got) == set(COUNTS)
    for c in COUNTS:
        values = sorted(
            v for (v,) in con.sql(
                f"SELECT TRY_CAST({c} AS BIGINT) FROM town_returns WHERE regexp_full_match({c}, '[+-]?[0-9]+')"
            ).fetchall() if v is not None
        )
        assert got[c]["cells"] == len(values)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got[c][key]
            lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            assert lo < hi, f"{c} {key}={q} is not a value of the column"
            target = p * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
