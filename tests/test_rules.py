"""Single rules, profiles and positions on small made-up inputs."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyclean.functions.numbers import guarded_value, lenient_int, salvage_digits_value, signed_int
from tallyclean.functions.text import WHITESPACE, strip_ws
from tallyclean.operators import ordering, profile, rules
from tallyclean.spec import FIELDS
from tests import golden


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def test_integer_parsing(spark):
    values = ["12", "0012", "+7", "-0", " 9 ", "12.0", "8x00", "４", "99999999999999999999", "", None, "1\n"]
    df = _one_column(spark, values).select(
        guarded_value("c").alias("g"), signed_int("c").alias("s"), lenient_int("c").alias("l"),
        salvage_digits_value("c").alias("v"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        (12, 12, 12, 12),
        (12, 12, 12, 12),
        (None, 7, 7, 7),
        (None, 0, 0, 0),
        (None, None, 9, 9),
        (None, None, None, 120),
        (None, None, None, 800),
        (None, None, None, 0),
        (None, None, None, 0),
        (None, None, None, 0),
        (None, None, None, 0),
        (None, None, 1, 1),
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + " '" + WHITESPACE, max_size=12), min_size=1, max_size=8))
def test_trimming_is_idempotent_and_matches_python(spark, names):
    df = _one_column(spark, names).select(strip_ws("c").alias("t"))
    once = [r["t"] for r in df.collect()]
    twice = [r[0] for r in df.select(strip_ws("t")).collect()]
    assert once == twice == [n.strip(WHITESPACE) for n in names]


def test_flagged_rows_keep_alike_rows_apart(spark):
    raw = golden.returns(spark)
    doubled = raw.unionByName(raw.withColumn("row_id", F.col("row_id") + 100))
    flagged = rules.flagged_rows(doubled)
    assert flagged.count() == 2 * rules.flagged_rows(raw).count()


def test_dirty_and_clean_split_the_input(spark):
    raw = golden.returns(spark)
    assert rules.dirty_rows(raw).count() + rules.drop_dirty(raw).count() == raw.count()


def test_checksum_rules_split_readable_rows(spark):
    raw = golden.returns(spark)
    readable = raw.where(rules.readable_condition(("voters", "votes_yes", "votes_no", "votes_blank", "votes_invalid", "votes_contested")))
    assert rules.checksum_violations(raw).count() + rules.enforce_checksum(raw).count() == readable.count()


def test_positions_are_ranks(spark):
    ids = [k * 7 + 3 + 10**12 * (k > 300) for k in range(-20, 500)]  # negative ids and a large gap
    df = spark.createDataFrame([(i,) for i in ids], "row_id long").repartition(5)
    placed = ordering.with_positions(df, "row_id", block_ids=100)
    got = sorted((r["row_id"], r["position"]) for r in placed.collect())
    assert got == [(i, k) for k, i in enumerate(ids)]


def test_preview_is_a_positional_slice(spark):
    raw = golden.returns(spark)
    assert [r["row_id"] for r in ordering.preview(raw, "row_id", 3, 10).collect()] == [11, 12, 13]
    far = ordering.preview(raw, "row_id", 3, 10, block_ids=4)
    assert [r["row_id"] for r in far.collect()] == [11, 12, 13] and far.columns == raw.columns


def test_describe_numeric_quartiles_interpolate(spark):
    schema = "row_id long, " + ", ".join(f"{f} string" for f in FIELDS)
    rows = [(i, "R", "P", "T", str(v), None, "x", "1", "1", "1", "1", "1", "1") for i, v in enumerate([1, 2, 3, 4])]
    out = {r["column"]: r for r in profile.describe_numeric(spark.createDataFrame(rows, schema)).collect()}
    e = out["electors"]
    assert (e["count"], e["min"], e["max"], e["q25"], e["q50"], e["q75"]) == (4, 1, 4, 1.75, 2.5, 3.25)
    assert out["electors_m"]["count"] == 0 and out["electors_m"]["mean"] is None
    assert out["voters_m"]["std"] == 0.0


def test_describe_text_breaks_ties_by_value(spark):
    schema = "row_id long, " + ", ".join(f"{f} string" for f in FIELDS)
    rows = [(i, r, None, "T", *["1"] * 9) for i, r in enumerate(["B", "A", "B", "A", " A"])]
    out = {r["column"]: r for r in profile.describe_text(spark.createDataFrame(rows, schema)).collect()}
    assert (out["region"]["count"], out["region"]["distinct"], out["region"]["top"], out["region"]["freq"]) == (5, 3, "A", 2)
    assert out["province"]["count"] == 0 and out["province"]["top"] is None


def test_rounding_modes(spark):
    from tallyclean.functions.numbers import rounded_ratio

    df = spark.createDataFrame([(1, 32), (3, 20000), (1, 20000), (5, 0)], "a long, b long")
    got = [tuple(r) for r in df.select(rounded_ratio("a", "b", 4), rounded_ratio("a", "b", 4, "numpy")).collect()]
    assert got == [(0.0313, 0.0312), (0.0002, 0.0001), (0.0001, 0.0), (None, None)]
