"""Tables stored as several files, quoted fields of any length, and what the report jobs write."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from tallyclean.functions.text import split_fields
from tallyclean.operators import rules
from tallyclean.plans import jobs
from tallyclean.spec import FIELDS
from tests.conftest import assert_same_rows, data_dir


def _fields(record: str, sep: str) -> list[str]:
    """The same rule in plain Python, one field at a time."""
    out, at = [], 0
    while True:
        end = record.find(sep, at)
        end = len(record) if end < 0 else end
        field = record[at:end]
        if record[at : at + 1] == '"':
            close = at + 1
            while (close := record.find('"', close)) >= 0 and record[close + 1 : close + 2] == '"':
                close += 2
            if close > 0 and record[close + 1 : close + 1 + len(sep)] in (sep, ""):
                field, end = record[at + 1 : close].replace('""', '"'), close + 1
        out.append(field)
        if end >= len(record):
            return out
        at = end + len(sep)


@pytest.mark.parametrize("sep", [";", ","])
def test_quoted_fields(spark, sep):
    # Made-up records: long fields, stray quotes, an unclosed quote, doubled quotes, empty fields.
    records = [
        f'R;P "X";"T;1";10;5',
        'a;"' + "x;" * 25_000 + '";b',
        'a;"' + '""' * 20_000 + '";b',
        'a;"unclosed;b;c',
        '"he said ""no; never""";;""',
        '"a"b;"c";',
        "plain;text;",
        '"',
        "",
    ]
    records = [r.replace(";", sep) for r in records]
    df = spark.createDataFrame(list(enumerate(records)), "id int, line string").select("id", split_fields("line", sep).alias("f"))
    got = {r.id: list(r.f) for r in df.collect()}
    assert got == {i: _fields(r, sep) for i, r in enumerate(records)}
    assert got[0] == ["R", 'P "X"', f"T{sep}1", "10", "5"]


def test_message_stream_reads_a_table_of_several_files(spark, scratch):
    tables = data_dir("sf0.001")
    parts = f"{scratch}/parts"
    spark.read.parquet(os.path.join(tables, "vote_messages.parquet")).repartition(5).write.parquet(f"{parts}/vote_messages.parquet")
    assert_same_rows(jobs.running_totals(spark, parts).collect(), jobs.running_totals(spark, tables).collect())


def test_large_ballots_are_reported(spark):
    big = str(2**63 - 1)
    row = (1, "A", "P", "T", "9", "9", "9", "9", big, big, "1", "1", "1")
    df = spark.createDataFrame([row], "row_id long, " + ", ".join(f"{f} string" for f in FIELDS))
    found = rules.checksum_violations(df).collect()
    assert [(r["row_id"], r["ballot_sum"]) for r in found] == [(1, None)]


def test_profile_keys_are_unique(spark):
    profile = jobs.profile_returns(spark, data_dir("odd"))
    assert profile.groupBy("profile", "key", "statistic").count().where(F.col("count") > 1).count() == 0
    keys = [json.loads(r.key) for r in profile.where("profile = 'dirty_values'").select("key").distinct().collect()]
    assert any("value" not in k for k in keys) and any(k.get("value") == "" for k in keys)
