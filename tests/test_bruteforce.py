"""Readers and the message decoder against plain-Python versions over whole tables."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from tallyclean.functions.text import WHITESPACE
from tallyclean.plans import jobs
from tallyclean.spec import FIELDS, NA_TOKENS
from tests.conftest import data_dir

SETS = ("sf0.01", "odd")
INT = re.compile(r"[+-]?[0-9]+")


def _table(table_set: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(table_set), f"{name}.parquet")).to_pylist()


def split_record(text: str, sep: str) -> list[str]:
    """Split one record: a field opening with a double quote runs to its closing
    quote (doubled quotes are one quote); any other field runs to the separator."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            value, i = [], i + 1
            while i < n:
                if text[i] == '"' and i + 1 < n and text[i + 1] == '"':
                    value.append('"')
                    i += 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    value.append(text[i])
                    i += 1
            end = text.find(sep, i)
            tail = text[i:] if end < 0 else text[i:end]
            fields.append("".join(value) + tail)
        else:
            end = text.find(sep, i)
            fields.append(text[i:] if end < 0 else text[i:end])
        if end < 0:
            return fields
        i = end + 1


def _returns_file_rows(lines: list[dict]) -> dict[int, tuple]:
    out = {}
    seen_files = set()
    for row in sorted(lines, key=lambda r: (r["file_name"], r["line_id"])):
        if row["file_name"] not in seen_files:
            seen_files.add(row["file_name"])
            continue
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        if text == "":
            continue
        fields = split_record(text, ";")
        cells = (fields + [None] * 12)[:12]
        out[row["line_id"]] = tuple(None if c is None or c == "" or c in NA_TOKENS else c for c in cells)
    return out


@pytest.mark.parametrize("table_set", SETS)
def test_read_returns_file_matches_csv_module(spark, table_set):
    want = _returns_file_rows(_table(table_set, "return_lines"))
    got = {r["line_id"]: tuple(r[f] for f in FIELDS) for r in jobs.read_returns_file(spark, data_dir(table_set)).collect()}
    assert got == want


def _decoded(value: bytes | None):
    if value is None:
        return "not_utf8", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    if text.endswith("\r\n"):
        text = text[:-2]
    elif text.endswith("\n"):
        text = text[:-1]
    fields = split_record(text, ",")
    if len(fields) != 12:
        return "field_count", None
    counts = []
    for f in fields[3:]:
        g = f.strip(WHITESPACE)
        if not INT.fullmatch(g) or not -(2**63) <= int(g) < 2**63:
            return "not_integer", None
        counts.append(int(g))
    return None, (*fields[:3], *counts)


@pytest.mark.parametrize("table_set", SETS)
def test_decode_and_quarantine_match_csv_module(spark, table_set):
    want_good, want_bad = {}, {}
    for m in _table(table_set, "vote_messages"):
        reason, row = _decoded(m["value"])
        key = (m["topic"], m["partition"], m["offset"])
        if reason:
            want_bad[key] = reason
        else:
            want_good[key] = row
    tables = data_dir(table_set)
    got_good = {(r[0], r[1], r[2]): tuple(r[3:]) for r in jobs.decode_messages(spark, tables).collect()}
    got_bad = {(r[0], r[1], r[2]): r[3] for r in jobs.stream_quarantine(spark, tables).collect()}
    assert got_bad == want_bad
    assert got_good == want_good


@pytest.mark.parametrize("table_set", ("sf0.001", "odd"))
def test_replay_equals_lenient(spark, table_set):
    tables = data_dir(table_set)
    assert sorted(map(tuple, jobs.replay_report(spark, tables).collect())) == sorted(
        map(tuple, jobs.lenient_report(spark, tables).collect())
    )
