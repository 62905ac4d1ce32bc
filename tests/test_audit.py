"""Copies of earlier rows, on small made-up tables."""

from __future__ import annotations

from tallyclean.operators import audit


def test_repeated_rows_are_counted_by_hash_first(spark, monkeypatch):
    kept = []

    def stored(df, name):
        kept.append(df)
        return df

    monkeypatch.setattr(audit, "stored", stored)
    rows = [(1, "a", None), (2, None, "a"), (3, "a", None), (4, "b", "b"), (5, None, None), (6, None, None), (7, "a", None)]
    got = audit.repeated_rows(spark.createDataFrame(rows, "id long, x string, y string"), ("x", "y"), "id")
    # Cells that move past a null share a hash, so only the full cells tell rows 1 and 2 apart.
    assert sorted(map(tuple, got.collect())) == [(3, 1, 3), (6, 5, 2), (7, 1, 3)]
    assert kept[0].columns == ["_hash"] and kept[0].count() == 2
