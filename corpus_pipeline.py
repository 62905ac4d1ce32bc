"""Prepares the ``documents`` table for training: each stage reads what its predecessor kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the last
return documents with their columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyclean.llm.decontaminate import drop_leaks
from tallyclean.llm.lines import drop_repeats
from tallyclean.llm.near_dedup import keep_one_of_each
from tallyclean.llm.pieces import encode_corpus
from tallyclean.llm.quality import keep_good
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeats),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
