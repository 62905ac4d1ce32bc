"""Audits of the raw returns: copies of earlier lines and ambiguous province names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.text import split_fields, strip_ws
from tallyclean.operators.conform import trim_names
from tallyclean.operators.rules import STATUS, classify
from tallyclean.session import stored
from tallyclean.sources.lines import FILE_NAME, LINE, LINE_ID, returns_cells
from tallyclean.spec import CLEAN, FIELDS, HEADER_TOKEN, PROVINCE, REGION

LINE_KINDS = ("header", "blank", "short", "long", "rejected", "clean")


def repeated_rows(
    df: DataFrame, cells: Sequence[str] = FIELDS, order_by: str = "row_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Rows that repeat an earlier row cell for cell (nulls equal) under a new id.

    One row per repeat: the ``keep`` columns, its id, ``first_id`` (the
    smallest id with the same cells) and ``copies`` (rows sharing those cells).

    A first pass counts rows by a hash of their cells, so a task holds a few numbers for
    each row and no texts.  Only rows whose hash repeats are grouped by their full cells;
    groups with copies are stored and joined back.  Spark plans these joins by their stored size; where it has to
    shuffle, adaptive execution splits the rows of a very common line.
    """
    columns = list(dict.fromkeys([*keep, order_by, *cells]))
    hashed = df.select(*columns, F.xxhash64(*cells).alias("_hash"))
    hashes = stored(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-hashes")
    groups = hashed.join(hashes, "_hash", "left_semi").groupBy("_hash", *cells).agg(F.min(order_by).alias("first_id"), F.count(F.lit(1)).alias("copies"))
    names = {c: f"_g_{c}" for c in ("_hash", *cells)}
    repeated = stored(groups.where(F.col("copies") > 1).withColumnsRenamed(names), "repeated")
    cond = F.col("_hash") == F.col("_g__hash")
    for c in cells:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    joined = hashed.join(repeated, cond)
    return joined.where(F.col(order_by) != F.col("first_id")).select(*keep, order_by, "first_id", "copies")


def province_region_conflicts(conformed: DataFrame) -> DataFrame:
    """Province names that occur under more than one region.

    One row per such (trimmed) province: the regions in name order and the
    number of rows carrying the province.  The per-province region list is
    bounded by the number of regions.
    """
    pairs = conformed.where(F.col(PROVINCE).isNotNull()).groupBy(PROVINCE, REGION).agg(F.count(F.lit(1)).alias("n"))
    per_province = pairs.groupBy(PROVINCE).agg(
        F.sort_array(F.collect_list(REGION)).alias("regions"), F.sum("n").alias("rows")
    )
    return per_province.where(F.size("regions") > 1)


def file_audit(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Per returns file: its lines, and how many are of each kind.

    A line is of the first kind that applies: ``header`` (the first of its file, or one
    that holds the header token), ``blank`` (white space and separators only), ``short``
    or ``long`` (too few or too many fields), ``rejected`` by a row rule, or ``clean``.

    The first line is moved to the headers after counting, so the lines are read once
    and only counts are shuffled.
    """
    text = F.regexp_replace(F.col(LINE), "\r\\z", "")
    split = lines.select(FILE_NAME, LINE_ID, LINE, F.inline(F.array(F.struct(split_fields(text, sep).alias("_f")))))
    cells = trim_names(split.select(FILE_NAME, LINE_ID, LINE, F.size("_f").alias("_n"), *returns_cells("_f")))
    kind = (
        F.when(F.contains(LINE, F.lit(HEADER_TOKEN)), "header")
        .when(strip_ws(F.replace(LINE, F.lit(sep), F.lit(""))) == "", "blank")
        .when(F.col("_n") < len(FIELDS), "short")
        .when(F.col("_n") > len(FIELDS), "long")
        .when(F.col(STATUS) != CLEAN, "rejected")
        .otherwise("clean")
    )
    kinds = classify(cells).select(FILE_NAME, LINE_ID, kind.alias("kind"))
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in LINE_KINDS]
    files = kinds.groupBy(FILE_NAME).agg(F.count("*").alias("lines"), F.min_by("kind", LINE_ID).alias("first"), *counts)
    moved = {k: F.col(k) - (F.col("first") == k).cast("long") for k in LINE_KINDS}
    moved["header"] = moved["header"] + 1
    return files.select(FILE_NAME, "lines", *[moved[k].alias(f"{k}_lines") for k in LINE_KINDS])
