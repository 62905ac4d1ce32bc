"""Returns files that are delivered more than once: what changed, and what counts now.

A table of deliveries has ``file_name``, ``delivery`` (from 1), ``line_id`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.functions.numbers import rounded_ratio, signed_int
from tallyclean.functions.text import strip_ws
from tallyclean.operators.rules import STATUS
from tallyclean.session import stored
from tallyclean.sources.lines import FILE_NAME, LINE, LINE_ID, read_returns_file
from tallyclean.spec import CLEAN, ELECTORS, PROVINCE, REGION, TOWN, VOTERS, VOTES_NO, VOTES_YES

DELIVERY = "delivery"
FILE = (FILE_NAME, DELIVERY)
BOM = "﻿"


def all_deliveries(first: DataFrame, resent: DataFrame) -> DataFrame:
    """First deliveries and later ones in one table."""
    one = first.select(FILE_NAME, F.lit(1).alias(DELIVERY), LINE_ID, LINE)
    return one.unionByName(resent.select(FILE_NAME, F.col(DELIVERY).cast("int").alias(DELIVERY), LINE_ID, LINE))


def read_deliveries(lines: DataFrame) -> DataFrame:
    """The returns of all deliveries, each read as one file, with ``file_name`` and ``delivery``."""
    return read_returns_file(lines, file=FILE, keep=FILE)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The number of the last delivery of each file, as ``latest``."""
    return stored(lines.groupBy(FILE_NAME).agg(F.max(DELIVERY).alias("latest")), "latest-deliveries")


def file_differences(lines: DataFrame, files: DataFrame, old: int = 1, new: int | None = None) -> DataFrame:
    """Lines that two deliveries of a file hold in different numbers: ``file_name, line, old_copies, new_copies``.

    Compares the deliveries ``old`` and ``new`` (None: the last one) of each file in ``files``.  A
    delivery that doesn't exist has no lines.  Byte-order marks and carriage returns at the ends of a
    line don't count; all other text does.  Lines are counted before they are shuffled.
    """
    chosen = latest_deliveries(lines).join(files.select(FILE_NAME).distinct(), FILE_NAME, "left_semi")
    rows = lines.join(chosen, FILE_NAME)
    number = F.col("latest") if new is None else F.lit(new)
    is_old, is_new = F.col(DELIVERY) == old, F.col(DELIVERY) == number
    text = F.regexp_replace(F.regexp_replace(LINE, f"^{BOM}", ""), "\r\\z", "")
    rows = rows.where(is_old | is_new).select(FILE_NAME, text.alias(LINE), is_old.alias("old"), is_new.alias("new"))
    counts = rows.groupBy(FILE_NAME, LINE).agg(F.count_if("old").alias("old_copies"), F.count_if("new").alias("new_copies"))
    return counts.where("old_copies != new_copies")


def corrected_report(classified: DataFrame, latest: DataFrame) -> DataFrame:
    """Region sums and shares over the last delivery of each file, and their change against the first.

    ``classified`` holds the returns of all deliveries with repaired regions and a status.
    Both counts are sums of the same pass: a return adds to the first, the final, or both.
    """
    sums = (ELECTORS, VOTERS, VOTES_YES, VOTES_NO)
    clean = F.col(STATUS) == CLEAN
    rows = classified.join(latest, FILE_NAME).select(
        REGION, (clean & (F.col(DELIVERY) == 1)).alias("first"), (clean & (F.col(DELIVERY) == F.col("latest"))).alias("final"),
        *[signed_int(c).alias(c) for c in sums],
    )

    def total(c: str, count: str) -> Column:
        return F.coalesce(F.try_sum(F.when(F.col(count), F.col(c))), F.lit(0)).alias(f"{count}_{c}")

    totals = rows.where("first or final").groupBy(REGION).agg(*[total(c, count) for c in sums for count in ("first", "final")])
    changes = {"voters_change": VOTERS, "yes_change": VOTES_YES, "no_change": VOTES_NO}
    return totals.select(
        REGION,
        *[F.col(f"final_{c}").alias(c) for c in sums],
        rounded_ratio(f"final_{VOTERS}", f"final_{ELECTORS}").alias("turnout"),
        rounded_ratio(f"final_{VOTES_YES}", f"final_{VOTERS}").alias("yes_share"),
        rounded_ratio(f"final_{VOTES_NO}", f"final_{VOTERS}").alias("no_share"),
        *[(F.col(f"final_{c}") - F.col(f"first_{c}")).alias(name) for name, c in changes.items()],
    )


# --- a profile that is kept up to date ---------------------------------------------

HLL_BITS = 12  # a standard error of 1.6 % for the number of towns
KLL_SIZE = 800  # ranks within 0.4 %
SUMMARY_DDL = f"{FILE_NAME} string, {DELIVERY} int, {PROVINCE} string, rows bigint, towns binary, voters binary"


def summarise_deliveries(lines: DataFrame) -> DataFrame:
    """One small row per delivery and province: rows, and sketches of its town names and voter counts.

    A row with a null province stands for the delivery itself, so a delivery without any
    province still takes the place of an earlier one.
    """
    rows = read_deliveries(lines).select(
        *FILE, strip_ws(PROVINCE).alias(PROVINCE), F.nullif(strip_ws(TOWN), F.lit("")).alias(TOWN), signed_int(VOTERS).alias(VOTERS)
    )
    sketches = [F.hll_sketch_agg(TOWN, HLL_BITS).alias("towns"), F.kll_sketch_agg_bigint(VOTERS, KLL_SIZE).alias("voters")]
    by_province = rows.where(F.col(PROVINCE).isNotNull()).groupBy(*FILE, PROVINCE).agg(F.count("*").alias("rows"), *sketches)
    none = [F.lit(None).cast(t).alias(c) for c, t in ((PROVINCE, "string"), ("rows", "long"), ("towns", "binary"), ("voters", "binary"))]
    return by_province.unionByName(lines.select(*FILE).distinct().select(*FILE, *none))


def add_to_profile(lines: DataFrame, summaries: str) -> None:
    """Summarise newly arrived deliveries and add them to the table at ``summaries``; nothing older is read.

    The table is only appended to.  Readers take the last delivery of each file, and a
    summary written twice counts once, so neither a repeated run nor the order of arrival matters.
    """
    summarise_deliveries(lines).write.mode("append").parquet(summaries)


def stored_profile(spark: SparkSession, summaries: str) -> DataFrame:
    """The profile by province from stored summaries alone: ``province, files, rows, towns, q25, q50, q75``."""
    table = spark.read.schema(SUMMARY_DDL).parquet(summaries)
    latest = table.groupBy(FILE_NAME).agg(F.max(DELIVERY).alias(DELIVERY))
    current = table.where(F.col(PROVINCE).isNotNull()).join(latest, [*FILE], "left_semi").dropDuplicates([*FILE, PROVINCE])
    merged = current.groupBy(PROVINCE).agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("towns")).alias("towns"),
        F.kll_merge_agg_bigint("voters").alias("voters"),
    )
    some = F.kll_sketch_get_n_bigint("voters") > 0
    quartiles = [F.when(some, F.kll_sketch_get_quantile_bigint("voters", F.lit(q / 100))).alias(f"q{q}") for q in (25, 50, 75)]
    return merged.select(PROVINCE, "files", "rows", "towns", *quartiles)
