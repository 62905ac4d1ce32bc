"""The region reports under the four rule profiles.

* ``repair``  (default): names trimmed, unknown regions renamed to the fallback,
  guarded digits, checksum and zero rules; optional recovery behind a gate.
* ``strict``: read from raw lines; unknown regions and nameless towns dropped;
  nothing repaired.
* ``lenient``: all nine counts must parse; no checksum or zero rule; regions
  labelled by topic name (the rules of the message consumer).
* ``explore``: no region repair, no rounding, recovery without the gate.

Each report is one lazy plan.  The classified returns feed every branch, so a
caller writing several outputs can ``persist`` them once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.numbers import lenient_int, ratio, salvage_digits_value, signed_int
from tallyclean.functions.text import topic_slug
from tallyclean.operators.aggregate import ratio_columns, share_columns, share_report_where, totals_where
from tallyclean.operators.conform import conform_names, with_region_known
from tallyclean.operators.recover import attach_province_ratios, cascade
from tallyclean.operators.rules import STATUS, classify
from tallyclean.session import stored
from tallyclean.spec import (
    CLEAN,
    COUNTS,
    DIRTY,
    MIN_LOSS,
    PROVINCE,
    REGION,
    REGION_RULES,
    ROW_ID,
    TOWN,
    VOTERS,
    ZERO,
)


def classified_returns(raw: DataFrame, regions: DataFrame | None, fallback: str = REGION_RULES.fallback) -> DataFrame:
    """Trimmed, region-repaired returns with their status.

    With ``regions`` None the regions are only trimmed (the exploratory
    profile), and a null region makes the row ``missing``.
    """
    conformed = conform_names(raw, regions, fallback)
    required = (PROVINCE, TOWN) if regions is not None else (REGION, PROVINCE, TOWN)
    return classify(conformed, names_required=required)


def clean_rows(classified: DataFrame) -> DataFrame:
    """Clean rows with typed counts."""
    typed = classified.where(F.col(STATUS) == CLEAN)
    return typed.select(ROW_ID, REGION, PROVINCE, TOWN, *[signed_int(c).alias(c) for c in COUNTS])


def typed_values() -> dict[str, Column]:
    """The nine counts as integers."""
    return {c: signed_int(c) for c in COUNTS}


def clean_totals(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Clean rows and the sums of their nine counts per group."""
    return totals_where(classified, keys, F.col(STATUS) == CLEAN, typed_values())


def clean_report(
    raw: DataFrame,
    regions: DataFrame,
    decimals: int | None = 4,
    fallback: str = REGION_RULES.fallback,
    rounding: str = "half_up",
) -> DataFrame:
    """Turnout and vote shares by repaired region over clean rows only.

    ``rounding="numpy"`` rounds ties to even on the binary value instead of
    half up (see :func:`tallyclean.functions.numbers.rounded_ratio`).
    """
    classified = classified_returns(raw, regions, fallback)
    return share_report_where(classified, [REGION], F.col(STATUS) == CLEAN, typed_values(), decimals, rounding)


def province_share_report(raw: DataFrame, regions: DataFrame, fallback: str = REGION_RULES.fallback) -> DataFrame:
    """The clean report by (repaired region, trimmed province)."""
    classified = classified_returns(raw, regions, fallback)
    return share_report_where(classified, [REGION, PROVINCE], F.col(STATUS) == CLEAN, typed_values())


def rollup_report(raw: DataFrame, regions: DataFrame, fallback: str = REGION_RULES.fallback) -> DataFrame:
    """The clean report for the country and each region, province and town; ``level`` tells which.

    Returns are summed by town first, so the four levels are formed from a few rows.  The level comes
    from the grouping itself: a town with an empty name is not taken for a subtotal.
    """
    keys = (REGION, PROVINCE, TOWN)
    wide = {c: v.cast("decimal(38,0)") for c, v in typed_values().items()}
    towns = totals_where(classified_returns(raw, regions, fallback), keys, F.col(STATUS) == CLEAN, wide)
    sums = towns.rollup(*keys).agg(F.grouping_id().alias("unused"), *[F.sum(c).alias(c) for c in COUNTS])
    names = {0: "town", 1: "province", 3: "region", 7: "country"}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("unused").cast("int"))
    sums = sums.select(level.alias("level"), *keys, *[F.col(c).try_cast("long").alias(c) for c in COUNTS])
    return sums.select("level", *keys, *share_columns())


def lenient_values() -> tuple[Column, dict[str, Column]]:
    """Whether all nine counts are integers (white space around them allowed), and their values."""
    values = {c: lenient_int(c) for c in COUNTS}
    return reduce(lambda a, b: a & b, [v.isNotNull() for v in values.values()]), values


def lenient_report(raw: DataFrame, regions: DataFrame, fallback: str = REGION_RULES.fallback) -> DataFrame:
    """Region report under the consumer rules, regions labelled by topic name."""
    rows = conform_names(raw, regions, fallback).withColumn(REGION, topic_slug(REGION))
    counted, values = lenient_values()
    return share_report_where(rows, [REGION], counted, values)


def strict_classified(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Strictly read lines with the strict status: unknown region and blank town first.

    ``lines`` come from the strict reader (all fields trimmed); empty fields are
    taken as null.  Regions are not repaired.
    """
    nulled = lines.select(
        "line_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in (REGION, PROVINCE, TOWN, *COUNTS)]
    )
    flagged = with_region_known(nulled, regions, "_region_known")
    status = classify(flagged, region_known=F.col("_region_known"), check_blank_town=True)
    return status.drop("_region_known")


def strict_report(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Region report of the strict reading over clean lines."""
    classified = strict_classified(lines, regions)
    return share_report_where(classified, [REGION], F.col(STATUS) == CLEAN, typed_values())


# --- recovery -------------------------------------------------------------------


def recovery_ratios(classified: DataFrame) -> DataFrame:
    """Province ratios of the clean rows, computed once and stored.

    Recovery needs final ratios before any candidate can be rebuilt, so this is
    its own job; the stored table (one row per province) is small, so Spark broadcasts it.
    """
    totals = clean_totals(classified, [PROVINCE])
    return stored(totals.select(PROVINCE, *ratio_columns()), "province-ratios")


def contributions(classified: DataFrame, ratios: DataFrame, male_voters_base: str = VOTERS) -> DataFrame:
    """Every classified row with what it adds to the reports, in one pass.

    Clean rows carry their typed counts; candidates carry their recovered
    counts (``_recovered`` true when the cascade keeps them); other rows carry
    nulls but still count as input rows.  Ratios come in by a broadcast join,
    so the returns are read once and never shuffled before aggregation.
    """
    is_clean = F.col(STATUS) == CLEAN
    is_cand = F.col(STATUS).isin(DIRTY, ZERO)
    values = classified.select(
        REGION,
        PROVINCE,
        is_clean.alias("_clean"),
        is_cand.alias("_cand"),
        *[
            F.when(is_cand, salvage_digits_value(c)).when(is_clean, signed_int(c)).alias(c)
            for c in COUNTS
        ],
    )
    rebuilt = cascade(attach_province_ratios(values, ratios), male_voters_base, F.col("_cand"), "_kept")
    return rebuilt.select(
        REGION,
        PROVINCE,
        F.col("_clean"),
        (F.col("_cand") & F.col("_kept")).alias("_recovered"),
        *COUNTS,
    )


def _region_rows(contrib: DataFrame, keys: tuple[str, ...] = (REGION,)) -> DataFrame:
    """Per group: input rows, clean rows, recovered rows, and two sets of sums."""
    clean_sums = [F.try_sum(F.when(F.col("_clean"), F.col(c))).alias(f"clean_{c}") for c in COUNTS]
    both = F.col("_clean") | F.col("_recovered")
    all_sums = [F.try_sum(F.when(both, F.col(c))).alias(f"all_{c}") for c in COUNTS]
    return contrib.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_clean")).alias("clean_rows"),
        F.count_if(F.col("_recovered")).alias("recovered_rows"),
        *clean_sums,
        *all_sums,
    )


def _report_from(region_rows: DataFrame, prefix: str, decimals: int | None) -> DataFrame:
    renamed = region_rows.select(REGION, *[F.col(f"{prefix}_{c}").alias(c) for c in COUNTS])
    return renamed.select(REGION, *share_columns(decimals))


def gate_from(rows: DataFrame, min_loss: float = MIN_LOSS) -> DataFrame:
    """One row: rounded loss ratio, recovered rows and whether the gate opens."""
    totals = rows.agg(
        F.sum("total_rows").alias("t"), F.sum("clean_rows").alias("c"), F.sum("recovered_rows").alias("r")
    )
    loss = F.round(ratio(F.col("t") - F.col("c"), F.col("t")), 4)
    recovered = F.coalesce(F.col("r"), F.lit(0)).cast("long")
    opened = F.coalesce((loss >= min_loss) & (recovered > 0), F.lit(False))
    return totals.select(loss.alias("loss_ratio"), recovered.alias("recovered_rows"), opened.alias("gate_open"))


def recovery_summary(
    raw: DataFrame,
    regions: DataFrame | None,
    male_voters_base: str = VOTERS,
    fallback: str = REGION_RULES.fallback,
) -> DataFrame:
    """Per region: input, clean and recovered rows, clean sums and clean-plus-recovered sums.

    Two passes over the returns: one for the province ratios, one for
    everything else.  The result has one row per region, so a job that needs
    the clean report, the gate and the recovered report checkpoints it once
    and derives all three from it.
    """
    classified = classified_returns(raw, regions, fallback)
    return _region_rows(contributions(classified, recovery_ratios(classified), male_voters_base))


def clean_from_summary(summary: DataFrame, decimals: int | None = 4) -> DataFrame:
    """The clean report from :func:`recovery_summary`."""
    return _report_from(summary.where(F.col("clean_rows") > 0), "clean", decimals).orderBy(REGION)


def recovered_from_summary(summary: DataFrame, decimals: int | None = 4) -> DataFrame:
    """The clean-plus-recovered report from :func:`recovery_summary` (no gate)."""
    has_rows = (F.col("clean_rows") + F.col("recovered_rows")) > 0
    return _report_from(summary.where(has_rows), "all", decimals).orderBy(REGION)


def recovery_gate(
    raw: DataFrame, regions: DataFrame, min_loss: float = MIN_LOSS, fallback: str = REGION_RULES.fallback
) -> DataFrame:
    """Whether the recovered report is due: loss ratio, recovered rows, decision."""
    classified = classified_returns(raw, regions, fallback)
    rows = _region_rows(contributions(classified, recovery_ratios(classified)))
    return gate_from(rows, min_loss)


def explore_reports(raw: DataFrame) -> DataFrame:
    """Clean and recovered reports without region repair, rounding or gate.

    Both reports come from one aggregation: each region row is split in two by
    ``inline`` rather than aggregating twice.
    """
    classified = classified_returns(raw, None)
    rows = _region_rows(contributions(classified, recovery_ratios(classified)))
    pair = F.array(
        *[
            F.struct(F.lit(name).alias("report"), *[F.col(f"{prefix}_{c}").alias(c) for c in COUNTS], has.alias("_has"))
            for name, prefix, has in (
                ("clean", "clean", F.col("clean_rows") > 0),
                ("recovered", "all", (F.col("clean_rows") + F.col("recovered_rows")) > 0),
            )
        ]
    )
    split = rows.select(REGION, F.inline(pair)).where(F.col("_has"))
    return split.select("report", REGION, *share_columns(None)).orderBy("report", REGION)


def province_recovered_report(
    raw: DataFrame, regions: DataFrame, decimals: int | None = 4, fallback: str = REGION_RULES.fallback
) -> DataFrame:
    """Shares by (region, province) over clean plus recovered rows, without the gate.

    Shows where recovery moves the shares; the same two passes as the region
    report, grouped one level down.
    """
    classified = classified_returns(raw, regions, fallback)
    rows = _region_rows(contributions(classified, recovery_ratios(classified)), (REGION, PROVINCE))
    has_rows = (F.col("clean_rows") + F.col("recovered_rows")) > 0
    kept = rows.where(has_rows).select(REGION, PROVINCE, *[F.col(f"all_{c}").alias(c) for c in COUNTS])
    return kept.select(REGION, PROVINCE, *share_columns(decimals)).orderBy(REGION, PROVINCE)
