"""Name conformance: trimming, region repair and checks against the region list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.text import strip_ws
from tallyclean.spec import NAMES, PROVINCE, REGION, REGION_RULES, TOWN

_KNOWN = "_known_region"


def trim_names(df: DataFrame, cols: tuple[str, ...] = NAMES) -> DataFrame:
    """Strip leading and trailing Unicode white space from the name columns.

    Inner spaces stay, null stays null and a name of only spaces becomes empty.
    Count cells are not touched.  Trimming twice gives the same rows.
    """
    return df.withColumns({c: strip_ws(c) for c in cols})


def _known(regions: DataFrame) -> DataFrame:
    return regions.select(F.col(REGION).alias(_KNOWN))


def repair_regions(df: DataFrame, regions: DataFrame, fallback: str = REGION_RULES.fallback) -> DataFrame:
    """Replace every region not in ``regions`` (or null) with ``fallback``.

    ``df`` must carry trimmed region names.  The match is exact and
    case-sensitive; there is no fuzzy matching.  The region list is small and
    broadcast, so the returns are not shuffled.
    """
    joined = df.join(_known(regions), F.col(REGION) == F.col(_KNOWN), "left")
    return joined.withColumn(REGION, F.coalesce(F.col(_KNOWN), F.lit(fallback))).drop(_KNOWN)


def with_region_known(df: DataFrame, regions: DataFrame, flag: str = "region_known") -> DataFrame:
    """Add a boolean column telling whether the (trimmed) region is in ``regions``."""
    joined = df.join(_known(regions), F.col(REGION) == F.col(_KNOWN), "left")
    return joined.withColumn(flag, F.col(_KNOWN).isNotNull()).drop(_KNOWN)


def keep_known_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Raw rows whose trimmed region is in ``regions``; all columns unchanged."""
    return df.join(_known(regions), strip_ws(REGION) == F.col(_KNOWN), "left_semi")


def unknown_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Trimmed region names of the data that the list does not know, with row counts.

    Rows are counted per name first (a partial aggregation absorbs hot regions),
    then the few distinct names are checked against the list.
    """
    per_name = (
        df.select(strip_ws(REGION).alias(REGION))
        .where(F.col(REGION).isNotNull())
        .groupBy(REGION)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_name.join(_known(regions), F.col(REGION) == F.col(_KNOWN), "left_anti")


def missing_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Names of the region list that no trimmed region of the data equals."""
    present = df.select(strip_ws(REGION).alias(REGION)).where(F.col(REGION).isNotNull()).distinct()
    return regions.select(REGION).join(present, REGION, "left_anti")


def self_listed_regions(df: DataFrame, misspelling: str = REGION_RULES.misspelling) -> DataFrame:
    """The data's own trimmed regions minus those containing ``misspelling``.

    This is the region list of the strict reading when no registry is at hand.
    """
    names = df.select(strip_ws(REGION).alias(REGION)).where(F.col(REGION).isNotNull())
    return names.where(~F.col(REGION).contains(misspelling)).distinct()


def region_provinces(conformed: DataFrame) -> DataFrame:
    """Distinct (region, province) pairs with a non-null province."""
    return conformed.select(REGION, PROVINCE).where(F.col(PROVINCE).isNotNull()).distinct()


def provinces_per_region(conformed: DataFrame) -> DataFrame:
    """Number of distinct non-null provinces of each region (0 when none)."""
    return conformed.groupBy(REGION).agg(F.count_distinct(PROVINCE).alias("provinces"))


def lookup_town(df: DataFrame, name: str) -> DataFrame:
    """Rows whose trimmed town equals ``name`` trimmed the same way (case and accents count)."""
    return df.where(strip_ws(TOWN) == strip_ws(F.lit(name)))


def drop_blank_towns(df: DataFrame) -> DataFrame:
    """Rows whose town has at least one character after trimming; null towns go."""
    return df.where(F.length(strip_ws(TOWN)) > 0)


def conform_names(raw: DataFrame, regions: DataFrame | None, fallback: str = REGION_RULES.fallback) -> DataFrame:
    """Trim the names and, when a region list is given, repair the regions."""
    trimmed = trim_names(raw)
    return trimmed if regions is None else repair_regions(trimmed, regions, fallback)


__all__ = [
    "conform_names",
    "drop_blank_towns",
    "keep_known_regions",
    "lookup_town",
    "missing_regions",
    "provinces_per_region",
    "region_provinces",
    "repair_regions",
    "self_listed_regions",
    "trim_names",
    "unknown_regions",
    "with_region_known",
]
