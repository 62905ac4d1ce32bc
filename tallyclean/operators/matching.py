"""Finding the listed town that a misspelt name means, without comparing all names with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.text import strip_ws
from tallyclean.session import stored
from tallyclean.spec import PROVINCE, TOWN

MAX_EDITS = 2


def named_towns(rows: DataFrame) -> DataFrame:
    """The town of each row as (province, town), trimmed and in upper case; rows lacking either name are left out."""
    names = rows.select(*[F.upper(strip_ws(c)).alias(c) for c in (PROVINCE, TOWN)])
    return names.where((F.length(PROVINCE) > 0) & (F.length(TOWN) > 0))


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a name of ``length`` characters cut into ``parts``."""
    start = F.floor(i * length / parts)
    return start, F.floor((i + 1) * length / parts) - start


def _piece(length: Column, i: int, start: Column, size: Column) -> Column:
    text = F.substring(TOWN, start.cast("int") + 1, size.cast("int"))
    return F.struct(length.cast("int").alias("length"), F.lit(i).alias("i"), text.alias("text"))


def near_names(names: DataFrame, listed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of a name and a listed name of the same province within ``max_edits``: ``province, town, listed_town, edits``.

    A listed name is cut into one segment more than edits are allowed, so at least one of
    them is unchanged in any name that near, moved by at most that many places.  Names
    meet only where they share such a segment; the edit distance of the whole names decides.
    """
    parts, shifts = max_edits + 1, range(-max_edits, max_edits + 1)
    own = F.length(TOWN)
    cut = [_piece(own, i, *_segment(own, i, parts)) for i in range(parts)]
    index = listed.select(PROVINCE, F.col(TOWN).alias("listed_town"), F.inline(F.array(*cut)))
    keys = []
    for longer in shifts:
        other = own + longer
        for i in range(parts):
            start, size = _segment(other, i, parts)
            for shift in shifts:
                inside = (other > 0) & (start + shift >= 0) & (start + shift + size <= own)
                keys.append(F.when(inside, _piece(other, i, start + shift, size)))
    probes = names.select(PROVINCE, TOWN, F.inline(F.array_distinct(F.filter(F.array(*keys), F.isnotnull))))
    pairs = probes.join(index, [PROVINCE, "length", "i", "text"]).select(PROVINCE, TOWN, "listed_town").distinct()
    edits = F.levenshtein(TOWN, "listed_town", max_edits)
    return pairs.withColumn("edits", edits).where(F.col("edits").between(0, max_edits))


def town_name_matches(rows: DataFrame, records: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each town named by ``rows`` that the list lacks, the listed town it means.

    ``records`` has one row per record of the official list.  Returns ``province, town, rows,
    listed_town, edits``; the last two are null where no listed town of the province is near
    enough, or several are equally near.  An edit inserts, deletes or replaces a character.
    Rows are counted by name first, so a town with many returns is compared once.
    """
    listed = stored(named_towns(records).distinct(), "listed-towns")
    counts = named_towns(rows).groupBy(PROVINCE, TOWN).agg(F.count("*").alias("rows"))
    unlisted = stored(counts.join(listed, [PROVINCE, TOWN], "left_anti"), "unlisted-towns")
    near = near_names(unlisted, listed, max_edits)
    ranked = near.groupBy(PROVINCE, TOWN, "edits").agg(F.count("*").alias("ties"), F.min("listed_town").alias("listed_town"))
    best = ranked.groupBy(PROVINCE, TOWN).agg(F.min_by(F.struct("ties", "listed_town", "edits"), "edits").alias("best"))
    best = best.where("best.ties = 1").select(PROVINCE, TOWN, "best.listed_town", "best.edits")
    return unlisted.join(best, [PROVINCE, TOWN], "left").select(PROVINCE, TOWN, "rows", "listed_town", "edits")
