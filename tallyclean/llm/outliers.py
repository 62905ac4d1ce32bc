"""Quality rules: plain limits on text statistics, and robust multivariate outliers by language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm.shingles import let, runs, words
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Variance added to each transformed figure, as many are zero in nearly all texts.  With the last one, a text can
# go for its repeated words alone, from about 43 % of them where the others have none.
FLOORS = [0.25, 0.01, 0.25, 0.25, 0.15]
CORE = 0.75  # share of a group that its estimate rests on
CONSISTENCY = 1.41  # makes the covariance of that share that of all, for five normal figures
CUT = 30.9  # chi-squared quantile of five degrees of freedom at 0.99999
STEPS = 3
TYPICAL = 100  # documents that the estimate of all texts counts as, beside those of a language and source
PLACE_BITS = 28
SIZE = len(FIGURES)


def _repeat_words(text_words: Column, size: int = 3) -> Column:
    """How many words lie in a run of ``size`` words that occurs twice or more.

    Runs are sorted by hash with their place in the low bits, so equal ones are neighbours.
    """
    place = (1 << PLACE_BITS) - 1

    def count(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))
        at = lambda v: v.bitwiseAND(F.lit(place)).cast("int")
        same = lambda a, b: F.coalesce((F.shiftright(a.bitwiseXOR(b), PLACE_BITS) == 0) & (F.get(hashes, at(a)) == F.get(hashes, at(b))), F.lit(False))
        twice = lambda p: F.transform(p, lambda v, i: F.when(same(v, F.get(p, i - 1)) | same(v, F.get(p, i + 1)), at(v)))
        places = F.sort_array(F.filter(let(packed, twice), F.isnotnull))
        gaps = lambda s: F.transform(s, lambda v, i: F.least(F.lit(size), F.coalesce(F.get(s, i + 1) - v, F.lit(size))))
        covered = F.aggregate(let(places, gaps), F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)

    return let(runs(F.transform(text_words, lambda w: F.xxhash64(w)), size), count)


def text_figures(docs: DataFrame) -> DataFrame:
    """The counts that the rules rest on, for whole texts; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    figures = let(
        words(text),
        lambda w: F.array(
            F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeat_words(w).cast("long").alias("n_repeat_words"),
            )
        ),
    )
    return docs.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.inline(figures),
    )


def _transformed() -> list[Column]:
    """The figures on scales where ordinary texts spread evenly: logarithms, and shares that grow like one."""
    n = F.greatest("n_words", F.lit(1))
    share = lambda name, unit: F.asinh(F.col(name) / n / unit)
    return [F.log(n), F.log(F.greatest("word_chars", F.lit(1)) / n), share("n_symbols", 0.02), share("n_dup_lines", 0.005), share("n_repeat_words", 0.1)]


def _whitened(estimates: DataFrame) -> DataFrame:
    """Adds the rows ``w{i}{j}`` of a matrix that turns differences from the mean into independent unit figures.

    It is the inverse of the Cholesky factor of the covariance ``c{i}{j}``.
    """
    total = lambda terms: sum(terms, F.lit(0.0))
    for i in range(SIZE):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - total(F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(SIZE):
        for j in range(i + 1):
            known = F.lit(1.0) if i == j else -total(F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i))
            estimates = estimates.withColumn(f"w{i}{j}", known / F.col(f"l{i}{i}"))
    return estimates.select("part", *[f"m{i}" for i in range(SIZE)], *[f"w{i}{j}" for i in range(SIZE) for j in range(i + 1)])


def _distance() -> Column:
    """Squared Mahalanobis distance of the figures ``x{i}``."""
    apart = [F.col(f"x{j}") - F.col(f"m{j}") for j in range(SIZE)]
    return sum((F.pow(sum((F.col(f"w{i}{j}") * apart[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2)) for i in range(SIZE)), F.lit(0.0))


def _estimates(points: DataFrame) -> DataFrame:
    """Mean and scatter of the tightest ``CORE`` of each part: the minimum covariance determinant.

    From medians and quartile ranges on, each step takes the nearest documents and
    estimates anew from them, which never raises the determinant.  Returns the mean
    ``m{i}``, the covariance ``c{i}{j}`` and the number of documents behind them.
    """
    marks = [F.percentile_approx(f"x{i}", F.lit([0.25, 0.5, 0.75])).alias(f"q{i}") for i in range(SIZE)]
    start = points.groupBy("part").agg(*marks)
    cover = {f"m{i}": F.col(f"q{i}")[1] for i in range(SIZE)}
    cover |= {f"c{i}{j}": F.lit(0.0) for i in range(SIZE) for j in range(i)}
    cover |= {f"c{i}{i}": F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2)) + FLOORS[i] for i in range(SIZE)}
    found = stored(_whitened(start.withColumns(cover)), "estimates")
    for step in range(STEPS):
        near = points.join(found, "part").select("part", *[f"x{i}" for i in range(SIZE)], _distance().alias("distance"))
        edge = stored(near.groupBy("part").agg(F.percentile_approx("distance", F.lit(CORE), F.lit(10_000)).alias("edge")), "edges")
        core = near.join(edge, "part").where("distance <= edge")
        means = [F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)]
        covers = [
            (CONSISTENCY * F.covar_pop(f"x{i}", f"x{j}") + (FLOORS[i] if i == j else 0)).alias(f"c{i}{j}") for i in range(SIZE) for j in range(i + 1)
        ]
        found = core.groupBy("part").agg(F.count("*").alias("documents"), *means, *covers)
        found = stored(found if step == STEPS - 1 else _whitened(found), "estimates")
    return found


def _mixed(estimates: DataFrame) -> DataFrame:
    """Each part's mean and covariance mixed with those of all texts (part ``''``), the less the more documents it has."""
    whole = estimates.where("part = ''").first()
    if whole is None:
        return estimates
    own = F.col("documents") / (F.col("documents") + TYPICAL)
    apart = [F.col(f"m{i}") - whole[f"m{i}"] for i in range(SIZE)]
    mixed = {f"m{i}": whole[f"m{i}"] + own * apart[i] for i in range(SIZE)}
    for i in range(SIZE):
        for j in range(i + 1):
            mixed[f"c{i}{j}"] = own * F.col(f"c{i}{j}") + (1 - own) * whole[f"c{i}{j}"] + own * (1 - own) * apart[i] * apart[j]
    return estimates.where("part <> ''").withColumns(mixed)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Text statistics and the verdict on each document, one row for each row of ``docs``.

    ``base_failed`` holds for texts of fewer than 50 words, or with more than half of the
    words in repeated runs of three.  Of the others, ``kept`` is false where the statistics
    lie too far from those of the same language and source (``distance`` over ``CUT``).
    Languages and sources may be null, which counts as a value.  The fewer documents one
    has, the more the estimate of all texts counts in its own.
    """
    figures = text_figures(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    points = figures.withColumns({"base_failed": failed, "part": F.to_json(F.struct("lang", "source"))} | {f"x{i}": x for i, x in enumerate(_transformed())})
    points = stored(points, "figures")
    parts = points.where("not base_failed").withColumn("part", F.explode(F.array("part", F.lit(""))))
    judged = points.join(_whitened(_mixed(_estimates(parts))), "part", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUT, F.lit(True))
    return judged.select("doc_id", *FIGURES, "base_failed", kept.alias("kept"), "distance")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality_rules(read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"]))
