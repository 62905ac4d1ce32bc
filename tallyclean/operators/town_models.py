"""What the results of towns say about their region: intervals of shares, lines of share on turnout, last digits."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.functions.numbers import ratio
from tallyclean.functions.stats import chi_squared_tail
from tallyclean.operators.rules import STATUS
from tallyclean.session import stored
from tallyclean.spec import CLEAN, PROVINCE, REGION, TOWN, VOTERS, VOTES_NO, VOTES_YES

DRAWS = 1000
ROUNDS = 60
BEND = 0.02


def _times_drawn(uniform: Column) -> Column:
    """How often a town is drawn: a Poisson number with mean 1 from a uniform one."""
    below = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(12)]
    return sum((uniform >= p).cast("int") for p in below)


def share_intervals(towns: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The yes share of each region and a 95 % interval for it: ``region, towns, yes_share, low, high``.

    ``towns`` has one row per town with its sums of voters and yes votes.  In each of ``draws``
    repetitions every town counts a random number of times, once on average, which for a
    ratio of sums equals drawing as many towns as there are.  The numbers come from a
    hash of the town and the repetition, so they need no second pass and never change.
    Votes are summed within each task before anything is shuffled.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(REGION, PROVINCE, TOWN, "draw"), 11) * 2.0**-53
    cores = towns.sparkSession.sparkContext.defaultParallelism  # few rows, but much work for each
    drawn = towns.repartition(cores, PROVINCE, TOWN).withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn("times", _times_drawn(uniform))
    sums = [F.sum(F.col(c).cast("double") * F.col("times")).alias(c) for c in (VOTERS, VOTES_YES)]
    shares = drawn.where("times > 0").groupBy(REGION, "draw").agg(*sums).select(REGION, ratio(VOTES_YES, VOTERS).alias("share"))
    ends = shares.groupBy(REGION).agg(F.percentile("share", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    sums = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in (VOTERS, VOTES_YES)]
    whole = towns.groupBy(REGION).agg(F.count("*").alias("towns"), *sums).select(REGION, "towns", ratio(VOTES_YES, VOTERS).alias("yes_share"))
    low, high = (F.when(F.col("towns") == 1, F.col("yes_share")).otherwise(F.get("ends", F.lit(i))) for i in (0, 1))
    return whole.join(ends, REGION, "left").select(REGION, "towns", "yes_share", low.alias("low"), high.alias("high"))


def _line_sums(points: DataFrame, lines: list[tuple], bend: float) -> list:
    """For each candidate line (region, number, a, b): its penalty, slope of the penalty, and two curvatures."""
    table = points.sparkSession.createDataFrame(lines, f"{REGION} string, k int, a double, b double")
    rows = points.join(F.broadcast(table), REGION)  # a few lines for each listed region
    off = F.col("y") - F.col("a") - F.col("b") * F.col("x")
    rows = rows.select(REGION, "k", "x", off.alias("off"), F.abs(off).alias("far"))
    penalty = F.when(F.col("far") <= bend, F.col("far") ** 2).otherwise(2 * bend * F.col("far") - bend**2)
    pull = F.greatest(F.least("off", F.lit(bend)), F.lit(-bend))
    near, weight = (F.col("far") <= bend).cast("double"), F.when(F.col("far") <= bend, 1.0).otherwise(bend / F.col("far"))
    sums = {"penalty": penalty, "p0": pull, "p1": pull * F.col("x")}
    for name, w in (("n", near), ("w", weight)):
        sums |= {f"{name}{k}": w * F.col("x") ** k for k in range(3)}
    return rows.groupBy(REGION, "k").agg(F.first("k"), *[F.sum(v).alias(c) for c, v in sums.items()]).collect()


def _steps(sums) -> list[np.ndarray]:
    """Changes of the line worth trying: parts of a Newton step, and a step of reweighted least squares."""
    pull, found = np.array([sums.p0, sums.p1]), []
    for name, shares in (("w", (1.0, 1.8)), ("n", (1.0, 0.5, 0.2, 0.05))):
        curve = np.array([[sums[f"{name}0"], sums[f"{name}1"]], [sums[f"{name}1"], sums[f"{name}2"]]])
        if np.linalg.det(curve) > 1e-10 * max(curve[0, 0], 1e-9) ** 2:
            found += [share * np.linalg.solve(curve, pull) for share in shares]
    return found


def fitted_lines(points: DataFrame, bend: float = BEND, rounds: int = ROUNDS) -> dict[str, tuple[float, float]]:
    """For each region the line y = a + b x with the smallest sum of penalties, as ``(a, b)``.

    A point costs the square of its distance up to ``bend`` and grows only in proportion
    beyond, so a single extreme point can't turn the line.  Each round is one pass that sums
    the penalties of a few candidate lines for all regions; the best one is the next start.
    Only these sums, a few rows for each region, reach the driver.
    """
    regions = [r[0] for r in points.select(REGION).distinct().collect()]
    best = {r: (math.inf, np.zeros(2)) for r in regions}
    trial = {r: [np.zeros(2)] for r in regions}
    for _ in range(rounds):
        lines = [(r, k, *map(float, line)) for r, found in trial.items() for k, line in enumerate(found)]
        if not lines:
            break
        sums = {}
        for row in _line_sums(points, lines, bend):
            if row[REGION] not in sums or row.penalty < sums[row[REGION]].penalty:
                sums[row[REGION]] = row
        previous, trial = trial, {}
        for region, row in sums.items():
            penalty, line = best[region]
            new = previous[region][row.k]
            if row.penalty < penalty:
                best[region] = (row.penalty, new)
                steps = _steps(row)
                if steps and max(np.abs(s).sum() for s in steps) > 1e-9:
                    trial[region] = [new + s for s in steps]
    return {region: tuple(map(float, line)) for region, (_, line) in best.items()}


def turnout_fit(towns: DataFrame, bend: float = BEND, least_turnouts: int = 10) -> DataFrame:
    """How far each town's yes share lies from its region's line of yes share on turnout.

    ``towns`` has ``region, province, town, turnout, yes_share``.  Towns with a turnout of at most 1
    shape the line, each once.  ``expected`` and ``deviation`` are null for the others, and in regions
    where fewer than ``least_turnouts`` different turnouts shape it.
    """
    towns = stored(towns.select(REGION, PROVINCE, TOWN, "turnout", "yes_share"), "town-shares")
    usable = towns.where("turnout <= 1 and yes_share is not null")
    enough = usable.groupBy(REGION).agg(F.count_distinct("turnout").alias("n")).where(F.col("n") >= least_turnouts).select(REGION)
    points = usable.join(enough, REGION, "left_semi").select(REGION, F.col("turnout").alias("x"), F.col("yes_share").alias("y"))
    lines = [(r, *line) for r, line in fitted_lines(stored(points, "fit-points"), bend).items()]
    table = towns.sparkSession.createDataFrame(lines, f"{REGION} string, a double, b double")
    expected = F.when(F.col("turnout") <= 1, F.col("a") + F.col("b") * F.col("turnout")).alias("expected")
    rows = towns.join(F.broadcast(table), REGION, "left").select(REGION, PROVINCE, TOWN, "turnout", "yes_share", expected)
    return rows.withColumn("deviation", F.col("yes_share") - F.col("expected"))


def last_digit_test(classified: DataFrame, values: dict[str, Column], least: int = 100) -> DataFrame:
    """Whether the last digits of a province's vote counts are spread evenly: ``digits, chi_square, p_value``.

    Each yes and no count of a clean row that is at least ``least`` gives one digit.
    """
    clean = F.col(STATUS) == CLEAN
    digits = [F.when(clean & (values[c] >= least), values[c] % 10).alias(c) for c in (VOTES_YES, VOTES_NO)]
    rows = classified.select(REGION, PROVINCE, *digits)
    counts = [(F.count_if(F.col(VOTES_YES) == d) + F.count_if(F.col(VOTES_NO) == d)).alias(f"d{d}") for d in range(10)]
    found = rows.groupBy(REGION, PROVINCE).agg(*counts).withColumn("digits", sum(F.col(f"d{d}") for d in range(10))).where("digits > 0")
    even = F.col("digits") / 10
    found = found.withColumn("chi_square", sum((F.col(f"d{d}") - even) ** 2 / even for d in range(10)))
    return found.select(REGION, PROVINCE, "digits", "chi_square", F.round(chi_squared_tail(F.col("chi_square"), 9), 6).alias("p_value"))
