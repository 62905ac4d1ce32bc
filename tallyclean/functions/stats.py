"""Probabilities as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMS = 200
FAR = 100.0  # half of a chi-squared value from which on the probability is below 1e-30


def chi_squared_tail(value: Column, freedom: int) -> Column:
    """The probability that a chi-squared variable with ``freedom`` degrees is at least ``value``.

    Sums the series of the lower incomplete gamma function, whose terms are all positive.
    """
    half, shape = value / 2, freedom / 2
    steps = F.array(*[F.lit(shape + k) for k in range(TERMS, 0, -1)])
    series = F.aggregate(steps, F.lit(1.0), lambda sum_, step: 1 + sum_ * half / step)
    below = series * F.exp(shape * F.log(half) - half - math.lgamma(shape + 1))
    return F.when(half <= 0, 1.0).when(half < FAR, F.greatest(1 - below, F.lit(0.0))).otherwise(0.0)
