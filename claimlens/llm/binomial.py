"""Exact binomial tail probabilities and Clopper-Pearson bounds, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    when,
)

from claimlens.llm.columns import let

_LARGEST_FACTORIAL = 20
# Terms this many standard deviations below the first are negligible in double precision.
_TAIL_DEVIATIONS = 12
_BISECTIONS = 40


def _log_factorial(n: Column) -> Column:
    def stirling(x: Column) -> Column:
        series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
        return x * log(x) - x + log(2 * math.pi * x) / 2 + series

    return when(n <= _LARGEST_FACTORIAL, log(factorial(n.cast("int")))).otherwise(
        let(n.cast("double"), stirling)
    )


def lower_tail(k: Column, n: Column, rate: Column) -> Column:
    """Return the probability of at most k events in n trials, or null unless k is below the mean.

    Hypothesis tests need only that range. Terms are computed by recurrence and summed from k downwards,
    which avoids overflow for any n.
    """
    log_pmf = (
        _log_factorial(n)
        - _log_factorial(k)
        - _log_factorial(n - k)
        + k * log(rate)
        + (n - k) * log1p(-rate)
    )
    min_events = greatest(k - ceil(_TAIL_DEVIATIONS * (sqrt(n * rate) + 2)), lit(0))

    def add_term(acc: Column, events: Column) -> Column:
        next_term = acc["term"] * events * (1 - rate) / ((n - events + 1) * rate)
        return struct(
            next_term.alias("term"), (acc["total"] + acc["term"]).alias("total")
        )

    initial = struct(lit(1.0).alias("term"), lit(0.0).alias("total"))
    return when(
        k < n * rate,
        exp(log_pmf) * aggregate(sequence(k, min_events), initial, add_term)["total"],
    )


def upper_bound(k: Column, n: Column, alpha: Column) -> Column:
    """Return the one-sided Clopper-Pearson upper bound for k events in n trials at level `alpha`. Requires k < n."""

    def bisect(interval: Column, _: Column) -> Column:
        def select_half(midpoint: Column) -> Column:
            is_below_bound = lower_tail(k, n, midpoint) > alpha
            return when(is_below_bound, array(midpoint, interval[1])).otherwise(
                array(interval[0], midpoint)
            )

        return let((interval[0] + interval[1]) / 2, select_half)

    return aggregate(
        sequence(lit(1), lit(_BISECTIONS)), array(k / n, lit(1.0)), bisect
    )[1]
