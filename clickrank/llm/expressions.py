"""Column expression helpers for operators that use only Spark built-in functions."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binomial terms over this many standard deviations below a count are negligible in double precision.
_NEGLIGIBLE_DEVIATIONS = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its loops reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)


def binomial_p_value(events: Column, trials: Column, rate: float) -> Column:
    """Return the exact lower-tail p-value ``P(X <= events)`` for ``X ~ Binomial(trials, rate)``.

    The p-value is at most ``1 - c`` if and only if the Clopper-Pearson upper bound at confidence
    ``c`` is at most ``rate``. Counts above the mean are no evidence of a lower rate and return 1.
    """
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    min_events = F.greatest(
        F.lit(0), events - F.ceil(_NEGLIGIBLE_DEVIATIONS * F.sqrt(events))
    )
    cdf_to_pmf_ratio = F.aggregate(
        F.sequence(min_events, events),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(events <= trials * rate, F.exp(log_pmf) * cdf_to_pmf_ratio).otherwise(
        1.0
    )
