"""Tail probabilities, computed in the JVM by the Commons Math library that Spark ships with."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNDERFLOW_THRESHOLD = 1e-300


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t-distribution."""
    half = F.lit(0.5)
    tail_prob = _regularized_beta(dof / (dof + t * t), dof / 2, half)
    # For very large `dof`, a small `t` is lost to floating-point rounding in the ratio above.
    central_prob = _regularized_beta(t * t / (dof + t * t), half, dof / 2)
    return _flush_to_zero(F.when(F.abs(t) < 1, 1 - central_prob).otherwise(tail_prob))


def lower_tail_p_value(statistic: Column, two_sided_p: Column) -> Column:
    """Convert a two-sided p-value to a lower-tail p-value, assuming a symmetric distribution."""
    return _flush_to_zero(
        F.when(statistic < 0, two_sided_p / 2).otherwise(1 - two_sided_p / 2)
    )


def binomial_upper_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return P(X >= `successes`) for X ~ Binomial(`trials`, `rate`)."""
    tail_prob = _regularized_beta(rate, successes, trials - successes + 1)
    return (
        F.when(successes == 0, 1.0)
        .when(rate >= 1, 1.0)
        .otherwise(_flush_to_zero(tail_prob))
    )


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.try_reflect(*method, *(value.cast("double") for value in (x, a, b))).cast(
        "double"
    )


def _flush_to_zero(probability: Column) -> Column:
    return F.when(probability < _UNDERFLOW_THRESHOLD, 0.0).otherwise(probability)
