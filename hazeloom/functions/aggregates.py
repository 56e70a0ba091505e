"""Replacements for built-in aggregates that fail or lose precision on edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Compute the mean from decimal subtotals and counts, rounding once (half away from zero) to two decimals.

    ``avg`` first rounds to six decimals, which can cause double-rounding errors.
    """
    return F.try_divide(F.sum(total).cast("decimal(20,2)"), F.sum(count)).cast(
        "decimal(10,2)"
    )


def varies(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r for non-null inputs. Return null instead of failing if either column is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), F.when(F.abs(r) > 1, F.signum(r)).otherwise(r))
