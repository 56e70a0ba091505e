"""Numeric parsing and missing-value handling.

Measures are parsed together, as an array. One expression per column would generate a method that is too
long for the JVM to JIT-compile, and parsing would run several times slower.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeloom.schema import MEASURES, PRECISION, decimal_type

# Missing-value markers used in station files.
MISSING_TOKENS = ("", "NA", "NaN")

# Casts alone are too permissive: they accept "12d", "0x1p3" and "Infinity" as numbers.
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"
_NUMBER = r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_WIDE_DECIMAL = "decimal(18,2)"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < float("inf")


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(is_finite(value), as_column(value))


def finite_measures(names: Iterable[str] = MEASURES) -> dict[str, Column]:
    """Return ``withColumns`` expressions that replace NaN and infinite values with null."""
    return {name: finite(name) for name in names}


def double_measures() -> dict[str, Column]:
    """Return ``withColumns`` expressions that cast decimal measures to the nearest double."""
    return {name: F.col(name).cast("double") for name in MEASURES}


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number. A sign, an exponent and surrounding spaces are allowed."""
    return text.rlike(_NUMBER)


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse an integer string, returning null if it is malformed or overflows ``integer_type``."""
    return F.when(text.rlike(_INTEGER), text.try_cast(integer_type))


def parse_doubles(texts: Column) -> Column:
    """Parse an array of strings as unrounded doubles. Malformed and non-finite values become null."""
    numbers = F.transform(
        texts, lambda text: F.when(is_number(text), text.try_cast("double"))
    )
    return F.transform(numbers, finite)


def parse_rounded(texts: Column) -> Column:
    """Parse an array of strings as exact decimals, rounded half away from zero to two places.

    Non-numeric strings become null. Values too large to cast become a sentinel that overflows every measure type.
    """

    def parse_decimal(text: Column) -> Column:
        # Exact arithmetic on an exponent such as 1e-999999999 would take minutes to round to zero.
        is_negligible = (text.contains("e") | text.contains("E")) & (
            F.abs(text.try_cast("double")) < 1e-3
        )
        number = F.when(is_negligible, "0").otherwise(text).try_cast(_WIDE_DECIMAL)
        return F.when(
            is_number(text), F.coalesce(number, F.lit(10**15).cast(_WIDE_DECIMAL))
        )

    return F.transform(texts, parse_decimal)


def decimal_measures(rounded: Column) -> dict[str, Column]:
    """Unpack an array of rounded measures into columns of their decimal types. Overflows become null."""
    return {
        name: F.get(rounded, i).try_cast(decimal_type(name))
        for i, name in enumerate(MEASURES)
    }


def any_overflow(rounded: Column) -> Column:
    """Check whether any value in an array of rounded measures overflows its decimal type."""
    limits = F.lit([10 ** (PRECISION[name] - 2) for name in MEASURES])
    return F.array_contains(
        F.zip_with(rounded, limits, lambda value, limit: F.abs(value) >= limit), True
    )


def any_parse_failure(texts: Column, parsed: Column) -> Column:
    """Check whether any non-null string in ``texts`` is null at the same position in ``parsed``."""
    return F.array_contains(
        F.zip_with(
            texts, parsed, lambda text, value: text.isNotNull() & value.isNull()
        ),
        True,
    )


def array_to_columns(values: Column, names: Iterable[str]) -> dict[str, Column]:
    return {name: F.get(values, i) for i, name in enumerate(names)}


def overflows(value: Column | str, measure: str) -> Column:
    """Check whether a finite double overflows the measure's decimal type after rounding to two decimals."""
    overflow_threshold = float("9" * (PRECISION[measure] - 2) + ".995")
    return is_finite(value) & (F.abs(value) >= overflow_threshold)


def normalize_name(name: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation. Whitespace remains significant."""
    return F.collate(name, "UNICODE_CI_AI")
