"""Train/validation/test splitting and bootstrap resampling.

Random values are derived from a hash of each row's key rather than its position, so results are
deterministic regardless of input partitioning or task retries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.operators.series import Series

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
# The percentage of rows for training and for validation; the rest is for testing.
SPLIT_PERCENTAGES = (80, 10)
SEED = 42
SAMPLE_SIZE = 150_000


def draw(key: str, namespace: str, seed: int = SEED) -> Column:
    """Return a deterministic uniform value in [0, 1) per key. Values in different namespaces are independent."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(namespace), F.lit(seed), key), 11
    ) / float(2**53)


def _assign_split(
    value: Column, train_cutoff: Column | float, validation_cutoff: Column | float
) -> Column:
    return (
        F.when(value <= train_cutoff, TRAIN)
        .when(value <= validation_cutoff, VALIDATION)
        .otherwise(TEST)
    )


def split_at_random(
    rows: DataFrame,
    key: str = "reading_id",
    shares: Sequence[int] = SPLIT_PERCENTAGES,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, assigned randomly and independently for each row."""
    return rows.withColumn(
        "split",
        _assign_split(
            draw(key, "split", seed), *[percent / 100 for percent in accumulate(shares)]
        ),
    )


def compute_time_cutoffs(
    rows: DataFrame, shares: Sequence[int] = SPLIT_PERCENTAGES
) -> DataFrame:
    """Return one row with the exact timestamps at which the training and validation splits end."""
    counts_df = rows.groupBy("ts").agg(F.count("*").alias("n"))
    cumulative_df = (
        Series.of(counts_df, [], ["ts"]).running_total("through", F.col("n")).rows()
    )
    total_rows = rows.count()
    return cumulative_df.agg(
        *[
            F.min(
                F.when(F.col("through") * 100 >= percent * total_rows, F.col("ts"))
            ).alias(name)
            for name, percent in zip(("first_cut", "second_cut"), accumulate(shares))
        ]
    )


def split_by_time(rows: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add a ``split`` column that holds out later readings. Rows with the same timestamp share a split."""
    train_cutoff, validation_cutoff = (
        cutoffs_df.select(name).scalar() for name in ("first_cut", "second_cut")
    )
    return rows.withColumn(
        "split", _assign_split(F.col("ts"), train_cutoff, validation_cutoff)
    )


def bootstrap(
    rows: DataFrame, size: int = SAMPLE_SIZE, key: str = "reading_id", seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` rows with replacement, returning each sampled row once with its count in ``copies``.

    Counts are drawn independently per row from a Poisson distribution, so sampling needs no shuffle.
    """
    min_count, cdf = _build_poisson_cdf(size / max(rows.count(), 1))
    thresholds = F.from_json(F.lit(json.dumps(cdf)), "array<double>")
    num_copies = min_count + F.size(
        F.filter(thresholds, lambda threshold: threshold <= F.col("_draw"))
    )
    draws_df = rows.withColumn("_draw", draw(key, "bootstrap", seed))
    zero_probability = cdf[0] if min_count == 0 else 0.0
    return (
        draws_df.where(F.col("_draw") >= zero_probability)
        .withColumn("copies", num_copies)
        .drop("_draw")
    )


def _build_poisson_cdf(rate: float) -> tuple[int, list[float]]:
    """Return the starting count and cumulative probabilities of a Poisson distribution, omitting negligible tails."""
    half_width = 10 * math.sqrt(rate) + 10
    counts = range(max(0, math.floor(rate - half_width)), math.ceil(rate + half_width))
    probabilities = (
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in counts
    )
    return counts.start, list(accumulate(probabilities))
