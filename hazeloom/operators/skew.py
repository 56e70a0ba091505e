"""Salted joins for tables with skewed join keys.

Rows are salted using columns that vary within each key. The other side is replicated only for the salts
that occur for its key, so a rare key costs one row and a hot key up to ``NUM_SALT_BUCKETS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key's salts are tracked in a bitmask that must fit in one 64-bit long.
NUM_SALT_BUCKETS = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    A lookup within Spark's broadcast threshold is broadcast without salting. Otherwise ``df`` is scanned twice.
    """
    lookup_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if lookup_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salted_df = _with_salt(df, salt_cols)
    matched_lookup_df = lookup_df.join(
        salted_df.groupBy(*join_keys).agg(_salt_bitmask()), list(join_keys)
    )
    return _join_by_salt(salted_df, matched_lookup_df, join_keys, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    agg_exprs: Sequence[Column],
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, like a window aggregate but without sending a whole key to one task.

    Rows with a null key and groups that fail ``having`` are dropped. ``df`` is scanned twice.
    """
    salted_df = _with_salt(df, salt_cols)
    aggregates_df = salted_df.groupBy(*keys).agg(*agg_exprs, _salt_bitmask())
    return _join_by_salt(
        salted_df,
        aggregates_df if having is None else aggregates_df.where(having),
        keys,
        "inner",
    )


def _with_salt(df: DataFrame, salt_cols: Sequence[Column | str]) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")


def _join_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    replicated_df = lookup_df.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
