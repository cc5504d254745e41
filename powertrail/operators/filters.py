"""The two thresholds of the sessions jobs: long runs, then active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powertrail.operators.staging import materialize

MIN_READINGS = 2
MIN_SESSIONS = 4


#: Rows of one short column that may be sent to every executor.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df`, marked for broadcast when it was counted to be small; else a join on it shuffles both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def keep_long(runs: DataFrame, min_readings: int = MIN_READINGS,
              count_col: str = "n_readings") -> DataFrame:
    """Runs with at least `min_readings` readings."""
    return runs.where(F.col(count_col) >= F.lit(min_readings))


def keys_with_min_rows(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Distinct values of `key` (NULL included) that occur in at least `min_rows` rows.

    A plain aggregate: partial counts are combined map-side, so a key holding
    a large share of the rows costs one small row per task before the shuffle.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= F.lit(min_rows))
            .select(F.col(key).alias("_kept_key")))


def keep_keys_with_min_rows(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Rows of `df` whose `key` occurs in at least `min_rows` rows of `df`.

    Counting is an aggregate and the filter a null-safe left semi join, so no
    task ever holds all rows of one key: adaptive execution broadcasts the key
    list when its measured size is small and otherwise splits skewed join
    partitions. NULL keys form one group.
    """
    kept = keys_with_min_rows(df, key, min_rows)
    return df.join(kept, df[key].eqNullSafe(kept["_kept_key"]), "left_semi")


def keep_active_devices(runs: DataFrame, min_readings: int = MIN_READINGS,
                        min_sessions: int = MIN_SESSIONS,
                        device_col: str = "device_id") -> DataFrame:
    """Long runs of devices with at least `min_sessions` long runs.

    The device count is taken after the reading filter, as the sessions jobs
    define it. The long runs are checkpointed first (when the session names a
    checkpoint folder): both the count and the rows it filters read them, and
    the stage that produced them runs once.
    """
    long_runs = materialize(keep_long(runs, min_readings))
    return keep_keys_with_min_rows(long_runs, device_col, min_sessions)
