"""Cutting lineage between the heavy per-file stage and what follows it.

The run table is read by more than one branch of a plan (the device count
and the rows it filters). Checkpointing it to the cluster's shared checkpoint
folder computes the per-file windows once and lets a lost executor's work be
re-read instead of recomputed from the raw logs. Without a configured folder
the plan is left as is (still correct, the stage is then computed per branch).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from powertrail.session import checkpoint_dir


def _checkpoint_once(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint that computes `df` only once.

    A reliable checkpoint writes its files in a second job after the one that
    triggers it; keeping `df` persisted meanwhile lets that job read the
    computed rows instead of recomputing them. The cache is dropped as soon as
    the checkpoint files exist.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint `df` when the session names a checkpoint folder."""
    if checkpoint_dir(df.sparkSession):
        return _checkpoint_once(df)
    return df


def stable(df: DataFrame) -> DataFrame:
    """Freeze `df` so every branch of a plan reads the same rows.

    Needed when a value depends on physical placement (such as
    `spark_partition_id()` after a range shuffle, whose bounds come from
    sampling): two branches recomputing it could disagree. Checkpoints to the
    shared folder when one is configured, else persists to memory and disk
    (a lost block is then rebuilt from the same shuffle output).
    """
    if checkpoint_dir(df.sparkSession):
        return _checkpoint_once(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
