"""Readers for the raw inputs, either from Parquet tables or from text folders.

Each reader returns the raw text exactly as the jobs receive it; parsing is
left to the operators. Parquet tables live in one folder as
`<folder>/<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_FILES = "log_files"
WEATHER_LINES = "weather_lines"
SESSION_LINES = "session_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def log_files_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded log file: path, modified_at, content."""
    return read_table(spark, folder, LOG_FILES).select("path", "modified_at", "content")


def weather_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per weather feed line: line."""
    return read_table(spark, folder, WEATHER_LINES).select("line")


def session_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of an earlier sessions output: line."""
    return read_table(spark, folder, SESSION_LINES).select("line")


def log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a log folder whole, with its path.

    `path` is relative to `folder` (so session ids do not depend on where the
    folder is mounted); `modified_at` is the file's modification time.
    """
    base = folder.rstrip("/")
    if "://" not in base and not base.startswith("/"):
        base = os.path.abspath(base)
    prefix = base.split("://", 1)[-1].rstrip("/") + "/"
    raw = (spark.read.option("recursiveFileLookup", "true")
           .text(base, wholetext=True)
           .select(F.col("_metadata.file_path").alias("full_path"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                   F.col("value").alias("content")))
    return raw.select(F.substring_index("full_path", prefix, -1).alias("path"), "modified_at", "content")


def log_file_blocks(spark: SparkSession, path: str, block_lines: int = 8192) -> DataFrame:
    """One log file of any size as blocks of its usable lines: path, block, _lines.

    Each split of the file is read by a task of its own; `block` (the split's
    place in the file, then the block's place in the split) orders the blocks.
    """
    row = F.monotonically_increasing_id()
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.struct(F.col("_metadata.file_block_start").alias("at"), F.floor(row / block_lines).alias("part")).alias("block"),
                     row.alias("row"), F.regexp_replace("value", "\r\\z", "").alias("line")))
    blocks = (lines.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("row", "line"))).alias("_x"))
              .select(F.element_at(F.split(F.lit(path), "/"), -1).alias("path"), "block", F.col("_x.line").alias("_lines")))
    blank = F.array_position("_lines", F.lit(""))
    end = lines.where("line = ''").agg(F.min(F.struct("block", "row"))).first()[0]  # a row at most
    if end is None:
        return blocks
    last = F.struct(F.lit(end.block["at"]).alias("at"), F.lit(end.block["part"]).alias("part"))
    return blocks.where(F.col("block") <= last).select("path", "block", F.when(F.col("block") == last, F.slice("_lines", F.lit(1), blank - 1))
                                                       .otherwise(F.col("_lines")).alias("_lines"))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as one row per line: line.

    Lines split at LF; a CR before the LF stays part of the line, as in the
    feed tables.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("value").alias("line")))
