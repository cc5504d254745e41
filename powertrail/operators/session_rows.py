"""Comma-separated session lines of an earlier sessions run, to typed rows.

A valid line has exactly twelve comma fields:
device_id, session_id, n_readings, start_time, end_time, a1..a5, province, city.
Empty fields become NULL; other text is kept exactly (a trailing CR stays in
city).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powertrail.functions.text import empty_as_null, field, integer_or_null
from powertrail.functions.timefmt import parse_minute
from powertrail.operators.pinning import pinned
from powertrail.operators.runs import RUN_V2_COLUMNS

FIELD_COUNT = "field_count"
BAD_COUNT = "bad_count"
BAD_START = "bad_start"

N_FIELDS = len(RUN_V2_COLUMNS)


def split_session_lines(lines: DataFrame) -> DataFrame:
    """Add the twelve typed columns, `start_ts` and `reason` (NULL when valid)."""
    f = F.split(F.col("line"), ",", -1)
    cols = []
    for i, name in enumerate(RUN_V2_COLUMNS):
        if name == "n_readings":
            cols.append(integer_or_null(field("_f", i)).alias(name))
        else:
            cols.append(empty_as_null(field("_f", i)).alias(name))
    parsed = lines.withColumn("_f", f).select("*", *cols)
    start_ts = parse_minute(field("_f", 3))
    reason = (F.when(F.size("_f") != N_FIELDS, F.lit(FIELD_COUNT))
              .when(F.col("n_readings").isNull(), F.lit(BAD_COUNT))
              .when(start_ts.isNull(), F.lit(BAD_START)))
    count_ok = (F.size("_f") == N_FIELDS) & F.col("n_readings").isNotNull()
    return pinned(parsed.select("*", start_ts.alias("start_ts"), reason.alias("reason"),
                                count_ok.alias("count_ok")).drop("_f"))


def session_rows(lines: DataFrame) -> DataFrame:
    """Valid session lines as rows: the twelve columns and start_ts."""
    return split_session_lines(lines).where(F.col("reason").isNull()) \
        .select(*RUN_V2_COLUMNS, "start_ts")


def session_rows_with_line(lines: DataFrame) -> DataFrame:
    """Valid session lines with the original line kept."""
    return split_session_lines(lines).where(F.col("reason").isNull()) \
        .select(*RUN_V2_COLUMNS, "start_ts", "line")


def counted_session_rows(lines: DataFrame) -> DataFrame:
    """Lines with twelve fields and an integer count (times unchecked)."""
    return split_session_lines(lines).where("count_ok").select(*RUN_V2_COLUMNS)


def session_row_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid session lines with the first failing reason: line, reason."""
    return split_session_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")
