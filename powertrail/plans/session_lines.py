"""Earlier session rows: the reading and device thresholds, and per-device groups.

These queries read `session_lines` (comma-separated rows of an earlier
sessions run) from the tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.operators import session_rows as SR
from powertrail.operators.filters import MIN_SESSIONS, keep_keys_with_min_rows
from powertrail.operators.groups import expand_copies, paged_groups
from powertrail.operators.ordered import positions_within
from powertrail.operators.runs import RUN_V2_COLUMNS
from powertrail.plans.weather import FEED_CTES
from powertrail.sources.tables import session_lines_table


def multi_reading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session rows with more than one reading (integer counts only)."""
    rows = SR.counted_session_rows(session_lines_table(spark, tables_dir))
    return rows.where(F.col("n_readings") > 1)


def active_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-reading session rows of devices with more than three of them."""
    return keep_keys_with_min_rows(multi_reading_sessions(spark, tables_dir),
                                   "device_id", MIN_SESSIONS)


def device_session_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's multi-reading sessions in order: one row per device and session id.

    `copies` counts the rows with that id, `position` its place among the
    device's ids, from 1. Rows without a session id are left out.
    """
    counted = (multi_reading_sessions(spark, tables_dir).where("session_id is not null")
               .groupBy("device_id", "session_id").agg(F.count(F.lit(1)).alias("copies")))
    return positions_within(counted, "device_id", [F.col("session_id")]).withColumnRenamed("pos", "position")


def flatten_device_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-device groups of whole session rows turned back into one row per session."""
    rows = multi_reading_sessions(spark, tables_dir)
    pages = paged_groups(rows, "device_id", F.struct(*RUN_V2_COLUMNS))
    return pages.select(F.explode(expand_copies(F.col("items"))).alias("r")).select("r.*")



# --------------------------------------------------------------------------
# Check SQL (DuckDB, tables as views named like the tables).

MULTI_READING_SESSIONS_SQL = f"""WITH {FEED_CTES}
SELECT nullif(f[1], '') AS device_id, nullif(f[2], '') AS session_id, n AS n_readings,
       nullif(f[4], '') AS start_time, nullif(f[5], '') AS end_time,
       nullif(f[6], '') AS attr1, nullif(f[7], '') AS attr2, nullif(f[8], '') AS attr3,
       nullif(f[9], '') AS attr4, nullif(f[10], '') AS attr5,
       nullif(f[11], '') AS province, nullif(f[12], '') AS city
FROM sparsed WHERE twelve AND n > 1"""

ACTIVE_DEVICE_SESSIONS_SQL = f"""WITH m AS ({MULTI_READING_SESSIONS_SQL})
SELECT * EXCLUDE (k) FROM (SELECT *, count(*) OVER (PARTITION BY device_id) AS k FROM m) WHERE k >= 4"""

DEVICE_SESSION_POSITIONS_SQL = f"""WITH m AS ({MULTI_READING_SESSIONS_SQL})
SELECT device_id, session_id, count(*) AS copies,
       row_number() OVER (PARTITION BY device_id ORDER BY session_id) AS position
FROM m WHERE session_id IS NOT NULL GROUP BY device_id, session_id"""

FLATTEN_DEVICE_GROUPS_SQL = MULTI_READING_SESSIONS_SQL
