"""Sessionizing a keyed event table directly (no text rendering).

An event is "on" when its type is one of `on_types`. Per user, in a total
order of (ts, event_id, event_type, value, props) with NULLs first, a run is a
maximal sequence of consecutive on events, emitted when an off event follows.
Runs of at least `min_events` events are kept, then users with at least
`min_runs` kept runs. The run finding uses range-partitioned positions, so a
user holding a large share of the events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS, keep_keys_with_min_rows
from powertrail.operators.ordered import state_runs
from powertrail.sources.tables import read_table

ON_TYPES = ("view", "click")
EVENT_ORDER = ["ts", "event_id", "event_type", "value", "props"]


def active_event_runs_of(events: DataFrame, on_types: tuple[str, ...] = ON_TYPES,
                         min_events: int = MIN_READINGS, min_runs: int = MIN_SESSIONS) -> DataFrame:
    """Kept runs: user_id, start_ts, end_ts, n_events, first_event_id."""
    ev = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()) \
        .select("user_id", *EVENT_ORDER)
    on = F.coalesce(F.col("event_type").isin(*on_types), F.lit(False))
    runs = state_runs(ev, "user_id", [F.col(c) for c in EVENT_ORDER], on)
    kept = runs.where(F.col("n_rows") >= F.lit(min_events)).select(
        "user_id", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
        F.col("n_rows").alias("n_events"), F.col("first.event_id").alias("first_event_id"))
    return keep_keys_with_min_rows(kept, "user_id", min_runs)


def events_active_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-event view/click runs of users with more than three such runs."""
    return active_event_runs_of(read_table(spark, tables_dir, "events"))


# Check SQL (DuckDB): positions by a window per user, runs as islands.
ACTIVE_EVENT_RUNS_SQL = """
WITH ev AS (
    SELECT user_id, ts, event_id, event_type, value, props,
           coalesce(event_type IN ('view', 'click'), false) AS on_
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST,
               event_id ASC NULLS FIRST, event_type ASC NULLS FIRST, value ASC NULLS FIRST,
               props ASC NULLS FIRST) AS p,
           count(*) OVER (PARTITION BY user_id) AS total
    FROM ev
),
isl AS (SELECT *, p - row_number() OVER (PARTITION BY user_id ORDER BY p) AS island FROM pos WHERE on_),
runs AS (
    SELECT user_id, island, max(p) AS last_p, count(*) AS n, arg_min(ts, p) AS start_ts,
           arg_max(ts, p) AS end_ts, arg_min(event_id, p) AS first_event_id, any_value(total) AS total
    FROM isl GROUP BY user_id, island
),
kept AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS k FROM runs WHERE last_p < total AND n >= 2)
SELECT user_id, start_ts, end_ts, n AS n_events, first_event_id FROM kept WHERE k >= 4"""
