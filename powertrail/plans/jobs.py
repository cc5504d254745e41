"""Runnable jobs over folders: raw inputs in, comma-delimited folders out.

Each job reads raw text (a folder of log files read whole, a weather feed, an
earlier sessions folder), writes its rows as unquoted comma-delimited UTF-8
text with NULL as an empty field, and writes rejected input lines with their
reason to a quarantine folder. Output folders are replaced.

Run from the command line with `python -m powertrail <job> ...`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.operators import session_rows as SR
from powertrail.operators import weather as W
from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS, keep_active_devices
from powertrail.operators.runs import (
    RUN_V1_COLUMNS, RUN_V2_COLUMNS, parsed_blocks, parsed_runs, rejected_lines, rejects_of_blocks, runs_of_blocks, runs_v1, runs_v2,
)
from powertrail.operators.staging import stable
from powertrail.plans.devices import on_periods_of, room_response_of, untimed_of
from powertrail.plans.logs import quarantine_of
from powertrail.plans.readings import energy_of, left_out_of, readings_of
from powertrail.plans.sessions import preview_of
from powertrail.plans.timelines import history_of, history_rejects_of, hourly_temperature_of, outdoor_temperature_of
from powertrail.plans.weather import (
    ENRICHED_COLUMNS, enrich_of, parseable_sessions_of, unparseable_sessions_of,
)
from powertrail.sources.delimited import write_delimited
from powertrail.sources.tables import log_file_blocks, log_folder, text_lines


def _runs(spark: SparkSession, log_dir: str, quarantine: str) -> DataFrame:
    """The parsed runs of a log folder; its rejected lines are written, from the same parse."""
    parsed = stable(parsed_runs(log_folder(spark, log_dir)))
    rejected_lines(parsed).write.mode("overwrite").parquet(quarantine)
    return parsed


def run_sessions_v1(spark: SparkSession, log_dir: str, quarantine: str, output: str | None = None,
                    min_readings: int = MIN_READINGS, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """First-rules sessions of a log folder; prints a ten-row preview.

    With `output`, the sessions are written first and the preview reads them
    back, so the per-file stage runs once.
    """
    runs = runs_v1(_runs(spark, log_dir, quarantine))
    sessions = keep_active_devices(runs, min_readings, min_sessions).select(*RUN_V1_COLUMNS)
    if output:
        write_delimited(sessions, output, RUN_V1_COLUMNS)
        sessions = _first_rules_rows(text_lines(spark, output))
    preview_of(sessions).show(truncate=False)
    return sessions


def _first_rules_rows(lines: DataFrame) -> DataFrame:
    """First-rules session lines back to typed rows (NULL for empty fields)."""
    f = F.split("line", ",", -1)
    return lines.select(*[
        (F.get(f, F.lit(i)).cast("bigint") if c == "n_readings" else F.nullif(F.get(f, F.lit(i)), F.lit("")))
        .alias(c) for i, c in enumerate(RUN_V1_COLUMNS)])


def run_sessions_v2(spark: SparkSession, log_dir: str, output: str, quarantine: str,
                    min_readings: int = MIN_READINGS, min_sessions: int = MIN_SESSIONS) -> None:
    """Second-rules sessions of a log folder, written as delimited text."""
    runs = runs_v2(_runs(spark, log_dir, quarantine))
    write_delimited(keep_active_devices(runs, min_readings, min_sessions), output, RUN_V2_COLUMNS)


def run_large_log(spark: SparkSession, log_file: str, output: str, quarantine: str,
                  min_readings: int = MIN_READINGS, min_sessions: int = MIN_SESSIONS) -> None:
    """Second-rules sessions of one log file of any size, written as delimited text.

    The file is read in splits. The first empty line ends the log, as in any
    log file. Rejected lines are numbered through the whole file.
    """
    parsed = parsed_blocks(log_file_blocks(spark, log_file))
    rejects_of_blocks(parsed).write.mode("overwrite").parquet(quarantine)
    runs = runs_of_blocks(parsed).where("emitted")
    write_delimited(keep_active_devices(runs, min_readings, min_sessions), output, RUN_V2_COLUMNS)


def run_readings_table(spark: SparkSession, log_dir: str, output: str, quarantine: str) -> None:
    """The typed readings of a log folder, written as Parquet divided by day; rejected lines go to `quarantine`."""
    files = log_folder(spark, log_dir)
    quarantine_of(files).write.mode("overwrite").parquet(quarantine)
    readings_of(files).write.mode("overwrite").partitionBy("day").parquet(output)


def run_device_energy(spark: SparkSession, log_dir: str, output: str, quarantine: str) -> None:
    """The energy per device and day of a log folder, written as Parquet.

    `quarantine` gets the rejected lines, and how many readings were left out
    for watts or times that can't be read.
    """
    files = log_folder(spark, log_dir)
    quarantine_of(files).write.mode("overwrite").parquet(f"{quarantine}/log_lines")
    readings = stable(readings_of(files))
    left_out_of(readings).write.mode("overwrite").parquet(f"{quarantine}/left_out")
    energy_of(readings).write.mode("overwrite").parquet(output)


def run_on_periods(spark: SparkSession, log_dir: str, output: str, quarantine: str) -> None:
    """The power-on periods of a log folder's devices across its files, written as Parquet.

    `quarantine` gets the rejected lines, and how many readings were left out
    for lack of a time.
    """
    files = log_folder(spark, log_dir)
    quarantine_of(files).write.mode("overwrite").parquet(f"{quarantine}/log_lines")
    readings = stable(readings_of(files))
    untimed_of(readings).write.mode("overwrite").parquet(f"{quarantine}/left_out")
    on_periods_of(readings).write.mode("overwrite").parquet(output)


def run_room_response(spark: SparkSession, log_dir: str, output: str, quarantine: str) -> None:
    """How fast a log folder's devices warm or cool their rooms, written as Parquet; rejected lines go to `quarantine`."""
    files = log_folder(spark, log_dir)
    quarantine_of(files).write.mode("overwrite").parquet(quarantine)
    room_response_of(readings_of(files)).write.mode("overwrite").parquet(output)


def run_outdoor_temperature(spark: SparkSession, session_dir: str, weather_file: str, output: str, quarantine: str) -> None:
    """Earlier session lines with the outdoor temperature over their length, written as Parquet."""
    session_lines, weather_lines = text_lines(spark, session_dir), text_lines(spark, weather_file)
    SR.session_row_quarantine(session_lines).write.mode("overwrite").parquet(f"{quarantine}/sessions")
    W.weather_quarantine(weather_lines).write.mode("overwrite").parquet(f"{quarantine}/weather")
    temperatures = hourly_temperature_of(W.observations(weather_lines))
    outdoor_temperature_of(SR.session_rows(session_lines), temperatures).write.mode("overwrite").parquet(output)


def run_session_history(spark: SparkSession, log_dir: str, session_dir: str, output: str, quarantine: str) -> None:
    """New logs and earlier session lines of both layouts as one history, written as delimited text."""
    lines = text_lines(spark, session_dir)
    history_rejects_of(lines).write.mode("overwrite").parquet(f"{quarantine}/sessions")
    write_delimited(history_of(lines, runs_v2(_runs(spark, log_dir, f"{quarantine}/log_lines"))), output, RUN_V2_COLUMNS)


def run_weather_enrichment(spark: SparkSession, session_dir: str, weather_file: str, output: str,
                           quarantine: str) -> None:
    """Earlier session lines enriched with the nearest observation."""
    session_lines = text_lines(spark, session_dir)
    weather_lines = text_lines(spark, weather_file)
    SR.session_row_quarantine(session_lines).write.mode("overwrite").parquet(f"{quarantine}/sessions")
    W.weather_quarantine(weather_lines).write.mode("overwrite").parquet(f"{quarantine}/weather")
    enriched = enrich_of(SR.session_rows(session_lines), W.observations(weather_lines, keep_line=True))
    write_delimited(enriched, output, ENRICHED_COLUMNS)


def run_logs_to_weather(spark: SparkSession, log_dir: str, weather_file: str, sessions_out: str,
                        enriched_out: str, quarantine: str, min_readings: int = MIN_READINGS,
                        min_sessions: int = MIN_SESSIONS) -> None:
    """Logs to sessions (written), then sessions enriched with weather (written).

    The sessions are checkpointed, so the per-file stage runs once. They are not
    read back from the delimited text, where a comma in a file's name would
    shift the fields.
    """
    runs = runs_v2(_runs(spark, log_dir, f"{quarantine}/log_lines"))
    sessions = stable(keep_active_devices(runs, min_readings, min_sessions).select(*RUN_V2_COLUMNS))
    write_delimited(sessions, sessions_out, RUN_V2_COLUMNS)
    unparseable_sessions_of(sessions).write.mode("overwrite").parquet(f"{quarantine}/session_starts")
    weather_lines = text_lines(spark, weather_file)
    W.weather_quarantine(weather_lines).write.mode("overwrite").parquet(f"{quarantine}/weather")
    enriched = enrich_of(parseable_sessions_of(sessions), W.observations(weather_lines, keep_line=True))
    write_delimited(enriched, enriched_out, ENRICHED_COLUMNS)
