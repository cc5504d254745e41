"""Each query against its check SQL in DuckDB, on sf0.01 and the odd tables."""

import os

import pytest

from compare import diff
from powertrail.plans import events, log_reports, logs, reports, session_lines, sessions, weather

PAIRS = {
    "log_lines": (logs.log_lines, logs.LOG_LINES_SQL),
    "device_headers": (logs.device_headers, logs.DEVICE_HEADERS_SQL),
    "parsed_readings": (logs.parsed_readings, logs.PARSED_READINGS_SQL),
    "log_quarantine": (logs.log_quarantine, logs.LOG_QUARANTINE_SQL),
    "runs_v2_all": (logs.runs_v2_all, logs.SECOND_RULES_RUNS_SQL),
    "runs_v1_all": (logs.runs_v1_all, logs.FIRST_RULES_RUNS_SQL),
    "dropped_runs_v2": (logs.dropped_runs_v2, logs.DROPPED_SECOND_RULES_RUNS_SQL),
    "sessions_v2_job": (sessions.sessions_v2_job, sessions.SECOND_RULES_SESSIONS_SQL),
    "sessions_v1_job": (sessions.sessions_v1_job, sessions.FIRST_RULES_SESSIONS_SQL),
    "weather_observations": (weather.weather_observations, weather.WEATHER_OBSERVATIONS_SQL),
    "weather_quarantine": (weather.weather_quarantine, weather.WEATHER_QUARANTINE_SQL),
    "session_rows": (weather.session_rows, weather.SESSION_ROWS_SQL),
    "session_row_quarantine": (weather.session_row_quarantine, weather.SESSION_ROW_QUARANTINE_SQL),
    "weather_enrichment_job": (weather.weather_enrichment_job, weather.WEATHER_ENRICHMENT_SQL),
    "nearest_observation": (weather.nearest_observation, weather.NEAREST_OBSERVATION_SQL),
    "unmatched_sessions": (weather.unmatched_sessions, weather.UNMATCHED_SESSIONS_SQL),
    "city_day_cogroup": (weather.city_day_cogroup, weather.CITY_DAY_COGROUP_SQL),
    "weather_only_city_days": (weather.weather_only_city_days, weather.WEATHER_ONLY_CITY_DAYS_SQL),
    "multi_reading_sessions": (session_lines.multi_reading_sessions, session_lines.MULTI_READING_SESSIONS_SQL),
    "active_device_sessions": (session_lines.active_device_sessions, session_lines.ACTIVE_DEVICE_SESSIONS_SQL),
    "logs_to_weather_job": (weather.logs_to_weather_job, weather.LOGS_TO_WEATHER_SQL),
    "session_durations": (reports.session_durations, reports.SESSION_DURATIONS_SQL),
    "city_day_usage": (reports.city_day_usage, reports.CITY_DAY_USAGE_SQL),
    "device_daily_usage": (reports.device_daily_usage, reports.DEVICE_DAILY_USAGE_SQL),
    "hourly_usage_profile": (reports.hourly_usage_profile, reports.HOURLY_USAGE_PROFILE_SQL),
    "top_devices_by_sessions": (reports.top_devices_by_sessions, reports.TOP_DEVICES_SQL),
    "repeated_sessions": (reports.repeated_sessions, reports.REPEATED_SESSIONS_SQL),
    "device_activity_summary": (reports.device_activity_summary, reports.DEVICE_ACTIVITY_SQL),
    "sessions_per_file": (reports.sessions_per_file, reports.SESSIONS_PER_FILE_SQL),
    "v1_v2_session_diff": (reports.v1_v2_session_diff, reports.V1_V2_DIFF_SQL),
    "state_counts": (log_reports.state_counts, log_reports.STATE_COUNTS_SQL),
    "late_readings": (log_reports.late_readings, log_reports.LATE_READINGS_SQL),
    "duplicate_readings": (log_reports.duplicate_readings, log_reports.DUPLICATE_READINGS_SQL),
    "arrival_lag": (log_reports.arrival_lag, log_reports.ARRIVAL_LAG_SQL),
    "address_splits": (log_reports.address_splits, log_reports.ADDRESS_SPLITS_SQL),
    "device_address_history": (log_reports.device_address_history, log_reports.DEVICE_ADDRESS_HISTORY_SQL),
    "device_file_spread": (log_reports.device_file_spread, log_reports.DEVICE_FILE_SPREAD_SQL),
    "file_profile": (log_reports.file_profile, log_reports.FILE_PROFILE_SQL),
    "marked_runs": (logs.marked_runs, logs.MARKED_RUNS_SQL),
    "sessions_v1_preview": (sessions.sessions_v1_preview, sessions.FIRST_RULES_PREVIEW_SQL),
    "weather_duplicates": (weather.weather_duplicates, weather.WEATHER_DUPLICATES_SQL),
    "weather_city_coverage": (weather.weather_city_coverage, weather.WEATHER_CITY_COVERAGE_SQL),
    "city_days_with_sessions": (weather.city_days_with_sessions, weather.CITY_DAYS_WITH_SESSIONS_SQL),
    "sessions_weather_union": (weather.sessions_weather_union, weather.SESSIONS_WEATHER_UNION_SQL),
    "match_distance_stats": (weather.match_distance_stats, weather.MATCH_DISTANCE_STATS_SQL),
    "usage_by_sky": (weather.usage_by_sky, weather.USAGE_BY_SKY_SQL),
    "usage_temperature_fit": (weather.usage_temperature_fit, weather.USAGE_TEMPERATURE_FIT_SQL),
    "device_session_positions": (session_lines.device_session_positions, session_lines.DEVICE_SESSION_POSITIONS_SQL),
    "flatten_device_groups": (session_lines.flatten_device_groups, session_lines.FLATTEN_DEVICE_GROUPS_SQL),
    "retried_files": (log_reports.retried_files, log_reports.RETRIED_FILES_SQL),
    "events_active_sessions": (events.events_active_sessions, events.ACTIVE_EVENT_RUNS_SQL),
    "weather_gaps": (weather.weather_gaps, weather.WEATHER_GAPS_SQL),
    "approx_devices_per_city_day": (reports.approx_devices_per_city_day, reports.DEVICES_PER_CITY_DAY_SQL),
    "device_reading_gaps": (log_reports.device_reading_gaps, log_reports.DEVICE_READING_GAPS_SQL),
    "match_coverage_by_city": (weather.match_coverage_by_city, weather.MATCH_COVERAGE_BY_CITY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_check_sql(spark, data_root, scale, name):
    tables = os.path.join(data_root, scale)
    query, sql = PAIRS[name]
    problems = diff(query(spark, tables), sql, tables)
    assert not problems, "\n".join(problems)
