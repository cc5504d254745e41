"""Physical plans: no Python evaluation, no Cartesian products, pruned scans."""

import pytest

from powertrail.functions.timefmt import MINUTE_PATTERN
from powertrail.plans import log_reports, logs, readings, reports, sessions, weather

QUERIES = [logs.runs_v2_all, sessions.sessions_v2_job, weather.weather_enrichment_job,
           weather.logs_to_weather_job, reports.city_day_usage, reports.v1_v2_session_diff]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    for name in FORBIDDEN:
        assert name not in text


@pytest.mark.parametrize("query", [logs.runs_v1_all, logs.runs_v2_all, logs.marked_runs, logs.parsed_readings, logs.log_quarantine],
                         ids=lambda q: q.__name__)
def test_log_text_is_never_shuffled(spark, sf001, query):
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    try:
        spark.conf.set(split, "16k")  # as in a large table, each core has files to read
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        text = plan_text(query(spark, sf001))
    finally:
        spark.conf.set(split, before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert "Exchange" not in text and "Sort" not in text


def test_weather_scan_reads_only_the_line_column(spark, sf001):
    text = plan_text(weather.weather_observations(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_sessions_job_runs_the_per_file_stage_once(spark, sf001):
    text = plan_text(sessions.sessions_v2_job(spark, sf001))
    # Both sides of the device filter read the checkpointed long runs.
    assert text.count("Scan ExistingRDD") == 2
    assert "Generate" not in text and "Window" not in text


def test_nearest_match_is_a_keyed_window_plan(spark, sf001):
    text = plan_text(weather.weather_enrichment_job(spark, sf001))
    assert "Window" in text
    assert "hashpartitioning(city" in text


@pytest.mark.parametrize("query", [
    readings.device_energy_job,
    lambda spark, folder: readings.hourly_load_of(readings.readings_table_job(spark, folder)),
    log_reports.device_reading_gaps], ids=["energy", "hourly_load", "gaps"])
def test_each_reading_time_is_parsed_once(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(MINUTE_PATTERN) == 1
