"""The folder jobs end to end: raw text files in, delimited folders out.

The log files, weather lines and places are made up for the test.
"""

import os
import tempfile

from compare import normalized, spark_rows
from powertrail.operators.runs import parsed_runs, rejected_lines, runs_v1, runs_v2
from powertrail.plans import jobs
from powertrail.plans.logs import quarantine_of, runs_v1_of, runs_v2_of
from powertrail.sources.tables import log_files_table
from test_fixtures import F1_7, F1_8, F2_9, WEATHER


def write(path, text, newline=""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


def read_folder(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return sorted(out)


def test_logs_to_weather_writes_sessions_and_enriched(spark):
    root = tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")
    write(f"{root}/logs/2016-01-01/7.csv", F1_7)
    write(f"{root}/logs/2016-01-01/8.csv", F1_8.replace("\n", "\r\n"))
    write(f"{root}/logs/2016-01-02/9.csv", F2_9)
    write(f"{root}/weather.txt", WEATHER + "\n")
    out_s, out_e, q = f"{root}/sessions", f"{root}/enriched", f"{root}/quarantine"
    for _ in range(2):
        jobs.run_logs_to_weather(spark, f"{root}/logs", f"{root}/weather.txt", out_s, out_e, q)
    assert read_folder(out_s) == sorted([
        "A1,7-1,3,2015-12-01 08:00,2015-12-01 08:20,a1,a2,a3,a4,a5,广东,深圳",
        "A1,7-3,2,2015-12-01 10:30,2015-12-01 10:40,c1,c2,c3,c4,c5,广东,深圳",
        "A1,7-4,2,2015-12-01 23:50,2015-12-02 00:10,d1,d2,d3,d4,d5,广东,深圳",
        "A1,8-1,2,2015-12-02 09:00,2015-12-02 09:10,i1,i2,i3,i4,i5,广东,深圳",
    ])
    enriched = read_folder(out_e)
    assert len(enriched) == 4
    assert "A1,7-3,2,2015-12-01 10:30,2015-12-01 10:40,c1,c2,c3,c4,c5,广东,深圳," \
           "2015-12-01,10:00:00,18,70,E,2,sun" in enriched


def test_sessions_round_trip_through_delimited_text(spark):
    root = tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")
    write(f"{root}/logs/7.csv", F1_7)
    write(f"{root}/logs/8.csv", F1_8)
    jobs.run_sessions_v2(spark, f"{root}/logs", f"{root}/out", f"{root}/quarantine")
    first = read_folder(f"{root}/out")
    from powertrail.operators.session_rows import counted_session_rows
    from powertrail.sources.delimited import delimited_line
    from powertrail.sources.tables import text_lines
    from powertrail.operators.runs import RUN_V2_COLUMNS
    back = counted_session_rows(text_lines(spark, f"{root}/out"))
    again = sorted(r[0] for r in back.select(delimited_line(RUN_V2_COLUMNS)).collect())
    assert again == first


def test_folder_reader_keeps_relative_paths_and_file_ids(spark):
    root = tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")
    base = f"{root}/v1.2/devlog"
    write(f"{base}/gw-1.3/0000106.csv", F1_7)
    write(f"{base}/2016-01-01/0000107.csv", F1_8)
    write(f"{base}/2016-01-01/retry/0000107.csv", F1_8)
    from powertrail.plans.logs import runs_v2_of
    from powertrail.sources.tables import log_folder
    files = log_folder(spark, base)
    assert sorted(r.path for r in files.select("path").collect()) == [
        "2016-01-01/0000107.csv", "2016-01-01/retry/0000107.csv", "gw-1.3/0000106.csv"]
    ids = sorted({r.session_id.rsplit("-", 1)[0] for r in runs_v2_of(files).collect()})
    assert ids == ["0000107", "gw-1"]


def test_first_rules_job_writes_and_previews(spark):
    root = tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")
    write(f"{root}/logs/7.csv", F1_7)
    write(f"{root}/logs/8.csv", F1_8)
    rows = jobs.run_sessions_v1(spark, f"{root}/logs", f"{root}/quarantine", f"{root}/out").collect()
    assert sorted((r.start_time, r.n_readings) for r in rows) == [
        ("2015-12-01 08:00", 3), ("2015-12-01 10:30", 2), ("2015-12-01 23:50", 2), ("2015-12-02 09:00", 2)]
    assert len(read_folder(f"{root}/out")) == 4


def test_commas_in_file_names_and_rejected_lines(spark):
    root = tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")
    write(f"{root}/logs/7,a.csv", F1_7)
    write(f"{root}/logs/8,a.csv", F1_8 + "/,1,poweron,short\n")
    write(f"{root}/weather.txt", WEATHER + "\n")
    jobs.run_logs_to_weather(spark, f"{root}/logs", f"{root}/weather.txt", f"{root}/s", f"{root}/e", f"{root}/q")
    assert len(read_folder(f"{root}/s")) == 4
    assert sum("2015-12-01,10:00:00,18,70,E,2,sun" in line for line in read_folder(f"{root}/e")) == 1
    assert [r.reason for r in spark.read.parquet(f"{root}/q/log_lines").collect()] == ["short_reading"]


def test_rejects_and_runs_come_from_one_parse(spark, sf001, odd):
    for folder in (sf001, odd):
        files = log_files_table(spark, folder)
        both = parsed_runs(files)
        assert both._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
        for got, alone in ((rejected_lines(both), quarantine_of(files)), (runs_v2(both), runs_v2_of(files)), (runs_v1(both), runs_v1_of(files))):
            assert normalized(spark_rows(got)) == normalized(spark_rows(alone))
