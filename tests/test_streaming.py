"""Streaming jobs over a folder of raw log files, with a stop and a restart.

The log files and places are made up for the test.
"""

import datetime
import os
import tempfile
from collections import Counter

import pytest

from compare import normalized
from powertrail.plans.logs import runs_v2_of
from powertrail.plans.sessions import sessions_v2_of
from powertrail.sources.tables import log_folder
from powertrail.streaming import jobs as S
from test_fixtures import F1_7, F1_8, F2_9
from test_readings import hourly, typed


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_raw_folder_stream_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    logs, store, ckpt = f"{root}/logs", f"{root}/store", f"{root}/ckpt"
    write(f"{logs}/7.csv", F1_7)
    q = S.start_sessions_stream(S.log_file_stream(spark, logs, files_per_batch=1), store, ckpt,
                                trigger_once=True)
    q.awaitTermination()
    assert S.current_sessions(spark, store).count() == 0
    write(f"{logs}/2016-01-01/8.csv", F1_8)
    write(f"{logs}/2016-01-01/retry/9.csv", F2_9)
    write(f"{logs}/10.csv", "id:Q1,中国广东深圳\n/,1,poweron,a\n")
    q = S.start_sessions_stream(S.log_file_stream(spark, logs, files_per_batch=1), store, ckpt,
                                trigger_once=True)
    q.awaitTermination()
    q = S.start_sessions_stream(S.log_file_stream(spark, logs, files_per_batch=1), store, ckpt,
                                trigger_once=True)
    q.awaitTermination()
    batch = sessions_v2_of(log_folder(spark, logs))
    assert rows(S.current_sessions(spark, store)) == rows(batch)
    assert S.current_sessions(spark, store).count() == 4
    tally = {r.device_id: (r.n_long_runs, r.active) for r in S.current_device_tally(spark, store).collect()}
    assert tally["A1"] == (4, True)
    assert tally["B2"] == (3, False)
    rejects = S.current_quarantine(spark, store).collect()
    assert [(r.path, r.line_no, r.reason) for r in rejects] == [("10.csv", 2, "short_reading")]


def test_sessions_stream_stores_only_the_runs_that_it_writes(spark, monkeypatch):
    root, stored = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: stored.append(df.columns) or persist(df, *level))
    write(f"{root}/logs/7.csv", F1_7)
    S.start_sessions_stream(S.log_file_stream(spark, f"{root}/logs"), f"{root}/store", f"{root}/ckpt", trigger_once=True).awaitTermination()
    assert [columns for columns in stored if "runs" in columns] == [["path", "runs", "rejects"]]


def test_load_stream_counts_each_content_once(spark, data_root):
    """The files land in three batches; every second one comes again in a later batch."""
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    files = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/log_files.parquet").select("path", "modified_at", "content").collect()]
    for phase in range(3):
        again = [(f"again/{phase}/{path}", at, text) for path, at, text in files[::2]] if phase else []
        spark.createDataFrame(files[phase::3] + again, S.LOG_FILE_SCHEMA).coalesce(2).write.mode("append").parquet(f"{root}/in")
        S.start_load_stream(S.parquet_table_stream(spark, f"{root}/in", S.LOG_FILE_SCHEMA), f"{root}/store", f"{root}/checkpoint",
                            trigger_once=True).awaitTermination()
    got = S.current_city_load(spark, f"{root}/store").collect()
    want = hourly(typed(files))
    assert len(got) == len(want) > 0 and all(tuple(r)[2:] == want[r.city, r.hour] for r in got)


def test_load_stream_keeps_the_readings_of_a_file_where_they_are(spark, monkeypatch):
    """Only the sums per device and hour are exchanged once the files are dealt out by content."""
    root, plans = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"), []
    write(f"{root}/logs/7.csv", F1_7)
    monkeypatch.setattr(S, "_write_batch", lambda df, path, batch_id: plans.append((df._jdf.queryExecution().executedPlan().toString(), df.collect())))
    S.start_load_stream(S.log_file_stream(spark, f"{root}/logs"), f"{root}/store", f"{root}/ckpt", trigger_once=True).awaitTermination()
    assert [plan.count("Exchange hashpartitioning") for plan, _ in plans] == [1]


def test_rejects_stream_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    logs = f"{root}/logs"
    write(f"{logs}/1.csv", "id:Q1,中国广东深圳\n/,1,poweron,a\n/,2,poweroff\nheaderonly\n")
    for _ in range(2):
        q = S.start_rejects_stream(S.log_file_stream(spark, logs), f"{root}/out", f"{root}/ckpt",
                                   trigger_once=True)
        q.awaitTermination()
    out = spark.read.parquet(f"{root}/out").collect()
    assert sorted((r.line_no, r.reason) for r in out) == [(2, "short_reading"), (4, "header_without_address")]


def test_upsert_replaces_a_path_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp")
    t1, t2 = datetime.datetime(2016, 1, 1), datetime.datetime(2016, 1, 2)
    schema = "path string, modified_at timestamp_ntz, content string"
    first = spark.createDataFrame([("a/7.csv", t1, F1_7), ("a/9.csv", t1, F2_9)], schema)
    newer = spark.createDataFrame([("a/7.csv", t2, F1_8)], schema)
    S.upsert_file_sessions(newer, root, 0)
    S.upsert_file_sessions(first, root, 1)
    S.upsert_file_sessions(first, root, 1)
    got = S.current_file_sessions(spark, root)
    assert sorted(r.session_id for r in got.where("path = 'a/7.csv'").collect()) == ["7-1"]
    assert got.where("path = 'a/9.csv'").count() == 3
    S.compact_file_sessions(spark, root, f"{root}/compacted")
    assert rows(S.current_file_sessions(spark, f"{root}/compacted")) == rows(got)
    assert spark.read.parquet(f"{root}/compacted/file_runs").count() == got.count() < spark.read.parquet(f"{root}/file_runs").count()


def test_upsert_takes_the_latest_content_of_a_batch(spark):
    root = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp")
    t1, t2 = datetime.datetime(2016, 1, 1), datetime.datetime(2016, 1, 2)
    batch = [("a/7.csv", t1, F1_7), ("a/7.csv", t2, F2_9), ("a/7.csv", t2, F2_9), ("a/7.csv", None, F1_8),
             ("a/8.csv", None, F1_8), ("a/9.csv", t1, None), (None, t1, F1_7)]
    S.upsert_file_sessions(spark.createDataFrame(batch, S.LOG_FILE_SCHEMA), root, 0)
    alone = spark.createDataFrame([("a/7.csv", t2, F2_9), ("a/8.csv", None, F1_8)], S.LOG_FILE_SCHEMA)
    stored = spark.read.parquet(f"{root}/file_runs").drop("modified_at", "batch_id")
    assert rows(stored) == rows(runs_v2_of(alone).select(*stored.columns)) != []
    versions = [tuple(r)[:2] for r in spark.read.parquet(f"{root}/file_versions").collect()]
    assert Counter(versions) == Counter([("a/7.csv", t2), ("a/8.csv", None), ("a/9.csv", t1), (None, t1)])


def test_upsert_moves_no_text_and_reads_no_replaced_batch(spark):
    root = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp")
    files = spark.createDataFrame([("a/7.csv", datetime.datetime(2016, 1, 1), F1_7)], S.LOG_FILE_SCHEMA)
    assert S._latest_contents(files, files.select("path").limit(0)) is files
    for batch_id in range(2):
        S.upsert_file_sessions(files, root, batch_id)
    left = S._newest_file_runs(spark, root)
    assert {r.batch_id for r in left.collect()} == {1}
    assert "= 1)" in left._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]


def test_tally_folders_cover_every_batch_once():
    held = {}
    for batch in range(70):
        parts = S._tally_parts(batch)
        merged = [b for b in S._tally_parts(batch - 1) if b not in parts]
        held[batch] = [batch] + [b for part in merged for b in held[part]]
        assert sorted(b for part in parts for b in held[part]) == list(range(batch + 1))
        assert len(parts) <= 7


def test_stores_grow_with_changes_only(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    run = "/,1,poweron,a,b,c,d,e,2015-12-01 08:00\n" * 2 + "/,2,poweroff\n"
    for i in range(6):
        write(f"{root}/logs/{i}.csv", f"id:D{i},中国广东深圳\n{run}id:HOT,中国广东深圳\n{run}")
    S.start_sessions_stream(S.log_file_stream(spark, f"{root}/logs", files_per_batch=1), f"{root}/store", f"{root}/ckpt",
                            trigger_once=True).awaitTermination()
    tally = {r.device_id: r.n_long_runs for r in S.current_device_tally(spark, f"{root}/store").collect()}
    assert tally == {"HOT": 6, **{f"D{i}": 1 for i in range(6)}}
    assert S.current_sessions(spark, f"{root}/store").count() == 6
    # The tally folders cover 1, 2, 1, 4, 1 and 2 batches; each also has the hot device.
    assert spark.read.parquet(f"{root}/store/tally").count() == 11 + 6
    assert spark.read.parquet(f"{root}/store/waiting").where("device_id = 'HOT'").count() == 3


def test_damaged_store_is_an_error_and_a_missing_one_is_empty(spark):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    assert S.current_sessions(spark, root).count() == 0
    write(f"{root}/tally/batch_id=0/part-0.parquet", "not Parquet at all")
    with pytest.raises(Exception, match="(?i)parquet"):
        S.current_device_tally(spark, root).collect()
