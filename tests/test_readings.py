"""Readings, energy, forecast and whole-log jobs against plain Python versions of their rules."""

import datetime
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from powertrail.plans import jobs, readings
from test_sequential_model import T0, random_file, split_address, usable

NUMBER = re.compile(r"-?[0-9]{1,9}(\.[0-9]{1,9})?")
TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})")


def number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def moment(text):
    found = TIME.fullmatch(text or "")
    try:
        return datetime.datetime(*map(int, found.groups())) if found else None
    except ValueError:
        return None


def typed(files):
    """The readings table, file by file and line by line."""
    first = {}
    for path, came, content in files:
        first[content] = min(first.get(content, (came, path)), (came, path))
    for content, (_, path) in first.items():
        header, header_no, before = (None, None, None), None, None
        for no, line in enumerate(usable(content), 1):
            f, repeated, before = line.split(","), line == before, line
            if f[0] != "/":
                header, header_no = (f[0][3:], *split_address(f[1] if len(f) > 1 else None)), no
            elif not (repeated or len(f) < 3 or (f[2] == "poweron" and len(f) < 9)):
                f += [None] * 9
                at = moment(f[8])
                yield (path, no, header_no, *header, f[2], f[2] == "poweron", f[3], number(f[4]), number(f[5]), f[6], number(f[7]), at, at and at.date())


def energy(rows, longest=1440):
    """Minute by minute."""
    blocks, out = defaultdict(list), defaultdict(lambda: [0, 0.0])
    for r in rows:
        if r[12] is not None and r[13] is not None:
            blocks[r[0], r[2]].append((r[13], r[1], r))
    for block in blocks.values():
        block.sort(key=lambda x: x[:2])
        for (at, _, r), (until, _, _) in zip(block, block[1:]):
            n = int((until - at).total_seconds() // 60)
            for minute in range(n if n <= longest else 0):
                slot = out[r[3], r[4], r[5], (at + datetime.timedelta(minutes=minute)).date()]
                slot[0] += 1
                slot[1] += r[12]
    return out


def hourly(rows, longest=1440):
    """Minute by minute, per city and hour: minutes, watt-minutes, devices."""
    blocks, out = defaultdict(list), defaultdict(lambda: [0, 0.0, set()])
    for r in rows:
        if r[12] is not None and r[13] is not None:
            blocks[r[0], r[2]].append((r[13], r[1], r))
    for block in blocks.values():
        block.sort(key=lambda x: x[:2])
        for (at, _, r), (until, _, _) in zip(block, block[1:]):
            n = (until - at) // datetime.timedelta(minutes=1)
            for minute in range(n if n <= longest and r[5] is not None else 0):
                slot = out[r[5], (at + datetime.timedelta(minutes=minute)).replace(minute=0)]
                slot[0] += 1
                slot[1] += r[12]
                slot[2] |= {r[3]} - {None}
    return {k: (n, pytest.approx(watts / 60000), len(devices)) for k, (n, watts, devices) in out.items()}


def table(spark, files):
    return spark.createDataFrame(files, "path string, modified_at timestamp_ntz, content string")


# Made-up logs: a night across midnight, a silence of just a day and of more, a redelivered file and a line sent twice.
HAND = "\n".join(["id:K1,中国广东康源", "/,1,poweron,heat,22,20.5,low,600,2015-12-01 23:50", "/,2,poweron,heat,22,20.5,low,1200,2015-12-02 00:20",
                  "/,2,poweron,heat,22,20.5,low,1200,2015-12-02 00:20", "/,3,poweroff,heat,22,x,low,0,2015-12-02 01:20", "/,4,poweroff,,,,,60,2015-12-03 01:20",
                  "/,5,poweroff,,,,,60,2015-12-04 01:21", "/,6,poweroff,,,,,ff0a,2015-12-04 02:00", "/,7,poweroff,,,,,5,2015-12-4", "/,8,poweron,heat"])


def test_energy_by_hand(spark):
    files = [("a/1.csv", T0, HAND), ("a/retry/1.csv", T0 + datetime.timedelta(1), HAND)]
    got = {r.day.day: (r.minutes, r.kwh) for r in readings.energy_of(readings.readings_of(table(spark, files))).collect()}
    assert got == {1: (10, pytest.approx(0.1)), 2: (20 + 60 + 1360, pytest.approx((600 * 20 + 1200 * 60) / 60000)), 3: (80, 0)}
    left = readings.left_out_of(readings.readings_of(table(spark, files))).first()
    assert tuple(left) == (1, 1, 7)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs(spark, seed):
    rnd = random.Random(seed)
    check(spark, [(f"d/{i}.csv", T0 + datetime.timedelta(i % 3), random_file(rnd)) for i in range(30)] + [("d/again.csv", T0, "id:a,b\n"), ("d/b.csv", T0, "id:a,b\n")])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, scale):
    check(spark, [tuple(r) for r in spark.read.parquet(os.path.join(data_root, scale, "log_files.parquet")).select("path", "modified_at", "content").collect()])


def check(spark, files):
    rows = list(typed(files))
    found = readings.readings_of(table(spark, files))
    assert found.columns == readings.READINGS_COLUMNS
    assert Counter(tuple(r) for r in found.collect()) == Counter(rows)
    got = {tuple(r)[:4]: (r.minutes, r.kwh) for r in readings.energy_of(found).collect()}
    want = energy(rows)
    assert got.keys() == want.keys()
    assert all(got[k] == (n, pytest.approx(watts / 60000)) for k, (n, watts) in want.items())


def test_forecast_is_no_worse_than_the_mean_and_knows_no_later_use(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    use = readings.device_energy_job(spark, tables).toPandas()
    got = readings.city_energy_forecast(spark, tables).toPandas()
    use = use[use.city.notna()]
    early = use[(use.day >= datetime.date(2015, 12, 1)) & (use.day < datetime.date(2015, 12, 25))].groupby("city").kwh.sum() / 24
    assert set(got.city) == set(early[early > 0].index) and len(got) == 7 * (early > 0).sum()
    plain = (got.city.map(early) - got.actual_kwh).abs().mean()
    assert (got.forecast_kwh - got.actual_kwh).abs().mean() <= 1.1 * plain and (got.forecast_kwh >= 0).all()


def test_one_log_of_any_size(spark):
    rnd = random.Random(4)
    log = "\r\n".join(line for _ in range(40) for line in usable(random_file(rnd)))
    folder = tempfile.mkdtemp(prefix="large-log-", dir="/tmp")
    os.mkdir(f"{folder}/in")
    with open(f"{folder}/in/all.csv", "w", newline="") as f:
        f.write(log + "\r\n\r\nid:late,中国广东康源\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        jobs.run_large_log(spark, f"{folder}/in/all.csv", f"{folder}/split", f"{folder}/split-rejects", 1, 2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    jobs.run_sessions_v2(spark, f"{folder}/in", f"{folder}/whole", f"{folder}/whole-rejects", 1, 2)
    lines = lambda name: Counter(r.value for r in spark.read.text(f"{folder}/{name}").collect())
    assert lines("split") == lines("whole") and lines("whole")
    rejects = lambda name: Counter(tuple(r) for r in spark.read.parquet(f"{folder}/{name}").select("line_no", "line", "reason").collect())
    assert rejects("split-rejects") == rejects("whole-rejects")


def test_readings_table_is_divided_by_day_and_replaced(spark):
    folder = tempfile.mkdtemp(prefix="readings-", dir="/tmp")
    os.mkdir(f"{folder}/in")
    with open(f"{folder}/in/1.csv", "w") as f:
        f.write(HAND)
    for _ in range(2):
        jobs.run_readings_table(spark, f"{folder}/in", f"{folder}/out", f"{folder}/rejects")
    out = spark.read.parquet(f"{folder}/out")
    assert out.count() == 7
    day = out.where("day = DATE'2015-12-02'")
    assert day.count() == 2 and len(day.inputFiles()) >= 1 and "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()
    assert [r.reason for r in spark.read.parquet(f"{folder}/rejects").collect()] == ["short_reading"]
