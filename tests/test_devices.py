"""Power-on periods, room response and outdoor temperatures against plain Python versions."""

import datetime
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from powertrail.operators import session_rows as SR
from powertrail.plans import devices, jobs, timelines
from powertrail.plans.readings import readings_of, readings_table_job
from powertrail.sources.tables import session_lines_table
from test_readings import moment, table, typed
from test_sequential_model import T0

HOUR = datetime.timedelta(hours=1)

# Made-up logs: a period goes on in the next file, times are missing, and a file comes twice.
FIRST = "\n".join(["id:K1,中国广东康源", "/,1,poweron,heat,22,18,low,5,2015-12-01 23:00", "/,2,poweron,heat,22,19.5,low,5,2015-12-01 23:30",
                   "/,3,poweron,heat,22,22,low,5,x", "/,4,poweron,heat,22,21,low,5,2015-12-02 00:30"])
SECOND = "\n".join(["id:K1,中国广东康源", "/,0,poweron,cool,20,25,low,5,x", "/,1,poweron,cool,20,25,low,5,2015-12-02 01:00", "/,2,poweron,cool,20,26,low,5,2015-12-02 02:00",
                    "/,3,poweroff,cool,20,24,low,5,2015-12-02 03:00", "/,4,poweron,cool,20,24,low,5,2015-12-02 04:00", "/,5,poweron,cool,20,20,low,5,2015-12-03 04:00"])
FILES = [("a/1.csv", T0, FIRST), ("a/2.csv", T0, SECOND), ("a/retry/1.csv", T0 + HOUR, FIRST)]


def periods(rows, min_readings=2, min_periods=4):
    """Reading by reading. Columns: path, line, header line, device, ..., is_on (7), ..., event_ts (13)."""
    by_device, last = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        last[r[0], r[2]] = at = r[13] or last.get((r[0], r[2]))
        if at and r[3] is not None:
            by_device[r[3]].append((at, r[0].encode(), r[1], r[0], r[7]))
    out = []
    for device, own in by_device.items():
        run, kept = [], []
        for r in [*sorted(own), None]:
            if r and r[4]:
                run.append(r)
                continue
            if len(run) >= min_readings:
                kept.append((device, run[0][3], run[0][2], run[0][0], run[-1][0], len(run), len({x[3] for x in run}), r is not None))
            run = []
        out += kept if len(kept) >= min_periods else []
    return Counter(out)


def response(rows):
    blocks, out = defaultdict(list), defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        if r[13]:
            blocks[r[0], r[2]].append((r[13], r[1], r))
    for block in blocks.values():
        block.sort(key=lambda x: x[:2])
        for (a, _, r), (b, _, s) in zip(block, block[1:]):
            minutes = (b - a).total_seconds() / 60
            if 0 < minutes <= 1440 and r[7] and s[7] and r[8] == s[8] in ("heat", "cool") and None not in (r[3], r[9], r[10], s[10]):
                sign = 1 if r[8] == "heat" else -1
                if sign * r[9] > sign * r[10]:
                    slot = out[r[3], r[8]]
                    slot[0] += 1
                    slot[1] += minutes
                    slot[2] += sign * (s[10] - r[10])
    return {k: (n, minutes, pytest.approx(round(d, 9)), pytest.approx(60 * d / minutes)) for k, (n, minutes, d) in out.items()}


def test_by_hand(spark):
    readings = readings_of(table(spark, FILES))
    got = [tuple(r) for r in devices.on_periods_of(readings, 2, 1).collect()]
    assert sorted(got) == [("K1", "a/1.csv", 2, moment("2015-12-01 23:00"), moment("2015-12-02 02:00"), 6, 2, True),
                           ("K1", "a/2.csv", 6, moment("2015-12-02 04:00"), moment("2015-12-03 04:00"), 2, 1, False)]
    assert tuple(devices.untimed_of(readings).first()) == (1, 10)
    got = {r.mode: tuple(r)[2:] for r in devices.room_response_of(readings).collect()}
    assert got == {"heat": (2, 90, 3.0, 2.0), "cool": (2, 1500, 3.0, pytest.approx(0.12))}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_logs(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = list(typed([tuple(r) for r in spark.read.parquet(f"{tables}/log_files.parquet").select("path", "modified_at", "content").collect()]))
    readings = readings_table_job(spark, tables)
    for n_ranges in (1, 13):
        assert Counter(tuple(r) for r in devices.on_periods_of(readings, n_ranges=n_ranges).collect()) == periods(rows)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in devices.device_room_response_job(spark, tables).collect()} == response(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outdoor_temperatures(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    temps = {(r.city, r.hour): r.temp for r in timelines.hourly_city_temperature(spark, tables).collect()}
    key = lambda r: tuple((x is None, str(x)) for x in r[:6])
    want = []
    for r in SR.session_rows(session_lines_table(spark, tables)).collect():
        end, hours, h = moment(r.end_time), [], r.start_ts.replace(minute=0)
        while end and r.start_ts <= end and h < end + HOUR:
            hours.append(h)
            h += HOUR
        known = [temps[r.city, h] for h in hours if (r.city, h) in temps]
        facts = (sum(known) / len(known), min(known), max(known)) if known else (None,) * 3
        want.append((r.device_id, r.session_id, r.n_readings, r.city, r.start_ts, end, len(hours), len(known), *facts))
    got = [tuple(r) for r in timelines.session_outdoor_temperature_job(spark, tables).collect()]
    assert len(got) == len(want) and any(r[7] for r in got)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert a[:8] == b[:8] and a[8:] == pytest.approx(b[8:], abs=1e-8)


def test_jobs_write_results_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="devices-", dir="/tmp")
    os.mkdir(f"{folder}/in")
    with open(f"{folder}/in/1.csv", "w") as f:
        f.write(FIRST + "\n/,8,poweron,heat")
    for run in (jobs.run_on_periods, jobs.run_room_response):
        run(spark, f"{folder}/in", f"{folder}/{run.__name__}", f"{folder}/{run.__name__}-rejects")
    assert spark.read.parquet(f"{folder}/run_room_response").count() == 1
    assert spark.read.parquet(f"{folder}/run_on_periods-rejects/log_lines").count() == 1 == spark.read.parquet(f"{folder}/run_room_response-rejects").count()
