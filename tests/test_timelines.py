"""Peaks, device timelines, hourly temperatures and the session history against plain Python versions."""

import datetime
import os
from collections import Counter, defaultdict

import pytest

from powertrail.operators import session_rows as SR
from powertrail.operators import weather as W
from powertrail.operators.runs import RUN_V1_COLUMNS, RUN_V2_COLUMNS
from powertrail.plans import timelines
from powertrail.plans.logs import runs_v2_of
from powertrail.plans.sessions import sessions_v2_job
from powertrail.sources.tables import log_files_table, session_lines_table, weather_lines_table
from test_readings import moment

MINUTE = datetime.timedelta(minutes=1)
SESSION = "device_id string, session_id string, n_readings bigint, start_time string, end_time string, attr1 string, attr2 string, " \
          "attr3 string, attr4 string, attr5 string, province string, city string"


def session(start, end, city="c", device="d", n=2):
    return (device, f"s{start}", n, start, end, *"abcde", "p", city)


def peaks(rows):
    """By counting every minute."""
    running, n = defaultdict(Counter), Counter()
    for r in set(rows):
        a, b = moment(r[3]), moment(r[4])
        if r[11] is not None and a and b and a <= b:
            n[r[11]] += 1
            running[r[11]].update(a + i * MINUTE for i in range((b - a) // MINUTE + 1))
    out = set()
    for city, minutes in running.items():
        most = max(minutes.values())
        at = [m for m, k in minutes.items() if k == most]
        out.add((city, n[city], most, min(at), len(at)))
    return out


def test_peaks_by_hand(spark):
    # Made-up sessions: two overlap for one shared minute, one spans days, one ends before it starts.
    rows = [session("2015-12-01 10:00", "2015-12-01 10:05"), session("2015-12-01 10:05", "2015-12-01 10:09"), session("2015-12-01 10:05", "2015-12-01 10:09"),
            session("2015-12-01 23:00", "2015-12-04 01:00"), session("2015-12-03 23:59", "2015-12-04 00:00"), session("2015-12-02 10:00", "2015-12-02 09:00"),
            session("2015-12-02 10:00", "x"), session("2015-12-02 10:00", "2015-12-02 10:00", None), session("2015-12-02 10:00", "2015-12-02 10:00", "one")]
    got = {tuple(r) for r in timelines.peaks_of(spark.createDataFrame(rows, SESSION)).collect()}
    assert got == peaks(rows) == {("c", 4, 2, moment("2015-12-01 10:05"), 3), ("one", 1, 1, moment("2015-12-02 10:00"), 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_peaks_of_whole_tables(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = [tuple(r) for r in sessions_v2_job(spark, tables).collect()]
    assert {tuple(r) for r in timelines.city_peak_sessions(spark, tables).collect()} == peaks(rows)


def timeline(rows):
    nulls_first = lambda values: [(v is not None, v) for v in values]
    by_device, out = defaultdict(list), set()
    for r in set(rows):
        by_device[r[0]].append(r)
    for device, own in by_device.items():
        latest = None
        for i, r in enumerate(sorted(own, key=lambda r: nulls_first((r[12], *r[:12]))), 1):
            end = moment(r[4])
            out.add((device, i, r[1], r[2], r[12], end, None if latest is None else max(0, (r[12] - latest) // MINUTE)))
            latest = max(filter(None, (latest, end)), default=None)
    return out


@pytest.mark.parametrize("n_ranges", [1, 13])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeline_does_not_depend_on_ranges(spark, data_root, scale, n_ranges):
    rows = SR.session_rows(session_lines_table(spark, os.path.join(data_root, scale)))
    got = [tuple(r) for r in timelines.timeline_of(rows, n_ranges).collect()]
    want = timeline([tuple(r) for r in rows.collect()])
    assert len(got) == len(want) and set(got) == want


def temperatures(rows, longest=48):
    values = defaultdict(lambda: defaultdict(set))
    for city, at, w1 in rows:
        digits = w1[1:] if w1.startswith("-") else w1
        if digits.isascii() and digits.isdigit() and len(digits) < 10:
            values[city][at].add(int(w1))
    hour, out = datetime.timedelta(hours=1), {}
    for city, known in values.items():
        points = sorted((at, sum(v) / len(v)) for at, v in known.items())
        out |= {(city, at): (v, True) for at, v in points if not (at.minute or at.second)}
        for (a, v), (b, w) in zip(points, points[1:]):
            h = a.replace(minute=0, second=0) + hour
            while h < b and b - a <= longest * hour:
                out[city, h] = v + (w - v) * ((h - a) / (b - a)), False
                h += hour
    return out


def check_temperatures(spark, lines):
    obs = W.observations(lines)
    got = timelines.hourly_temperature_of(obs).collect()
    want = temperatures([tuple(r) for r in obs.select("city", "obs_ts", "w1").collect()])
    assert len(got) == len(want)
    assert all((pytest.approx(r.temp), r.measured) == want[r.city, r.hour] for r in got)
    return {r.hour for r in got}


def test_gaps_of_two_days_and_just_above(spark):
    # Made-up observations.
    lines = [f"x {at} {t} 50 N 1 sunny" for at, t in [("2015-12-01 10:00:00", 4), ("2015-12-01 10:00:00", 6), ("2015-12-01 10:00:00", 6), ("2015-12-03 10:00:00", -3),
                                                       ("2015-12-05 10:00:01", 1), ("2015-12-05 10:30:00", 2), ("2015-12-05 11:30:00", "NA")]]
    hours = check_temperatures(spark, spark.createDataFrame([(x,) for x in lines], "line string"))
    assert len(hours) == 49


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_temperatures_of_whole_tables(spark, data_root, scale):
    check_temperatures(spark, weather_lines_table(spark, os.path.join(data_root, scale)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    lines = [r.line for r in session_lines_table(spark, tables).collect()]
    rows = {tuple(None if v == "" else v for v in r) for r in runs_v2_of(log_files_table(spark, tables)).select(*RUN_V2_COLUMNS).collect()}
    bad = Counter()
    for line in lines:
        f = [x or None for x in line.split(",")]
        named = dict(zip({12: RUN_V2_COLUMNS, 11: RUN_V1_COLUMNS}.get(len(f), []), f))
        count = (named.get("n_readings") or "").strip(" ")
        if count.lstrip("+-").isascii() and count.lstrip("+-").isdigit() and len(count) - len(count.lstrip("+-")) < 2:
            rows.add(tuple(int(count) if c == "n_readings" else named.get(c) for c in RUN_V2_COLUMNS))
        else:
            bad[line] += 1
    long = [r for r in rows if r[2] >= 2]
    per_device = Counter(r[0] for r in long)
    got = [tuple(r) for r in timelines.session_history_job(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == {r for r in long if per_device[r[0]] >= 4}
    assert Counter(r.line for r in timelines.history_rejects_of(session_lines_table(spark, tables)).collect()) == bad
