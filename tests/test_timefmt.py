"""The strict date-time parser against a Python model of the same rules.

The strings are generated for the test, including impossible dates, hour 24,
second 60, missing or extra parts and padding variants.
"""

import datetime
import random
import re

from powertrail.functions.text import integer_or_null
from powertrail.functions.timefmt import minutes_between, parse_minute, parse_second, seconds_between

MINUTE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})")
SECOND = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})")


def model(text, pattern):
    if text is None:
        return None
    m = pattern.fullmatch(text)
    if not m or not text.isascii():
        return None
    parts = [int(x) for x in m.groups()] + [0]
    y, mo, d, h, mi, s = parts[:6]
    try:
        return datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def candidates(rnd, with_seconds):
    def num(lo, hi, pad):
        v = rnd.randrange(lo, hi)
        return f"{v:02d}" if pad and rnd.random() < 0.7 else str(v)
    out = [None, "", "2015-12-01", "2015/12/01 08:20", "15-12-01 08:20", "20151-12-01 08:20",
           " 2015-12-01 08:20", "2015-12-01 08:20 ", "2015-12-01 08:20\r", "2015-12-01 08:20:00\r", "2015-12-01 08:20\n", "2015-12-01T08:20"]
    for _ in range(400):
        date = f"{rnd.choice(['2015', '2016', '2000', '1900'])}-{num(0, 14, True)}-{num(0, 33, True)}"
        time = f"{num(0, 26, True)}:{num(0, 62, True)}"
        if with_seconds or rnd.random() < 0.1:
            time += f":{num(0, 62, True)}"
        out.append(f"{date} {time}")
    return out


def check(spark, parse, pattern, with_seconds):
    values = candidates(random.Random(7 + with_seconds), with_seconds)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.ts for r in df.select(parse("s").alias("ts")).collect()]
    for v, g in zip(values, got):
        assert g == model(v, pattern), v


def test_minute_parser(spark):
    check(spark, parse_minute, MINUTE, False)


def test_second_parser(spark):
    check(spark, parse_second, SECOND, True)


def test_integers_end_with_the_text(spark):
    df = spark.createDataFrame([(" +3 ",), ("3\r",), ("3\n",), ("2.0",), (None,)], "s string")
    assert [r.n for r in df.select(integer_or_null("s").alias("n")).collect()] == [3, None, None, None, None]


def test_differences_ignore_clock_changes(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # clocks went forward at 02:00 on this day
    try:
        df = spark.sql("SELECT timestamp_ntz'2015-03-29 02:30:00' AS a, timestamp_ntz'2015-03-29 03:10:30.9' AS b")
        got = df.select(seconds_between("a", "b"), minutes_between("a", "b"), seconds_between("b", "a"), minutes_between("b", "a")).first()
        assert tuple(got) == (2430, 40, -2430, -40)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
