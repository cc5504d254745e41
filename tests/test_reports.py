"""Reports whose results are traced by hand over made-up log files and feeds."""

import pytest

from powertrail.plans import reports, weather

HEADER = "id:{},中国广东深圳\n"


def log(device, *sessions):
    """A made-up log file: sessions of (mode, set, room, fan, watts, time) readings, each ended by an off reading."""
    lines = [HEADER.format(device)]
    for readings in sessions:
        lines += [f"/,1,poweron,{','.join(r)}\n" for r in readings] + ["/,1,poweroff\n"]
    return "".join(lines)


@pytest.fixture
def tables(spark, tmp_path):
    def write(files):
        rows = [(path, None, content) for path, content in files.items()]
        spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, content string").write.parquet(f"{tmp_path}/log_files.parquet")
        return str(tmp_path)
    return write


def timed(minutes):
    return [("cool", "20", "21", "low", "100", "2015-12-01 08:00"), ("cool", "20", "21", "low", "100", f"2015-12-01 08:{minutes}")]


def test_power_profile(spark, tables):
    odd = [("heat", "20", "21.5", "low", "100", "2015-12-01 08:00"), ("cool", "22", "NA", "low", "f" * 600, "2015-12-01 08:10"),
           ("", "-1", "", "mid", "300\t", "2015-12-01 08:20"), ("", "1e3", "20.5", "", "300.5", "2015-12-01 08:30")]
    folder = tables({"d/7.csv": log("A", odd, timed(10), timed(10), timed(10)), "d/8.csv": log("B", timed(10))})
    got = {r.run_no: r for r in reports.session_power_profile(spark, folder).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert tuple(got[1]) == ("d/7.csv", 1, "A", "7-1", 4, "cool", pytest.approx(41 / 3), 21.0, "low", 200.25, 300.5, 2)


def test_length_alone_decides_between_segments(spark, tables):
    folder = tables({f"d/{d}.csv": log(d, *[timed(m)] * 4) for d, m in (("A", 10), ("B", 10), ("C", 50))})
    got = {r.device_id: r.segment for r in reports.device_usage_segments(spark, folder).collect()}
    assert got["A"] == got["B"] == "light_short_day" and got["C"] == "light_long_day"


def test_long_integer_temperatures_count(spark, tmp_path):
    spark.createDataFrame([(f"A,7-1,3,2015-12-01 08:00,2015-12-01 08:20,a,b,c,d,e,广东,{c}",) for c in "xy"], "line string").write.parquet(f"{tmp_path}/session_lines.parquet")
    spark.createDataFrame([("x 2015-12-01 08:00:00 12345678901234567890 70 E 2 sun",), ("y 2015-12-01 08:00:00 NA 70 E 2 sun",)],
                          "line string").write.parquet(f"{tmp_path}/weather_lines.parquet")
    assert weather.usage_temperature_fit(spark, str(tmp_path)).first().n_rows == 1
