"""Hand-traced cases for the sessions jobs and the weather match.

All device ids, places, attribute values and weather values below are made
up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from compare import normalized
from powertrail.operators import weather as W
from powertrail.operators.logs import classify_lines, quarantined_lines, usable_lines
from powertrail.operators.runs import RUN_V1_COLUMNS, RUN_V2_COLUMNS, parsed_runs, runs_v1, runs_v2
from powertrail.plans.sessions import preview_of, sessions_v1_of, sessions_v2_of
from powertrail.plans.weather import enrich_of, parseable_sessions_of

T0 = datetime.datetime(2016, 1, 1)

F1_7 = """id:A1,中国广东深圳
/,x,poweron,a1,a2,a3,a4,a5,2015-12-01 08:00
/,x,poweron,z,z,z,z,z,2015-12-01 08:10
/,x,poweron,z,z,z,z,z,2015-12-01 08:20
/,x,poweroff,z,z,z,z,z,2015-12-01 08:30
/,x,poweron,b1,b2,b3,b4,b5,2015-12-01 09:00
/,x,poweroff,z,z,z,z,z,2015-12-01 09:10
/,x,poweroff,z,z,z,z,z,2015-12-01 09:20
/,x,poweron,c1,c2,c3,c4,c5,2015-12-01 10:30
/,x,poweron,z,z,z,z,z,2015-12-01 10:40
/,x,standby,z,z,z,z,z,2015-12-01 10:50
/,x,poweron,d1,d2,d3,d4,d5,2015-12-01 23:50
/,x,poweron,z,z,z,z,z,2015-12-02 00:10
/,x,poweroff,z,z,z,z,z,2015-12-02 00:20
id:B2,中国黑龙江哈尔滨
/,x,poweron,e1,e2,e3,e4,e5,2015-12-01 01:00
/,x,poweron,z,z,z,z,z,2015-12-01 01:10
/,x,poweroff,z,z,z,z,z,2015-12-01 01:20
/,x,poweron,f1,f2,f3,f4,f5,2015-12-01 02:00
/,x,poweron,z,z,z,z,z,2015-12-01 02:10
/,x,poweroff,z,z,z,z,z,2015-12-01 02:20
/,x,poweron,g1,g2,g3,g4,g5,2015-12-01 03:00
/,x,poweron,z,z,z,z,z,2015-12-01 03:10
/,x,poweroff,z,z,z,z,z,2015-12-01 03:20
/,x,poweron,h1,h2,h3,h4,h5,2015-12-01 04:00
/,x,poweroff,z,z,z,z,z,2015-12-01 04:10
"""

F1_8 = """id:A1,中国广东深圳
/,x,poweron,i1,i2,i3,i4,i5,2015-12-02 09:00
/,x,poweron,z,z,z,z,z,2015-12-02 09:10
/,x,poweroff,z,z,z,z,z,2015-12-02 09:20
/,x,poweron,j1,j2,j3,j4,j5,2015-12-02 10:00
/,x,poweron,z,z,z,z,z,2015-12-02 10:10
"""

F2_9 = """id:C3,中国内蒙古呼和浩特
/,x,poweron,a1,a2,a3,a4,a5,2015-12-03 01:00
/,x,poweron,z,z,z,z,z,2015-12-03 01:10
id:D4,None
/,x,poweron,b1,b2,b3,b4,b5,2015-12-03 02:00
/,x,poweroff,z,z,z,z,z,2015-12-03 02:10
/,x,poweron,c1,c2,c3,c4,c5,2015-12-03 03:00
/,x,poweron,z,z,z,z,z,2015-12-03 03:10
id:E5,中国北京
/,x,poweroff,z,z,z,z,z,2015-12-03 04:00
/,x,poweron,d1,d2,d3,d4,d5,2015-12-03 05:00
/,x,poweroff,z,z,z,z,z,2015-12-03 05:10
/,x,poweron,e1,e2,e3,e4,e5,2015-12-03 06:00

/,x,poweroff,z,z,z,z,z,2015-12-03 06:10
"""

WEATHER = """深圳 2015-12-01 07:00:00 15 80 N 1 fog
深圳 2015-12-01 08:20:00 16 75 N 2 cloud
深圳 2015-12-01 10:00:00 18 70 E 2 sun
深圳 2015-12-01 11:00:00 20 65 E 3 sun
深圳 2015-12-02 00:00:00 14 85 N 1 rain
深圳 2015-12-02 09:00:00 17 72 S 2 cloud
哈尔滨 2015-12-01 08:00:00 -18 60 W 4 snow"""


def files_df(spark, files):
    return spark.createDataFrame([(p, T0, c) for p, c in files],
                                 "path string, modified_at timestamp_ntz, content string")


def as_text_rows(df, cols):
    return normalized([tuple("" if v is None else str(v) for v in r)
                       for r in df.select(*cols).collect()])


def expected_rows(text):
    return normalized([tuple(x.split(",")) for x in text.strip().splitlines()])


def test_f1_second_rules(spark):
    files = files_df(spark, [("F1/7.csv", F1_7), ("F1/8.csv", F1_8)])
    expected = """A1,7-1,3,2015-12-01 08:00,2015-12-01 08:20,a1,a2,a3,a4,a5,广东,深圳
A1,7-3,2,2015-12-01 10:30,2015-12-01 10:40,c1,c2,c3,c4,c5,广东,深圳
A1,7-4,2,2015-12-01 23:50,2015-12-02 00:10,d1,d2,d3,d4,d5,广东,深圳
A1,8-1,2,2015-12-02 09:00,2015-12-02 09:10,i1,i2,i3,i4,i5,广东,深圳"""
    assert as_text_rows(sessions_v2_of(files), RUN_V2_COLUMNS) == expected_rows(expected)


def test_f1_first_rules(spark):
    files = files_df(spark, [("F1/7.csv", F1_7), ("F1/8.csv", F1_8)])
    expected = """A1,广东,深圳,a1,a2,a3,a4,a5,2015-12-01 08:00,2015-12-01 08:20,3
A1,广东,深圳,c1,c2,c3,c4,c5,2015-12-01 10:30,2015-12-01 10:40,2
A1,广东,深圳,d1,d2,d3,d4,d5,2015-12-01 23:50,2015-12-02 00:10,2
A1,广东,深圳,i1,i2,i3,i4,i5,2015-12-02 09:00,2015-12-02 09:10,2"""
    assert as_text_rows(sessions_v1_of(files), RUN_V1_COLUMNS) == expected_rows(expected)


def test_f2_device_boundaries_first_rules(spark):
    marked = parsed_runs(files_df(spark, [("F2/9.csv", F2_9)]))
    expected = """C3,内蒙古,呼和浩特,a1,a2,a3,a4,a5,2015-12-03 01:00,2015-12-03 02:00,3
D4,,,c1,c2,c3,c4,c5,2015-12-03 03:00,2015-12-03 03:10,2
E5,北京,,d1,d2,d3,d4,d5,2015-12-03 05:00,2015-12-03 05:00,1"""
    assert as_text_rows(runs_v1(marked), RUN_V1_COLUMNS) == expected_rows(expected)


def test_f2_device_boundaries_second_rules(spark):
    marked = parsed_runs(files_df(spark, [("F2/9.csv", F2_9)]))
    expected = """D4,9-2,1,2015-12-03 02:00,2015-12-03 02:00,b1,b2,b3,b4,b5,,
D4,9-3,2,2015-12-03 03:00,2015-12-03 03:10,c1,c2,c3,c4,c5,,
E5,9-4,1,2015-12-03 05:00,2015-12-03 05:00,d1,d2,d3,d4,d5,北京,"""
    assert as_text_rows(runs_v2(marked), RUN_V2_COLUMNS) == expected_rows(expected)


def weather_df(spark):
    return W.observations(spark.createDataFrame([(x,) for x in WEATHER.splitlines()], "line string"),
                          keep_line=True)


def test_f3_nearest_observation(spark):
    files = files_df(spark, [("F1/7.csv", F1_7), ("F1/8.csv", F1_8)])
    enriched = enrich_of(parseable_sessions_of(sessions_v2_of(files)), weather_df(spark))
    expected = """A1,7-1,3,2015-12-01 08:00,2015-12-01 08:20,a1,a2,a3,a4,a5,广东,深圳,2015-12-01,08:20:00,16,75,N,2,cloud
A1,7-3,2,2015-12-01 10:30,2015-12-01 10:40,c1,c2,c3,c4,c5,广东,深圳,2015-12-01,10:00:00,18,70,E,2,sun
A1,7-4,2,2015-12-01 23:50,2015-12-02 00:10,d1,d2,d3,d4,d5,广东,深圳,2015-12-01,11:00:00,20,65,E,3,sun
A1,8-1,2,2015-12-02 09:00,2015-12-02 09:10,i1,i2,i3,i4,i5,广东,深圳,2015-12-02,09:00:00,17,72,S,2,cloud"""
    assert as_text_rows(enriched, enriched.columns) == expected_rows(expected)


def test_f4_no_observation_keeps_nineteen_columns(spark):
    marked = parsed_runs(files_df(spark, [("F2/9.csv", F2_9)]))
    enriched = enrich_of(parseable_sessions_of(runs_v2(marked)), weather_df(spark))
    assert len(enriched.columns) == 19
    expected = """D4,9-2,1,2015-12-03 02:00,2015-12-03 02:00,b1,b2,b3,b4,b5,,,,,,,,,
D4,9-3,2,2015-12-03 03:00,2015-12-03 03:10,c1,c2,c3,c4,c5,,,,,,,,,
E5,9-4,1,2015-12-03 05:00,2015-12-03 05:00,d1,d2,d3,d4,d5,北京,,,,,,,,"""
    assert as_text_rows(enriched, enriched.columns) == expected_rows(expected)


def test_duplicate_sessions_survive_enrichment(spark):
    files = files_df(spark, [("F1/7.csv", F1_7), ("F1/8.csv", F1_8)])
    s = parseable_sessions_of(sessions_v2_of(files))
    doubled = s.unionByName(s)
    assert enrich_of(doubled, weather_df(spark)).count() == 2 * s.count()


def test_malformed_lines(spark):
    text = ("ID:X9 ,中国广东省康源市\r\n"
            "/,1,poweron,a,b\r\n"
            "/,2,poweroff\r\n"
            "/,3,poweron,a1,a2,a3,a4,a5,2015-12-1 8:05\r\n"
            "/,4,poweroff\r\n"
            "headeronly\r\n"
            "/,5,PowerOn,a,b,c,d,e,2015-12-01 09:00\r\n"
            "\r\n"
            "/,6,poweron,a,b,c,d,e,2015-12-01 10:00\r\n")
    files = files_df(spark, [("devlog/gw-1.3/0000106.csv", text)])
    lines = usable_lines(files)
    assert lines.count() == 7
    assert lines.where(F.col("line").contains("\r")).count() == 0
    q = quarantined_lines(classify_lines(lines))
    assert sorted((r.line_no, r.reason) for r in q.collect()) == [
        (2, "short_reading"), (6, "header_without_address")]
    runs = runs_v2(parsed_runs(files)).collect()
    assert [(r.device_id, r.session_id, r.n_readings, r.province, r.city, r.start_time)
            for r in runs] == [("X9 ", "gw-1-1", 1, "广东", "省康源市", "2015-12-1 8:05")]


def test_preview_is_ordered_and_limited(spark):
    files = files_df(spark, [("F1/7.csv", F1_7), ("F1/8.csv", F1_8)])
    rows = preview_of(sessions_v1_of(files), n=2).collect()
    assert [r.start_time for r in rows] == ["2015-12-01 08:00", "2015-12-01 10:30"]


def test_thresholds_and_on_state_are_parameters(spark):
    files = files_df(spark, [("F1/7.csv", F1_7), ("F1/8.csv", F1_8)])
    three = sessions_v2_of(files, min_sessions=3)
    assert sorted(r.device_id for r in three.select("device_id").distinct().collect()) == ["A1", "B2"]
    assert sessions_v2_of(files, min_readings=3, min_sessions=1).count() == 1
    shouted = files_df(spark, [("F1/7.csv", F1_7.replace("poweron", "ON")),
                               ("F1/8.csv", F1_8.replace("poweron", "ON"))])
    assert as_text_rows(sessions_v2_of(shouted, active_state="ON"), RUN_V2_COLUMNS) == \
        as_text_rows(sessions_v2_of(files), RUN_V2_COLUMNS)
