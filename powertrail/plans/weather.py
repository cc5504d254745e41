"""Weather enrichment: session rows matched to the nearest observation.

A session is matched among the observations of its city (exact text) whose
date text equals the first ten characters of its start time; the nearest
observation by absolute seconds wins, ties going to the earlier observation
and then to the line sorting first. Another day is never searched. Sessions
without a candidate keep NULL weather.

Functions named `*_of` take DataFrames; the others take `(spark, tables_dir)`
and read `session_lines`, `weather_lines` (and `log_files`) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powertrail.functions.timefmt import parse_minute, seconds_between
from powertrail.operators import session_rows as SR
from powertrail.operators import weather as W
from powertrail.operators.nearest import nearest_match
from powertrail.operators.runs import RUN_V2_COLUMNS
from powertrail.operators.staging import materialize
from powertrail.plans.logs import LOG_LINE_CTES
from powertrail.plans.sessions import sessions_v2_of
from powertrail.sources.tables import (
    log_files_table, session_lines_table, weather_lines_table,
)

MATCH_COLUMNS = ["obs_date", "obs_time", *W.WEATHER_VALUES]
ENRICHED_COLUMNS = [*RUN_V2_COLUMNS, *MATCH_COLUMNS]


def start_day(start_time: str = "start_time"):
    """The session's day key: the first ten characters of its start time."""
    return F.substring(F.col(start_time), 1, 10)


def matched_of(sessions: DataFrame, observations: DataFrame, how: str = "left") -> DataFrame:
    """Sessions (with `start_ts`) plus `match` struct and `distance_s`.

    `observations` needs city, obs_date, obs_time, obs_ts, w1-w5 and line.
    """
    left = sessions.withColumn("day", start_day())
    right = observations.withColumn("day", F.col("obs_date"))
    return nearest_match(left, right, by=["city", "day"], left_time="start_ts",
                         right_time="obs_ts", tie_break="line",
                         payload=[*MATCH_COLUMNS, "line"], how=how)


def enrich_of(sessions: DataFrame, observations: DataFrame) -> DataFrame:
    """The twelve session columns and the seven match columns (NULL if none)."""
    return matched_of(sessions, observations).select(
        *RUN_V2_COLUMNS, *[F.col(f"match.{c}").alias(c) for c in MATCH_COLUMNS])


def parseable_sessions_of(sessions: DataFrame) -> DataFrame:
    """Sessions with a start time readable to the minute, with start_ts."""
    return sessions.withColumn("start_ts", parse_minute("start_time")) \
        .where(F.col("start_ts").isNotNull())


def unparseable_sessions_of(sessions: DataFrame) -> DataFrame:
    """Sessions whose start is not 'year-month-day hour:minute'."""
    return sessions.where(parse_minute("start_time").isNull())


# --------------------------------------------------------------------------
# Parsing and quarantine of the two feeds


def weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid weather lines as typed observations."""
    return W.observations(weather_lines_table(spark, tables_dir))


def weather_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather lines that are not observations, with the reason."""
    return W.weather_quarantine(weather_lines_table(spark, tables_dir))


def session_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid earlier session lines as typed rows with start_ts."""
    return SR.session_rows(session_lines_table(spark, tables_dir))


def session_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier session lines that cannot be used, with the first failing reason."""
    return SR.session_row_quarantine(session_lines_table(spark, tables_dir))


def weather_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather feed lines (valid or not) that occur more than once."""
    return (weather_lines_table(spark, tables_dir).groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def weather_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather city: observations, days covered, first/last time, duplicate lines."""
    obs = W.observations(weather_lines_table(spark, tables_dir), keep_line=True)
    return obs.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.countDistinct("obs_date").alias("n_days"),
        F.min("obs_ts").alias("first_obs"),
        F.max("obs_ts").alias("last_obs"),
        (F.count(F.lit(1)) - F.countDistinct("line")).alias("n_duplicate_lines"),
    )


# --------------------------------------------------------------------------
# Keys shared by sessions and observations


def _feeds(spark: SparkSession, tables_dir: str):
    rows = SR.session_rows_with_line(session_lines_table(spark, tables_dir))
    obs = W.observations(weather_lines_table(spark, tables_dir), keep_line=True)
    return rows, obs


def city_day_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day found on either side: session rows and observations."""
    rows, obs = _feeds(spark, tables_dir)
    s = (rows.where(F.col("city").isNotNull())
         .groupBy("city", start_day().alias("day")).agg(F.count(F.lit(1)).alias("n_sessions")))
    o = (obs.where(F.col("city").isNotNull())
         .groupBy("city", F.col("obs_date").alias("day")).agg(F.count(F.lit(1)).alias("n_observations")))
    return s.join(o, ["city", "day"], "full").select(
        "city", "day", F.coalesce("n_sessions", F.lit(0)).alias("n_sessions"),
        F.coalesce("n_observations", F.lit(0)).alias("n_observations"))


def _session_keys(rows: DataFrame) -> DataFrame:
    return rows.select("city", start_day().alias("day")).where(F.col("city").isNotNull()).distinct()


def city_days_with_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose city and day have at least one session row."""
    rows, obs = _feeds(spark, tables_dir)
    keys = _session_keys(rows)
    return obs.join(keys, (obs.city == keys.city) & (obs.obs_date == keys.day), "left_semi") \
        .select(*W.OBSERVATION_COLUMNS)


def weather_only_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days with observations but no session rows."""
    rows, obs = _feeds(spark, tables_dir)
    keys = _session_keys(rows)
    counts = obs.groupBy("city", F.col("obs_date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n_observations"))
    return counts.join(keys, ["city", "day"], "left_anti")


def sessions_weather_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session rows and observations in one table keyed by city and day."""
    rows, obs = _feeds(spark, tables_dir)
    s = rows.select(F.lit("session").alias("kind"), "city", start_day().alias("day"),
                    F.col("start_time").alias("at"), "line")
    o = obs.select(F.lit("weather").alias("kind"), "city", F.col("obs_date").alias("day"),
                   F.concat_ws(" ", "obs_date", "obs_time").alias("at"), "line")
    return s.unionByName(o)


def nearest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session row with a candidate, its nearest observation and distance."""
    rows, obs = _feeds(spark, tables_dir)
    m = matched_of(rows.drop("line"), obs, how="inner")
    return m.select("device_id", "session_id", "city", "start_time",
                    F.col("match.obs_date").alias("obs_date"),
                    F.col("match.obs_time").alias("obs_time"),
                    F.col("match.line").alias("obs_line"), "distance_s")


def unmatched_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session rows without a candidate observation, with the reason."""
    rows, obs = _feeds(spark, tables_dir)
    cities = obs.select(F.col("city").alias("_c")).distinct()
    days = obs.select(F.col("city").alias("_dc"), F.col("obs_date").alias("_dd")).distinct()
    r = rows.withColumn("day", start_day())
    r = r.join(cities, r.city == cities._c, "left")
    r = r.join(days, (r.city == days._dc) & (r.day == days._dd), "left")
    reason = (F.when(F.col("city").isNull(), F.lit("no_city"))
              .when(F.col("_c").isNull(), F.lit("city_without_weather"))
              .when(F.col("_dc").isNull(), F.lit("day_without_weather")))
    return r.select("device_id", "session_id", "city", "start_time", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def match_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: matched session rows and how far their observations are."""
    m = nearest_observation(spark, tables_dir)
    return m.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.avg("distance_s").alias("avg_distance_s"),
        F.max("distance_s").alias("max_distance_s"),
        F.count_if(F.col("distance_s") == 0).alias("exact_matches"),
    )


# --------------------------------------------------------------------------
# Enrichment jobs and their reports


def weather_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid session row with its nearest same-city, same-day observation."""
    rows, obs = _feeds(spark, tables_dir)
    return enrich_of(rows.drop("line"), obs)


def logs_to_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw logs to filtered second-rules sessions, each with its nearest observation."""
    # The sessions serve both as the match's keys and as the rows that it joins
    # back to, so they are checkpointed once filtered.
    sessions = materialize(parseable_sessions_of(sessions_v2_of(log_files_table(spark, tables_dir))))
    obs = W.observations(weather_lines_table(spark, tables_dir), keep_line=True)
    return enrich_of(sessions, obs)


def usage_by_sky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session counts and mean readings per sky condition of the matched observation."""
    e = weather_enrichment_job(spark, tables_dir).where(F.col("w5").isNotNull())
    return e.groupBy(F.col("w5").alias("sky")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("n_readings").alias("avg_readings"),
        F.countDistinct("city").alias("n_cities"))


def usage_temperature_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of session readings against matched temperature."""
    e = weather_enrichment_job(spark, tables_dir)
    pts = e.where(F.col("w1").rlike(r"^-?[0-9]+\z")).select(
        F.col("w1").try_cast("double").alias("x"),
        F.col("n_readings").cast("double").alias("y")).where(F.col("x").isNotNull())
    s = pts.agg(F.count(F.lit(1)).alias("n_rows"),
                F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                F.covar_pop("x", "y").alias("cxy"),
                F.avg("x").alias("mx"), F.avg("y").alias("my"))
    fit = (F.col("n_rows") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    return s.select(
        "n_rows",
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"))


def weather_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: how densely the feed covers it, and its largest gap.

    Observations are reduced to distinct times first (at most 86,400 per city
    and day), then consecutive times are compared with a window per city and
    day. The largest gap bounds how far a session of that day can be from its
    match. Columns: city, day, n_observations, n_times, first_time, last_time,
    max_gap_minutes (NULL with a single time).
    """
    obs = W.observations(weather_lines_table(spark, tables_dir))
    per_time = obs.groupBy("city", F.col("obs_date").alias("day"), "obs_ts") \
        .agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("city", "day").orderBy("obs_ts")
    gaps = per_time.withColumn("_gap", seconds_between(F.lag("obs_ts").over(w), F.col("obs_ts")))
    return gaps.groupBy("city", "day").agg(
        F.sum("_n").alias("n_observations"),
        F.count(F.lit(1)).alias("n_times"),
        F.min("obs_ts").alias("first_time"),
        F.max("obs_ts").alias("last_time"),
        F.floor(F.max("_gap") / 60).cast("bigint").alias("max_gap_minutes"))


def match_coverage_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city of the filtered sessions: how many got weather, and how close.

    Built on the end-to-end job (raw logs to enriched sessions). Columns: city,
    n_sessions, n_matched, matched_share, avg_distance_s (over matched rows).
    NULL city is its own row (never matched).
    """
    sessions = parseable_sessions_of(sessions_v2_of(log_files_table(spark, tables_dir)))
    obs = W.observations(weather_lines_table(spark, tables_dir), keep_line=True)
    m = matched_of(sessions, obs)
    return m.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count("match").alias("n_matched"),
        (F.count("match") / F.count(F.lit(1))).alias("matched_share"),
        F.avg("distance_s").alias("avg_distance_s"))


# --------------------------------------------------------------------------
# Check SQL (DuckDB, tables as views named like the tables). Matching is
# brute force here: every candidate pair is ranked, which is fine for tests.

FEED_CTES = r"""
wsplit AS (
    SELECT line, string_split(line, ' ') AS f FROM weather_lines
),
wparsed AS (
    SELECT line, f,
           CASE WHEN len(f) = 8
                 AND regexp_full_match(f[2] || ' ' || f[3],
                     '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(f[2] || ' ' || f[3], '%Y-%m-%d %H:%M:%S') END AS obs_ts
    FROM wsplit
),
obs AS (
    SELECT f[1] AS city, f[2] AS obs_date, f[3] AS obs_time, obs_ts,
           f[4] AS w1, f[5] AS w2, f[6] AS w3, f[7] AS w4, f[8] AS w5, line
    FROM wparsed WHERE len(f) = 8 AND obs_ts IS NOT NULL
),
ssplit AS (
    SELECT line, string_split(line, ',') AS f FROM session_lines
),
sparsed AS (
    SELECT line, f, len(f) = 12 AS twelve,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN try_cast(trim(f[3]) AS BIGINT) END AS n,
           CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(f[4], '%Y-%m-%d %H:%M') END AS start_ts
    FROM ssplit
),
srows AS (
    SELECT nullif(f[1], '') AS device_id, nullif(f[2], '') AS session_id, n AS n_readings,
           nullif(f[4], '') AS start_time, nullif(f[5], '') AS end_time,
           nullif(f[6], '') AS attr1, nullif(f[7], '') AS attr2, nullif(f[8], '') AS attr3,
           nullif(f[9], '') AS attr4, nullif(f[10], '') AS attr5,
           nullif(f[11], '') AS province, nullif(f[12], '') AS city, start_ts, line
    FROM sparsed WHERE twelve AND n IS NOT NULL AND start_ts IS NOT NULL
)"""

ENRICH_TEMPLATE = """
numbered AS (SELECT *, row_number() OVER () AS rid FROM {sessions}),
cand AS (
    SELECT s.rid, o.obs_date, o.obs_time, o.w1, o.w2, o.w3, o.w4, o.w5, o.line AS obs_line,
           abs(epoch(o.obs_ts) - epoch(s.start_ts)) AS d,
           row_number() OVER (PARTITION BY s.rid ORDER BY abs(epoch(o.obs_ts) - epoch(s.start_ts)),
                              o.obs_ts, o.line) AS k
    FROM numbered s JOIN obs o ON o.city = s.city AND o.obs_date = substr(s.start_time, 1, 10)
),
best AS (SELECT * FROM cand WHERE k = 1),
enriched AS (
    SELECT s.device_id, s.session_id, s.n_readings, s.start_time, s.end_time,
           s.attr1, s.attr2, s.attr3, s.attr4, s.attr5, s.province, s.city,
           b.obs_date, b.obs_time, b.w1, b.w2, b.w3, b.w4, b.w5, b.obs_line, CAST(b.d AS BIGINT) AS d,
           b.rid IS NOT NULL AS matched
    FROM numbered s LEFT JOIN best b ON b.rid = s.rid
)"""

ENRICHED_SELECT = ("SELECT device_id, session_id, n_readings, start_time, end_time, attr1, attr2, "
                   "attr3, attr4, attr5, province, city, obs_date, obs_time, w1, w2, w3, w4, w5 "
                   "FROM enriched")

WEATHER_OBSERVATIONS_SQL = (f"WITH {FEED_CTES} SELECT city, obs_date, obs_time, obs_ts, "
                            "w1, w2, w3, w4, w5 FROM obs")

WEATHER_QUARANTINE_SQL = f"""WITH {FEED_CTES}
SELECT line, CASE WHEN len(f) <> 8 THEN 'field_count' ELSE 'bad_time' END AS reason
FROM wparsed WHERE len(f) <> 8 OR obs_ts IS NULL"""

SESSION_ROWS_SQL = f"""WITH {FEED_CTES}
SELECT device_id, session_id, n_readings, start_time, end_time, attr1, attr2, attr3, attr4, attr5,
       province, city, start_ts FROM srows"""

SESSION_ROW_QUARANTINE_SQL = f"""WITH {FEED_CTES}
SELECT line, CASE WHEN NOT twelve THEN 'field_count' WHEN n IS NULL THEN 'bad_count'
                  ELSE 'bad_start' END AS reason
FROM sparsed WHERE NOT twelve OR n IS NULL OR start_ts IS NULL"""

WEATHER_ENRICHMENT_SQL = (f"WITH {FEED_CTES}, "
                          + ENRICH_TEMPLATE.format(sessions="srows") + " " + ENRICHED_SELECT)

NEAREST_OBSERVATION_SQL = (f"WITH {FEED_CTES}, " + ENRICH_TEMPLATE.format(sessions="srows")
                           + " SELECT device_id, session_id, city, start_time, obs_date, obs_time, "
                             "obs_line, d AS distance_s FROM enriched WHERE matched")

UNMATCHED_SESSIONS_SQL = f"""WITH {FEED_CTES}
SELECT device_id, session_id, city, start_time,
       CASE WHEN city IS NULL THEN 'no_city'
            WHEN city NOT IN (SELECT city FROM obs) THEN 'city_without_weather'
            ELSE 'day_without_weather' END AS reason
FROM srows s
WHERE NOT EXISTS (SELECT 1 FROM obs o WHERE o.city = s.city AND o.obs_date = substr(s.start_time, 1, 10))"""

CITY_DAY_COGROUP_SQL = f"""WITH {FEED_CTES},
s AS (SELECT city, substr(start_time, 1, 10) AS day, count(*) AS n FROM srows
      WHERE city IS NOT NULL GROUP BY ALL),
o AS (SELECT city, obs_date AS day, count(*) AS n FROM obs WHERE city IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.city, o.city) AS city, coalesce(s.day, o.day) AS day,
       coalesce(s.n, 0) AS n_sessions, coalesce(o.n, 0) AS n_observations
FROM s FULL OUTER JOIN o ON s.city = o.city AND s.day = o.day"""

WEATHER_ONLY_CITY_DAYS_SQL = f"""WITH {FEED_CTES}
SELECT city, obs_date AS day, count(*) AS n_observations FROM obs o
WHERE NOT EXISTS (SELECT 1 FROM srows s WHERE s.city = o.city AND substr(s.start_time, 1, 10) = o.obs_date)
GROUP BY ALL"""

LOGS_TO_WEATHER_SQL = (f"WITH {LOG_LINE_CTES}, {FEED_CTES}, "
                       "long_runs AS (SELECT * FROM runs_v2 WHERE n_readings >= 2), "
                       "counted AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS k FROM long_runs), "
                       "sess AS (SELECT *, CASE WHEN regexp_full_match(start_time, "
                       "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') "
                       "THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END AS start_ts "
                       "FROM counted WHERE k >= 4), "
                       "parseable AS (SELECT * FROM sess WHERE start_ts IS NOT NULL), "
                       + ENRICH_TEMPLATE.format(sessions="parseable") + " " + ENRICHED_SELECT)

WEATHER_DUPLICATES_SQL = "SELECT line, count(*) AS copies FROM weather_lines GROUP BY line HAVING count(*) >= 2"

WEATHER_CITY_COVERAGE_SQL = f"""WITH {FEED_CTES}
SELECT city, count(*) AS n_observations, count(DISTINCT obs_date) AS n_days,
       min(obs_ts) AS first_obs, max(obs_ts) AS last_obs,
       count(*) - count(DISTINCT line) AS n_duplicate_lines
FROM obs GROUP BY city"""

CITY_DAYS_WITH_SESSIONS_SQL = f"""WITH {FEED_CTES}
SELECT city, obs_date, obs_time, obs_ts, w1, w2, w3, w4, w5 FROM obs o
WHERE EXISTS (SELECT 1 FROM srows s WHERE s.city = o.city AND substr(s.start_time, 1, 10) = o.obs_date)"""

SESSIONS_WEATHER_UNION_SQL = f"""WITH {FEED_CTES}
SELECT 'session' AS kind, city, substr(start_time, 1, 10) AS day, start_time AS at, line FROM srows
UNION ALL
SELECT 'weather', city, obs_date, obs_date || ' ' || obs_time, line FROM obs"""

MATCH_DISTANCE_STATS_SQL = (f"WITH {FEED_CTES}, " + ENRICH_TEMPLATE.format(sessions="srows")
                            + " SELECT city, count(*) AS n_matched, avg(d) AS avg_distance_s, "
                              "max(d) AS max_distance_s, count(*) FILTER (WHERE d = 0) AS exact_matches "
                              "FROM enriched WHERE matched GROUP BY city")

USAGE_BY_SKY_SQL = (f"WITH {FEED_CTES}, " + ENRICH_TEMPLATE.format(sessions="srows")
                    + " SELECT w5 AS sky, count(*) AS n_sessions, avg(n_readings) AS avg_readings, "
                      "count(DISTINCT city) AS n_cities FROM enriched WHERE w5 IS NOT NULL GROUP BY w5")

USAGE_TEMPERATURE_FIT_SQL = (f"WITH {FEED_CTES}, " + ENRICH_TEMPLATE.format(sessions="srows") + """,
pts AS (SELECT CAST(w1 AS DOUBLE) AS x, CAST(n_readings AS DOUBLE) AS y FROM enriched
        WHERE regexp_full_match(w1, '-?[0-9]+')),
s AS (SELECT count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM pts)
SELECT n AS n_rows,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM s""")


WEATHER_GAPS_SQL = f"""WITH {FEED_CTES},
t AS (SELECT city, obs_date AS day, obs_ts, count(*) AS n FROM obs GROUP BY ALL),
g AS (SELECT *, date_diff('second', lag(obs_ts) OVER (PARTITION BY city, day ORDER BY obs_ts), obs_ts) AS gap
      FROM t)
SELECT city, day, sum(n) AS n_observations, count(*) AS n_times, min(obs_ts) AS first_time,
       max(obs_ts) AS last_time, CAST(floor(max(gap) / 60) AS BIGINT) AS max_gap_minutes
FROM g GROUP BY city, day"""

MATCH_COVERAGE_BY_CITY_SQL = (f"WITH {LOG_LINE_CTES}, {FEED_CTES}, "
                              "long_runs AS (SELECT * FROM runs_v2 WHERE n_readings >= 2), "
                              "counted AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS k FROM long_runs), "
                              "sess AS (SELECT *, CASE WHEN regexp_full_match(start_time, "
                              "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}') "
                              "THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END AS start_ts "
                              "FROM counted WHERE k >= 4), "
                              "parseable AS (SELECT * FROM sess WHERE start_ts IS NOT NULL), "
                              + ENRICH_TEMPLATE.format(sessions="parseable")
                              + " SELECT city, count(*) AS n_sessions, count(*) FILTER (WHERE matched) AS n_matched, "
                                "count(*) FILTER (WHERE matched) / count(*) AS matched_share, "
                                "avg(d) AS avg_distance_s FROM enriched GROUP BY city")
