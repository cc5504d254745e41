"""Command line: `python -m powertrail <job> [options]` (or through spark-submit)."""

from __future__ import annotations

import argparse

from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS
from powertrail.operators import weather as W
from powertrail.plans import jobs
from powertrail.session import build_session
from powertrail.sources.tables import text_lines
from powertrail.streaming import jobs as streams


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="powertrail")
    sub = parser.add_subparsers(dest="job", required=True)

    def thresholds(p):
        p.add_argument("--min-readings", type=int, default=MIN_READINGS)
        p.add_argument("--min-sessions", type=int, default=MIN_SESSIONS)

    v1 = sub.add_parser("sessions-v1", help="first-rules sessions with a ten-row preview")
    v1.add_argument("logs")
    v1.add_argument("--output")
    v1.add_argument("--quarantine", required=True)
    thresholds(v1)

    v2 = sub.add_parser("sessions-v2", help="second-rules sessions as delimited text")
    v2.add_argument("logs")
    v2.add_argument("output")
    v2.add_argument("--quarantine", required=True)
    thresholds(v2)

    we = sub.add_parser("weather", help="enrich earlier session lines with weather")
    we.add_argument("sessions")
    we.add_argument("weather")
    we.add_argument("output")
    we.add_argument("--quarantine", required=True)

    lw = sub.add_parser("logs-to-weather", help="logs to sessions to enriched sessions")
    lw.add_argument("logs")
    lw.add_argument("weather")
    lw.add_argument("sessions_out")
    lw.add_argument("enriched_out")
    lw.add_argument("quarantine")
    thresholds(lw)

    ss = sub.add_parser("sessions-stream", help="sessionize log files as they land")
    ss.add_argument("logs")
    ss.add_argument("store")
    ss.add_argument("checkpoint")
    ss.add_argument("--files-per-batch", type=int, default=1000)
    ss.add_argument("--once", action="store_true", help="process what is there, then stop")

    rs = sub.add_parser("rejects-stream", help="quarantine bad log lines as files land")
    rs.add_argument("logs")
    rs.add_argument("output")
    rs.add_argument("checkpoint")
    rs.add_argument("--once", action="store_true")

    ls = sub.add_parser("load-stream", help="energy per city and hour as log files land")
    ls.add_argument("logs")
    ls.add_argument("store")
    ls.add_argument("checkpoint")
    ls.add_argument("--once", action="store_true")

    ws = sub.add_parser("weather-stream", help="enrich session lines as they land")
    ws.add_argument("sessions")
    ws.add_argument("weather")
    ws.add_argument("store")
    ws.add_argument("checkpoint")
    ws.add_argument("--once", action="store_true")

    for name, text, places in (("large-log", "one log file of any size to sessions", ["log", "output", "quarantine"]),
                               ("readings", "log folder to a typed readings table by day", ["logs", "output", "quarantine"]),
                               ("energy", "log folder to energy per device and day", ["logs", "output", "quarantine"]),
                               ("on-periods", "log folder to power-on periods across files", ["logs", "output", "quarantine"]),
                               ("room-response", "log folder to degrees per hour of each device", ["logs", "output", "quarantine"]),
                               ("outdoor-temperature", "outdoor temperature over each earlier session", ["sessions", "weather", "output", "quarantine"]),
                               ("history", "log folder and earlier sessions to one history", ["logs", "sessions", "output", "quarantine"])):
        job = sub.add_parser(name, help=text)
        for place in places:
            job.add_argument(place)

    args = parser.parse_args(argv)
    spark = build_session(f"powertrail-{args.job}")
    if args.job == "sessions-v1":
        jobs.run_sessions_v1(spark, args.logs, args.quarantine, args.output, args.min_readings,
                             args.min_sessions)
    elif args.job == "sessions-v2":
        jobs.run_sessions_v2(spark, args.logs, args.output, args.quarantine, args.min_readings,
                             args.min_sessions)
    elif args.job == "weather":
        jobs.run_weather_enrichment(spark, args.sessions, args.weather, args.output, args.quarantine)
    elif args.job == "logs-to-weather":
        jobs.run_logs_to_weather(spark, args.logs, args.weather, args.sessions_out,
                                 args.enriched_out, args.quarantine, args.min_readings,
                                 args.min_sessions)
    elif args.job == "large-log":
        jobs.run_large_log(spark, args.log, args.output, args.quarantine)
    elif args.job == "readings":
        jobs.run_readings_table(spark, args.logs, args.output, args.quarantine)
    elif args.job == "energy":
        jobs.run_device_energy(spark, args.logs, args.output, args.quarantine)
    elif args.job == "on-periods":
        jobs.run_on_periods(spark, args.logs, args.output, args.quarantine)
    elif args.job == "room-response":
        jobs.run_room_response(spark, args.logs, args.output, args.quarantine)
    elif args.job == "outdoor-temperature":
        jobs.run_outdoor_temperature(spark, args.sessions, args.weather, args.output, args.quarantine)
    elif args.job == "history":
        jobs.run_session_history(spark, args.logs, args.sessions, args.output, args.quarantine)
    elif args.job == "sessions-stream":
        source = streams.log_file_stream(spark, args.logs, args.files_per_batch)
        streams.start_sessions_stream(source, args.store, args.checkpoint,
                                      trigger_once=args.once).awaitTermination()
    elif args.job == "load-stream":
        both = [streams.start_load_stream(streams.log_file_stream(spark, args.logs), args.store, f"{args.checkpoint}/load", trigger_once=args.once),
                streams.start_rejects_stream(streams.log_file_stream(spark, args.logs), f"{args.store}/rejects", f"{args.checkpoint}/rejects",
                                             trigger_once=args.once)]
        if not args.once:
            spark.streams.awaitAnyTermination()  # one that fails ends the job
        for query in both:
            query.awaitTermination()
    elif args.job == "rejects-stream":
        source = streams.log_file_stream(spark, args.logs)
        streams.start_rejects_stream(source, args.output, args.checkpoint,
                                     trigger_once=args.once).awaitTermination()
    else:
        lines = (spark.readStream.format("text").option("lineSep", "\n").load(args.sessions)
                 .withColumnRenamed("value", "line"))
        obs = W.observations(text_lines(spark, args.weather), keep_line=True)
        streams.start_enrichment_stream(lines, obs, args.store, args.checkpoint,
                                        trigger_once=args.once).awaitTermination()


if __name__ == "__main__":
    main()
