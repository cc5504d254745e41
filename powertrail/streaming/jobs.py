"""Streaming versions of the jobs: log files and session lines as they land.

Design:
* Each micro-batch holds whole files, so every per-file step (lines, runs,
  rejects) is computed inside `foreachBatch` with the batch jobs' own code.
* Every write of batch N goes to a `batch_id=N` partition with dynamic
  partition overwrite, so a batch replayed after a restart replaces its own
  output instead of adding to it. Progress lives in the query's checkpoint
  folder; a restart resumes after the last committed batch.
* Results that depend on all files so far (which devices are active) are kept
  incrementally: per-device tallies of growing spans of batches, and a
  sessions table to which each session is added once, in the batch
  where its device has become active.

Stores (all under one `store` folder): `runs/`, `quarantine/`, `waiting/`,
`tally/`, `sessions/`, `enriched/`, `file_runs/`, `file_versions/`, `load/`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from powertrail.operators import logs as L
from powertrail.operators import session_rows as SR
from powertrail.operators.filters import MIN_READINGS, MIN_SESSIONS, broadcast_if_small
from powertrail.operators.runs import RUN_V2_COLUMNS, parsed_runs, rejected_lines, runs_v2
from powertrail.operators.staging import stable
from powertrail.plans.logs import runs_v2_of
from powertrail.plans.readings import hourly_load_of, readings_of_distinct
from powertrail.plans.weather import ENRICHED_COLUMNS, enrich_of

LOG_FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"
SESSION_LINE_SCHEMA = "line string"


def _store(store: str, name: str) -> str:
    return f"{store.rstrip('/')}/{name}"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition batch_id=N of a Parquet store with `df`."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A store's rows with the given columns; empty before its first batch."""
    return _read_paths(spark.read, [path], f"{schema}, batch_id bigint")


def _read_paths(reader: DataFrameReader, paths: list[str], schema: str) -> DataFrame:
    """The Parquet rows under `paths`, or none if a path does not exist; any other fault is an error."""
    try:
        return reader.schema(schema).parquet(*paths)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return SparkSession.active().createDataFrame([], schema)


RUN_STORE_SCHEMA = ("path string, run_no bigint, device_id string, session_id string, "
                    "n_readings bigint, start_time string, end_time string, attr1 string, "
                    "attr2 string, attr3 string, attr4 string, attr5 string, province string, "
                    "city string")
QUARANTINE_SCHEMA = "path string, line_no bigint, line string, reason string"
TALLY_SCHEMA = "device_id string, n_long_runs bigint"


# --------------------------------------------------------------------------
# Sources


def log_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw log files landing in `folder` or below it, read whole with path and arrival time."""
    base = folder.rstrip("/")
    prefix = base.split("://", 1)[-1].rstrip("/") + "/"
    return (spark.readStream.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch).load(base)
            .select(F.substring_index(F.col("_metadata.file_path"), prefix, -1).alias("path"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                    F.col("value").alias("content")))


def parquet_table_stream(spark: SparkSession, folder: str, schema: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Rows of Parquet files landing in `folder` (oldest files first)."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


# --------------------------------------------------------------------------
# Sessions of active devices, kept current as files land


def _tally_parts(batch_id: int) -> list[int]:
    """The batches whose tally folders together cover batches 0 to `batch_id`.

    The folder of batch b sums the last k batches up to b, where k is the
    largest power of two that divides b + 1. So a total needs few folders, and
    a batch's counts are written again only as often as the number of batches
    doubles.
    """
    parts, n = [], batch_id + 1
    while n:
        parts.append(n - 1)
        n &= n - 1
    return parts


def _read_tally(spark: SparkSession, store: str, parts: list[int]) -> DataFrame:
    """Long runs per device in the given tally folders, one row per device and folder."""
    return _read_parts(spark, _store(store, "tally"), [f"batch_id={b}" for b in parts], TALLY_SCHEMA).drop("batch_id")


def _summed(tally: DataFrame) -> DataFrame:
    return tally.groupBy("device_id").agg(F.sum("n_long_runs").cast("bigint").alias("n_long_runs"))


def start_sessions_stream(files: DataFrame, store: str, checkpoint: str,
                          min_readings: int = MIN_READINGS, min_sessions: int = MIN_SESSIONS,
                          trigger_once: bool = False) -> StreamingQuery:
    """Sessionize each batch of files and keep the sessions table current.

    Per batch N, written under `batch_id=N` of each store:
    * `runs/`: the emitted runs of the batch's files; `quarantine/`: their
      rejected or reported lines, from the same parse;
    * `tally/`: long runs (of at least `min_readings` readings) per device in
      this batch and some before it (see `_tally_parts`);
    * `sessions/`: the long runs of devices that are active by now, plus the
      waiting runs of devices that became active in this batch;
    * `waiting/`: the long runs of devices that are not active yet. A device
      leaves fewer than `min_sessions` rows there, however long the stream runs.
    So every session is written exactly once, in the batch where it first
    qualifies, and the sessions table is the union of all its partitions.
    """
    paths = {n: _store(store, n) for n in ("runs", "quarantine", "waiting", "tally", "sessions")}

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parsed_runs(batch.select("path", "content")).select("path", "runs", "rejects").persist()
        try:
            _write_batch(runs_v2(parsed), paths["runs"], batch_id)
            _write_batch(rejected_lines(parsed), paths["quarantine"], batch_id)
        finally:
            parsed.unpersist()

        runs = _read_parts(spark, paths["runs"], [f"batch_id={batch_id}"], RUN_STORE_SCHEMA).drop("batch_id")
        long_new = runs.where(F.col("n_readings") >= F.lit(min_readings))
        counts = runs.groupBy("device_id").agg(
            F.count_if(F.col("n_readings") >= F.lit(min_readings)).alias("n_long_runs"))
        earlier = _tally_parts(batch_id - 1)
        merged = [b for b in earlier if b not in _tally_parts(batch_id)]
        # Written as a folder of its own, which exists even if the batch has no runs.
        _summed(_read_tally(spark, store, merged).unionByName(counts)) \
            .write.mode("overwrite").parquet(f"{paths['tally']}/batch_id={batch_id}")

        was, new = F.sum("was"), F.sum("new")
        active = (_read_tally(spark, store, earlier).select("device_id", F.col("n_long_runs").alias("was"), F.lit(0).alias("new"))
                  .unionByName(counts.select("device_id", F.lit(0).cast("bigint").alias("was"), F.col("n_long_runs").alias("new")))
                  .groupBy(F.col("device_id").alias("_a")).agg(was.alias("was"), new.alias("new"))
                  .where(F.col("new") > 0).where(F.col("was") + F.col("new") >= F.lit(min_sessions))
                  .select("_a", (F.col("was") < F.lit(min_sessions)).alias("_newly"))).persist()
        try:
            waiting = _read_store(spark, paths["waiting"], RUN_STORE_SCHEMA) \
                .where(F.col("batch_id") < batch_id).select(*long_new.columns)
            of_active = long_new.join(active, long_new.device_id.eqNullSafe(active._a), "left_semi")
            newly = active.where("_newly")
            woken = waiting.join(newly, waiting.device_id.eqNullSafe(newly._a), "left_semi")
            _write_batch(of_active.unionByName(woken), paths["sessions"], batch_id)
            _write_batch(long_new.join(active, long_new.device_id.eqNullSafe(active._a), "left_anti"),
                         paths["waiting"], batch_id)
        finally:
            active.unpersist()

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_parts(spark: SparkSession, base: str, parts: list[str], schema: str) -> DataFrame:
    """Rows of the given partition folders of a store (empty when none exist).

    `schema` lists the data columns and any partition columns besides
    `batch_id`, which is always added.
    """
    full = f"{schema}, batch_id bigint"
    if not parts:
        return spark.createDataFrame([], full)
    return _read_paths(spark.read.option("basePath", base), [f"{base}/{p}" for p in parts], full)


def current_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The filtered sessions over every file processed so far (a plain scan)."""
    return _read_store(spark, _store(store, "sessions"), RUN_STORE_SCHEMA).select(*RUN_V2_COLUMNS)


def current_device_tally(spark: SparkSession, store: str,
                         min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Per device with an emitted run: long runs so far and the active flag."""
    last = _read_store(spark, _store(store, "tally"), TALLY_SCHEMA).agg(F.max("batch_id")).first()[0]
    return _summed(_read_tally(spark, store, [] if last is None else _tally_parts(last))).select(
        "device_id", "n_long_runs", (F.col("n_long_runs") >= F.lit(min_sessions)).alias("active"))


def start_activity_stream(files: DataFrame, store: str, checkpoint: str, min_readings: int = MIN_READINGS,
                          trigger_once: bool = False) -> StreamingQuery:
    """Keep each device's number of long runs current as log files land.

    The counts live in Spark's state store, so a batch reads no earlier output
    and writes only the devices that it changed, under `activity/batch_id=N`.
    """
    counts = runs_v2(parsed_runs(files)).groupBy("device_id").agg(F.count_if(F.col("n_readings") >= min_readings).alias("n_long_runs"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda changed, batch_id: _write_batch(changed, _store(store, "activity"), batch_id)))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_activity(spark: SparkSession, store: str, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Per device with an emitted run, as the activity stream last counted it: long runs so far and the active flag."""
    counts = _read_store(spark, _store(store, "activity"), TALLY_SCHEMA).groupBy("device_id").agg(F.max_by("n_long_runs", "batch_id").alias("n_long_runs"))
    return counts.withColumn("active", F.col("n_long_runs") >= min_sessions)


LOAD_SCHEMA = "device_id string, city string, hour timestamp_ntz, minutes bigint, kwh double"


def start_load_stream(files: DataFrame, store: str, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Keep the energy per city and hour current as log files land, however late they come.

    A file that is delivered again, in whatever batch, counts once: Spark's
    state store holds a digest of every content so far. No interval reaches
    beyond its file, so a batch only adds its own files' energy, per device and
    hour, under `load/batch_id=N`. Run the rejects stream beside it to see the
    lines that can't be used.
    """
    # The state store deals files out by their content, so that is what keeps the readings of a file together.
    content = ("digest", "size")
    first = files.withColumns({"digest": F.sha2("content", 256), "size": F.octet_length("content")}).dropDuplicates(content)
    writer = (first.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: _write_batch(hourly_load_of(readings_of_distinct(batch, content), file=content), _store(store, "load"), batch_id)))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_city_load(spark: SparkSession, store: str) -> DataFrame:
    """The load curve so far, per city and hour: city, hour, minutes, kwh, n_devices."""
    return _read_store(spark, _store(store, "load"), LOAD_SCHEMA).groupBy("city", "hour").agg(
        F.sum("minutes").alias("minutes"), F.sum("kwh").alias("kwh"), F.count_distinct("device_id").alias("n_devices"))


def current_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read_store(spark, _store(store, "quarantine"), QUARANTINE_SCHEMA).drop("batch_id")


# --------------------------------------------------------------------------
# Rejected log lines, as a plain stateless stream into a file sink


def start_rejects_stream(files: DataFrame, output: str, checkpoint: str,
                         trigger_once: bool = False) -> StreamingQuery:
    """Append every rejected or reported log line to a Parquet table.

    Splitting and classifying lines needs no state, so this is an ordinary
    streaming query; the file sink's commit log gives exactly-once output
    across restarts.
    """
    rejects = L.quarantined_lines(L.classify_lines(L.usable_lines(files.select("path", "content"))))
    writer = (rejects.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --------------------------------------------------------------------------
# Weather enrichment of session lines as they arrive


def start_enrichment_stream(session_lines: DataFrame, observations: DataFrame, store: str,
                            checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
    """Enrich each batch of session lines against a static observation table.

    The observations are read once, when the stream starts (checkpointed to
    the shared folder, or persisted when none is configured), and every batch
    matches against that copy. Valid rows go to `enriched/`, invalid lines to
    `quarantine/`.
    """
    out_path, q_path = _store(store, "enriched"), _store(store, "quarantine")
    observations = stable(observations)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = SR.session_rows(batch)
        _write_batch(enrich_of(rows, observations), out_path, batch_id)
        _write_batch(SR.session_row_quarantine(batch), q_path, batch_id)

    writer = session_lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_enriched(spark: SparkSession, store: str) -> DataFrame:
    schema = ", ".join(f"{c} {'bigint' if c == 'n_readings' else 'string'}" for c in ENRICHED_COLUMNS)
    return _read_store(spark, _store(store, "enriched"), schema).select(*ENRICHED_COLUMNS)


# --------------------------------------------------------------------------
# Per-file sessions table with upserts (merge on read)


FILE_RUN_SCHEMA = RUN_STORE_SCHEMA + ", modified_at timestamp_ntz"
FILE_VERSION_SCHEMA = "path string, modified_at timestamp_ntz"


def upsert_file_sessions(files: DataFrame, store: str, batch_id: int) -> None:
    """Merge a batch of log files into the per-file sessions table.

    The batch's runs (of each path's latest content in the batch) and the
    versions of its paths are written under batch_id=N. Reading the table
    keeps, per path, only the rows of its newest version, so a newer delivery
    replaces every earlier row of that path, and re-running a batch rewrites
    the same partition and changes nothing. `compact_file_sessions` drops the
    replaced rows.
    """
    # A row per path, found without reading any content.
    paths = files.groupBy("path").agg(F.max("modified_at").alias("modified_at"), F.count("*").alias("_n")).persist()
    try:
        times = paths.select("path", "modified_at")
        _write_batch(times, _store(store, "file_versions"), batch_id)
        latest = _latest_contents(files, paths.where("_n > 1").select("path"))
        _write_batch(runs_v2_of(latest).join(times, "path").select("path", "run_no", *RUN_V2_COLUMNS, "modified_at"),
                     _store(store, "file_runs"), batch_id)
    finally:
        paths.unpersist()


def _latest_contents(files: DataFrame, repeated: DataFrame) -> DataFrame:
    """Files with only the latest row of each path; `repeated` are the paths with several rows, the only ones whose text is moved."""
    if repeated.isEmpty():
        return files
    repeated = broadcast_if_small(repeated)
    newest_first = Window.partitionBy("path").orderBy(F.desc("modified_at"), F.xxhash64("content"))
    newest = files.join(repeated, "path", "left_semi").withColumn("_n", F.row_number().over(newest_first)).where("_n = 1").drop("_n")
    return files.join(repeated, "path", "left_anti").unionByName(newest)


def _newest_versions(spark: SparkSession, store: str) -> DataFrame:
    """Per path the time and the batch of its newest delivery."""
    version = F.struct("modified_at", "batch_id")
    return (_read_store(spark, _store(store, "file_versions"), FILE_VERSION_SCHEMA)
            .groupBy("path").agg(F.max(version).alias("v")).select("path", "v.*"))


def _newest_file_runs(spark: SparkSession, store: str) -> DataFrame:
    """The runs of each path's newest delivery; batches of which nothing is left are not read."""
    newest = _newest_versions(spark, store)
    batches = [r.batch_id for r in newest.select("batch_id").distinct().collect()]
    return _read_store(spark, _store(store, "file_runs"), FILE_RUN_SCHEMA).where(F.col("batch_id").isin(batches)) \
        .join(newest, ["path", "modified_at", "batch_id"], "left_semi")


def current_file_sessions(spark: SparkSession, store: str) -> DataFrame:
    """The per-file sessions table: rows of each path's newest version."""
    return _newest_file_runs(spark, store).select("path", "run_no", *RUN_V2_COLUMNS)


def compact_file_sessions(spark: SparkSession, store: str, compacted: str) -> None:
    """Copy the per-file sessions table to a new store, without rows that newer deliveries replaced.

    Rows keep their batch numbers, so later batches can go on in the new store.
    The old one is left as it is.
    """
    for name, rows in (("file_runs", _newest_file_runs(spark, store)), ("file_versions", _newest_versions(spark, store))):
        rows.write.partitionBy("batch_id").parquet(_store(compacted, name))
