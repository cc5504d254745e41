"""Power-on runs: consecutive on readings of a log, under two rule sets.

Both rule sets work on a log's usable lines minus rejected readings, in line
order, and emit a run only when an off reading follows it.

* Second rules (the default): a header line splits a run. Runs are numbered
  1, 2, ... per log in line order, dropped runs included, and a run's id is
  `<file id>-<run number>`. A run is emitted when the first line after it that
  is not a header is an off reading; it is dropped when that line is an on
  reading ("replaced after header") or when the usable part ends ("file end").
* First rules: headers do not split runs, so a run can take in readings below
  the next device's header; the run belongs to the device in force at its
  first reading.

A log file is one row, so its runs are found inside that row with array
functions: every line gets a small code, and only the lines at the two ends of
a run are parsed. No text is shuffled and nothing is sorted. A log that is too
large for one row comes as blocks of lines. Each block's runs are found alone;
then only the blocks' summaries (a row each) are put in order, to number the
runs and to join those that cross a border.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from powertrail.functions.text import ACTIVE_STATE, field, file_id_of
from powertrail.operators.logs import (
    ATTRS, HEADER, HEADER_WITHOUT_ADDRESS, ON, REJECTED, SHORT_READING, coded_files, coded_lines, header_columns, reading_columns,
)
from powertrail.operators.pinning import pinned, unnested
from powertrail.operators.staging import stable

REPLACED_AFTER_HEADER = "replaced_after_header"
FILE_END = "file_end"

RUN_V2_COLUMNS = ["device_id", "session_id", "n_readings", "start_time", "end_time",
                  *ATTRS, "province", "city"]
RUN_V1_COLUMNS = ["device_id", "province", "city", *ATTRS, "start_time", "end_time",
                  "n_readings"]

#: Lines in a block of a log that spans many.
BLOCK_LINES = 8192

def _ends(same_run: str) -> str:
    """Pairs of the first and last place of every run in `_r`; neighbours x and y are in one if `same_run`."""
    edge = lambda step: (f"filter(transform(_r, (x, i) -> if(x.k = {ON} AND NOT coalesce(get(_r, i {step}).k = {ON} AND "
                         f"{same_run.format(y=f'get(_r, i {step})')}, false), i, NULL)), i -> i IS NOT NULL)")
    return f"arrays_zip({edge('- 1')}, {edge('+ 1')})"


_SECOND, _FIRST = _ends("{y}.h = x.h"), _ends("true")


def _runs(ends: str) -> Column:
    """A struct per run, with the text of its first and last reading and of the header above it."""
    line = lambda place: f"get(_lines, get(_r, {place}).i)"
    return F.expr(f"""transform({ends}, (p, k) -> named_struct(
        'run_no', k + 1L, 'first', {line('p.`0`')}, 'last', {line('p.`1`')}, 'header', get(_lines, get(_r, p.`0`).h),
        'n_readings', p.`1` - p.`0` + 1L, 'next_is_on', get(_r, p.`1` + 1).k = {ON}))""")


def parsed_runs(files: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """A row per log file (path, content): path, `runs` and `runs_v1` of either rule set, and `rejects`.

    The arrays are read by `runs_v2`, `runs_v1` and `rejected_lines`, so one
    parse of the logs can serve all of them.
    """
    return coded_files(files, active_state).select(
        "path", _runs(_SECOND).alias("runs"), _runs(_FIRST).alias("runs_v1"), _rejects().alias("rejects"))


def _rejects() -> Column:
    """Lines that are rejected or reported, as structs of place, line and reason."""
    places = f"transform(_k, (k, i) -> if(k = {REJECTED} OR (k = {HEADER} AND NOT contains(get(_lines, i), ',')), i, NULL))"
    return F.expr(f"""transform(filter({places}, i -> i IS NOT NULL), i -> named_struct(
        'line_no', i + 1L, 'line', get(_lines, i), 'reason', if(get(_k, i) = {REJECTED}, '{SHORT_READING}', '{HEADER_WITHOUT_ADDRESS}')))""")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines the sessions jobs reject or report: path, line_no, line, reason."""
    return unnested(parsed, F.col("rejects"), "path")


def run_columns(runs: DataFrame) -> DataFrame:
    """Parse the lines of exploded runs; the first reading and its header name the run."""
    parts = lambda c: F.split(c, ",", -1)
    parsed = pinned(runs.withColumns({"_first": parts("first"), "_header": parts("header"), "end_time": field(parts("last"), 8)})
                    .drop("first", "header", "last"), ("path",))
    named = [c.alias(name) for c, name in zip(header_columns("_header"), ("device_id", "address", "province", "city"), strict=True)]
    rest = [c for c in parsed.columns if c not in ("_first", "_header")]
    return parsed.select(*rest, *named, *[field("_first", 3 + i).alias(a) for i, a in enumerate(ATTRS)],
                         field("_first", 8).alias("start_time"))


def _numbered(runs: DataFrame) -> DataFrame:
    """Runs with their session id, whether they are emitted, and if not, why."""
    emitted = F.coalesce(~F.col("next_is_on"), F.lit(False))
    return run_columns(runs).select(
        "path", file_id_of("path").alias("file_id"), "run_no",
        F.concat_ws("-", file_id_of("path"), F.col("run_no").cast("string")).alias("session_id"),
        "device_id", "province", "city", "start_time", "end_time", *ATTRS, "n_readings",
        emitted.alias("emitted"),
        F.when(emitted, F.lit(None).cast("string"))
         .when(F.col("next_is_on"), F.lit(REPLACED_AFTER_HEADER))
         .otherwise(F.lit(FILE_END)).alias("drop_reason"),
    )


def all_runs_v2(parsed: DataFrame) -> DataFrame:
    """Every second-rules run, emitted or not.

    Columns: path, file_id, run_no, session_id, device_id, province, city,
    start_time, end_time, attr1-attr5, n_readings, emitted, drop_reason.
    """
    return _numbered(unnested(parsed, F.col("runs"), "path"))


def runs_v2(parsed: DataFrame) -> DataFrame:
    """Emitted second-rules runs, keeping path and run_no for bookkeeping."""
    closed = unnested(parsed, F.col("runs"), "path").where(~F.col("next_is_on"))
    return _numbered(closed).select("path", "run_no", *RUN_V2_COLUMNS)


def runs_v1(parsed: DataFrame) -> DataFrame:
    """Emitted first-rules runs (headers do not split a run)."""
    closed = unnested(parsed, F.col("runs_v1"), "path").where(~F.col("next_is_on"))
    return run_columns(closed).select(*RUN_V1_COLUMNS)


def on_readings(files: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """Every on reading with its second-rules run: path, file_id, line_no, run_no, is_start, emitted, device_id, attr1-attr5."""
    rows = unnested(coded_files(files, active_state), F.expr(f"""transform({_SECOND}, (p, k) ->
        named_struct('run_no', k + 1L, 'emitted', coalesce(get(_r, p.`1` + 1).k != {ON}, false), 'header', get(_lines, get(_r, p.`0`).h),
                     'readings', transform(slice(_r, p.`0` + 1, p.`1` - p.`0` + 1), r -> named_struct('line_no', r.i + 1L, 'line', get(_lines, r.i)))))"""), "path").select("path", "run_no", "emitted", "header", F.posexplode("readings").alias("place", "reading"))
    parts = pinned(rows.select("path", "run_no", "emitted", "place", "reading.line_no", F.split("header", ",", -1).alias("_header"),
                               F.split("reading.line", ",", -1).alias("fields")), ("path",))
    attributes = [c for c, name in zip(reading_columns(), ["state", "is_on", *ATTRS, "event_time"], strict=True) if name in ATTRS]
    return parts.select("path", file_id_of("path").alias("file_id"), "line_no", "run_no", (F.col("place") == 0).alias("is_start"), "emitted",
                        header_columns("_header")[0], *attributes)


# --------------------------------------------------------------------------
# Logs in blocks


def line_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Numbered lines (path, line_no, line) in blocks: path, block, _lines."""
    block = F.floor((F.col("line_no") - 1) / block_lines).alias("block")
    return (lines.groupBy("path", block).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_x"))
            .select("path", "block", F.col("_x.line").alias("_lines")))


def parsed_blocks(blocks: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """Runs, rejects and a summary of each block of a log (path, block, _lines); `block` orders the blocks of a path.

    The summary tells what neighbouring blocks must know: whether the block
    begins with an on reading (`begins_on`) and ends with one (`ends_on`),
    whether its first reading is on (`first_on`), its last header, and its
    numbers of runs and lines. It is computed once and holds no other text.
    """
    coded = coded_lines(blocks, active_state)
    first, last = "get(_r, 0)", "get(_r, size(_r) - 1)"
    some = "exists(_k, k -> k > 0)"
    return stable(coded.select(
        "path", "block", _runs(_SECOND).alias("runs"), _rejects().alias("rejects"),
        F.expr(f"if({some}, coalesce({first}.k = {ON} AND {first}.h < 0, false), NULL)").alias("begins_on"),
        F.expr(f"if({some}, coalesce({last}.k = {ON} AND {last}.h = coalesce(get(_h, size(_h) - 1), -1), false), NULL)").alias("ends_on"),
        F.expr(f"{first}.k = {ON}").alias("first_on"),
        F.expr("get(_lines, get(_h, size(_h) - 1))").alias("last_header"),
        F.size("_lines").cast("bigint").alias("n_lines")))


def _borders(parsed: DataFrame) -> DataFrame:
    """What each block must know of the others, from a row per block."""
    order = Window.partitionBy("path").orderBy("block")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    near = parsed.select(
        "path", "block", "n_lines", F.size("runs").alias("n_runs"),
        (F.col("begins_on") & F.last("ends_on", ignorenulls=True).over(before)).alias("continues"),
        F.last("last_header", ignorenulls=True).over(before).alias("header_before"),
        F.first("first_on", ignorenulls=True).over(after).alias("on_after"),
        (F.col("ends_on") & F.first("begins_on", ignorenulls=True).over(after)).alias("continued"))
    joined = F.coalesce("continues", F.lit(False)).cast("bigint")
    return near.select(
        F.col("path").alias("_path"), F.col("block").alias("_block"), "n_runs", "header_before", "on_after",
        (joined == 1).alias("continues"), F.coalesce("continued", F.lit(False)).alias("continued"),
        (F.coalesce(F.sum(F.col("n_runs") - joined).over(before), F.lit(0)) - joined).alias("runs_before"),
        F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("lines_before"))


def _with_borders(parsed: DataFrame, column: str) -> DataFrame:
    rows = parsed.select("path", "block", F.inline(column))
    borders = _borders(parsed)
    return rows.join(borders, (F.col("path") == F.col("_path")) & (F.col("block") == F.col("_block")))


def runs_of_blocks(parsed: DataFrame) -> DataFrame:
    """Every second-rules run of logs in blocks, as `all_runs_v2` gives them for whole files."""
    rows = _with_borders(parsed, "runs")
    at_start, at_end = F.col("run_no") == 1, F.col("run_no") == F.col("n_runs")
    found = rows.select(
        "path", "block", (F.col("runs_before") + F.col("run_no")).alias("run_no"), "first", "last",
        F.coalesce("header", "header_before").alias("header"), "n_readings", F.coalesce("next_is_on", "on_after").alias("next_is_on"),
        ((at_start & F.col("continues")) | (at_end & F.col("continued"))).alias("_part"))
    columns = ["path", "run_no", "first", "last", "header", "n_readings", "next_is_on"]
    # Of each block, at most the first and the last run go on in another.
    crossing = found.where("_part").groupBy("path", "run_no").agg(
        F.min_by(F.struct("first", "header"), "block").alias("_from"), F.max_by(F.struct("last", "next_is_on"), "block").alias("_to"),
        F.sum("n_readings").alias("n_readings")).select("path", "run_no", "_from.*", "_to.*", "n_readings")
    return _numbered(found.where("not _part").select(*columns).unionByName(crossing))


def rejects_of_blocks(parsed: DataFrame) -> DataFrame:
    """Rejected and reported lines of logs in blocks, numbered through the whole log: path, line_no, line, reason."""
    return _with_borders(parsed, "rejects").select("path", (F.col("lines_before") + F.col("line_no")).alias("line_no"), "line", "reason")
