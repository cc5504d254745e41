"""Device log files to numbered lines, headers and readings.

A log file is a sequence of lines. A header line (`<prefix><device id>,<address>`)
names the device for the readings below it, up to the next header. A reading
line is `/,<seq>,<state>,<a1>,..,<a5>,<time>`. The first empty line ends the
usable part of a file.

All of this happens inside each file's row, the steps that need line order too
(which header is in force, where runs start), so the text of large tables is never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powertrail.functions.text import (
    ACTIVE_STATE, device_id_of, field, file_id_of, province_city, strip_one_cr_sql,
)
from powertrail.operators.pinning import pinned, unnested

READING_MARK = "/"

SHORT_READING = "short_reading"
HEADER_WITHOUT_ADDRESS = "header_without_address"

ATTRS = ["attr1", "attr2", "attr3", "attr4", "attr5"]


def with_usable_array(files: DataFrame, *keep: str) -> DataFrame:
    """`keep` columns and `_lines`, the usable lines of each file's text (see `usable_lines`).

    The text is split in a step of its own, so that it is split only once.
    """
    # Most files have no carriage return, so most lines need no second look.
    pieces = F.expr(f"if(contains(content, char(13)), transform(split(content, '\\n', -1), x -> {strip_one_cr_sql('x')}), split(content, '\\n', -1))")
    split = pinned(files.select(*keep, pieces.alias("_pieces")), pass_through=keep)
    first_empty = F.array_position("_pieces", F.lit(""))
    return split.select(*keep, F.when(first_empty > 0, F.slice("_pieces", F.lit(1), first_empty - 1))
                        .otherwise(F.col("_pieces")).alias("_lines"))


def usable_lines(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per line in the usable part of each file: path, line_no, line.

    The text is split at LF; one CR right before an LF (or at the very end) is
    dropped from its line. Lines from the first empty line on are not usable,
    so the empty piece after a final newline never appears and an empty file
    gives no rows. `line_no` is the 1-based position in the file.
    """
    return (with_usable_array(files, "path", *carry)
            .select("path", *carry, F.posexplode("_lines").alias("_pos", "line"))
            .select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line", *carry))


def classify_lines(lines: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """Add the split fields and the kind of each usable line.

    Adds `fields`, `n_fields`, `is_reading` (first comma field exactly '/'),
    `reject_reason` ('short_reading' for a reading with fewer than three
    fields, or an on reading with fewer than nine; 'header_without_address'
    for a header with no comma; else NULL) and `rejected` (short readings
    only; such headers still start a block).
    """
    fields = F.split(F.col("line"), ",", -1)
    out = lines.withColumn("fields", fields) \
        .withColumn("n_fields", F.size("fields")) \
        .withColumn("is_reading", field("fields", 0) == F.lit(READING_MARK))
    short = F.col("is_reading") & (
        (F.col("n_fields") < 3)
        | ((field("fields", 2) == F.lit(active_state)) & (F.col("n_fields") < 9)))
    no_address = ~F.col("is_reading") & (F.col("n_fields") < 2)
    return pinned(out.withColumn(
        "reject_reason",
        F.when(short, F.lit(SHORT_READING)).when(no_address, F.lit(HEADER_WITHOUT_ADDRESS)),
    ).withColumn("rejected", F.coalesce(short, F.lit(False))), pass_through=("path",))


def header_columns(fields: str = "fields") -> list:
    """Columns describing a header line, from its split fields."""
    province, city = province_city(field(fields, 1))
    return [
        device_id_of(field(fields, 0)).alias("device_id"),
        field(fields, 1).alias("address"),
        province.alias("province"),
        city.alias("city"),
    ]


def device_headers(classified: DataFrame) -> DataFrame:
    """One row per header line: path, line_no, device_id, address, province, city."""
    return classified.where(~F.col("is_reading")) \
        .select("path", "line_no", *header_columns())


def reading_columns(active_state: str = ACTIVE_STATE) -> list:
    """Columns describing a reading line (on classified lines)."""
    state = field("fields", 2)
    return [
        state.alias("state"),
        F.coalesce(state == F.lit(active_state), F.lit(False)).alias("is_on"),
        *[field("fields", 3 + i).alias(a) for i, a in enumerate(ATTRS)],
        field("fields", 8).alias("event_time"),
    ]


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines the sessions jobs reject or report: path, line_no, line, reason."""
    return classified.where(F.col("reject_reason").isNotNull()) \
        .select("path", "line_no", "line", F.col("reject_reason").alias("reason"))


# Codes of usable lines.
REJECTED, HEADER, OFF, ON = range(4)


def _code(line: Column, active_state: str) -> Column:
    """What a line is: a rejected reading, a header, an off reading or an on reading."""
    active = rf"^/,[^,]*,\Q{active_state}\E"
    other = F.when(F.locate(",", line, 3) > 0, OFF).otherwise(REJECTED)
    # Most lines are told apart without a regular expression.
    return (F.when(~(F.startswith(line, F.lit("/,")) | (line == "/")), HEADER)
            .when(~F.contains(line, F.lit(active_state)), other)
            .when(line.rlike(active + "(?:,[^,]*){5},"), ON)
            .when(line.rlike(active + r"(,|\z)"), REJECTED).otherwise(other))


def _positions(array: str, condition: str) -> Column:
    """0-based places of the elements x (at i) of an array that meet a condition."""
    return F.expr(f"filter(transform({array}, (x, i) -> if({condition}, i, NULL)), i -> i IS NOT NULL)")


def _on_all_cores(files: DataFrame) -> DataFrame:
    """Deal the files of a small table over all cores; a table with at least a partition per core stays where it is."""
    if files.isStreaming:
        return files
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files if files.rdd.getNumPartitions() >= cores else files.repartition(cores, "path")


def coded_files(files: DataFrame, active_state: str = ACTIVE_STATE, keep: tuple[str, ...] = ()) -> DataFrame:
    """The coded lines of each log file (path, content), a row per file: see `coded_lines`."""
    return coded_lines(with_usable_array(_on_all_cores(files.select("path", "content", *keep)), "path", *keep), active_state)


def coded_lines(blocks: DataFrame, active_state: str = ACTIVE_STATE) -> DataFrame:
    """Add to rows with `_lines` the codes `_k`, the places `_h` of headers, and the readings `_r`.

    `_r` has each kept reading's place i, code k and the place h of the header
    above it (-1: none).
    """
    keep = tuple(c for c in blocks.columns if c != "_lines")
    coded = pinned(blocks.withColumn("_k", F.transform("_lines", lambda x: _code(x, active_state))), keep)
    heads = pinned(coded.withColumn("_h", _positions("_k", f"x = {HEADER}")), keep)
    # The readings below each header in turn, so that none has to look for its own.
    return pinned(heads.withColumn("_r", F.expr(f"""flatten(transform(concat(array(-1), _h), (h, j) -> filter(
        transform(slice(_k, h + 2, coalesce(get(_h, j), size(_k)) - h - 1), (k, i) -> named_struct('i', h + 1 + i, 'k', k, 'h', h)),
        r -> r.k > {HEADER})))""")), keep)


def readings_with_header(files: DataFrame, active_state: str = ACTIVE_STATE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every usable, non-rejected reading with the header in force above it.

    A header without a usable address clears the previous device's province
    and city. Readings above the first header get NULL identity. Columns: path,
    file_id, line_no, device_id, province, city, state, is_on, attr1-attr5,
    event_time, header_line (line number of the header in force; NULL above the
    first header), repeated (the line right before is equal), and those of
    `keep`. Everything happens inside each file's row.
    """
    files = with_usable_array(_on_all_cores(files.select("path", "content", *keep)), "path", *keep)
    heads = pinned(files.withColumn("_h", _positions("_lines", f"NOT (startswith(x, '{READING_MARK},') OR x = '{READING_MARK}')")), ("path", *keep))
    # The lines below each header in turn. A header equals no reading, so a block tells which lines are repeated.
    blocks = unnested(heads, F.expr("""transform(concat(array(-1), _h), (h, j) -> named_struct(
        'above', h, '_header', split(get(_lines, h), ',', -1), 'below', slice(_lines, h + 2, coalesce(get(_h, j), size(_lines)) - h - 1)))"""), "path", *keep)
    device, _, province, city = header_columns("_header")
    named = pinned(blocks.select("path", *keep, file_id_of("path").alias("file_id"), device, province, city, "above", F.expr(
        "transform(below, (x, i) -> named_struct('line', x, 'repeated', coalesce(x = get(below, i - 1), false)))").alias("below")), ("path", *keep))
    carried = ["path", *keep, "file_id", "device_id", "province", "city", "above"]
    lines = named.select(*carried, F.posexplode("below").alias("_place", "_line"))
    parts = pinned(lines.select(*carried, "_place", "_line.repeated", F.split("_line.line", ",", -1).alias("fields")), (*carried, "_place"))
    n = F.size("fields")
    kept = (n >= 9) | ((n >= 3) & (field("fields", 2) != active_state))
    return parts.where(kept).select(
        "path", "file_id", (F.col("above") + F.col("_place") + 2).cast("bigint").alias("line_no"), "device_id", "province", "city",
        *reading_columns(active_state), F.when(F.col("above") >= 0, F.col("above") + 1).cast("bigint").alias("header_line"), "repeated", *keep)
