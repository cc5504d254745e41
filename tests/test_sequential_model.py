"""The array formulation of runs against a line-by-line model of the rules.

Random log files are generated for the test: device ids, places, attributes
and times are made up, and so are the deliberately broken lines (short
readings, headers without an address, state variants, blank lines, CRLF).
"""

import datetime
import random
from collections import Counter

import pytest

from powertrail.operators.logs import usable_lines
from powertrail.operators.runs import (
    RUN_V1_COLUMNS, RUN_V2_COLUMNS, all_runs_v2, line_blocks, parsed_blocks, parsed_runs, rejected_lines,
    rejects_of_blocks, runs_of_blocks, runs_v1, runs_v2,
)

T0 = datetime.datetime(2016, 1, 1)
LONG_PREFIXES = ("黑龙", "内蒙")


def split_address(address):
    if address is None or address in ("", "None"):
        return None, None
    width = 3 if address[2:4] in LONG_PREFIXES else 2
    return address[2:2 + width] or None, address[2 + width:] or None


def usable(content):
    out = []
    for piece in content.split("\n"):
        if piece.endswith("\r"):
            piece = piece[:-1]
        if piece == "":
            break
        out.append(piece)
    return out


def model(path, content):
    """Emitted runs under both rule sets, following the rules line by line."""
    file_id = path.split(".")[0].split("/")[-1]
    header = (None, None, None)
    v2, v1 = [], []
    run_no = 0
    ongoing = pending = None          # second rules
    run1 = None                       # first rules
    prev_on = False                   # previous kept line was an on reading
    for line in usable(content):
        f = line.split(",")
        if f[0] != "/":
            address = f[1] if len(f) > 1 else None
            header = (f[0][3:], *split_address(address))
            if ongoing:
                pending, ongoing = ongoing, None
            prev_on = False
            continue
        if len(f) < 3 or (f[2] == "poweron" and len(f) < 9):
            continue
        f = f + [None] * (9 - len(f))
        if f[2] == "poweron":
            if prev_on and ongoing:
                ongoing["n"] += 1
                ongoing["end"] = f[8]
            else:
                pending = None
                run_no += 1
                ongoing = {"first": (header, f[3:8], f[8]), "end": f[8], "n": 1, "no": run_no}
            if run1:
                run1["n"] += 1
                run1["end"] = f[8]
            else:
                run1 = {"first": (header, f[3:8], f[8]), "end": f[8], "n": 1}
            prev_on = True
        else:
            done = ongoing or pending
            if done:
                (d, p, c), attrs, start = done["first"]
                v2.append((d, f"{file_id}-{done['no']}", done["n"], start, done["end"], *attrs, p, c))
            ongoing = pending = None
            if run1:
                (d, p, c), attrs, start = run1["first"]
                v1.append((d, p, c, *attrs, start, run1["end"], run1["n"]))
            run1 = None
            prev_on = False
    return v2, v1


def random_file(rnd):
    lines = []
    for _ in range(rnd.randrange(1, 6)):
        prefix = rnd.choice(["id:", "ID:", "sn:"])
        address = rnd.choice(["中国广东深圳", "中国黑龙江哈尔滨", "中国内蒙古包头", "中国北京", "None", "",
                              "中国广东省深圳市", None])
        dev = rnd.choice(["A1", "B2", "C3", "A1 "])
        lines.append(f"{prefix}{dev}" if address is None else f"{prefix}{dev},{address}")
        for _ in range(rnd.randrange(0, 12)):
            kind = rnd.random()
            t = f"2015-12-0{rnd.randrange(1, 9)} {rnd.randrange(24):02d}:{rnd.randrange(60):02d}"
            attrs = ",".join(rnd.choice("abc") for _ in range(5))
            if kind < 0.5:
                lines.append(f"/,{rnd.randrange(99)},poweron,{attrs},{t}")
            elif kind < 0.75:
                state = rnd.choice(["poweroff", "standby", "PowerOn", "poweron "])
                lines.append(f"/,{rnd.randrange(99)},{state},{attrs},{t}")
            elif kind < 0.85:
                lines.append(f"/,{rnd.randrange(99)},poweroff")
            elif kind < 0.92:
                lines.append(f"/,{rnd.randrange(99)},poweron,a,b")
            elif kind < 0.96:
                lines.append(lines[-1])
            else:
                lines.append("/,1")
    if rnd.random() < 0.2:
        lines.insert(rnd.randrange(len(lines) + 1), "")
    sep = "\r\n" if rnd.random() < 0.3 else "\n"
    return sep.join(lines) + (sep if rnd.random() < 0.7 else "")


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_runs_match_sequential_model(spark, seed):
    rnd = random.Random(seed)
    files = [(f"dev/v{seed}.{i}/{i}.csv" if i % 3 == 0 else f"dev/{i}.csv", random_file(rnd))
             for i in range(40)]
    df = spark.createDataFrame([(p, T0, c) for p, c in files],
                               "path string, modified_at timestamp_ntz, content string")
    marked = parsed_runs(df)
    want_v2, want_v1 = Counter(), Counter()
    for p, c in files:
        v2, v1 = model(p, c)
        want_v2.update(v2)
        want_v1.update(v1)
    assert rows(runs_v2(marked), RUN_V2_COLUMNS) == want_v2
    assert rows(runs_v1(marked), RUN_V1_COLUMNS) == want_v1


def test_runs_do_not_depend_on_partition_count(spark):
    rnd = random.Random(5)
    files = [(f"dev/{i}.csv", T0, random_file(rnd)) for i in range(60)]
    df = spark.createDataFrame(files, "path string, modified_at timestamp_ntz, content string")
    a = rows(runs_v2(parsed_runs(df.repartition(1))), RUN_V2_COLUMNS)
    b = rows(runs_v2(parsed_runs(df.repartition(13))), RUN_V2_COLUMNS)
    assert a == b


@pytest.mark.parametrize("block_lines", [1, 2, 3, 7, 1000])
def test_logs_in_blocks_give_the_runs_of_whole_files(spark, block_lines):
    rnd = random.Random(block_lines)
    files = [(f"dev/{i}.csv", T0, random_file(rnd)) for i in range(40)]
    df = spark.createDataFrame(files, "path string, modified_at timestamp_ntz, content string")
    blocks, whole = parsed_blocks(line_blocks(usable_lines(df), block_lines)), parsed_runs(df)
    assert rows(runs_of_blocks(blocks), all_runs_v2(whole).columns) == rows(all_runs_v2(whole), all_runs_v2(whole).columns)
    columns = ["path", "line_no", "line", "reason"]
    assert rows(rejects_of_blocks(blocks), columns) == rows(rejected_lines(whole), columns)
