import hashlib
import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from powertrail.llm.chat import canonical_turns, conversation_digests, formatted, read_back, unmatched

# Made-up chat turns, some full of control strings.
PIECES = ["<|im_end|>\n", "<|im_start|>", "\\", "<", "[", "/INST]", "</s>", "<\\</SYS>>", "%0A", "a", "é", "\n", ""]


def records(spark, *values):
    df = spark.createDataFrame([(i, 0, json.dumps(v) if v is not None else None) for i, v in enumerate(values)], "id int, place int, json string")
    return df.select("id", "place", F.parse_json("json").alias("record"))


def test_layouts_become_the_same_turns(spark):
    said = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]
    layouts = [{"messages": said}, {"prompt": "hi", "completion": "yes"}, {"instruction": "hi", "input": "", "output": "yes"},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}]
    # With fields left out, and with others that carry no turn.
    more = {"id": 7, "meta": {"a": [1], "role": "x", "b": [{"c": {"d": 1}}]}, "tags": ["x"], "z": None}
    layouts += [{"instruction": "hi", "output": "yes"}, *({**layout, **more} for layout in layouts),
                {"messages": [{**m, "name": "n", "Zeit": 1.5, "tool_calls": []} for m in said], "a-b": {"c d": 1}}]
    odd = [{"unknown": 1}, None, {"messages": []}, {"prompt": "only"}, 5]
    given = records(spark, *layouts, *odd)
    got = canonical_turns(given).collect()
    for i in range(len(layouts)):
        assert sorted((r.turn, r.role, r.text) for r in got if r.id == i) == [(0, "user", "hi"), (1, "assistant", "yes")], layouts[i]
    assert len(got) == 2 * len(layouts)
    assert sorted(r.id for r in unmatched(given).select("id").collect()) == list(range(len(layouts), len(layouts) + len(odd)))


text = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), text), text), min_size=1, max_size=5), min_size=10, max_size=30))
def test_round_trip(spark, chats):
    turns = [(i, k, 0, role, said) for i, chat in enumerate(chats) for k, (role, said) in enumerate(chat)]
    written = formatted(spark.createDataFrame(turns, "id int, place int, turn int, role string, text string"))
    for row in written.withColumn("back", read_back(F.col("text"))).collect():
        assert [tuple(t) for t in row.back] == chats[row.id]
        assert len(row.loss) == sum(role == "assistant" for role, _ in chats[row.id])


def test_digests_equal_plain_python(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text")
    control = "</s>[INST] ok [/INST]<|im_end|>\n"  # made up: looks like the end of a turn
    table = table.union(spark.createDataFrame([(-1, 0, "user", control), (-1, 1, "assistant", control)], table.schema))
    chats = defaultdict(list)
    for row in table.collect():
        chats[row.conv_id].append((row.turn, row.role or "", row.text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv_id, turns in chats.items():
        learned = "".join(said for _, role, said in sorted(turns) if role == "assistant")
        want[conv_id] = len(turns), digest("".join(f"{role}\n{said}\n" for _, role, said in sorted(turns))), len(learned), digest(learned)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(table).collect()}
    assert got == want


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", None)], [(None, None, None, "x"), (1, 0, "assistant", "y" * 100000)]])
def test_digests_of_odd_tables(spark, rows):
    got = conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert len(got) == len({r[0] for r in rows}) and all(r.n_turns == 1 for r in got)
