"""Chat records of several layouts, and the way back from the marked text. All chats are made up."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import chat_format
from marketlake.llm.chat_format import conversation_texts, read_turns, to_turns, write_turns
from marketlake.llm.digests import running_digests


def test_mixed_layouts_become_turns(spark, tmp_path):
    lines = [
        '{"id": 1, "messages": [{"role": "user", "content": "a"}, {"role": "tool", "content": null}]}',
        '{"id": 2, "conversations": [{"from": "human", "value": "b"}, {"from": "gpt", "value": "c"}], "source": "x"}',
        '{"id": 3, "instruction": "d", "input": "e", "output": "f"}',
        '{"id": 4, "instruction": "d", "output": "f"}',
        '{"id": 5, "prompt": "g", "completion": "h"}',
        '{"id": 6, "prompt": "g", "response": ""}',
        '{"id": 7, "question": "i"}',
    ]
    (tmp_path / "chats.json").write_text("\n".join(lines))
    found = to_turns(spark.read.json(str(tmp_path / "chats.json"))).collect()
    assert {r.id: r.turns and [tuple(t) for t in r.turns] for r in found} == {
        1: [("user", "a"), ("tool", "")],
        2: [("user", "b"), ("assistant", "c")],
        3: [("user", "d\n\ne"), ("assistant", "f")],
        4: [("user", "d"), ("assistant", "f")],
        5: [("user", "g"), ("assistant", "h")],
        6: [("user", "g"), ("assistant", "")],
        7: None,
    }


def test_rows_of_turns_with_nulls(spark):
    rows = spark.createDataFrame([(1, None, "x"), (1, "user", None), (1, None, None)], "conv_id int, role string, text string")
    assert [[tuple(t) for t in r.turns] for r in to_turns(rows).collect()] == [[("", "x")], [("user", "")], [("", "")]]


def _back(turns):
    """Marked, joined and read again."""
    texts = conversation_texts(write_turns(turns), "id", ["at"])
    return texts, {(r.id, r.part): ([tuple(t) for t in r.turns], r.losses) for r in read_turns(texts).collect()}


marks = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "<", "[", "s>", "/s>", "a", "\n", "é😀"]
texts = st.lists(st.sampled_from(marks), max_size=6).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), texts), texts), min_size=30, max_size=60))
def test_round_trip(spark, data):
    rows = [(i % 3, i, role, text) for i, (role, text) in enumerate(data)]
    texts, found = _back(spark.createDataFrame(rows, "id int, at int, role string, text string"))
    for number in range(3):
        own = [(r, t) for i, _, r, t in rows if i == number]
        assert found[number, 0] == (own, [t for r, t in own if r == "assistant"])


def test_long_conversations_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART", 100)
    rows = [(7, i, "assistant" if i % 2 else "user", str(i) * 20) for i in range(12)] + [(8, 0, "user", "x" * 500), (None, 0, None, None)]
    texts, found = _back(spark.createDataFrame(rows, "id int, at int, role string, text string"))
    parts = [found[7, p] for p in range(sum(1 for i, _ in found if i == 7))]
    assert len(parts) > 2 and [t for turns, _ in parts for t in turns] == [(r, t) for i, _, r, t in rows if i == 7]
    assert found[8, 0] == ([("user", "x" * 500)], []) and found[None, 0] == ([("", "")], [])
    lengths = running_digests(texts, "id", ["text"], ["part"]).collect()
    whole = {r.id: r.text_sha256 for r in lengths}
    joined = "".join(r.text for r in texts.where("id = 7").orderBy("part").collect())
    assert whole[7] == hashlib.sha256(joined.encode()).hexdigest() and len(lengths) == 3
    assert {r.id: r.part for r in lengths}[7] == sum(range(len(parts)))


def test_no_turns(spark):
    none = spark.createDataFrame([], "id int, at int, role string, text string")
    assert _back(none)[1] == {}
    assert running_digests(none.withColumn("text", F.lit("x")), "id", ["text"]).count() == 0
