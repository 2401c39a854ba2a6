"""Formatted conversations are read back as they were, from every layout. All turns are made up."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripscope.llm import chat

ROWS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, piece STRING, nth INT"


def read_back(records, id_column="conv_id"):
    """Turns and trained text of every conversation, from the formatted texts."""
    done = chat.format_conversations(records, id_column)
    rows = done.select(id_column, chat.read_turns(done.formatted), chat.trained_text(done.formatted, done.loss), "formatted").collect()
    return {row[0]: ([tuple(turn) for turn in row[1]], row[2], row[3]) for row in rows}


LAYOUTS = {
    "rows": ([(1, 1, "assistant", "b"), (1, 0, "user", "a")], "id INT, turn INT, role STRING, text STRING"),
    "instruction": ([(1, "a", None, "b")], "id INT, instruction STRING, input STRING, output STRING"),
    "no input": ([(1, "a", "b")], "id INT, instruction STRING, output STRING"),
    "system": ([(1, None, "a", "b")], "id INT, system STRING, prompt STRING, response STRING"),
    "prompt": ([(1, "a", "b")], "id INT, prompt STRING, response STRING"),
    "messages": ([(1, [("user", "a"), ("assistant", "b")])], "id INT, messages ARRAY<STRUCT<role: STRING, content: STRING>>"),
    "exchanges": ([(1, [("human", "a"), ("gpt", "b")])], "id INT, conversations ARRAY<STRUCT<`from`: STRING, value: STRING>>"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layouts(spark, name):
    turns, trained, _ = read_back(spark.createDataFrame(*LAYOUTS[name]), "id")[1]
    assert (turns, trained) == ([("user", "a"), ("assistant", "b")], "b")


def test_one_table_of_several_layouts(spark):
    rows = [(1, "a", "b", None, None), (2, None, None, "c", "d"), (3, "a", None, None, None), (4, "a", "b", "c", "d")]
    found = read_back(spark.createDataFrame(rows, "id INT, instruction STRING, output STRING, prompt STRING, response STRING"), "id")
    assert (found[1][1], found[2][1]) == ("b", "d")
    # Too few fields, and those of two layouts at once, make no turns.
    assert found[3] == found[4] == ([], "", "")


ODD_TEXT = st.lists(st.sampled_from(["\\", "###", "#", " ", "</turn>", "\n", "### assistant:", "é", "\n</turn>\n", "🙂", ":\n", "ok"]), max_size=9).map("".join)


def test_control_strings(spark):
    texts = []

    @settings(max_examples=300, database=None)
    @given(st.tuples(ODD_TEXT, ODD_TEXT, ODD_TEXT))
    def draw(turns):
        texts.append(turns)

    draw()
    roles = ["assistant", "a role:\nof </turn> two ### lines", "assistant"]
    rows = [(n, k, role, text, "p", 1) for n, turns in enumerate(texts) for k, (role, text) in enumerate(zip(roles, turns))]
    found = read_back(spark.createDataFrame(rows, ROWS))
    for n, turns in enumerate(texts):
        assert found[n][:2] == (list(zip(roles, turns)), turns[0] + turns[2])
        assert found[n][2].count("\n</turn>\n") == 3


def test_odd_rows(spark):
    rows = [(1, 2, None, "b", "p", 1), (1, None, "user", None, "p", 1), (1, 2, None, "b", "p", 1), (None, 0, "assistant", "word " * 30_000, "p", 1), (2, None, None, None, "p", 1)]
    found = read_back(spark.createDataFrame(rows, ROWS))
    assert found[1][:2] == ([("user", ""), ("", "b"), ("", "b")], "") and found[None][1] == "word " * 30_000
    assert found[2][0] == [("", "")]
    assert read_back(spark.createDataFrame([], ROWS)) == {}
