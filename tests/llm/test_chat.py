"""Tests for chat rendering. All dialogues are synthetic."""

from collections import defaultdict
from hashlib import md5

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tallyhouse.llm import queries
from tallyhouse.llm.chat import ChatTemplate, render_perspectives
from tests.llm.samples import EDGE_CASE_TEXTS, read_sample_table
from tests.support import collect_dicts

SCHEMA = pa.schema(
    dict(conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string())
)


def as_turns(rows):
    return [dict(zip(SCHEMA.names, row)) for row in rows]


def conversations(spark, turns):
    return spark.createDataFrame(pa.Table.from_pylist(turns, SCHEMA))


def reference_render_dialogues(turns):
    """Return the rendered text and its loss mask substrings, keyed by (conv_id, participant)."""

    def sort_key(turn):
        number = turn["turn"]
        role = turn["role"]
        digest = md5((turn["text"] or "").encode())
        return (
            number is None,
            number or 0,
            role is not None,
            role or "",
            digest.hexdigest(),
        )

    dialogues, perspectives = defaultdict(list), {}
    for turn in sorted(turns, key=sort_key):
        dialogues[turn["conv_id"]].append(
            (turn["role"], (turn["text"] or "") + "<|im_end|>")
        )
    for conv_id, messages in dialogues.items():
        for participant in {role for role, _ in messages} - {"system", None} or [None]:
            roles = {participant: "assistant", "system": "system", None: "user"}
            text = "".join(
                f"<|im_start|>{roles.get(role) or 'user name=' + role.replace(' ', '_')}\n{content}\n"
                for role, content in messages
            )
            perspectives[conv_id, participant] = text, [
                content
                for role, content in messages
                if participant and role == participant
            ]
    return perspectives


def reassemble_dialogues(df):
    perspectives = {}
    for row in collect_dicts(df.orderBy("part")):
        text, targets = perspectives.get((row["conv_id"], row["participant"]), ("", []))
        part_targets = [
            row["text"][span["start"] : span["end"]] for span in row["loss_mask"]
        ]
        perspectives[row["conv_id"], row["participant"]] = (
            text + row["text"],
            targets + part_targets,
        )
    return perspectives


def test_renders_each_participant_as_assistant(spark):
    turns = as_turns(
        [(1, 2, "bo", "Hi 😀"), (1, 0, "system", "Be brief"), (1, 1, "al", "Hello")]
    )
    template = ChatTemplate(start="[", name=":", body="] ", end=".", gap=" ")
    assert reassemble_dialogues(
        render_perspectives(conversations(spark, turns), template)
    ) == {
        (1, "al"): (
            "[system] Be brief. [assistant] Hello. [user:bo] Hi 😀. ",
            ["Hello."],
        ),
        (1, "bo"): (
            "[system] Be brief. [user:al] Hello. [assistant] Hi 😀. ",
            ["Hi 😀."],
        ),
    }


@pytest.mark.parametrize("part_chars", [2**20, 500])
def test_handles_edge_case_turns_and_skewed_dialogues(
    spark, as_on_a_cluster, part_chars
):
    speakers = ["al", "bo", "c d", None, "system"]
    rows = [(1, n // 3, speakers[n % 5], f"word {n}") for n in range(2000)]
    rows += [
        (2, n % 4 or None, speakers[n % 5], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (1, 0, "quiet", "bye"),
        (4, 0, "system", "alone"),
        (None, 0, "al", "x" * 200_000),
    ]
    rows += [(3, 0, "al", "again")] * 3
    turns = as_turns(rows)
    colliding_columns = {
        name: lit("x") for name in ("participant", "part", "speaker", "place")
    }
    perspectives_df = render_perspectives(
        conversations(spark, turns).withColumns(colliding_columns),
        part_chars=part_chars,
    )
    assert reassemble_dialogues(perspectives_df) == reference_render_dialogues(turns)
    assert (
        perspectives_df.filter("conv_id = 1").agg(F.max(length("text"))).first()[0]
        < part_chars + 100
    )


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(conversations(spark, [])).collect() == []


def test_query_matches_reference_without_python_udfs(spark, sample_dir, capsys):
    perspectives_df = queries.chat_perspectives(spark, sample_dir)
    assert reassemble_dialogues(perspectives_df) == reference_render_dialogues(
        read_sample_table(sample_dir, "conversations")
    )
    perspectives_df.explain()
    assert "Python" not in capsys.readouterr().out
