"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from starcast.llm.json_schema import parse_schema, parse_strict_json, schema_violations
from starcast.llm.tool_calls import MESSAGE_SCHEMA, format_chats, pack_chats
from starcast.session import settings
from tests.llm.support import random_text, create_stored_table
from tests.support import get_executed_plan

POINT = {
    "type": "object",
    "required": ["x"],
    "properties": {"x": {"type": "number", "minimum": 0}},
}
SCHEMA = {
    "type": "object",
    "additionalProperties": False,
    "properties": {
        "n": {"type": "integer", "maximum": 9},
        "unit": {"enum": ["km", 1]},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "path": {"type": "array", "minItems": 1, "items": POINT},
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [("go", json.dumps(SCHEMA)), ("go", None), ("any", "{}"), (None, "{}")]
    return create_stored_table(spark, rows, "name string, parameters string")


def call(call_id, *deps, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(deps) or None,
    }


def format_messages(spark, tools, messages):
    messages_df = create_stored_table(spark, messages, MESSAGE_SCHEMA).withColumns(
        {"place": lit(1), "json": lit(2)}
    )
    return format_chats(messages_df, tools).orderBy("conv_id", "position")


def test_reports_schema_violations_at_any_depth(spark):
    cases = {
        '{"n": 3.0, "unit": 1, "note": null, "path": [{"x": 0.5, "free": []}]}': [],
        '{"n": "3", "unit": "1"}': ["$.n: type", "$.unit: enum"],
        '{"note": "long", "path": [7]}': ["$.note: maxLength", "$.path[0]: type"],
        '{"n": 10.5, "other": 1}': ["$.n: maximum", "$.n: type", "$.other: forbidden"],
        '{"path": [{"x": -1}, {}]}': ["$.path[0].x: minimum", "$.path[1].x: required"],
        '{"path": [], "n": true}': ["$.n: type", "$.path: minItems"],
        "[]": ["$: type"],
    }
    violations = schema_violations(
        parse_strict_json(col("text")), parse_schema(lit(json.dumps(SCHEMA)))
    )
    assert (
        dict(
            create_stored_table(spark, zip(cases), "text string")
            .select("text", violations)
            .collect()
        )
        == cases
    )


def test_chat_is_reordered_and_serialised_canonically(spark, tools):
    arguments = '{ "path": [{"y": "\\u00e9", "x": 1.50}],\n "n": 2 }'
    calls = [call("b", "a", name="go", arguments=arguments), call("a")]
    messages = [
        (1, 0, "user", 'say "hi"', None, None),
        (1, 1, "assistant", None, calls, None),
        (1, 2, "assistant", "done", [], None),
        (1, 3, "tool", "B", None, "b"),
        (1, 9, "tool", "A", None, "a"),
    ]
    formatted_df = format_messages(spark, tools, messages)
    expected = [
        '{"content":"say \\"hi\\"","role":"user"}',
        '{"arguments":{},"depends_on":[],"id":"a","name":"any","role":"tool_call"}',
        '{"content":"A","id":"a","name":"any","role":"tool"}',
        '{"arguments":{"n":2,"path":[{"x":1.5,"y":"é"}]},'
        '"depends_on":["a"],"id":"b","name":"go","role":"tool_call"}',
        '{"content":"B","id":"b","name":"go","role":"tool"}',
        '{"content":"done","role":"assistant"}',
    ]
    assert [(row.position, row.json) for row in formatted_df.collect()] == list(
        enumerate(expected)
    )
    packed = sorted(map(tuple, pack_chats(formatted_df, max_messages=4).collect()))
    assert packed == [
        (1, i, True, f"[{','.join(expected[4 * i : 4 * i + 4])}]") for i in (0, 1)
    ]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(formatted_df))


def test_flags_errors_and_preserves_invalid_and_edge_case_rows(spark, tools):
    calls = [
        call("x", "y"),
        call("y", "x"),
        call("early", "late"),
        call(None, name="nope"),
    ]
    calls += [
        call("bad", arguments='{"n": 1} {}'),
        call("big", name="go", arguments='{"n": 10}'),
    ]
    messages = [
        (1, None, None, None, None, None),
        (1, 1, "assistant", "", calls, None),
        (
            1,
            2,
            "assistant",
            "",
            [call("late", "bad"), call("big", "early"), None],
            None,
        ),
        *(
            (1, 3, "tool", text, None, i)
            for text, i in zip("1123", ["bad", "bad", "late", "late"])
        ),
        (1, 4, "tool", "?", None, None),
        (2, 0, "tool", "of another chat", None, "x"),
        (None, 0, "assistant", "a" * 1_000_000, [call("x")], None),
        (None, 1, "tool", None, None, "x"),
    ]
    rows = format_messages(spark, tools, messages).collect()
    assert [(row.conv_id, row.role, row.call_id, *row.problems) for row in rows] == [
        (None, "assistant", None),
        (None, "tool_call", "x"),
        (None, "tool", "x"),
        (1, None, None, "missing_role"),
        (1, "tool_call", "early", "missing_result", "unmet_dependency"),
        (1, "tool_call", None, "missing_id", "unknown_tool"),
        (1, "tool_call", "bad", "malformed_arguments"),
        (1, "tool_call", "big", "missing_result", "$.n: maximum"),
        (1, "tool", "bad"),
        (1, "tool_call", "x", "missing_result", "cyclic_dependency"),
        (1, "tool_call", "y", "missing_result", "cyclic_dependency"),
        (1, "tool_call", "late", "repeated_result"),
        (1, "tool_call", "big", "repeated_id", "unmet_dependency"),
        (1, "tool_call", None, "missing_id", "unknown_tool", "malformed_arguments"),
        (1, "tool", "late"),
        (1, "tool", "late"),
        (1, "tool", None, "orphan_result"),
        (2, "tool", "x", "orphan_result"),
    ]
    assert len(json.loads(rows[0].json)["content"]) == 1_000_000


def test_large_chat_with_random_dependencies_matches_topological_sort(spark, tools):
    rng, messages, expected = random.Random(0), [], []
    for turn in range(300):
        ids = [f"{turn}-{i}" for i in range(rng.randint(1, 9))]
        deps = {
            i: rng.sample(ids[:n], min(n, rng.randint(0, 2))) for n, i in enumerate(ids)
        }
        rng.shuffle(ids)
        messages.append(
            (1, turn, "assistant", "", [call(i, *deps[i]) for i in ids], None)
        )
        messages += [(1, rng.randrange(300), "tool", "ok", None, i) for i in ids]
        sorter = TopologicalSorter(deps)
        sorter.prepare()
        while ready_ids := sorted(sorter.get_ready(), key=ids.index):
            expected += [
                (role, i, []) for role in ("tool_call", "tool") for i in ready_ids
            ]
            sorter.done(*ready_ids)
    force_shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, force_shuffle_conf):
        rows = format_messages(spark, tools, messages).collect()
    assert [(row.position, row[2:5]) for row in rows] == list(enumerate(expected))


def test_handles_missing_tool_columns_and_empty_input(spark, tools):
    tied_rows = [(1, 0, "user", "a"), (1, 0, "user", "b")]
    messages_df = create_stored_table(
        spark, tied_rows, "conv_id int, turn int, role string, text string"
    )
    assert sorted(
        row.position for row in format_chats(messages_df, tools.limit(0)).collect()
    ) == [0, 1]
    assert format_messages(spark, tools, []).isEmpty()


def test_intermediate_files_exclude_texts_and_arguments(spark, tools):
    def get_input_bytes(df):
        return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())

    texts = [random_text(5000, i) for i in range(20)]
    calls = [[call(str(i), arguments=json.dumps(text))] for i, text in enumerate(texts)]
    messages = [(1, i, "assistant", texts[i], calls[i], None) for i in range(20)]
    messages_df = create_stored_table(spark, messages, MESSAGE_SCHEMA)
    formatted_df = format_chats(messages_df.union(messages_df), tools)
    assert (
        get_input_bytes(messages_df)
        < get_input_bytes(formatted_df)
        < 1.1 * get_input_bytes(messages_df)
    )
    events = [json.loads(row.json) for row in sorted(formatted_df.collect())]
    assert [event["content"] for event in events[::2]] == texts
    assert [event["arguments"] for event in events[1::2]] == texts
