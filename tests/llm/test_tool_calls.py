"""Test tool call linking, ordering, validation and serialisation on synthetic turns, calls and results."""

import graphlib
import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, parse_json

from cabstand.llm.json_schema import schema_violations
from cabstand.llm.tool_calls import link_tool_calls, serialise_conversations
from tests.llm.support import assert_jvm_only_plan, with_conflicting_columns
from tests.support import executed_plan, collect_tuples

_ID, _TEXT = pa.int64(), pa.string()
TABLE_SCHEMAS = (
    {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
    {
        "conv_id": _ID,
        "turn": _ID,
        "call_id": _TEXT,
        "name": _TEXT,
        "arguments": _TEXT,
        "depends_on": pa.list_(_TEXT),
    },
    {"conv_id": _ID, "call_id": _TEXT, "content": _TEXT},
)
FORECAST_SCHEMA = {
    "type": "object",
    "description": "Where and when",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 0, None]},
        "wind": {"type": ["boolean", "null"]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {
                "type": "object",
                "properties": {"lat": {"type": "number"}},
                "required": ["lat"],
            },
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"forecast": FORECAST_SCHEMA, "any": {}}


def run_link_tool_calls(spark, turns=(), calls=(), results=()):
    dfs = (
        spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(columns, row)) for row in rows], pa.schema(columns)
            )
        )
        for columns, rows in zip(TABLE_SCHEMAS, (turns, calls, results))
    )
    return link_tool_calls(
        *(with_conflicting_columns(df, "message", "problems") for df in dfs), TOOLS
    )


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_arguments_are_validated_against_every_schema_keyword(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": null, "wind": null, "stops": [{"lat": -1e3}]}': [],
        '{"city": "Rom", "days": 1, "unit": 0, "wind": false}': [],
        "{}": ["$.city: required"],
        "[]": ["$: type"],
        '{"city": null}': ["$.city: type"],
        '{"city": 12}': ["$.city: type"],
        '{"city": "x", "City": 1}': [
            "$.City: additionalProperties",
            "$.city: pattern",
            "$.city: minLength",
        ],
        '{"city": "London", "days": 8}': ["$.city: maxLength", "$.days: maximum"],
        '{"city": "Oslo", "days": 0.5}': ["$.days: type", "$.days: minimum"],
        '{"city": "Oslo", "days": "3", "unit": "0", "wind": "true"}': [
            "$.days: type",
            "$.unit: enum",
            "$.wind: type",
        ],
        '{"city": "Oslo", "stops": [{}, {"lat": "n"}, null]}': [
            "$.stops: maxItems",
            "$.stops[].lat: required",
            "$.stops[].lat: type",
            "$.stops[]: type",
        ],
    }
    df = spark.createDataFrame(pa.table({"arguments": list(cases)})).repartition(2)
    assert (
        dict(
            collect_tuples(
                df.select(
                    "arguments",
                    schema_violations(parse_json("arguments"), FORECAST_SCHEMA),
                )
            )
        )
        == cases
    )


def test_rejects_unsupported_schema_keywords(spark):
    with pytest.raises(
        ValueError, match=r"\$\.a: unsupported schema keywords \['oneOf'\]"
    ):
        schema_violations(parse_json(lit("{}")), {"properties": {"a": {"oneOf": []}}})


def test_conversation_serialises_to_one_canonical_json_line(spark):
    turns = [
        (1, 1, "assistant", "Let me look."),
        (1, 0, "user", 'Rain in "Köln"?\n'),
        (1, 2, "assistant", "No."),
    ]
    calls = [
        (
            1,
            1,
            "a",
            "forecast",
            '{ "stops": [{"z": 1, "lat": 2.50}],\n "city": "K\\u00f6ln" }',
            ["b", "b"],
        ),
        (1, 1, "b", "any", "{}", None),
    ]
    lines_df = serialise_conversations(
        run_link_tool_calls(spark, turns, calls, [(1, "a", "dry"), (1, "b", None)])
    )
    arguments = {"city": "Köln", "stops": [{"lat": 2.5, "z": 1}]}
    forecast_call = {
        "id": "a",
        "name": "forecast",
        "arguments": arguments,
        "depends_on": ["b"],
    }
    messages = [
        {"role": "user", "content": 'Rain in "Köln"?\n'},
        {"role": "assistant", "content": "Let me look."},
        {
            "role": "assistant",
            "tool_call": {"id": "b", "name": "any", "arguments": {}, "depends_on": []},
        },
        {"role": "tool", "tool_call_id": "b", "name": "any", "content": None},
        {"role": "assistant", "tool_call": forecast_call},
        {"role": "tool", "tool_call_id": "a", "name": "forecast", "content": "dry"},
        {"role": "assistant", "content": "No."},
    ]
    assert collect_tuples(lines_df) == [
        (1, 0, 0, 7, [], to_canonical_json({"messages": messages}))
    ]
    plan = executed_plan(lines_df)
    assert "ShuffledHashJoin" in plan
    assert_jvm_only_plan(plan)


def test_calls_are_ordered_by_topological_layer(spark, as_if_huge):
    rng, calls, expected = random.Random(1), [], {}
    for conv_id in range(20):
        ids = rng.sample("abcdef", 5)
        graph = {
            call: rng.sample(ids[:index], rng.randint(0, min(index, 2)))
            for index, call in enumerate(ids)
        }
        calls += [
            (conv_id, 0, call, "any", "1", dependencies)
            for call, dependencies in graph.items()
        ]
        sorter, expected[conv_id] = graphlib.TopologicalSorter(graph), []
        sorter.prepare()
        while layer := sorted(sorter.get_ready()):
            expected[conv_id] += layer + [call.upper() for call in layer]
            sorter.done(*layer)
    results = [(conv_id, call, call.upper()) for conv_id, _, call, *_ in calls]
    lines_df = serialise_conversations(
        run_link_tool_calls(spark, calls=calls, results=results)
    )
    assert expected == {
        conv_id: [
            message.get("content") or message["tool_call"]["id"]
            for message in json.loads(line)["messages"]
        ]
        for conv_id, line in collect_tuples(lines_df.select("conv_id", "json"))
    }


def test_reports_all_validation_errors_without_dropping_rows(spark):
    calls = {
        (1, 0, "a", "any", "{}", ("b",)): ["circular_dependency"],
        (1, 0, "b", "any", "{}", ("a",)): ["unanswered", "circular_dependency"],
        (1, 0, "c", "any", "{}", ("later", None)): ["unmet_dependency"],
        (1, 1, "later", "any", "{}", ("a",)): [],
        (2, 0, "a", "gone", '{"cut', ("c",)): [
            "malformed_arguments",
            "unanswered",
            "unmet_dependency",
            "unknown_tool",
        ],
        (3, 0, "a", "forecast", "{}", ()): ["repeated_id", "$.city: required"],
        (3, 5, "a", "any", "{}", ()): ["repeated_id"],
        (None, None, "a", "any", "{}", None): [],
        (None, None, None, None, None, None): [
            "malformed_arguments",
            "unanswered",
            "unknown_tool",
        ],
    }
    results = [
        (1, "a", ""),
        (1, "c", ""),
        (1, "later", ""),
        (3, "a", "x"),
        (3, "a", "x"),
        (None, "a", ""),
        (None,) * 3,
    ]
    turns = [
        (None,) * 4,
        (4, 0, "user", ""),
        (4, 0, "user", ""),
        (4, 1, "user", "long " * 300_000),
    ]
    messages_df = run_link_tool_calls(spark, turns, calls, results)
    rows = collect_tuples(
        messages_df.select("order.kind", "conv_id", "turn", "order.call_id", "problems")
    )
    assert len(rows) == len(turns) + len(calls) + len(results)
    assert {row[1:4]: row[4] for row in rows if row[0] == 1} == {
        call[:3]: errors for call, errors in calls.items()
    }
    assert [row[1:] for row in rows if "orphan_result" in row[4]] == [
        (None, None, None, ["orphan_result"])
    ]
    assert [row[1:] for row in rows if row[:2] == (2, 3)] == [
        (3, 0, "a", ["repeated_id"])
    ] * 2


def test_long_conversation_is_split_into_bounded_lines(spark):
    messages_df = run_link_tool_calls(
        spark, [(1, turn, "user", str(turn)) for turn in reversed(range(-3, 25))]
    )
    lines = collect_tuples(
        serialise_conversations(messages_df, max_turns=10, max_messages=4).orderBy(
            "first_turn", "part"
        )
    )
    assert max(size for _, _, _, size, _, _ in lines) == 4
    contents = [
        message["content"]
        for line in lines
        for message in json.loads(line[-1])["messages"]
    ]
    assert contents == [str(turn) for turn in range(-3, 25)]


def test_skewed_turns_serialise_identically_with_range_based_numbering(spark, request):
    turns = [(None, n % 3, "user", str(n % 11)) for n in range(90)] + [
        (1, 0, "user", "alone")
    ]
    messages_df = run_link_tool_calls(
        spark, turns, results=[(2, f"orphan {n % 20}", "") for n in range(50)]
    )
    expected = collect_tuples(serialise_conversations(messages_df, max_messages=8))
    request.getfixturevalue("as_if_huge")
    assert sorted(
        collect_tuples(serialise_conversations(messages_df, max_messages=8)), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(serialise_conversations(run_link_tool_calls(spark))) == []
