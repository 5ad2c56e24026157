"""Test tool call linking, ordering and validation. All conversations are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from groundstop.llm import json_values
from groundstop.llm.tool_calls import format_conversations, topological_sort
from groundstop.operators import ordering
from groundstop.runtime import create_local_df

SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "query": {"type": "string", "minLength": 1, "pattern": "^[a-zé]*$"},
        "limit": {"type": "integer", "minimum": 1},
        "tags": {"type": "array", "maxItems": 2, "items": {"enum": ["new", 1.0]}},
        "since": {
            "anyOf": [{"type": "null"}, {"type": "number", "exclusiveMaximum": 0}]
        },
    },
    "required": ["query"],
    "additionalProperties": False,
}
TOOLS = {"search": SEARCH_TOOL_SCHEMA, "free": True}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"of {call_id}", None, call_id


def make_dependent_call(call_id, *dependency_ids):
    return (
        call_id,
        "free",
        json.dumps(
            {"inputs": [{"$ref": dependency_id} for dependency_id in dependency_ids]}
        ),
    )


def collect_formatted(spark, rows):
    messages = (
        create_local_df(spark, rows, SCHEMA)
        .repartition(3)
        .withColumns({"row": F.lit(1), "message": F.lit(2)})
    )
    return sorted(
        format_conversations(messages, TOOLS).collect(),
        key=lambda row: (str(row.conv_id), row.position),
    )


def test_results_follow_calls_in_dependency_order(spark):
    rows = collect_formatted(
        spark,
        [
            (1, 0, "user", 'Say "é"\n', None, None),
            make_tool_call_message(
                1,
                1,
                make_dependent_call("c", "b"),
                make_dependent_call("b", "a"),
                ("a", "search", ' {"query":"\\u00e9", "limit": 2.0}'),
            ),
            result(1, 2, "c"),
            (1, 3, "user", "Well?", [], None),
            result(1, 4, "b"),
            result(1, -1, "a"),
            make_tool_call_message(1, 5, make_dependent_call("d", "c")),
            result(1, 6, "d"),
            make_tool_call_message(2, 0, ("a", "free", None)),
            result(2, 1, "a"),
        ],
    )
    assert [(row.position, row.turn) for row in rows] == [
        *enumerate([0, 1, -1, 4, 2, 3, 5, 6]),
        (0, 0),
        (1, 1),
    ]
    assert not any(row.problems for row in rows)
    assert rows[0].message == '{"content":"Say \\"é\\"\\n","role":"user"}'
    assert rows[1].message.startswith(
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"limit":2,"query":"é"},"id":"a","name":"search"}'
    )
    assert [call["id"] for call in json.loads(rows[1].message)["tool_calls"]] == [
        "a",
        "b",
        "c",
    ]
    assert rows[2].message == '{"content":"of a","role":"tool","tool_call_id":"a"}'


def test_reports_validation_errors_without_dropping_messages(spark):
    cases = [
        (
            make_tool_call_message(None, 0, ("a", "search", '{"limit": 1}')),
            ["invalid_arguments: $.query required"],
        ),
        (result(None, 1, "a"), []),
        (result(None, 1, "a"), ["duplicate_result"]),
        (make_tool_call_message(None, 2, ("a", "free", "{}")), ["duplicate_call"]),
        (
            make_tool_call_message(None, 3, ("b", "other", "{")),
            ["malformed_arguments", "missing_result", "unknown_tool"],
        ),
        (result(None, 4, "z"), ["orphan_result"]),
        (result(None, 5, None), ["missing_id"]),
        (
            make_tool_call_message(None, 6, make_dependent_call("c", "d")),
            ["missing_result", "unresolved_reference"],
        ),
        (
            make_tool_call_message(
                None, 7, make_dependent_call("d", "e"), make_dependent_call("e", "d")
            ),
            ["cyclic_reference", "missing_result"],
        ),
        (
            make_tool_call_message(None, 8, None, (None, "free", '"\\ud800"')),
            ["malformed_arguments", "missing_id", "unknown_tool"],
        ),
        (
            make_tool_call_message(None, 9, (None, "free", "[" * 100_000)),
            ["malformed_arguments", "missing_id"],
        ),
        ((None, 10, "user", "long " * 400_000, None, None), []),
        ((None, None, None, None, None, None), []),
    ]
    assert [
        row.problems for row in collect_formatted(spark, [row for row, _ in cases])
    ] == [errors for _, errors in cases]


def test_long_conversation_is_ordered_across_blocks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    calls = [
        make_tool_call_message(
            1, turn, make_dependent_call(f"c{turn}", *[f"c{turn - 1}"] * (turn > 0))
        )
        for turn in range(150)
    ]
    rows = collect_formatted(
        spark, calls + [result(1, 1000 - turn, f"c{turn}") for turn in range(150)]
    )
    assert [row.turn for row in rows] == [
        value for turn in range(150) for value in (turn, 1000 - turn)
    ]
    assert not any(row.problems for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted(spark, []) == []


def test_topological_sort_preserves_input_order_where_possible():
    assert topological_sort([{3}, set(), {0, 1}, set(), {5}, {4}, {4}]) == [1, 3, 0, 2]


@pytest.mark.parametrize(
    ("arguments", "faults"),
    [
        ('{"query": "a", "limit": 3.0, "tags": ["new", 1], "since": -0.5}', []),
        ('{"query": "", "limit": true}', ["$.limit type", "$.query minLength"]),
        (
            '{"query": "A", "limit": 0, "x": 1}',
            ["$.limit minimum", "$.query pattern", "$.x not allowed"],
        ),
        (
            '{"query": "a", "tags": [true, 1, 1], "since": 0}',
            ["$.since anyOf", "$.tags maxItems", "$.tags[0] enum"],
        ),
        ("[]", ["$ type"]),
    ],
)
def test_validates_arguments_against_schema(arguments, faults):
    assert (
        list(
            json_values.find_violations(
                json_values.parse_json(arguments), SEARCH_TOOL_SCHEMA
            )
        )
        == faults
    )


@pytest.mark.parametrize("text", ['{"a": 1, "a": 2}', "NaN", "1e999", ""])
def test_rejects_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse_json(text)


@pytest.mark.parametrize(
    ("arguments", "faults"),
    [
        (
            '{"price": 0.3, "parts": [{"price": 7, "at": ["shelf", 2]}, {"size": 1.5}], "size": -1}',
            [],
        ),
        (
            '{"parts": [{"parts": [{"price": 0.25}]}]}',
            ["$.parts[0].parts[0].price multipleOf"],
        ),
        (
            '{"parts": [{"price": 1}, {"price": 1.0}], "price": 0}',
            ["$.parts uniqueItems", "$.price not"],
        ),
        (
            '{"at": [1, 2, 3], "size": 1}',
            ["$.at[0] type", "$.at[2] not allowed", "$.size oneOf"],
        ),
        ("{}", ["$ minProperties"]),
    ],
)
def test_supports_schema_composition_and_local_refs(arguments, faults):
    properties = {
        "price": {"allOf": [{"multipleOf": 0.1}, {"not": {"const": 0}}]},
        "size": {"oneOf": [{"type": "integer"}, {"minimum": 0}]},
        "at": {
            "prefixItems": [{"type": "string"}, {"type": "integer"}],
            "items": False,
        },
        "parts": {"items": {"$ref": "#"}, "uniqueItems": True},
    }
    schema = {
        "$ref": "#/$defs/part~1whole",
        "$defs": {"part/whole": {"properties": properties, "minProperties": 1}},
    }
    json_values.require_supported_schema(schema)
    assert (
        list(json_values.find_violations(json_values.parse_json(arguments), schema))
        == faults
    )


@pytest.mark.parametrize(
    ("inner", "complaint"),
    [
        ({"oneOf": [{"patternProperties": {}}]}, "patternProperties"),
        ({"items": [{"type": "string"}]}, "Expected a JSON Schema"),
        ({"$ref": "#/$defs/absent"}, "no part"),
        ({"$ref": "other.json#/properties"}, "no part"),
        ({"anyOf": [{"$ref": "#/properties/a"}]}, "circle"),
    ],
)
def test_rejects_unsupported_schema(inner, complaint):
    with pytest.raises(ValueError, match=complaint):
        json_values.require_supported_schema({"properties": {"a": inner}})
