"""Format tool-calling conversations: link calls to results, then order, validate and serialise the messages.

A message may contain ``tool_calls``, each with an ``id``, a tool ``name`` and JSON ``arguments``. A message with a
``tool_call_id`` is that call's result. An argument ``{"$ref": <id>}`` references the result of another call.

Calls can only depend on earlier messages or on calls in the same message. Sorting each message's calls
topologically, and placing their results directly after it in that order, therefore orders a conversation of any
length without collecting it into a single task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundstop.llm import json_values
from groundstop.llm.batches import map_partition_rows
from groundstop.llm.json_values import JsonSchema
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import rank_rows
from groundstop.runtime import stage

REFERENCE_KEY = "$ref"

_CALL_KEY = ["conv_id", "call_id"]
_TOOL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_SERIALISED_SCHEMA = """conv_id bigint, turn bigint, role string, message string, digest bigint, problems array<string>,
    mentions array<struct<kind: string, call_id: string, call_no: int>>"""


def format_conversations(
    messages: DataFrame, tools: Mapping[str, JsonSchema]
) -> DataFrame:
    """Return ``conv_id, position, turn, role, message, problems`` for every message, given each tool's JSON Schema.

    ``messages`` has ``conv_id, turn, role, text, tool_calls, tool_call_id``. ``message`` is canonical JSON, and
    ``position`` is zero-based within each conversation. No rows are dropped. ``problems`` lists validation errors:

    - ``unknown_tool``, ``malformed_arguments``, ``invalid_arguments: <path> <keyword>`` and ``missing_id``;
    - ``duplicate_call`` and ``duplicate_result`` for all but the first use of an id in a conversation;
    - ``missing_result`` for a call with no result, and ``orphan_result`` for a result with no call (not reordered);
    - ``unresolved_reference`` for a reference to a missing or later call, and ``cyclic_reference``.

    Messages with a null ``conv_id`` form one conversation, and null turns sort last. Ties on ``turn`` are broken by
    a content hash, and duplicate rows each get a position. A null role or text is serialised as JSON null, and null
    arguments as an empty object. The two tool columns default to null if missing. Extra columns are ignored, and
    empty input produces empty output.
    """
    for schema in tools.values():
        json_values.require_supported_schema(schema)

    def serialise_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (conv_id, turn, role, *_serialise_message(role, *content, tools))
            for conv_id, turn, role, *content in rows
        )

    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _TOOL_COLUMNS.items()
        if name not in messages.columns
    }
    input_df = messages.withColumns(missing_columns).select(
        "conv_id", "turn", "role", "text", *_TOOL_COLUMNS
    )
    staged_df = stage(
        map_partition_rows(
            input_df, serialise_partition, _SERIALISED_SCHEMA
        ).withColumn("row", F.monotonically_increasing_id())
    )
    keyed_df = staged_df.withColumn(
        "place", F.struct(F.isnull("turn").alias("undated"), "turn", "digest", "row")
    )
    links_df = _resolve_call_links(
        keyed_df.select("row", "conv_id", "place", F.inline("mentions"))
    )

    linked_df = keyed_df.select("row", "conv_id", "place").join(links_df, "row", "left")
    sort_keys = [
        F.coalesce("answers.place", "place"),
        F.col("answers.call_no"),
        F.col("place"),
    ]
    ranked_df = rank_rows(linked_df, ["conv_id"], sort_keys, "rank").select(
        "row", "rank", "link_problems"
    )
    problems = F.array_sort(
        F.array_union("problems", F.coalesce("link_problems", F.array()))
    ).alias("problems")
    position = (F.col("rank") - 1).alias("position")
    return staged_df.join(ranked_df, "row").select(
        "conv_id", position, "turn", "role", "message", problems
    )


def topological_sort(dependencies: Sequence[set[int]]) -> list[int]:
    """Sort node indices with Kahn's algorithm, lowest ready index first. Nodes blocked by a cycle are omitted."""
    in_degree = [len(deps) for deps in dependencies]
    dependents = [[] for _ in dependencies]
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order


def _resolve_call_links(mentions_df: DataFrame) -> DataFrame:
    """For each message that mentions a call id, return the call it ``answers`` and its ``link_problems``."""
    mentions_df = mentions_df.withColumn("at", F.struct("place", "call_no"))

    def get_first_mentions(kind: str) -> DataFrame:
        filtered_df = mentions_df.where(F.col("kind") == kind)
        return filtered_df.groupBy(F.struct(*_CALL_KEY).alias("key")).agg(
            F.min("at").alias(kind)
        )

    # Both sides have one row per join key, so a heavily reused id cannot cause join fan-out.
    pairs_df = get_first_mentions("call").join(
        get_first_mentions("result").hint("shuffle_hash"), "key", "left"
    )
    joined_df = LookupTable(
        pairs_df.select("key.*", "call", "result"), _CALL_KEY, match_nulls=True
    ).attach(mentions_df)

    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    first_call = F.col("call")
    first_result = F.col("result")
    position = F.col("at")
    problem = (
        F.when(is_call & (position != first_call), "duplicate_call")
        .when(is_call & first_result.isNull(), "missing_result")
        .when(is_result & first_call.isNull(), "orphan_result")
        .when(is_result & (position != first_result), "duplicate_result")
        .when(
            ~is_call
            & ~is_result
            & (first_call.isNull() | (first_call["place"] > F.col("place"))),
            "unresolved_reference",
        )
    )
    answered_call = F.min(F.when(is_result, first_call)).alias("answers")
    return joined_df.groupBy("row").agg(
        answered_call, F.collect_set(problem).alias("link_problems")
    )


def _serialise_message(
    role: str | None,
    text: str | None,
    calls: list[dict] | None,
    tool_call_id: str | None,
    tools: Mapping[str, JsonSchema],
) -> tuple[str, int, list[str], list[tuple]]:
    """Return a message's canonical JSON, its hash, its message-level validation errors, and the calls it mentions."""
    message = {"role": role, "content": text}
    problems = []
    mentions = []
    calls = [_validate_call(call or {}, tools, problems) for call in calls or ()]
    if calls:
        index_by_id = {
            call["id"]: index for index, call in reversed(list(enumerate(calls)))
        }
        references = [set(_iter_references(call["arguments"])) for call in calls]
        order = topological_sort(
            [
                {index_by_id[ref_id] for ref_id in ref_ids & index_by_id.keys()}
                for ref_ids in references
            ]
        )
        if blocked := sorted(set(range(len(calls))) - set(order)):
            problems.append("cyclic_reference")
        message["tool_calls"] = calls = [calls[index] for index in order + blocked]
        mentions += [
            ("call", call["id"], index)
            for index, call in enumerate(calls)
            if call["id"] is not None
        ]
        mentions += [
            ("reference", ref_id, 0)
            for ref_id in sorted(set().union(*references) - index_by_id.keys())
        ]
    if tool_call_id is not None:
        message["tool_call_id"] = tool_call_id
        # A result that also makes calls is not reordered, because the results of those calls are placed after it.
        mentions += [] if calls else [("result", tool_call_id, 0)]
    elif role == "tool":
        problems.append("missing_id")
    serialised = json_values.canonical(message)
    return serialised, xxhash.xxh3_64_intdigest(serialised) >> 1, problems, mentions


def _validate_call(
    call: dict, tools: Mapping[str, JsonSchema], problems: list[str]
) -> dict:
    """Return the call with parsed arguments (raw text if malformed), appending validation errors to ``problems``."""
    name = call.get("name")
    arguments = call.get("arguments")
    problems += ["missing_id"] * (call.get("id") is None) + ["unknown_tool"] * (
        name not in tools
    )
    try:
        parsed = {} if arguments is None else json_values.parse_json(arguments)
        # A lone surrogate parses successfully but cannot be encoded as UTF-8.
        json_values.canonical(parsed).encode()
        problems += [
            f"invalid_arguments: {violation}"
            for violation in json_values.find_violations(parsed, tools.get(name, True))
        ]
    except (ValueError, RecursionError):
        parsed = arguments
        problems.append("malformed_arguments")
    return {"id": call.get("id"), "name": name, "arguments": parsed}


def _iter_references(arguments: Any) -> Iterator[str]:
    stack = [arguments]
    while stack:
        value = stack.pop()
        if isinstance(value, dict) and isinstance(value.get(REFERENCE_KEY), str):
            yield value[REFERENCE_KEY]
        elif isinstance(value, (dict, list)):
            stack += value.values() if isinstance(value, dict) else value
