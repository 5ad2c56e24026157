"""Strict parsing, canonical serialization and schema validation for the JSON arguments of tool calls."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import chain, repeat
from typing import Any
from urllib.parse import unquote

JsonSchema = Mapping[str, Any] | bool

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to the JSON type it applies to and the operator that compares the value or its length to the limit.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_VALUE_KEYWORDS = (
    "type",
    "enum",
    "const",
    "pattern",
    "multipleOf",
    "uniqueItems",
    "required",
)
_SUBSCHEMA_KEYWORDS = ("properties", "additionalProperties", "prefixItems", "items")
_COMPOSITION_KEYWORDS = ("$ref", "allOf", "anyOf", "oneOf", "not")
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
)
_SUPPORTED_KEYWORDS = {
    *_LIMIT_KEYWORDS,
    *_VALUE_KEYWORDS,
    *_SUBSCHEMA_KEYWORDS,
    *_COMPOSITION_KEYWORDS,
    *_DEFINITION_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def parse_json(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers. Duplicate keys and non-finite numbers raise ``ValueError``."""
    return json.loads(
        text,
        parse_float=_parse_number,
        parse_constant=_parse_number,
        object_pairs_hook=_parse_object,
    )


def canonical(value: Any) -> str:
    """Serialize a parsed value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: JsonSchema) -> None:
    """Raise ``ValueError`` for a JSON Schema that :func:`find_violations` cannot enforce.

    A schema is rejected if it has an unknown keyword or an external, unresolvable or circular ``$ref``.
    """
    stack, visited = [schema], set()
    while stack:
        if isinstance(node := stack.pop(), bool) or id(node) in visited:
            continue
        visited.add(id(node))
        if not isinstance(node, Mapping):
            raise ValueError(f"Expected a JSON Schema, but found {node!r}")
        if unsupported := sorted(set(node) - _SUPPORTED_KEYWORDS):
            raise ValueError(
                f"These JSON Schema keywords are not supported: {unsupported}"
            )
        stack += _iter_composed_schemas(node, schema)
        stack += [
            subschema
            for key in ("properties", *_DEFINITION_KEYWORDS)
            for subschema in node.get(key, {}).values()
        ]
        stack += [
            *node.get("prefixItems", ()),
            node.get("items", True),
            node.get("additionalProperties", True),
        ]


def find_violations(value: Any, schema: JsonSchema) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding the path and keyword of each violation."""
    return _iter_violations(value, schema, schema, "$")


def _iter_violations(
    value: Any, schema: JsonSchema, root: JsonSchema, path: str
) -> Iterator[str]:
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} not allowed",)
        return
    yield from (
        f"{path} {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(value, keyword, constraint, root)
    )
    for subschema in (*_resolve_ref(schema, root), *schema.get("allOf", ())):
        yield from _iter_violations(value, subschema, root, path)
    if isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(value[key], subschema, root, f"{path}.{key}")
    elif isinstance(value, list):
        item_schemas = chain(
            schema.get("prefixItems", ()), repeat(schema.get("items", True))
        )
        for index, (item, subschema) in enumerate(zip(value, item_schemas)):
            yield from _iter_violations(item, subschema, root, f"{path}[{index}]")


def _resolve_ref(schema: Mapping[str, Any], root: JsonSchema) -> list[JsonSchema]:
    """Resolve the ``$ref`` JSON pointer against ``root``. Return the target in a list, empty if there is no ``$ref``."""
    if "$ref" not in schema:
        return []
    target = {"#": root}
    try:
        for segment in unquote(schema["$ref"]).split("/"):
            target = target[
                (
                    int(segment)
                    if isinstance(target, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"{schema['$ref']} names no part of the schema") from None
    return [target]


def _iter_composed_schemas(
    schema: JsonSchema, root: JsonSchema, ancestor_ids: tuple[int, ...] = ()
) -> Iterator[JsonSchema]:
    """Yield the subschemas that apply to the same value as ``schema``. Raise on a cycle, which would recurse forever."""
    if id(schema) in ancestor_ids:
        raise ValueError("A schema refers to itself in a circle")
    if isinstance(schema, Mapping):
        branches = (
            subschema
            for key in ("allOf", "anyOf", "oneOf")
            for subschema in schema.get(key, ())
        )
        for subschema in (
            *_resolve_ref(schema, root),
            *branches,
            schema.get("not", False),
        ):
            yield subschema
            yield from _iter_composed_schemas(
                subschema, root, (*ancestor_ids, id(schema))
            )


def _satisfies_keyword(
    value: Any, keyword: str, constraint: Any, root: JsonSchema
) -> bool:
    def matches_schema(subschema: JsonSchema) -> bool:
        return not any(_iter_violations(value, subschema, root, "$"))

    match keyword:
        case "type":
            return any(
                type(value) in _JSON_TYPES[name]
                for name in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "enum" | "const":
            return canonical(value) in map(
                canonical,
                parse_json(
                    json.dumps(constraint if keyword == "enum" else [constraint])
                ),
            )
        case "pattern":
            return (
                not isinstance(value, str) or re.search(constraint, value) is not None
            )
        case "multipleOf":
            return (
                type(value) not in _JSON_TYPES["number"]
                or Fraction(str(value)) % Fraction(str(constraint)) == 0
            )
        case "uniqueItems":
            return not (constraint and isinstance(value, list)) or len(
                set(map(canonical, value))
            ) == len(value)
        case "anyOf":
            return any(map(matches_schema, constraint))
        case "oneOf":
            return sum(map(matches_schema, constraint)) == 1
        case "not":
            return not matches_schema(constraint)
        case _ if keyword in _LIMIT_KEYWORDS:
            json_type, compare = _LIMIT_KEYWORDS[keyword]
            return type(value) not in _JSON_TYPES[json_type] or compare(
                value if json_type == "number" else len(value), constraint
            )
    return True


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _parse_object(members: list[tuple[str, Any]]) -> dict:
    if len(obj := dict(members)) < len(members):
        raise ValueError("An object repeats a key")
    return obj
