"""Compile a JSON Schema into a built-in expression that lists what is wrong with a variant value."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    concat,
    flatten,
    length,
    lit,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_element_at,
    when,
)

from cabstand.llm.columns import let

# How the compact JSON of each type begins.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": r'^"',
    "number": r"^[-0-9]",
    "integer": r"^[-0-9]",
    "boolean": r"^[tf]",
    "null": r"^n",
}
# The keywords that bound a number, a string's length and an array's length.
_BOUNDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_KEYWORDS = {"type", "enum", "pattern", "items"}.union(
    _OBJECT_KEYWORDS, *_BOUNDS.values()
)
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """An array of messages such as '$.days: maximum', each naming a place and the keyword that it breaks.

    It is empty for a valid value, and for SQL null, which stands for an absent one. A keyword that is not supported
    is an error here, so that no rule is ever skipped in silence.
    """
    if unsupported := set(schema) - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"{path}: unsupported schema keywords {sorted(unsupported)}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{path}: additionalProperties must be true or false")

    def check(text: Column) -> Column:
        own = [
            when(broken, lit(f"{path}: {keyword}"))
            for keyword, broken in _keyword_checks(value, text, schema)
        ]
        found = [array_compact(array(*own).cast("array<string>"))]
        if "items" in schema:
            items = value.cast("array<variant>")
            faults = flatten(
                transform(
                    items,
                    lambda item: schema_violations(item, schema["items"], f"{path}[]"),
                )
            )
            found.append(
                when(
                    _is_json_type(value, text, "array"), array_distinct(faults)
                ).otherwise(array())
            )
        if schema.keys() & _OBJECT_KEYWORDS:
            members = let(
                value.cast("map<string,variant>"),
                lambda fields: _property_violations(fields, schema, path),
            )
            found.append(
                when(_is_json_type(value, text, "object"), members).otherwise(array())
            )
        return concat(*found)

    return let(to_json(value), check)


def _is_json_type(value: Column, text: Column, kind: str) -> Column:
    begins_right = text.rlike(_TYPE_PATTERNS[kind])
    return (
        begins_right & (value.try_cast("double") % 1 == 0)
        if kind == "integer"
        else begins_right
    )


def _keyword_checks(
    value: Column, text: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Each keyword that concerns the value itself, with the condition under which it is broken."""
    if "type" in schema:
        kinds = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~array_contains(
            array(*(_is_json_type(value, text, kind) for kind in kinds)), True
        )
    if "enum" in schema:
        yield "enum", ~text.isin(
            *(to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"])
        )
    if "pattern" in schema:
        yield "pattern", _is_json_type(value, text, "string") & ~value.try_cast(
            "string"
        ).rlike(schema["pattern"])
    measures = {
        "number": value.try_cast("double"),
        "string": length(value.try_cast("string")),
        "array": array_size(value.try_cast("array<variant>")),
    }
    for kind, (least, most) in _BOUNDS.items():
        if least in schema:
            yield least, _is_json_type(value, text, kind) & (
                measures[kind] < schema[least]
            )
        if most in schema:
            yield most, _is_json_type(value, text, kind) & (
                measures[kind] > schema[most]
            )


def _property_violations(fields: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    present = map_keys(fields)

    def each(names: Column, keyword: str) -> Column:
        return transform(
            names, lambda name: concat(lit(f"{path}."), name, lit(f": {keyword}"))
        )

    found = [
        each(
            array_except(
                lit(list(schema.get("required", ()))).cast("array<string>"), present
            ),
            "required",
        )
    ]
    if not schema.get("additionalProperties", True):
        declared = lit(list(properties)).cast("array<string>")
        found.append(each(array_except(present, declared), "additionalProperties"))
    for name, member in properties.items():
        found.append(
            schema_violations(
                try_element_at(fields, lit(name)), member, f"{path}.{name}"
            )
        )
    return concat(*found)
