"""Validate JSON values in Spark SQL against JSON Schemas supplied as column values.

The following keywords are supported at any depth; all others are ignored:

- any value: `type`, `enum`, `const`, `allOf`, `anyOf`, `oneOf`, `not`, `$ref`
- numbers: `minimum`, `maximum`, `exclusiveMinimum`, `exclusiveMaximum`, `multipleOf`
- strings: `minLength`, `maxLength`, `pattern`
- arrays: `items`, `prefixItems`, `minItems`, `maxItems`, `uniqueItems`
- objects: `properties`, `additionalProperties`, `required`, `minProperties`, `maxProperties`

A `$ref` is a JSON Pointer into the same schema, such as `#/$defs/Point`, and may be recursive. An
unresolvable reference is reported as a violation. A `pattern` is a Java regular expression; an
invalid pattern raises an error.

SQL expressions cannot recurse, so the value and schema are traversed breadth-first. Each subschema
of a choice keyword (`anyOf`, `oneOf`, `not`) collects violations in its own scope. Choices are
evaluated after the traversal, deepest first, by counting the scopes that have no violations.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    flatten,
    format_string,
    get,
    least,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    replace,
    rlike,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_mod,
    try_variant_get,
    when,
    xxhash64,
)

from starcast.functions.json_values import parse_line
from starcast.llm.expressions import let, or_empty

_FIELDS = "map<string,variant>"
_ITEMS = "array<variant>"
_NAMES = "array<string>"
_VIOLATIONS_TYPE = "array<struct<scope: bigint, text: string>>"
_CHOICES_TYPE = (
    "array<struct<scope: bigint, path: string, keyword: string, scopes: array<bigint>>>"
)
_CHOICE_KEYWORDS = "anyOf", "oneOf", "not"
_ROOT_SCOPE = 0

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_NESTING = 1000


def parse_strict_json(text: Column) -> Column:
    """Parse text as a VARIANT, or return null unless it is one JSON value with no duplicate keys.

    `to_json` serializes the result with sorted keys, no whitespace and no trailing decimal zeros.
    """

    def extract_single_value(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
        return when(is_single_value, try_variant_get(parsed, "$[0]", "variant"))

    return let(parse_line(text), extract_single_value)


def parse_schema(text: Column) -> Column:
    """Parse a schema for `schema_violations`, returning null if the text is not valid JSON.

    `levels` is an upper bound on the non-recursive traversal depth: the number of opening braces
    plus one. `composed` is true if multiple subschemas may apply to the same value.
    """

    def build_struct(root: Column) -> Column:
        levels = (regexp_count(text, lit(r"\{")) + 1).alias("levels")
        is_composed = (
            to_json(root).rlike(r'"(\$ref|allOf|anyOf|oneOf|not)":').alias("composed")
        )
        return when(root.isNotNull(), struct(root.alias("root"), levels, is_composed))

    return let(parse_strict_json(text), build_struct)


def _make_node(
    path: Column, value: Column, schema: Column, scope: Column, visited_refs: Column
) -> Column:
    """Pair a value with its schema, precomputing the fields shared by all checks."""

    def build_struct(spark_type: Column) -> Column:
        json_type = when(spark_type == "VOID", "null")
        for name in ("string", "object", "array", "boolean"):
            json_type = json_type.when(spark_type.startswith(name.upper()), name)
        return struct(
            path.alias("path"),
            value.alias("value"),
            schema.alias("schema"),
            schema.try_cast(_FIELDS).alias("keywords"),
            scope.alias("scope"),
            visited_refs.cast(_NAMES).alias("followed"),
            json_type.otherwise("number").alias("type"),
            when(json_type.isNull(), value.try_cast("double")).alias("number"),
            value.try_cast(_FIELDS).alias("fields"),
            value.try_cast(_ITEMS).alias("items"),
        )

    return let(schema_of_variant(value), build_struct)


def _resolve_pointer(pointer: Column, root: Column) -> Column:
    """Resolve a JSON Pointer against the root schema, returning null if it is unresolvable."""

    def resolve_token(parent: Column, token: Column) -> Column:
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        array_item = get(parent.try_cast(_ITEMS), token.try_cast("int"))
        return coalesce(parent.try_cast(_FIELDS)[key], array_item)

    tokens = regexp_extract_all(pointer, lit("/([^/]*)"))
    return when(pointer.rlike("^#(/|$)"), aggregate(tokens, root, resolve_token))


def _to_json_strings(values: Column) -> Column:
    return transform(values, lambda value: to_json(value))


def _violates_keyword(
    node: Column, name: Column, constraint: Column, root: Column
) -> Column:
    """Check whether a value violates a keyword that needs no subschema evaluation."""
    allowed_types = coalesce(
        constraint.try_cast(_NAMES), array(constraint.try_cast("string"))
    )
    narrowed_type = when(node["number"] % 1 == 0, "integer").otherwise(node["type"])
    value_json = to_json(node["value"])
    n_items = array_size(node["items"])
    string_value = when(node["type"] == "string", node["value"].cast("string"))
    n_fields = array_size(map_keys(node["fields"]))
    # Use decimals because 0.3 is not a multiple of 0.1 in floating point.
    remainder = try_mod(
        *(x.try_cast("decimal(38,18)") for x in (node["value"], constraint))
    )
    has_duplicates = size(array_distinct(_to_json_strings(node["items"]))) < n_items
    is_violated = (
        when(
            name == "type",
            ~arrays_overlap(allowed_types, array(node["type"], narrowed_type)),
        )
        .when(
            name == "enum",
            ~array_contains(_to_json_strings(constraint.try_cast(_ITEMS)), value_json),
        )
        .when(name == "const", value_json != to_json(constraint))
        .when(name == "pattern", ~rlike(string_value, constraint.try_cast("string")))
        .when(name == "multipleOf", node["number"].isNotNull() & (remainder != 0))
        .when(name == "uniqueItems", constraint.try_cast("boolean") & has_duplicates)
        .when(
            name == "$ref",
            _resolve_pointer(constraint.try_cast("string"), root).isNull(),
        )
    )
    for min_keyword, max_keyword, actual, compare in (
        ("minimum", "maximum", node["number"], operator.lt),
        ("exclusiveMinimum", "exclusiveMaximum", node["number"], operator.le),
        ("minLength", "maxLength", length(string_value), operator.lt),
        ("minItems", "maxItems", n_items, operator.lt),
        ("minProperties", "maxProperties", n_fields, operator.lt),
    ):
        is_violated = is_violated.when(
            name == min_keyword, compare(actual, constraint.try_cast("double"))
        )
        is_violated = is_violated.when(
            name == max_keyword, compare(constraint.try_cast("double"), actual)
        )
    return is_violated


def _make_violation(scope: Column, path: Column, keyword: Column) -> Column:
    return struct(scope.alias("scope"), concat(path, lit(": "), keyword).alias("text"))


def _direct_violations(node: Column, root: Column) -> Column:
    """Return a node's violations of its own schema, excluding subschemas."""
    scope, path = node["scope"], node["path"]

    def make_required_violation(key: Column) -> Column:
        return _make_violation(
            scope, format_string("%s.%s", path, key), lit("required")
        )

    def validate_keyword(keyword: Column) -> Column:
        name = keyword["key"]
        constraint = keyword["value"]
        missing_keys = array_except(
            constraint.try_cast(_NAMES), map_keys(node["fields"])
        )
        violations = when(
            name == "required", transform(missing_keys, make_required_violation)
        )
        keyword_violation = array(_make_violation(scope, path, name))
        return or_empty(
            violations.when(
                _violates_keyword(node, name, constraint, root), keyword_violation
            )
        )

    forbidden = array(_make_violation(scope, path, lit("forbidden")))
    return coalesce(
        flatten(transform(map_entries(node["keywords"]), validate_keyword)),
        or_empty(when(to_json(node["schema"]) == "false", forbidden)),
    )


def _child_nodes(node: Column) -> Column:
    """Return a node for each object field or array item that has an applicable subschema."""
    keywords = node["keywords"]

    def make_child(path_suffix: Column, value: Column, schema: Column) -> Column:
        path = concat(node["path"], path_suffix).alias("path")
        return struct(path, value.alias("value"), schema.alias("schema"))

    def make_field_children(properties: Column) -> Column:
        def make_field_child(field: Column) -> Column:
            schema = coalesce(
                properties[field["key"]], keywords["additionalProperties"]
            )
            return make_child(concat(lit("."), field["key"]), field["value"], schema)

        return transform(map_entries(node["fields"]), make_field_child)

    def make_item_child(value: Column, index: Column) -> Column:
        prefix_schema = get(keywords["prefixItems"].try_cast(_ITEMS), index)
        path_suffix = concat(lit("["), index, lit("]"))
        return make_child(
            path_suffix, value, coalesce(prefix_schema, keywords["items"])
        )

    properties = keywords["properties"].try_cast(_FIELDS)
    children = or_empty(
        coalesce(
            let(properties, make_field_children),
            transform(node["items"], make_item_child),
        )
    )
    return transform(
        F.filter(children, lambda child: child["schema"].isNotNull()),
        lambda child: _make_node(
            child["path"], child["value"], child["schema"], node["scope"], array()
        ),
    )


def _subschemas(keyword: Column) -> Column:
    """Return a keyword's subschemas as an array, wrapping a single subschema if needed."""
    return coalesce(keyword["value"].try_cast(_ITEMS), array(keyword["value"]))


def _filter_keywords(node: Column, *names: str) -> Column:
    return or_empty(
        F.filter(map_entries(node["keywords"]), lambda k: k["key"].isin(*names))
    )


def _scope_id(node: Column, subschema: Column) -> Column:
    """Hash the value and subschema into a scope ID, since they alone determine the result."""
    return xxhash64(to_json(node["value"]), to_json(subschema))


def _composed_nodes(node: Column, root: Column) -> Column:
    """Return nodes pairing the same value with each composed or referenced subschema.

    Each `$ref` is followed only once per value.
    """

    def make_branch(schema: Column, scope: Column, visited_refs: Column) -> Column:
        return struct(
            schema.alias("schema"), scope.alias("scope"), visited_refs.alias("followed")
        )

    def expand_keyword(keyword: Column) -> Column:
        inherited_scope = when(keyword["key"] == "allOf", node["scope"])
        return transform(
            _subschemas(keyword),
            lambda schema: make_branch(
                schema, inherited_scope.otherwise(_scope_id(node, schema)), visited_refs
            ),
        )

    def to_node(branch: Column) -> Column:
        return _make_node(
            node["path"],
            node["value"],
            branch["schema"],
            branch["scope"],
            branch["followed"],
        )

    pointer = node["keywords"]["$ref"].try_cast("string")
    visited_refs = node["followed"]
    target = make_branch(
        _resolve_pointer(pointer, root),
        node["scope"],
        concat(visited_refs, array(pointer)),
    )
    ref_branches = or_empty(when(~array_contains(visited_refs, pointer), array(target)))
    inline_branches = flatten(
        transform(_filter_keywords(node, "allOf", *_CHOICE_KEYWORDS), expand_keyword)
    )
    return transform(concat(inline_branches, ref_branches), to_node)


def _choices(node: Column) -> Column:
    """Return a node's choice keywords, each with the `scopes` of its subschemas."""

    def make_choice(keyword: Column) -> Column:
        scopes = transform(_subschemas(keyword), lambda schema: _scope_id(node, schema))
        location = node["scope"].alias("scope"), node["path"].alias("path")
        return struct(
            *location, keyword["key"].alias("keyword"), scopes.alias("scopes")
        )

    return transform(_filter_keywords(node, *_CHOICE_KEYWORDS), make_choice)


def _evaluate_choice(found: Column, choice: Column) -> Column:
    """Append a violation to `found` if too few or too many of the choice's subschemas match."""

    def is_violated(n_valid: Column) -> Column:
        condition = when(choice["keyword"] == "anyOf", n_valid == 0)
        return condition.when(choice["keyword"] == "oneOf", n_valid != 1).otherwise(
            n_valid > 0
        )

    valid_scopes = F.filter(
        choice["scopes"], lambda scope: ~array_contains(found["scope"], scope)
    )
    violation = _make_violation(choice["scope"], choice["path"], choice["keyword"])
    return when(
        let(size(valid_scopes), is_violated), concat(found, array(violation))
    ).otherwise(found)


def schema_violations(value: Column, schema: Column) -> Column:
    """Return a VARIANT's sorted violations of a parsed schema, such as `$.tags[0]: type`."""
    root = schema["root"]
    is_composed = schema["composed"]

    def make_state(nodes: Column, found: Column, choices: Column) -> Column:
        return struct(
            nodes.alias("nodes"), found.alias("found"), choices.alias("choices")
        )

    def visit_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        nodes_to_expand = or_empty(when(is_composed, nodes))
        direct_violations = flatten(
            transform(nodes, lambda node: _direct_violations(node, root))
        )
        children = flatten(transform(nodes, _child_nodes))
        branches = flatten(
            transform(nodes_to_expand, lambda node: _composed_nodes(node, root))
        )
        choices = concat(
            flatten(transform(nodes_to_expand, _choices)), state["choices"]
        )
        next_state = make_state(
            concat(children, branches),
            concat(state["found"], direct_violations),
            choices,
        )
        return when(size(nodes) > 0, next_state).otherwise(state)

    max_depth = least(regexp_count(to_json(value), lit(r"[\[{]")), lit(_MAX_NESTING))
    levels = sequence(
        lit(1), schema["levels"] * when(is_composed, max_depth + 1).otherwise(1)
    )
    root_node = _make_node(
        lit("$"), value, root, lit(_ROOT_SCOPE).cast("bigint"), array()
    )
    initial_state = make_state(
        array(root_node), array().cast(_VIOLATIONS_TYPE), array().cast(_CHOICES_TYPE)
    )
    violations = aggregate(
        levels,
        initial_state,
        visit_level,
        lambda acc: aggregate(acc["choices"], acc["found"], _evaluate_choice),
    )
    root_violations = F.filter(
        violations, lambda violation: violation["scope"] == _ROOT_SCOPE
    )
    return sort_array(array_distinct(root_violations["text"]))
