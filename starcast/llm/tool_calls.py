"""Convert chat logs with tool calls to ordered, validated, canonical JSON using only Spark SQL.

The input has one row per message and follows `MESSAGE_SCHEMA`. A message may issue multiple calls,
which may depend on each other and on earlier calls. A message with the role `tool` is the result
of the call referenced by its `tool_call_id`, regardless of where it appears in the log.

Each text, call and result is a step. Steps are linked and sorted without their bodies (texts and
arguments), which are shuffled once at the end and never materialized. No task has to hold a whole
conversation, so the input can be arbitrarily skewed by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from starcast.llm.expressions import let, or_empty
from starcast.llm.json_schema import parse_schema, parse_strict_json, schema_violations
from starcast.operators.frames import with_columns_once
from starcast.operators.keyed import lookup
from starcast.operators.salting import salted_lookup
from starcast.storage.scratch import (
    materialize,
    materialize_result,
    eager_shuffle_cleanup,
)

MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string,"
    " depends_on: array<string>>>, tool_call_id string"
)
CALL_ROLE, RESULT_ROLE = "tool_call", "tool"

# A step is keyed by its message hash and its index in the message: 0 for text, 1 onward for calls.
_STEP_KEY = "message", "serial"
_TEXT_WAVE, _CYCLIC_WAVE = -1, 2**31 - 1


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each step's `conv_id`, `position`, `role`, `call_id`, `problems` and `json`.

    `tools` contains each tool's `name` and the JSON Schema of its `parameters`. Positions are
    zero-based and ordered by turn. A message's text is followed by its calls in topological levels
    (waves): first the calls that depend on no others in the message, then their results, then the
    calls that depend on those, and so on.

    Invalid steps are kept and flagged in `problems`. Calls in a dependency cycle sort last in their
    message, a duplicate call id resolves to its first call, and an orphan result stays at its own
    turn. Duplicate rows are dropped. Distinct messages in the same turn are ordered by hash, and
    null turns sort first. Null `conv_id`s form one conversation. Null text is treated as empty, and
    long text is never truncated. Duplicate tools use the lexicographically greatest schema. The
    `tool_calls` and `tool_call_id` columns are optional, extra columns are ignored, and empty input
    produces empty output. `messages` is scanned twice.
    """
    hashed = _with_message_hash(messages)
    with eager_shuffle_cleanup(spark := messages.sparkSession):
        metadata = materialize_result(
            spark,
            lambda: _assign_positions(_link_results_to_calls(_build_steps(hashed))),
            "outline",
        )
    schemas = tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
    schemas = schemas.select("name", parse_schema(col("parameters")).alias("schema"))
    steps = metadata.join(_extract_step_bodies(hashed), list(_STEP_KEY))
    steps = salted_lookup(
        steps, materialize(schemas, "tool-schemas"), "name", sample_from=metadata
    )
    return _serialise_steps(steps)


def pack_chats(formatted_steps: DataFrame, max_messages: int = 1024) -> DataFrame:
    """Aggregate the output of `format_chats` into one `json` array per `conv_id` and `part`.

    Conversations longer than `max_messages` are split into multiple parts. `sound` is true if no
    step in the part has `problems`.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    part = floor(col("position") / max_messages).alias("part")
    return formatted_steps.groupBy("conv_id", part).agg(
        bool_and(size("problems") == 0).alias("sound"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def _is_call() -> Column:
    return col("serial") > 0


def _is_result() -> Column:
    return col("role").eqNullSafe(RESULT_ROLE)


def _link(call_id: Column) -> Column:
    """Build the (`conv_id`, `call_id`) join key. Using a struct lets null `conv_id`s match."""
    return when(call_id.isNotNull(), struct("conv_id", call_id.alias("call_id")))


def _problem_names(**checks: Column) -> Column:
    """Return an array of the problem names whose conditions are true."""
    return array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )


def _dependency_depths(calls: Column) -> Column:
    """Compute the length of each call's longest dependency chain within its message.

    Each pass resolves the calls whose dependencies are already resolved. Calls in or downstream
    of a cycle keep a null depth.
    """

    def find_deps(ids: Column, call: Column) -> Column:
        positions = transform(
            or_empty(call["depends_on"]), lambda id_: array_position(ids, id_)
        )
        return F.filter(positions.cast("array<int>"), lambda position: position > 0)

    def resolve_depths(graph: Column) -> Column:
        def get_depth(depths: Column, deps: Column) -> Column:
            def update_max_depth(acc: Column, position: Column) -> Column:
                is_resolved = acc.isNotNull() & depths[position - 1].isNotNull()
                return when(is_resolved, greatest(acc, depths[position - 1] + 1))

            return aggregate(deps, lit(0), update_max_depth)

        def run_pass(depths: Column, _: Column) -> Column:
            has_unresolved = exists(depths, lambda depth: depth.isNull())
            return when(
                has_unresolved, transform(graph, lambda deps: get_depth(depths, deps))
            ).otherwise(depths)

        return aggregate(
            graph, array_repeat(lit(None).cast("int"), size(graph)), run_pass
        )

    return let(
        let(calls["id"], lambda ids: transform(calls, lambda c: find_deps(ids, c))),
        resolve_depths,
    )


def _with_message_hash(messages: DataFrame) -> DataFrame:
    """Conform to `MESSAGE_SCHEMA` and add `message`, the row's SHA-256 truncated to 128 bits."""
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    missing_fields = (field for field in schema if field.name not in messages.columns)
    null_cols = {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    conformed = messages.withColumns(null_cols).to(schema).fillna("", "text")
    digest = unhex(sha2(to_json(struct(*schema.names)), 256))
    return with_columns_once(conformed, message=substring(digest, 1, 16))


def _extract_step_bodies(messages: DataFrame) -> DataFrame:
    """Extract the `body` of each step. Duplicate messages are combined map-side."""
    bodies = concat(array("text"), or_empty("tool_calls.arguments"))
    exploded = messages.select("message", posexplode(bodies).alias("serial", "body"))
    return exploded.dropDuplicates(list(_STEP_KEY))


def _build_steps(messages: DataFrame) -> DataFrame:
    """Explode distinct messages into materialized steps, omitting empty text alongside calls."""
    calls = or_empty("tool_calls")
    has_text = _is_result() | (col("text") != "") | (size(calls) == 0)
    metadata = messages.withColumns(
        {
            "has_text": has_text,
            "tool_calls": transform(calls, lambda call: call.dropFields("arguments")),
        }
    )

    def make_step(
        wave: Column, role: Column, call_id: Column, name: Column, deps: Column
    ) -> Column:
        fields = {
            "wave": wave,
            "role": role,
            "call_id": call_id,
            "name": name,
            "depends_on": deps,
        }
        return struct(*(value.alias(key) for key, value in fields.items()))

    def make_call_step(call: Column, wave: Column) -> Column:
        deps = sort_array(array_distinct(or_empty(call["depends_on"])))
        wave = coalesce(wave, lit(_CYCLIC_WAVE))
        return make_step(wave, lit(CALL_ROLE), call["id"], call["name"], deps)

    result_call_id = when(_is_result(), col("tool_call_id"))
    text_step = make_step(
        lit(_TEXT_WAVE), col("role"), result_call_id, lit(None), lit(None)
    )
    step_array = concat(
        array(text_step), zip_with(calls, _dependency_depths(calls), make_call_step)
    )
    steps = (
        metadata.drop("text")
        .distinct()
        .select("*", posexplode(step_array).alias("serial", "step"))
        .filter(_is_call() | col("has_text"))
        .select("conv_id", "turn", *_STEP_KEY, "step.*")
    )
    return materialize(steps, "steps")


def _link_results_to_calls(steps: DataFrame) -> DataFrame:
    """Join results to calls and flag `problems`. A result inherits its call's `place` and name."""
    sort_key = struct("turn", "message", "wave", "serial")
    steps = steps.withColumn("link", _link(col("call_id")))
    first_call = F.min(when(_is_call(), struct(sort_key.alias("place"), "name")))
    links = steps.dropna(subset="link").groupBy("link")
    links = links.agg(
        first_call.alias("call"), count_if(_is_result()).alias("n_results")
    )
    links = materialize(links, "tool-links").hint("shuffle_hash")

    deps = steps.select(
        "conv_id", "turn", "wave", *_STEP_KEY, explode("depends_on").alias("needed")
    )
    deps = salted_lookup(deps.withColumn("link", _link(col("needed"))), links, "link")
    is_met = (col("call.place") < sort_key) & (col("n_results") > 0)
    unmet = (
        deps.filter(~is_met.eqNullSafe(True))
        .groupBy(*_STEP_KEY)
        .agg(count("*").alias("unmet"))
    )

    joined = lookup(
        salted_lookup(steps, links, "link"), materialize(unmet, "unmet"), *_STEP_KEY
    )
    is_first_call = col("call.place") == sort_key
    is_cyclic = col("wave") == _CYCLIC_WAVE
    problems = _problem_names(
        missing_role=col("role").isNull(),
        orphan_result=_is_result() & col("call").isNull(),
        missing_id=_is_call() & col("call_id").isNull(),
        repeated_id=_is_call() & ~is_first_call,
        missing_result=is_first_call & (col("n_results") == 0),
        repeated_result=is_first_call & (col("n_results") > 1),
        cyclic_dependency=is_cyclic,
        unmet_dependency=(col("unmet") > 0) & ~is_cyclic,
    )
    matched_call = when(_is_result(), col("call"))
    return joined.withColumns(
        {
            "problems": problems,
            "place": coalesce(matched_call["place"], sort_key),
            "name": coalesce(matched_call["name"], "name"),
        }
    )


def _assign_positions(steps: DataFrame) -> DataFrame:
    """Assign each step's `position` with one range-partitioned sort, which may split a chat.

    A `stretch` is the steps of one chat in one partition. Rows are numbered in sort order,
    materialized so that a task retry can't renumber them, and offset by the row counts of the
    chat's preceding partitions.
    """
    wave_key = "conv_id", "place.turn", "place.message", "place.wave"
    sorted_steps = steps.orderBy(
        *wave_key, _is_result(), "place.serial", "turn", "message"
    ).select(
        struct("conv_id", spark_partition_id().alias("task")).alias("stretch"),
        monotonically_increasing_id().alias("row_no"),
        *(
            output_cols := [
                *_STEP_KEY,
                "role",
                "call_id",
                "name",
                "depends_on",
                "problems",
            ]
        ),
    )
    numbered = materialize(sorted_steps, "ordered-steps")
    counts = numbered.groupBy("stretch").agg(
        count("*").alias("n"), F.max("row_no").alias("last")
    )
    running_count = F.sum("n").over(
        Window.partitionBy("stretch.conv_id").orderBy("stretch.task")
    )
    offsets = counts.select("stretch", (running_count - 1 - col("last")).alias("shift"))
    position = (col("row_no") + col("shift")).alias("position")
    return lookup(numbered, materialize(offsets, "shifts"), "stretch").select(
        "stretch.conv_id", position, *output_cols
    )


def _serialise_steps(steps: DataFrame) -> DataFrame:
    """Validate call arguments and convert steps to JSON with sorted keys, omitting null fields."""
    body = col("body")
    parsed = col("parsed")
    schema = col("schema")
    fields = {
        "arguments": parsed,
        "content": when(~_is_call(), body),
        "depends_on": col("depends_on"),
        "id": col("call_id"),
        "name": col("name"),
        "raw_arguments": when(_is_call() & parsed.isNull(), body),
        "role": col("role"),
    }
    event = struct(*(value.alias(key) for key, value in fields.items()))
    precheck_problems = _problem_names(
        unknown_tool=_is_call() & schema.isNull(),
        malformed_arguments=_is_call() & parsed.isNull(),
    )
    violations = when(
        parsed.isNotNull() & schema.isNotNull(), schema_violations(parsed, schema)
    )
    return with_columns_once(
        steps, parsed=when(_is_call(), parse_strict_json(body))
    ).select(
        "conv_id",
        "position",
        "role",
        "call_id",
        concat("problems", precheck_problems, or_empty(violations)).alias("problems"),
        to_json(event, {"ignoreNullFields": "true"}).alias("json"),
    )
