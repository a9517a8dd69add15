"""Format tool-use conversations: join calls to their results, order and validate them, and serialise to canonical JSON.

Canonical JSON is compact, with sorted object keys and minimal escaping. Arguments that differ only in whitespace, key
order or escaping therefore serialise to the same bytes. Everything runs in built-in expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from cabstand.llm.columns import group_key
from cabstand.llm.crowds import add_row_number_by_range
from cabstand.llm.json_schema import schema_violations
from cabstand.operators.skew import Lookup, detect_hot_keys
from cabstand.workspace import materialize

_TEXT, _CALL, _RESULT = range(3)
_SPAN_KEYS = ("conv_id", "first_turn")


def link_tool_calls(
    turns: DataFrame, calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per turn, call and result: `conv_id`, `turn`, `order` in the turn, JSON `message` and `problems`.

    `turns` has conv_id, turn, role and text. `calls` has conv_id, turn, call_id, name, arguments (JSON text) and
    depends_on (an array of call ids). `results` has conv_id, call_id and content. `tools` maps each tool's name to the
    JSON Schema of its arguments. Other columns are ignored.

    A turn's text comes first, then its calls in topological layers, each layer followed by its results. Each call is
    assigned to the first layer after all its dependencies. Ties are broken by call id, then by message hash.

    No rows are dropped; validation errors are listed in `problems`. A call may be flagged with 'unanswered',
    'unknown_tool', 'malformed_arguments' (kept as a string), schema violations, 'unmet_dependency' (on a call that is
    missing or in a later turn) or 'circular_dependency', in which case it sorts last. A result without a call is an
    'orphan_result' and has a null turn. Calls or results with duplicate ids, including duplicate rows, are flagged with
    'repeated_id', and the results are matched to the earliest such call. A null call id never matches. Null is treated
    as a regular conversation id or turn. Other nulls are written as JSON null, and texts are never truncated. Empty
    input gives empty output.
    """
    calls = calls.select(
        "conv_id",
        "turn",
        "call_id",
        "name",
        "arguments",
        "depends_on",
        lit(_CALL).alias("kind"),
    )
    results = results.select(
        "conv_id", "call_id", "content", lit(_RESULT).alias("kind")
    )
    events_df = calls.unionByName(results, allowMissingColumns=True).withColumns(
        {
            "link": _call_join_key("call_id"),
            "spread": xxhash64("conv_id", "turn", "arguments", "content"),
        }
    )
    call_lookup = _as_hash_build_side(
        _with_dependency_layers(
            _as_hash_build_side(_aggregate_by_call_id(events_df)),
            events_df.where(col("kind") == _CALL),
        )
    )
    joined_df = call_lookup.attach(events_df, ["link"], spread_by="spread", how="left")

    is_call = col("kind") == _CALL
    parsed_args = col("parsed")
    call = _sorted_struct(
        id=col("call_id"),
        name=col("name"),
        arguments=coalesce(parsed_args, col("arguments").cast("variant")),
        depends_on=sort_array(
            array_distinct(array_compact(coalesce("depends_on", array())))
        ),
    )
    call_message = _to_json_object(role=lit("assistant"), tool_call=call)
    result_message = _to_json_object(
        role=lit("tool"),
        tool_call_id=col("call_id"),
        name=col("call_name"),
        content=col("content"),
    )
    tool_messages_df = joined_df.withColumn(
        "parsed", try_parse_json("arguments")
    ).select(
        "conv_id",
        when(is_call, col("turn")).otherwise(col("call_turn")).alias("turn"),
        coalesce("layer", lit(0)).alias("layer"),
        "kind",
        "call_id",
        when(is_call, call_message).otherwise(result_message).alias("message"),
        when(is_call, _call_problems(parsed_args, tools))
        .otherwise(_result_problems())
        .alias("problems"),
    )
    text_messages_df = turns.select(
        "conv_id",
        "turn",
        lit(0).alias("layer"),
        lit(_TEXT).alias("kind"),
        _to_json_object(role=col("role"), content=col("text")).alias("message"),
        _matching_condition_names().alias("problems"),
    )
    sort_key = struct("layer", "kind", "call_id", xxhash64("message").alias("tie"))
    messages = text_messages_df.unionByName(tool_messages_df, allowMissingColumns=True)
    return messages.select(
        "conv_id", "turn", sort_key.alias("order"), "message", "problems"
    )


def serialise_conversations(
    messages: DataFrame, max_turns: int = 1024, max_messages: int = 4096
) -> DataFrame:
    """Aggregate the output of `link_tool_calls` into JSON lines of the form {"messages":[...]}.

    Return `conv_id`, `first_turn`, `part`, `n_messages`, the distinct `problems` and the `json`. A conversation is
    normally one line. Very long ones are distributed across tasks in spans of `max_turns`, each split into parts of at
    most `max_messages`; read their lines in `first_turn`, `part` order. Messages with a null turn form their own span.
    Spans skewed by null ids or duplicate turns are numbered across multiple tasks, with the same result.
    """
    first_turn = col("turn") - pmod("turn", lit(max_turns))
    spans_df = messages.withColumns(
        {"first_turn": first_turn, "order": struct("turn", "order")}
    )
    spans_df = spans_df.select(*_SPAN_KEYS, "order", "message", "problems")
    row_index = row_number().over(Window.partitionBy(*_SPAN_KEYS).orderBy("order")) - 1
    is_hot_key = detect_hot_keys(spans_df, _SPAN_KEYS)
    if is_hot_key is None:
        return _build_json_lines(spans_df.withColumn("place", row_index), max_messages)
    unskewed_df = _build_json_lines(
        spans_df.where(~is_hot_key).withColumn("place", row_index), max_messages
    )
    return unskewed_df.union(
        _build_json_lines(
            add_row_number_by_range(
                spans_df.where(is_hot_key), _SPAN_KEYS, "order", "place"
            ),
            max_messages,
        )
    )


def _build_json_lines(numbered_df: DataFrame, max_messages: int) -> DataFrame:
    sorted_messages = sort_array(collect_list(struct("place", "message"))).message
    return numbered_df.groupBy(
        *_SPAN_KEYS, floor(col("place") / max_messages).alias("part")
    ).agg(
        count("*").alias("n_messages"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit('{"messages":['), array_join(sorted_messages, ","), lit("]}")).alias(
            "json"
        ),
    )


def _call_join_key(call_id_col: str) -> Column:
    return when(col(call_id_col).isNotNull(), group_key("conv_id", call_id_col))


def _as_hash_build_side(df: DataFrame) -> Lookup:
    """Materialize `df` as the build side of a shuffle hash join, since one narrow row per call id partitions evenly."""
    return Lookup(materialize(df), "shuffle_hash")


def _aggregate_by_call_id(events_df: DataFrame) -> DataFrame:
    """Return the call and result counts for each call id, with the turn and tool name of its earliest call."""
    is_call = col("kind") == _CALL
    call = struct(col("turn").alias("call_turn"), col("name").alias("call_name"))
    keyed_df = events_df.where(col("link").isNotNull())
    counts_df = keyed_df.groupBy("link").agg(
        count_if(is_call).alias("calls"),
        count_if(~is_call).alias("results"),
        F.min(when(is_call, call)).alias("call"),
    )
    return counts_df.select("link", "calls", "results", "call.*")


def _with_dependency_layers(call_lookup: Lookup, calls: DataFrame) -> DataFrame:
    """Add each call id's topological `layer` and flags for `unmet` and `circular` dependencies.

    Layers are computed as in Kahn's algorithm, for all conversations at once. Only dependencies within a turn are
    followed, so the longest chain of calls in a single turn determines the number of iterations.
    """
    dependencies_df = calls.where(col("link").isNotNull()).withColumn(
        "needed", explode(array_compact("depends_on"))
    )
    dependencies_df = dependencies_df.select(
        col("link").alias("caller"), "turn", _call_join_key("needed").alias("link")
    )
    same_turn = col("call_turn").eqNullSafe(col("turn"))
    is_satisfied = coalesce(
        (col("calls") > 0) & (same_turn | (col("call_turn") < col("turn"))), lit(False)
    )
    edges_df = call_lookup.attach(
        dependencies_df, ["link"], spread_by="caller", how="left"
    ).where(same_turn | ~is_satisfied)
    edges_df = materialize(edges_df.select("caller", "link", is_satisfied.alias("met")))

    def get_distinct_callers(df: DataFrame) -> DataFrame:
        return df.select(col("caller").alias("link")).distinct()

    flags_df = get_distinct_callers(edges_df.where("not met")).withColumn(
        "mark", lit("unmet")
    )
    pending = Lookup.of(get_distinct_callers(edges_df.where("met")))
    while pending.row_count:
        flags_df = flags_df.union(pending.rows.withColumn("mark", lit("waited")))
        next_pending = Lookup.of(
            get_distinct_callers(
                pending.attach(
                    edges_df.where("met"), ["link"], spread_by="caller", how="left_semi"
                )
            )
        )
        if next_pending.row_count == pending.row_count:
            flags_df = flags_df.union(
                next_pending.rows.withColumn("mark", lit("circular"))
            )
            break
        pending = next_pending
    layers_df = flags_df.groupBy("link").agg(
        count_if(col("mark") == "waited").alias("layer"),
        *(bool_or(col("mark") == flag).alias(flag) for flag in ("unmet", "circular")),
    )
    return call_lookup.rows.join(layers_df.hint("shuffle_hash"), "link", "left")


def _call_problems(arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    name = col("name")
    violations_by_tool = (
        when(name == tool, schema_violations(arguments, schema))
        for tool, schema in tools.items()
    )
    problems = _matching_condition_names(
        malformed_arguments=arguments.isNull(),
        unanswered=coalesce("results", lit(0)) == 0,
        repeated_id=col("calls") > 1,
        unmet_dependency=col("unmet"),
        circular_dependency=col("circular"),
    )
    return concat(problems, coalesce(*violations_by_tool, lit(["unknown_tool"])))


def _result_problems() -> Column:
    return _matching_condition_names(
        orphan_result=coalesce("calls", lit(0)) == 0, repeated_id=col("results") > 1
    )


def _matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items())).cast(
            "array<string>"
        )
    )


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _to_json_object(**fields: Column) -> Column:
    return to_json(_sorted_struct(**fields), {"ignoreNullFields": "false"})
