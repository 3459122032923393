"""Chat messages with tool calls as canonical JSON lines.

Calls and results are linked by their identifier, whatever order they were
logged in.  A call whose arguments name the result of another,
``{"$result": "<call id>"}``, comes after it.  Arguments are checked against
the tools' schemas and written as canonical JSON: keys sorted, no spaces.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import written

USES = r'"\$result"\s*:\s*"([^"]*)"'
# Kinds of JSON values in a schema, and the types that a parsed value may have.
KINDS = {
    "string": r"STRING",
    "integer": r"BIGINT",
    "number": r"BIGINT|DOUBLE|DECIMAL.*",
    "boolean": r"BOOLEAN",
    "array": r"ARRAY.*",
    "object": r"OBJECT.*",
}


def _link(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of the same names, in which a null equals a null."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys))
    return left.join(renamed, same, how).drop(*(f"_{key}" for key in keys))


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, link, level``: calls that use no result have level 0, others one more than those used.

    Each turn of the loop settles the calls that use settled ones alone.  A use
    of a call that has a single open use itself is passed on to the call below,
    so that chains halve in every turn instead of losing one call.  Calls on a
    cycle, or above one, never settle and have a null level.  A use of an
    unknown call counts for nothing.
    """
    key = ["conv_id", "link"]
    # level = max(floor, distance + level of the used call, for each of ``uses``)
    known = calls.groupBy(*key).agg(F.min("arguments").alias("arguments"))
    found = F.array_distinct(F.regexp_extract_all("arguments", F.lit(USES), 1))
    uses = known.select(*key, F.explode(found).alias("used"))
    uses = _link(uses, known.select("conv_id", F.col("link").alias("used")), ["conv_id", "used"])
    use = F.struct(F.col("used").alias("used"), F.lit(1).cast("long").alias("distance"))
    used_by = uses.groupBy(*key).agg(F.collect_list(use).alias("uses"))
    nodes = written(
        _link(known.select(*key), used_by, key, "left").select(
            *key, F.lit(0).cast("long").alias("floor"), F.coalesce("uses", F.array()).alias("uses")
        )
    )
    n_open, before = nodes.filter("size(uses) > 0").count(), None
    while n_open and n_open != before:
        simple = nodes.filter("size(uses) <= 1").select(
            "conv_id",
            F.col("link").alias("used"),
            F.col("floor").alias("below"),
            F.get("uses", F.lit(0)).alias("next"),
        )
        # On a cycle distances would grow without end.
        distance = lambda further: F.when(
            further.isNotNull(), F.least(F.col("distance") + further, F.lit(2**40))
        )
        passed_on = F.struct(F.col("next.used").alias("used"), distance(F.col("next.distance")).alias("distance"))
        still = F.when(F.col("below").isNull(), F.struct("used", "distance")).when(
            F.col("next").isNotNull(), passed_on
        )
        settled = nodes.filter("size(uses) = 0")
        moved = (
            _link(nodes.select(*key, "floor", F.inline("uses")), simple, ["conv_id", "used"], "left")
            .groupBy(*key)
            .agg(
                F.greatest(F.max("floor"), F.max(distance(F.col("below")))).alias("floor"),
                F.collect_set(still).alias("uses"),  # no more than the call's arguments name
            )
        )
        nodes = written(settled.unionByName(moved))
        before, n_open = n_open, nodes.filter("size(uses) > 0").count()
    return nodes.select(*key, F.when(F.size("uses") == 0, F.col("floor")).alias("level"))


def _problems(arguments: Column, schema: Column) -> Column:
    """What is wrong with parsed arguments; ``schema`` is an array of (parameter, kind, required)."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    def wrong(p: Column) -> Column:
        value = F.try_element_at(given, p["parameter"])
        right = F.lit(False)
        for kind, pattern in KINDS.items():
            right = right | ((p["kind"] == kind) & F.schema_of_variant(value).rlike(f"^({pattern})$"))
        uses_result = F.schema_of_variant(value).contains("$result")
        return (
            F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"]))
            .when(value.isNotNull() & ~right & ~uses_result, F.concat(F.lit("not "), p["kind"], F.lit(" "), p["parameter"]))
        )

    names = F.transform(schema, lambda p: p["parameter"])
    unknown = F.transform(
        F.array_except(F.map_keys(given), names), lambda k: F.concat(F.lit("unknown "), k)
    )
    return (
        F.when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.concat(F.array_compact(F.transform(schema, wrong)), unknown)))
    )


def format_messages(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per message, call and result: ``conv_id``, its place, ``json`` and ``problems``.

    ``messages`` has conv_id, turn, role, text, ``calls`` (array of id, name
    and arguments as JSON text) and ``call_id`` (for role ``tool``).
    ``schemas`` has name, parameter, kind and required.  Sorting a
    conversation by ``turn, level, n, part`` gives an order in which every
    call follows the results that it uses and every result its call.  A call
    without a result, a result without a call, a repeated result, a cycle and a
    call or result without an identifier are named in ``problems``.  Null texts
    and roles are written as null, and messages whose ``conv_id`` is null form
    one conversation.
    """
    is_result = F.col("role").eqNullSafe("tool")
    calls = written(
        messages.filter(~is_result)
        .select("conv_id", "turn", F.posexplode("calls").alias("n", "c"))
        .select("conv_id", "turn", "n", "c.id", "c.name", "c.arguments")
    )
    place = F.struct("turn", "n")
    first = calls.groupBy("conv_id", "id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n_calls"))
    # Nothing is linked to a call without an identifier, or with that of an earlier one.
    own_link = F.concat_ws(",", F.lit("\0"), "turn", "n")
    calls = written(
        _link(calls, first.filter("id IS NOT NULL"), ["conv_id", "id"], "left").withColumn(
            "link", F.when(place.eqNullSafe(F.col("first")), F.col("id")).otherwise(own_link)
        )
    )
    key = ["conv_id", "link"]
    results = messages.filter(is_result).select(
        "conv_id", F.col("call_id").alias("link"), F.col("turn").alias("logged"), "text"
    )
    tools = schemas.groupBy("name").agg(
        F.array_sort(F.collect_set(F.struct("parameter", "kind", "required"))).alias("schema")
    )
    parsed = F.try_parse_json("arguments")
    linked = results.groupBy(*key).agg(F.count(F.lit(1)).alias("n_results"))
    placed = written(
        _link(_link(calls, _levels(calls), key, "left"), linked, key, "left")
        .join(tools, "name", "left")
        .withColumn(
            "problems",
            F.concat(
                _problems(parsed, F.col("schema")),
                F.when(F.col("level").isNull(), F.array(F.lit("cycle"))).otherwise(F.array()),
                F.when(F.col("id").isNull(), F.array(F.lit("no id"))).otherwise(F.array()),
                F.when(F.col("n_calls") > 1, F.array(F.lit("repeated id"))).otherwise(F.array()),
                F.when(F.col("n_results").isNull(), F.array(F.lit("no result"))).otherwise(F.array()),
            ),
        )
        .withColumn("arguments", F.coalesce(F.to_json(parsed), F.to_json(F.struct("arguments"))))
    )
    level = F.coalesce(F.col("level").cast("long"), F.lit(2**31))
    quoted = lambda c: F.coalesce(F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2), F.lit("null"))
    call_rows = placed.select(
        "conv_id", "turn", (level + 1).cast("long").alias("level"), "n", F.lit(0).alias("part"),
        F.concat(
            F.lit('{"arguments":'), "arguments", F.lit(',"id":'), quoted(F.col("id")),
            F.lit(',"name":'), quoted(F.col("name")), F.lit(',"type":"call"}'),
        ).alias("json"),
        "problems",
    )
    first_call = placed.groupBy(*key).agg(
        F.min(F.struct("turn", (level + 1).cast("long").alias("level"), "n")).alias("at")
    )
    repeated = F.col("n_results") > 1
    result_rows = (
        _link(_link(results, first_call, key, "left"), linked, key, "left")
        .select(
            "conv_id",
            F.coalesce("at.turn", "logged").alias("turn"),
            F.coalesce("at.level", F.lit(0)).alias("level"),
            F.coalesce("at.n", F.lit(0)).alias("n"),
            F.lit(1).alias("part"),
            F.concat(
                F.lit('{"content":'), quoted(F.col("text")), F.lit(',"id":'), quoted(F.col("link")),
                F.lit(',"type":"result"}'),
            ).alias("json"),
            F.when(F.col("link").isNull(), F.array(F.lit("no id")))
            .when(F.col("at").isNull(), F.array(F.lit("no call")))
            .when(repeated, F.array(F.lit("repeated result")))
            .otherwise(F.array().cast("array<string>"))
            .alias("problems"),
        )
    )
    message_rows = messages.filter(~is_result).select(
        "conv_id", "turn", F.lit(0).cast("long").alias("level"), F.lit(0).alias("n"),
        F.lit(0).alias("part"),
        F.concat(
            F.lit('{"content":'), quoted(F.col("text")), F.lit(',"role":'), quoted(F.col("role")),
            F.lit(',"type":"message"}'),
        ).alias("json"),
        F.array().cast("array<string>").alias("problems"),
    )
    return message_rows.unionByName(call_rows).unionByName(result_rows)
