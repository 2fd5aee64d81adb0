"""Schema drift profiling: fields and JSON types in raw documents, including undeclared ones."""

import json
import re
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.sources.documents import (
    SENTINEL_FIELD,
    evaluate_once,
    wrap_with_sentinel,
)
from matchlake.sources.scratch import materialize, materialized

# Maximum nesting depth traversed with Spark's variant functions; match documents have six levels.
_MAX_VARIANT_DEPTH = 8


def field_census(raw_matches: DataFrame) -> DataFrame:
    """Count leaf values and documents per game version, field path and JSON type.

    Paths have the form ``info.participants[].kills``. Payloads that are not a single JSON object
    are skipped; nothing else is validated. For duplicate keys, the last value is used.
    """
    with materialized(extract_variant_leaves(raw_matches), "leaves") as variant_leaves:
        documents = union_by_name(
            variant_leaves.filter(isnull("unwalked")).drop("unwalked"),
            _extract_text_leaves(variant_leaves.select("unwalked").dropna()),
        )
        counts = materialize(_count_leaves(documents), "fields")
    version_totals = counts.filter(isnull("field_path")).select(
        "game_version", col("document_count").alias("version_documents")
    )
    return (
        skew_safe_join(
            counts.filter(col("field_path").isNotNull()),
            version_totals,
            ["game_version"],
        )
        .withColumn("document_share", col("document_count") / col("version_documents"))
        .drop("version_documents")
    )


def extract_variant_leaves(raw_matches: DataFrame) -> DataFrame:
    """Extract each document's ``game_version`` and ``leaves`` by per-row breadth-first traversal.

    Leaves have the form ``number.info.gameId``. Payloads that exceed the maximum depth or cannot
    be parsed as a variant are returned in ``unwalked``.
    """
    envelope = try_parse_json(wrap_with_sentinel(col("payload")))
    parts = try_variant_get(envelope, f"$.{SENTINEL_FIELD}", "array<variant>")
    is_single_value = (size("parts") == 2) & try_variant_get(
        get("parts", 1), f"$.{SENTINEL_FIELD}", "boolean"
    )
    initial_state = _traversal_state(
        array(_node_struct(lit(""), col("root"))), array().cast("array<string>")
    )
    walk = aggregate(
        sequence(lit(0), lit(_MAX_VARIANT_DEPTH)), initial_state, _expand_next_level
    )
    version = try_variant_get("root", "$.info.gameVersion", "variant")
    version_string = when(_json_type(version) == "string", version.try_cast("string"))
    is_fully_traversed = isnotnull("root") & (size("walk.nodes") == 0)
    return (
        raw_matches.filter(col("payload").rlike(r"^\s*\{"))
        .select("payload", evaluate_once(parts).alias("parts"))
        .select(
            "payload",
            evaluate_once(when(is_single_value, get("parts", 0))).alias("root"),
        )
        .withColumn("walk", evaluate_once(walk))
        .select(
            version_string.alias("game_version"),
            "walk.leaves",
            when(~is_fully_traversed, col("payload")).alias("unwalked"),
        )
    )


def _node_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _traversal_state(nodes: Column, leaves: Column) -> Column:
    return struct(nodes.alias("nodes"), leaves.alias("leaves"))


def _expand_next_level(walk: Column, _: Column) -> Column:
    """Replace object and array nodes with their children, and append scalars to the leaves."""

    def get_children(node: Column) -> Column:
        members = map_entries(node["value"].try_cast("map<string, variant>"))
        elements = node["value"].try_cast("array<variant>")
        return coalesce(
            transform(
                members,
                lambda m: _node_struct(concat_ws(".", node["path"], m.key), m.value),
            ),
            transform(
                elements,
                lambda element: _node_struct(concat(node["path"], lit("[]")), element),
            ),
        )

    def to_leaf(node: Column, children: Column) -> Column:
        return when(children.isNull(), concat(_json_type(node["value"]), node["path"]))

    def build_next_state(child_arrays: Column) -> Column:
        leaves = array_compact(zip_with(walk["nodes"], child_arrays, to_leaf))
        return _traversal_state(
            flatten(array_compact(child_arrays)), concat(walk["leaves"], leaves)
        )

    # Transforming a single-element array binds the value to a variable, so it is evaluated once.
    return transform(array(transform(walk["nodes"], get_children)), build_next_state)[0]


def _json_type(value: Column) -> Column:
    type_names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    type_map = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    return coalesce(try_element_at(type_map, schema_of_variant(value)), lit("number"))


def _extract_text_leaves(payloads: DataFrame) -> DataFrame:
    """Extract leaves in Python, as a fallback for deep nesting, duplicate keys or invalid JSON."""
    json_types = {str: "string", float: "number", bool: "boolean", type(None): "null"}
    token_pattern = re.compile(
        r'[][{}]|(?:"(?:[^"\\]++|\\.)*+"?|[^][{}"]++)++', re.DOTALL
    )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    def parse_containers(text: str) -> list:
        """Parse each object or array separately, with ``[n]`` referencing the one at index ``n``."""
        containers, stack = [], [["["]]
        for token in (*token_pattern.findall(text), "]"):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}"):
                flat_json = "".join(stack.pop())
                containers.append(
                    json.loads(
                        flat_json, parse_int=float, parse_constant=reject_constant
                    )
                )
                if stack:
                    stack[-1].append(f"[{len(containers) - 1}]")
        if stack or len(containers.pop()) != 1:
            raise ValueError("The text is not one complete value.")
        return containers

    def extract_leaves(containers: list) -> dict:
        def dereference(value: object) -> object:
            return containers[int(value[0])] if isinstance(value, list) else value

        version = None
        leaves = []
        stack = [("", containers[-1])]
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                stack += [
                    (f"{path}.{name}", dereference(member))
                    for name, member in value.items()
                ]
            elif isinstance(value, list):
                stack += [(f"{path}[]", dereference(element)) for element in value]
            else:
                # JSON allows escaped lone surrogates, which UTF-8 cannot encode.
                leaves.append(
                    f"{json_types[type(value)]}{path}".encode(errors="replace")
                )
        match dereference(containers[-1].get("info")):
            case {"gameVersion": str(name)}:
                version = name.encode(errors="replace")
        return {"game_version": version, "leaves": leaves}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"game_version": pa.string(), "leaves": pa.list_(pa.string())}
        )
        for batch in batches:
            documents = []
            for text in batch[0].to_pylist():
                with suppress(ValueError, IndexError):
                    documents.append(extract_leaves(parse_containers(text)))
            yield pa.RecordBatch.from_pylist(documents, schema)

    return payloads.mapInArrow(
        process_batches, "game_version string, leaves array<string>"
    )


def _count_leaves(documents: DataFrame) -> DataFrame:
    """Count leaves per field with map-side aggregation. Null-path rows hold document totals."""
    # Emit all leaves, then the distinct leaves, then a null that counts the document itself.
    occurrences = posexplode(
        concat("leaves", array_distinct("leaves"), array(lit(None)))
    )
    exploded = documents.select(
        "game_version", size("leaves").alias("size"), occurrences
    )
    counts = exploded.groupBy("game_version", "col").agg(
        count_if(col("pos") < col("size")).alias("leaves"),
        count_if(col("pos") >= col("size")).alias("document_count"),
    )
    leaf_parts = split("col", r"\.", 2)
    field_columns = [
        leaf_parts[1].alias("field_path"),
        leaf_parts[0].alias("json_type"),
    ]
    return counts.select("game_version", *field_columns, "leaves", "document_count")
