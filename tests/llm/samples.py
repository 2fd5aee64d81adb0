"""Small test tables for the corpus operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ba", "ko", "mi", "su", "te", "ran", "vel", "é", "ñu", "語")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "utf8",
        "hash",
        "text_hash",
        "row",
        "score",
        "size",
        "start",
        "count",
        "node",
        "mask",
    ),
    *(
        "component_id",
        "fingerprint",
        "copies",
        "host",
        "verdict",
        "cell",
        "shard",
        "target",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of nonsense words, different for every seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices(["", ",", ".", ".\n"], [30, 2, 3, 1])[0]
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = spark.createDataFrame(rows, schema)
    extra_columns = {
        name: lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def make_edge_case_texts() -> list[tuple]:
    """Build rows covering nulls, blanks, duplicate rows and ids, extreme ids and very long text."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "One"),
        (None, generate_text(1004, 60)),
        (None, None),
        (1005, generate_text(1005, 70)),
        (1005, generate_text(1005, 70)),
        (1006, generate_text(1006, 50)),
        (1006, generate_text(1007, 50)),
        (-(2**63), "ÄB cd\x00 İ 😀"),
        (2**63 - 1, generate_text(1008, 90_000)),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, regardless of their value types."""
    return sorted(map(tuple, rows), key=repr)


def compute_min_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's connected component.

    ``edges`` are pairs of row indices.
    """
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
