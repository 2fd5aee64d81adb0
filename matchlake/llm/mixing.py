"""Weighted source mixing by hash-threshold sampling, without sorting documents.

Each source's target is a number of full passes (epochs) plus a remainder, which is filled by the
documents whose hash is below a threshold. A histogram of sizes by leading hash bits locates the
bucket containing the threshold; only that bucket is refined with the next bits, until one document
remains. Thresholds increase monotonically with the budget, so a smaller mix is a subset of a larger
one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from matchlake.llm.batches import document_id
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.ordering import with_row_number
from matchlake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12

_MIX_KEY = ["source", "budget"]


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        documents_df.select(document_id(), "source", word_count.alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = with_row_number(
        sizes_df.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    index = ((col("place") - 1) % len(weights)).cast("int")
    return sources_df.select(
        "source", lit([float(w) for w in weights])[index].alias("weight")
    )


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budgets: Sequence[float],
    max_passes: int,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``passes`` and ``threshold`` per source and budget.

    A budget is a multiple of the total corpus size, allocated according to ``weights_df``. Each
    target is capped at ``max_passes`` times the source size, and the excess is redistributed to the
    other sources. Documents are never split, so a source misses its target by at most half a
    document.

    A null source is treated like any other, and sources without a positive weight get a zero
    target. Rows with the same id, including null, are included or excluded together.
    """
    weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = skew_safe_join(sources_df, weights_df, ["source"], "left")
    sources_df = materialize(
        sources_df.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )
    targets_df = union_by_name(
        *(
            _compute_targets(sources_df, budget, max_passes)
            for budget in dict.fromkeys(budgets)
        )
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets_df = targets_df.withColumn("passes", passes)
    remainder = col("target") - col("passes") * col("source_size")
    remainders_df = targets_df.select(*_MIX_KEY, remainder.alias("need")).filter(
        "need > 0"
    )
    plan_df = skew_safe_join(
        targets_df,
        _compute_thresholds(sizes_df, remainders_df, bucket_bits),
        _MIX_KEY,
        "left",
    )
    return materialize(plan_df.fillna({"threshold": 0}), "mix")


def with_copy_counts(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each row once per budget, with the plan columns and its number of ``copies``.

    Requires ``doc_id`` and ``source``; existing columns that clash with the added ones are
    replaced. A plan that is small on disk is broadcast, which avoids shuffling ``df``.
    """
    df = df.drop(*(name for name in plan_df.columns if name != "source"))
    copies = col("passes") + (sampling_hash() < col("threshold")).cast("long")
    return skew_safe_join(df, plan_df, ["source"]).withColumn("copies", copies)


def sampling_hash() -> Column:
    """Return the hash of ``doc_id`` that is compared against the sampling thresholds."""
    return shiftrightunsigned(xxhash64(lit("mix"), document_id()), 64 - HASH_BITS)


def _compute_targets(
    sources_df: DataFrame, budget: float, max_passes: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, until no further source reaches its cap."""
    max_size = col("source_size") * max_passes
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = max_size <= col("weight") * words_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (budget * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped
    target = least(max_size.cast("double"), col("weight") * words_per_weight).alias(
        "target"
    )
    return sources_df.select(
        "source", lit(float(budget)).alias("budget"), "source_size", target
    )


def _compute_thresholds(
    sizes_df: DataFrame, remainders_df: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the hash threshold per source and budget whose sampled size is closest to ``need``."""
    candidates_df = sizes_df.select("source", sampling_hash().alias("place"), "size")
    join_keys, threshold_dfs = ["source"], []
    for shift in (*range(HASH_BITS - bucket_bits, 0, -bucket_bits), 0):
        histogram_df = candidates_df.groupBy(
            *join_keys, shiftright("place", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("place").alias("low"),
            F.max("place").alias("high"),
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy(*_MIX_KEY).orderBy("bucket")
        )
        boundary_df = (
            skew_safe_join(histogram_df, remainders_df, join_keys)
            .withColumn("need", col("need") - (cumulative_size - col("size")))
            .filter("need >= 0 AND need < size")
        )
        boundary_df = materialize(boundary_df, "boundary")
        threshold = col("low") + (2 * col("need") >= col("size")).cast("long")
        threshold_dfs.append(
            boundary_df.filter("low = high").select(
                *_MIX_KEY, threshold.alias("threshold")
            )
        )
        unresolved_df = boundary_df.filter("low < high")
        if unresolved_df.isEmpty():
            break
        narrowed_df = skew_safe_join(
            candidates_df, unresolved_df.select(*_MIX_KEY, "low", "high"), join_keys
        )
        narrowed_df = narrowed_df.filter("place BETWEEN low AND high").select(
            *_MIX_KEY, "place", "size"
        )
        candidates_df = materialize(narrowed_df, "bucket")
        join_keys = _MIX_KEY
        remainders_df = unresolved_df.select(*_MIX_KEY, "need")
    return union_by_name(*threshold_dfs)
