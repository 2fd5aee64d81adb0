"""Order-preserving packing of documents into fixed-length training sequences.

The token stream is split to minimize padding plus truncation penalties. A window's padding
decreases linearly as its start moves earlier, so the best start for each end is a sliding-window
minimum, and a monotonic queue solves the dynamic program in linear time.

The stream is divided into blocks of consecutive documents, a few megabytes each. Each block is
tokenized once and solved exactly in one task, at the cost of one partially filled window per block.
"""

import math
from collections import Counter, deque
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    row_number,
    rpad,
    sequence,
    sha2,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from matchlake.llm.batches import (
    Batches,
    binary_array,
    document_id,
    iter_groups,
    map_batches,
    concat_ranges,
    sorted_distinct,
    encode_utf8,
)
from matchlake.llm.encoding import encoder_for
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.ordering import SlicedGroups
from matchlake.sources.scratch import materialize

MAX_SHARDS = 1 << 17
PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)

_SAMPLES_PER_SHARD = 16
_SHARD_SHIFT = 40
_FORCED_CUTS_PER_WINDOW = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Each penalty is the cost of a split, measured in padding tokens.

    Splits between documents have no penalty. A sentence is only split internally if it is longer
    than ``word_penalty`` tokens. ``shard_documents`` and ``block_bytes`` control partitioning.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    word_penalty: int = 256
    shard_documents: int = 2048
    block_bytes: int = 4 << 20


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents and return one row per piece, with token ``ids`` as little-endian uint32.

    Each ``text`` is tokenized in full and terminated with ``end_id``, for ``doc_tokens`` tokens in
    total. A piece covers ``length`` tokens from ``start`` and is placed at ``offset`` in
    ``sequence_id``. Sequence ids increase with ``doc_id`` but are not consecutive. The output is
    deterministic regardless of input partitioning.

    Null or empty text produces only ``end_id``, and long texts span multiple sequences. Rows with
    duplicate ids are all packed, with a zero-based ``copy`` number; later copies come after the
    other documents in their shard rather than next to the first. Null ids sort first. Hot ids, with
    more rows than fit in a shard, are spread across extra shards at the end. Other columns are
    ignored.
    """
    texts_df = documents_df.select(document_id(), encode_utf8(col("text")))
    id_window = Window.partitionBy("shard", "doc_id").orderBy("utf8")
    shard_window = Window.partitionBy("shard").orderBy("copy", "doc_id")
    cumulative_bytes = F.sum(length("utf8") + 1).over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    first_block_id = shiftleft(col("shard").cast("long"), _SHARD_SHIFT)
    block_id = first_block_id + floor(cumulative_bytes / packing.block_bytes)
    blocks_df = (
        _partition_by_shard(texts_df, packing.shard_documents)
        .withColumn("copy", coalesce("copy", row_number().over(id_window) - 1))
        .withColumn("block", block_id)
        .sortWithinPartitions("shard", "copy", "doc_id")
    )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    definition_bc = documents_df.sparkSession.sparkContext.broadcast(definition)
    return map_batches(
        blocks_df, partial(_pack_blocks, definition_bc, packing), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces_df: DataFrame, max_length: int = PackingConfig.window
) -> DataFrame:
    """Return ``n_tokens``, piece ``offsets`` and padded ``ids`` for each ``sequence_id``.

    Sequences are zero-padded to ``max_length`` unless their length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    padded_ids = rpad(token_ids, (4 * padded_length).cast("int"), lit(b"\0")).alias(
        "ids"
    )
    offsets = col("parts.offset").alias("offsets")
    return sequences_df.select("sequence_id", "n_tokens", offsets, padded_ids)


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the minimum-cost split points spanning ``positions``, at most ``max_length`` apart.

    The cost is the sum of split penalties and padding. The total token count is constant, so
    charging each window its full length gives the same ranking. Ties go to the later split.
    """
    backpointers = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position - max_length:
            queue.popleft()
        cost, _, backpointers[i] = queue[0]
        cost += max_length + penalties[i]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, i))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return [positions[i] for i in reversed(path)]


def _partition_by_shard(texts_df: DataFrame, docs_per_shard: int) -> DataFrame:
    """Repartition into one partition per ``shard``, assigning ``copy`` only for hot ids."""

    def count_shards(num_rows: int) -> int:
        return min(math.ceil(num_rows / docs_per_shard), MAX_SHARDS)

    id_counts_df = (
        texts_df.groupBy("doc_id")
        .count()
        .withColumn("hot", col("count") > docs_per_shard)
    )
    row_counts = Counter(dict(id_counts_df.groupBy("hot").sum("count").collect()))
    sharded_dfs = []
    num_range_shards = max(1, count_shards(row_counts[False]))
    num_hot_shards = count_shards(row_counts[True])
    if num_hot_shards:
        hot_ids_df = materialize(id_counts_df.filter("hot").select("doc_id"), "ids")
        copies_df = _assign_copy_numbers(
            skew_safe_join(texts_df, hot_ids_df, ["doc_id"]),
            docs_per_shard,
            num_hot_shards,
        )
        shard_id = num_range_shards + pmod(
            F.hash("doc_id", "copy"), lit(num_hot_shards)
        )
        sharded_dfs.append(copies_df.withColumn("shard", shard_id))
        texts_df = skew_safe_join(texts_df, hot_ids_df, ["doc_id"], "left_anti")
    null_copy = lit(None).cast("long").alias("copy")
    sharded_dfs.append(
        texts_df.select(
            "*",
            null_copy,
            _range_shard_id(texts_df, row_counts[False], num_range_shards),
        )
    )
    return union_by_name(*sharded_dfs).repartitionById(
        num_range_shards + num_hot_shards, "shard"
    )


def _assign_copy_numbers(
    texts_df: DataFrame, run_length: int, num_partitions: int
) -> DataFrame:
    """Number each id's rows in parallel. Duplicate rows are run-length encoded for the shuffle."""
    counts_df = texts_df.groupBy("doc_id", "utf8").count()
    ordered_groups = SlicedGroups.of(counts_df, ["doc_id"], [sha2("utf8", 256)])
    cumulative_df = ordered_groups.running_total("end", col("count")).rows
    run_starts = sequence(col("end") - col("count"), col("end") - 1, lit(run_length))
    runs_df = cumulative_df.withColumn("first", explode(run_starts)).repartition(
        num_partitions, "doc_id", "first"
    )
    copy_numbers = sequence("first", least(col("first") + run_length, "end") - 1)
    return runs_df.select("doc_id", "utf8", explode(copy_numbers).alias("copy"))


def _range_shard_id(texts_df: DataFrame, num_rows: int, num_shards: int) -> Column:
    """Return a ``shard`` column that range-partitions by id. The bounds depend only on the ids.

    They are computed from a sample of about 16 ids per shard, for at most ``MAX_SHARDS`` shards.
    """
    sample_modulus = max(1, num_rows // (num_shards * _SAMPLES_PER_SHARD))
    sample_df = (
        texts_df.select("doc_id")
        .dropna()
        .filter(xxhash64("doc_id") % sample_modulus == 0)
        .distinct()
    )
    sampled_ids = np.sort(sample_df.toArrow()["doc_id"].to_numpy())
    bounds = sampled_ids[
        _SAMPLES_PER_SHARD : num_shards * _SAMPLES_PER_SHARD : _SAMPLES_PER_SHARD
    ]
    bounds_bc = texts_df.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("int")
    def assign_shard(doc_ids: pa.Array) -> pa.Array:
        ids_nulls_first = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            bounds_bc.value.searchsorted(ids_nulls_first, "right"), pa.int32()
        )

    return assign_shard("doc_id").alias("shard")


def _find_split_candidates(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return all candidate split positions and their penalties."""
    boundaries = sorted_distinct(np.concatenate([doc_offsets, sentence_ends]))
    gaps = np.diff(boundaries)
    stride = max(1, packing.window // _FORCED_CUTS_PER_WINDOW)
    num_forced = np.where(
        gaps > min(packing.word_penalty, packing.window), (gaps - 1) // stride, 0
    )
    forced_splits = np.repeat(boundaries[:-1], num_forced) + stride * concat_ranges(
        np.ones_like(num_forced), num_forced
    )
    positions = np.sort(np.concatenate([boundaries, forced_splits]))
    penalties = np.full(len(positions), packing.sentence_penalty)
    penalties[positions.searchsorted(forced_splits)] = packing.word_penalty
    penalties[positions.searchsorted(doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_blocks(
    definition: Broadcast, packing: PackingConfig, batches: Batches
) -> Batches:
    next_sequence_id = 0
    for block_id, rows in iter_groups(batches, "block"):
        encoder = encoder_for(definition.value)
        token_ids, text_offsets = encoder.encode(rows["utf8"].combine_chunks())
        token_ids = np.insert(token_ids, text_offsets[1:], packing.end_id)
        doc_offsets = text_offsets + np.arange(len(text_offsets))
        positions, penalties = _find_split_candidates(
            doc_offsets, encoder.sentence_ends(token_ids), packing
        )
        window_offsets = np.array(
            find_optimal_splits(positions, penalties, packing.window)
        )

        piece_offsets = sorted_distinct(np.concatenate([doc_offsets, window_offsets]))
        starts = piece_offsets[:-1]
        doc_indices = doc_offsets.searchsorted(starts, "right") - 1
        window_indices = window_offsets.searchsorted(starts, "right") - 1
        first_sequence_id = max(
            next_sequence_id, block_id >> _SHARD_SHIFT << _SHARD_SHIFT
        )
        next_sequence_id = first_sequence_id + len(window_offsets) - 1
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].combine_chunks().take(doc_indices),
                "copy": rows["copy"].combine_chunks().take(doc_indices),
                "start": starts - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_indices],
                "sequence_id": first_sequence_id + window_indices,
                "offset": starts - window_offsets[window_indices],
                "ids": binary_array(
                    token_ids.astype("<u4").view(np.uint8), 4 * piece_offsets
                ),
            }
        )
