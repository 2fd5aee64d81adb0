"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

If the bits are split into ``max_distance + 1`` blocks, two fingerprints within that Hamming
distance match exactly on at least one block. Each block therefore gets a trie with that block as
the prefix, and each subtrie is self-joined independently in one task. Oversized subtries are split
recursively on blocks of their remaining bits. This misses no links and avoids shuffling candidate
pairs.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from matchlake.llm.batches import (
    Batches,
    document_id,
    map_batches,
    encode_utf8,
    rebatch_by_key,
)
from matchlake.llm.components import LINK_SCHEMA, UnionFind, with_component_id
from matchlake.llm.hamming_trie import BITS, HammingTrie, move_masked_bits_high
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SUBTRIE_KEYS = 250_000

_SHINGLES_PER_BATCH = 1 << 15
_SUBTRIE_KEY_COLUMNS = ["mask", "prefix"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtrie_keys: int = SUBTRIE_KEYS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and ``component_id`` is
    the minimum id in the connected component. Null, empty and blank texts have fingerprint zero and
    are linked normally. Duplicate rows are preserved. Rows with a null id still connect other rows,
    but are ignored when choosing the component id. Other input columns are ignored.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    links = find_fingerprint_links(fingerprints, max_distance, subtrie_keys)
    return with_component_id(
        fingerprints, materialize(links, "links"), "fingerprint", "doc_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the minimum id in each component, preserving all input columns.

    Rows are also deduplicated on ``doc_id`` and ``text``. If all ids in a component are null, null
    counts as the minimum.
    """
    components = find_simhash_components(documents, shingle_words, max_distance)
    canonical = components.filter("doc_id <=> component_id").select(
        *_DOCUMENT_KEY, lit(True).alias("leads")
    )
    rows = documents.select(document_id(), xxhash64("text"), struct("*")).toDF(
        *_DOCUMENT_KEY, "row"
    )
    # Join and deduplicate in a single aggregation so the texts are shuffled only once.
    merged = union_by_name(rows, canonical).groupBy(*_DOCUMENT_KEY)
    merged = merged.agg(first("row", True).alias("row"), F.max("leads").alias("leads"))
    return merged.filter("leads").select("row.*")


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` of each full ``text``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingle hashes. A text shorter than ``shingle_words`` is treated as one shingle.
    """
    texts = documents.select(
        document_id(), xxhash64("text").alias("hash"), encode_utf8(col("text"))
    )
    schema = "doc_id long, text_hash long, fingerprint long"
    return map_batches(texts, partial(_fingerprint_batches, shingle_words), schema)


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    subtrie_keys: int = SUBTRIE_KEYS,
) -> DataFrame:
    """Return spanning links (``node``, ``root``) connecting fingerprints within ``max_distance``."""
    if subtrie_keys < 1 << max_distance:
        raise ValueError("A subtrie must have room for 2 ** max_distance keys.")
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct()
    masks, within_limit = [0], []
    while masks:
        keyed = _explode_blocking_keys(pending, masks, max_distance + 1)
        sizes = keyed.groupBy(*_SUBTRIE_KEY_COLUMNS).count()
        oversized = materialize(sizes.filter(col("count") > subtrie_keys), "subtries")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        within_limit.append(
            skew_safe_join(keyed, oversized, _SUBTRIE_KEY_COLUMNS, "left_anti")
            if masks
            else keyed
        )
        if masks:
            pending = materialize(
                skew_safe_join(keyed, oversized, _SUBTRIE_KEY_COLUMNS, "left_semi"),
                "crowd",
            )
    subtries = (
        union_by_name(*within_limit)
        .select(xxhash64(*_SUBTRIE_KEY_COLUMNS).alias("subtrie"), "mask", "fingerprint")
        .repartition("subtrie")
        .sortWithinPartitions("subtrie")
    )
    return map_batches(subtries, partial(_join_subtries, max_distance), LINK_SCHEMA)


def _explode_blocking_keys(
    fingerprints: DataFrame, masks: list[int], num_blocks: int
) -> DataFrame:
    """Split the bits outside ``mask`` into blocks and emit a row per block, adding it to the mask."""

    def extend_mask(mask: int) -> np.ndarray:
        unmasked_bits = np.array(
            [1 << bit for bit in range(BITS) if not mask >> bit & 1], np.uint64
        )
        block_masks = np.array(
            [block.sum() for block in np.array_split(unmasked_bits, num_blocks)],
            np.uint64,
        )
        return block_masks.view(np.int64) | mask

    extended_masks = map_from_arrays(
        lit(np.array(masks)), array(*(lit(extend_mask(m)) for m in masks))
    )
    keyed = fingerprints.select(
        "fingerprint", explode(extended_masks[col("mask")]).alias("mask")
    )
    return keyed.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, lag, None) for lag in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in batch["utf8"]
        )
        yield batch.set_column(2, "fingerprint", pa.array(np.frombuffer(packed, "<i8")))


def _join_subtries(max_distance: int, batches: Batches) -> Batches:
    for table in rebatch_by_key(batches, "subtrie"):
        masks = table["mask"].to_numpy()
        all_fingerprints = table["fingerprint"].to_numpy()
        for mask in np.unique(masks):
            fingerprints = all_fingerprints[masks == mask]
            unsigned_mask = int(mask) % (1 << BITS)
            permuted = move_masked_bits_high(
                fingerprints.view(np.uint64), unsigned_mask
            )
            keys, order = np.unique(permuted, return_index=True)
            union_find = UnionFind(len(keys))
            for pairs in HammingTrie(keys).close_pairs(
                max_distance, unsigned_mask.bit_count()
            ):
                union_find.link(*pairs)
            yield union_find.spanning_links(fingerprints[order])
