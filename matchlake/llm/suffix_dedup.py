"""Exact substring deduplication: remove long passages that occur more than once in the corpus.

A *window* is a substring of ``min_bytes`` bytes. Repeated windows are adjacent in suffix order, but
the corpus is too large to sort in one task, so it is sharded to co-locate equal windows:

1. A window's *anchor* (minimizer) is the minimum hash of its n-grams, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *segment*.
2. The first shuffle carries only segment locations. A segment with a unique anchor cannot contain
   a repeat and is pruned, which eliminates most of the corpus.
3. Identical segments are deduplicated, and the distinct segments are partitioned by anchor.
4. Each shard's suffixes are sorted by external induced sorting. A window is repeated if its suffix
   shares a prefix of ``min_bytes`` with an adjacent suffix, or if its segment had duplicates.
5. The repeated ranges are joined back to every occurrence of each segment and removed from the text.

A skewed anchor with too many distinct segments for one shard, such as at the boundary of a widely
quoted passage, is resharded using whole windows as anchors.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from matchlake.llm.batches import (
    Batches,
    binary_array,
    document_id,
    flatten_binary_array,
    list_array,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
    split_text_batches,
    encode_utf8,
    rebatch_by_key,
)
from matchlake.llm.induced_sort import COMMON, POSITION, sort_suffixes
from matchlake.llm.spill import SpillManager
from matchlake.llm.words import GOLDEN_RATIO, mix_bits
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.sources.scratch import materialize, materialized

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEPARATOR = 256
_WINDOWS_PER_BATCH = 1 << 16
_PERIODIC_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the repeated substring search.

    ``min_bytes`` is the minimum repeat length. The other settings only affect how work is divided:
    an anchor whose distinct segments exceed ``crowd_bytes`` is resharded, and each queue or array
    used by the sort spills to disk above ``buffer_bytes``.
    """

    min_bytes: int = 200
    anchor_bytes: int = 48
    crowd_bytes: int = 8 << 20
    buffer_bytes: int = 32 << 20


def remove_repeats(
    documents: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    whole_characters: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 ``text`` is removed if a window covering it also occurs elsewhere, in the
    same text or another. All occurrences are removed, and windows never cross texts. Spans are
    maximal, sorted, half-open ranges from ``start`` to ``end``. They may split a multi-byte
    character unless ``whole_characters`` is set, which widens them so ``kept`` is valid UTF-8.

    Null texts are treated as empty. Duplicate rows count as repeats of each other, and each gets
    an output row. Null and non-unique ids are allowed. Columns listed in ``carry`` are passed
    through in the ``carried`` struct, and other columns are ignored.
    """
    texts = documents.select(
        document_id(),
        xxhash64("text").alias("text_hash"),
        encode_utf8(col("text")),
        (struct(*carry) if carry else lit(None).cast("int")).alias("carried"),
    )
    ranges_by_doc = _find_repeated_ranges(texts, search).groupBy(*_DOCUMENT_KEY)
    ranges_by_doc = ranges_by_doc.agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    schema = (
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, "
        f"carried {texts.schema['carried'].dataType.simpleString()}"
    )
    texts_with_ranges = skew_safe_join(texts, ranges_by_doc, _DOCUMENT_KEY, "left")
    result = map_batches(
        texts_with_ranges, partial(_remove_ranges, whole_characters), schema
    )
    return result if carry else result.drop("carried")


def _find_repeated_ranges(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return possibly overlapping (``start``, ``end``) ranges covering all repeated windows."""
    locations = _find_candidate_segments(texts, search)
    first_location = F.min(struct(*_DOCUMENT_KEY, "start", "length")).alias("first")
    deduped = locations.groupBy(*_SEGMENT_KEY).agg(
        (count("*") > 1).alias("folded"), first_location
    )
    deduped = materialize(
        deduped.select(*_SEGMENT_KEY, "folded", "first.*"), "variants"
    )
    segment_ref = struct(*_SEGMENT_KEY, "folded", "start", "length")
    refs_by_doc = deduped.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(segment_ref).alias("wanted")
    )
    # Keep all columns so Spark can reuse this shuffle of the texts for the final join.
    schema = "anchor long, digest long, folded boolean, utf8 binary"
    segments = map_batches(
        skew_safe_join(texts, refs_by_doc, _DOCUMENT_KEY), _extract_segments, schema
    )

    anchor_sizes = deduped.groupBy("anchor").agg(F.sum("length").alias("size"))
    skewed_anchors = anchor_sizes.filter(col("size") > search.crowd_bytes).select(
        "anchor"
    )
    if search.anchor_bytes >= search.min_bytes or skewed_anchors.isEmpty():
        repeats = _sort_shards(segments, search)
    else:
        segments = materialize(segments, "stretches")
        repeats = union_by_name(
            _sort_shards(
                skew_safe_join(segments, skewed_anchors, ["anchor"], "left_anti"),
                search,
            ),
            _shard_by_window(
                skew_safe_join(segments, skewed_anchors, ["anchor"], "left_semi"),
                search,
            ),
        )
    return skew_safe_join(locations, repeats, _SEGMENT_KEY).select(
        *_DOCUMENT_KEY,
        (col("start") + col("from")).alias("start"),
        (col("start") + col("to")).alias("end"),
    )


def _find_candidate_segments(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the locations of all segments whose anchor occurs more than once."""
    schema = (
        "doc_id long, text_hash long, anchor long, digest long, start int, length int"
    )
    locations = map_batches(
        texts.select(*_DOCUMENT_KEY, "utf8"), partial(_find_segments, search), schema
    )
    with materialized(locations, "places") as stored:
        shared_anchors = (
            stored.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return materialize(
            skew_safe_join(stored, shared_anchors, ["anchor"], "left_semi"), "places"
        )


def _sort_shards(segments: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    shards = segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor long, digest long, from int, to int"
    return map_batches(shards, partial(_find_repeats_in_shards, search), schema)


def _shard_by_window(segments: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Rerun the search with segments as the input texts and each window as its own anchor."""
    with_duplicates = union_by_name(segments, segments.filter("folded"))
    segment_texts = with_duplicates.select(*_SEGMENT_KEY, "utf8").toDF(
        *_DOCUMENT_KEY, "utf8"
    )
    repeats = _find_repeated_ranges(
        segment_texts, replace(search, anchor_bytes=search.min_bytes)
    )
    return repeats.toDF(*_SEGMENT_KEY, "from", "to")


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) overlapping steps."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:], reach)
        reach = reach + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(pow(int(GOLDEN_RATIO), reach, 1 << 64)) + right


def _find_segment_starts(
    data: np.ndarray, text_starts: np.ndarray, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each segment in ``data``.

    If the anchor n-gram recurs within a segment, the segment may contain an internal repeat. It is
    then split so that the anchor counts as shared, but only about once per
    ``_PERIODIC_SEGMENT_LENGTH`` bytes.
    """
    ngram_size = min(search.anchor_bytes, search.min_bytes)
    ngrams_per_window = search.min_bytes - ngram_size + 1
    starts, anchors = [], []
    for offset in range(0, len(data) - search.min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + search.min_bytes].astype(
            np.uint64
        )
        hashes = mix_bits(_sliding_reduce(chunk, ngram_size, _combine_hashes))
        min_hashes = _sliding_reduce(
            hashes, ngrams_per_window, lambda left, right, _: np.minimum(left, right)
        )
        is_start = run_start_mask(min_hashes)
        first_text, end_text = text_starts.searchsorted(
            [offset, offset + len(is_start)]
        )
        is_start[text_starts[first_text:end_text] - offset] = True
        recurrences = np.flatnonzero(
            (hashes[ngrams_per_window - 1 :] == min_hashes) & ~is_start
        )
        in_new_run = run_start_mask(np.flatnonzero(is_start).searchsorted(recurrences))
        is_start[
            recurrences[
                in_new_run | run_start_mask(recurrences // _PERIODIC_SEGMENT_LENGTH)
            ]
        ] = True
        # Chunks overlap by one window, which the previous chunk has already processed.
        is_start[0] = offset == 0
        starts.append(offset + np.flatnonzero(is_start))
        anchors.append(min_hashes[is_start])
    return np.concatenate(starts), np.concatenate(anchors)


def _find_segments(search: RepeatSearchConfig, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        data, offsets = flatten_binary_array(batch["utf8"])
        if len(data) < search.min_bytes:
            continue
        starts, anchors = _find_segment_starts(data, offsets, search)
        rows = offsets.searchsorted(starts, "right") - 1
        ends = np.append(starts[1:], len(data)) + search.min_bytes - 1
        ends = np.minimum(ends, offsets[rows + 1])
        has_window = ends - starts >= search.min_bytes
        starts, ends, rows = starts[has_window], ends[has_window], rows[has_window]
        content = memoryview(data)
        digests = [
            xxh3_64_intdigest(content[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                "anchor": anchors[has_window].view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
            }
        )


def _extract_segments(batches: Batches) -> Batches:
    """Extract the bytes of each requested segment, processing duplicate rows only once."""
    seen_keys = set()
    for batch in split_text_batches(batches):
        keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEY))
        new_rows_by_key = {
            key: row for row, key in enumerate(keys) if key not in seen_keys
        }
        seen_keys.update(new_rows_by_key)
        batch = batch.take(pa.array(new_rows_by_key.values(), pa.int64()))
        texts, segment_refs = batch["utf8"].to_pylist(), batch["wanted"].flatten()
        locations = (
            batch["wanted"].value_parent_indices(),
            *map(segment_refs.field, ("start", "length")),
        )
        locations = zip(*(column.to_numpy().tolist() for column in locations))
        segments = pa.array(
            [texts[row][start : start + length] for row, start, length in locations],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                **{n: segment_refs.field(n) for n in (*_SEGMENT_KEY, "folded")},
                "utf8": segments,
            }
        )


def _find_repeats_in_shards(search: RepeatSearchConfig, batches: Batches) -> Batches:
    spill_manager = SpillManager(search.buffer_bytes)
    for shard in rebatch_by_key(batches, "anchor"):
        text, is_repeated, offsets = _build_shard_text(shard, spill_manager)
        previous_start = 0
        for tuples in sort_suffixes(
            text, _SEPARATOR + 1, search.min_bytes, spill_manager
        ):
            starts = np.append(previous_start, tuples[POSITION])
            match_indices = np.flatnonzero(tuples[COMMON] == search.min_bytes)
            is_repeated[starts[match_indices]] = is_repeated[
                starts[match_indices + 1]
            ] = True
            previous_start = starts[-1]
        # End runs of repeated windows at each separator and drop the windows that cross it.
        is_repeated[offsets[1:] - 1] = False
        starts, stops = _find_runs(is_repeated, spill_manager)
        rows = offsets.searchsorted(starts, "right") - 1
        ends = np.minimum(stops + search.min_bytes, offsets[rows + 1]) - 1
        starts, ends, rows = np.stack([starts, ends, rows])[
            :, ends - starts >= search.min_bytes
        ]
        repeats = {
            **{name: shard[name].to_numpy()[rows] for name in _SEGMENT_KEY},
            "from": (starts - offsets[rows]).astype(np.int32),
            "to": (ends - offsets[rows]).astype(np.int32),
        }
        yield pa.record_batch(repeats)


def _build_shard_text(
    shard: pa.Table, spill_manager: SpillManager
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate separator-terminated segments and return the text, duplicate mask and offsets."""
    offsets = lengths_to_offsets(pc.binary_length(shard["utf8"]).to_numpy() + 1)
    text = spill_manager.zeros(offsets[-1], np.uint16)
    is_duplicate = spill_manager.zeros(offsets[-1], np.bool_)
    write_offset = 0
    for batch in split_text_batches(shard.to_batches()):
        data, batch_offsets = flatten_binary_array(batch["utf8"])
        dest = slice(
            write_offset, write_offset := write_offset + len(data) + batch.num_rows
        )
        text[dest] = np.insert(data.astype(np.uint16), batch_offsets[1:], _SEPARATOR)
        is_duplicate[dest] = np.repeat(
            batch["folded"].to_numpy(zero_copy_only=False), np.diff(batch_offsets) + 1
        )
    return text, is_duplicate, offsets


def _find_runs(flags: np.ndarray, spill_manager: SpillManager) -> np.ndarray:
    """Return the start and stop indices of each run of true flags. The last flag must be false."""
    boundaries = [np.flatnonzero(flags[:1])]
    for block in spill_manager.blocks(len(flags) - 1):
        next_flags = flags[block.start + 1 : block.stop + 1]
        boundaries.append(block.start + 1 + np.flatnonzero(flags[block] != next_flags))
    return np.concatenate(boundaries).reshape(-1, 2).T


def _align_to_char_boundary(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, step: int
):
    """Shift positions past UTF-8 continuation bytes without crossing a text boundary."""
    for _ in range(3):
        is_continuation = (data.take(positions, mode="clip") >> 6 == 0b10) & ~np.isin(
            positions, offsets
        )
        positions = positions + step * is_continuation
    return positions


def _remove_ranges(whole_characters: bool, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        data, offsets = flatten_binary_array(batch["utf8"])
        rows, ranges = (
            batch["ranges"].value_parent_indices().to_numpy(),
            batch["ranges"].flatten(),
        )
        starts, ends = (offsets[rows] + bound.to_numpy() for bound in ranges.flatten())
        if whole_characters:
            starts = _align_to_char_boundary(data, offsets, starts, -1)
            ends = _align_to_char_boundary(data, offsets, ends, 1)
        # Pad by one position between texts so spans from adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts = np.sort(starts + rows)
        ends = np.sort(ends + rows)
        is_span_start = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
        rows, starts, ends = (
            rows[is_span_start],
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
        )
        boundaries = np.concatenate(
            [[0], np.stack([starts - rows, ends - rows]).T.ravel(), [len(data)]]
        )
        kept_bytes = np.concatenate(
            [data[start:end] for start, end in boundaries.reshape(-1, 2).tolist()]
        )
        span_offsets = rows.searchsorted(np.arange(len(offsets)))
        spans = [starts - padded_offsets[rows], ends - padded_offsets[rows]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
                "kept": binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
                "carried": batch["carried"],
            }
        )
