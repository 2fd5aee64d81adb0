"""License detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are ordered by ascending block frequency across the corpus, and the prefix, length and positional
filters of PPJoin (Xiao et al., 2008) prune nearly all candidate pairs before any set intersection.

A block is a sentence, regardless of line wrapping. Long sentences are split into sliding windows
with 50% overlap, so a notice always fits entirely within one window. Out-of-vocabulary words cannot
contribute to containment and are dropped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from matchlake.llm.batches import (
    Batches,
    binary_array,
    document_id,
    flatten_binary_array,
    list_array,
    map_batches,
    run_start_mask,
    sorted_distinct,
    split_text_batches,
    encode_utf8,
)
from matchlake.llm.license_templates import PHRASES, TEMPLATES
from matchlake.llm.words import TokenizedTexts
from matchlake.sources.schemas import to_ddl
from matchlake.sources.scratch import materialize

_SCAN_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<word: long, label: string>>, "
    "blocks array<struct<word: long, tokens: array<int>>>"
)
_INDEX_COLUMN_TYPES = {
    "token": "int",
    "place": "int",
    "label": "string",
    "wording": "array<int>",
    "needed": "int",
}


@dataclass(frozen=True)
class LicenseCatalogue:
    """License patterns as ``(text, label)`` pairs. ``phrases`` must match word for word.

    A block matches one of the ``templates`` if it meets the ``containment`` threshold. Blocks start
    every ``stride`` words within a sentence and span up to twice that, so each template must be a
    single sentence of at most ``stride`` words. Sentences end at ``.``, ``!`` or ``?`` followed by
    whitespace.
    """

    phrases: Sequence[tuple[str, str]] = PHRASES
    templates: Sequence[tuple[str, str]] = TEMPLATES
    containment: float = 0.9
    stride: int = 48

    def __post_init__(self):
        lengths = [
            len(self.tokens(text)) for text, _ in (*self.phrases, *self.templates)
        ]
        if not self.templates or not all(
            0 < length <= self.stride for length in lengths
        ):
            raise ValueError(
                f"Give at least one template, and 1 to {self.stride} words in each."
            )

    @cached_property
    def vocabulary(self) -> pa.Array:
        """The distinct words across all phrases and templates, indexed by token id."""
        words = _split_words(
            " ".join(text for text, _ in (*self.phrases, *self.templates))
        )
        return binary_array(words.letters, words.cuts).unique()

    def tokens(self, text: str) -> list[int]:
        return _split_words(text).places_in(self.vocabulary).tolist()


def scan_licenses(
    documents_df: DataFrame, catalogue: LicenseCatalogue | None = None
) -> DataFrame:
    """Scan each row's ``text`` and return ``doc_id``, ``n_words``, ``mentions`` and ``matches``.

    A mention holds a phrase's zero-based ``word`` offset and its ``label``. A match holds a block's
    ``word`` offset, the template's ``label``, the ``containment`` score and a ``closest`` flag. The
    flag is true unless another template in that block matches a strict superset of the words, or
    the same words with higher containment.

    Null and empty texts produce zero words and two empty arrays. Duplicate rows and null ids are
    preserved, and other columns are ignored. Texts are read once and never shuffled.
    """
    catalogue = catalogue or LicenseCatalogue()
    texts_df = documents_df.select(document_id(), encode_utf8(col("text")))
    scanned_df = map_batches(texts_df, partial(_scan, catalogue), _SCAN_SCHEMA)
    scanned_df = materialize(
        scanned_df.withColumn("row", monotonically_increasing_id()), "blocks"
    )
    pairs_df = _containment_join(scanned_df.select("row", inline("blocks")), catalogue)
    candidates = collect_list(struct("word", "label", "containment", "shared")).alias(
        "rivals"
    )
    resolved_df = (
        pairs_df.groupBy("row", "word")
        .agg(candidates)
        .select("row", _resolve_competing_matches(col("rivals")))
    )
    matches_df = resolved_df.groupBy("row").agg(
        flatten(collect_list("judged")).alias("matches")
    )
    sorted_matches = array_sort(coalesce("matches", array())).alias("matches")
    return scanned_df.join(matches_df, "row", "left").select(
        "doc_id", "n_words", "mentions", sorted_matches
    )


def _containment_join(blocks_df: DataFrame, catalogue: LicenseCatalogue) -> DataFrame:
    """Return one row per block-template pair whose ``shared`` tokens meet the threshold."""
    ranks = _rank_tokens_by_frequency(blocks_df, len(catalogue.vocabulary))
    entries = []
    for template, label in catalogue.templates:
        tokens = sorted({int(ranks[token]) for token in catalogue.tokens(template)})
        min_overlap = max(1, math.ceil(round(catalogue.containment * len(tokens), 9)))
        # Prefix filter: with ``min_overlap`` shared tokens, the rarest must be in this prefix.
        prefix = tokens[: len(tokens) - min_overlap + 1]
        entries += [
            (token, pos, label, tokens, min_overlap) for pos, token in enumerate(prefix)
        ]
    index_table = pa.table(dict(zip(_INDEX_COLUMN_TYPES, zip(*entries))))
    index_df = blocks_df.sparkSession.createDataFrame(
        index_table, to_ddl(_INDEX_COLUMN_TYPES)
    )
    global_min_overlap = min(entry[-1] for entry in entries)

    rank_lookup = lit(ranks.astype(np.int32))
    block_size = size("tokens")
    block_prefix = F.slice("tokens", 1, block_size - global_min_overlap + 1)
    probes_df = (
        blocks_df.filter(block_size >= global_min_overlap)
        .withColumn(
            "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
        )
        .select("*", posexplode_outer(block_prefix).alias("at", "token"))
    )
    length_filter = block_size >= col("needed")
    max_overlap = least(block_size - col("at"), size("wording") - col("place"))
    return (
        probes_df.join(index_df, "token")
        .filter(length_filter & (max_overlap >= col("needed")))
        .withColumn("shared", array_intersect("wording", "tokens"))
        .filter(
            (size("shared") >= col("needed")) & (array_min("shared") == col("token"))
        )
        .withColumn("containment", size("shared") / size("wording"))
    )


def _rank_tokens_by_frequency(blocks_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Rank tokens by ascending frequency. Collects one count per vocabulary word to the driver."""
    counts = np.zeros(vocab_size, np.int64)
    for token, count in (
        blocks_df.select(explode("tokens")).groupBy("col").count().collect()
    ):
        counts[token] = count
    return np.argsort(np.argsort(counts, kind="stable"))


def _resolve_competing_matches(candidates: Column) -> Column:
    def flag_closest(candidate: Column) -> Column:
        def is_closer(other: Column) -> Column:
            is_superset = size(array_except(candidate["shared"], other["shared"])) == 0
            has_more_tokens = size(other["shared"]) > size(candidate["shared"])
            return is_superset & (
                has_more_tokens | (other["containment"] > candidate["containment"])
            )

        return candidate.dropFields("shared").withField(
            "closest", ~exists(candidates, is_closer)
        )

    return transform(candidates, flag_closest).alias("judged")


def _split_words(text: str) -> TokenizedTexts:
    return TokenizedTexts.of(pa.array([text.encode()]))


def _scan(catalogue: LicenseCatalogue, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["utf8"])
        tokens = words.places_in(catalogue.vocabulary)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.text_cuts),
                "mentions": _find_mentions(tokens, words.text_cuts, catalogue),
                "blocks": _build_blocks(
                    tokens,
                    _find_sentence_boundaries(batch["utf8"], words),
                    words,
                    catalogue,
                ),
            }
        )


def _find_mentions(
    tokens: np.ndarray, text_offsets: np.ndarray, catalogue: LicenseCatalogue
) -> pa.Array:
    mentions = []
    for phrase, label in catalogue.phrases:
        pattern = catalogue.tokens(phrase)
        starts = np.flatnonzero(tokens == pattern[0])
        starts = starts[
            starts + len(pattern)
            <= text_offsets[text_offsets.searchsorted(starts, "right")]
        ]
        is_match = (tokens[starts[:, None] + np.arange(len(pattern))] == pattern).all(
            axis=1
        )
        mentions += [(start, label) for start in starts[is_match]]
    mentions.sort()
    starts = np.array([start for start, _ in mentions], np.int64)
    labels = pa.array([label for _, label in mentions], pa.string())
    return _group_by_text(starts, "label", labels, text_offsets)


def _find_sentence_boundaries(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    data, _ = flatten_binary_array(texts)
    punct_positions = np.flatnonzero(
        np.logical_or.reduce([data[:-1] == char for char in b".!?"])
    )
    ends = punct_positions[data[punct_positions + 1] <= ord(" ")]
    return sorted_distinct(
        np.concatenate([words.text_cuts, words.starts.searchsorted(ends)])
    )


def _build_blocks(
    tokens: np.ndarray,
    sentence_offsets: np.ndarray,
    words: TokenizedTexts,
    catalogue: LicenseCatalogue,
):
    positions = np.flatnonzero(tokens >= 0)
    sentence_starts = sentence_offsets[
        sentence_offsets.searchsorted(positions, "right") - 1
    ]
    window_starts = positions - (positions - sentence_starts) % catalogue.stride
    block_starts = np.stack(
        [window_starts, np.maximum(window_starts - catalogue.stride, sentence_starts)]
    )
    vocab_size = len(catalogue.vocabulary)
    starts, block_tokens = np.divmod(
        sorted_distinct((block_starts * vocab_size + tokens[positions]).ravel()),
        vocab_size,
    )
    block_offsets = np.flatnonzero(run_start_mask(starts))
    token_sets = list_array(
        block_tokens.astype(np.int32), np.append(block_offsets, len(block_tokens))
    )
    return _group_by_text(starts[block_offsets], "tokens", token_sets, words.text_cuts)


def _group_by_text(
    starts: np.ndarray, field_name: str, values: pa.Array, text_offsets: np.ndarray
) -> pa.Array:
    """Group ``values`` into one list per text, each with its ``word`` offset within that text."""
    offsets = starts.searchsorted(text_offsets)
    relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
    return list_array(
        pa.StructArray.from_arrays([relative_starts, values], ["word", field_name]),
        offsets,
    )
