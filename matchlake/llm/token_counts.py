"""Count tokens with a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds every piece that ends at each character. The Viterbi recurrence
tracks only the best score and its token count, so it needs no backpointers. Texts are first split
into fragments at boundaries that no piece can span, so most counts are served from a cache.

For vocabularies trained with BPE, a second recurrence over the same matches computes the BPE token
count for comparison.
"""

from array import array
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from matchlake.llm.batches import (
    Batches,
    document_id,
    flatten_binary_array,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
    encode_utf8,
)
from matchlake.llm.fragments import FragmentCache

# Out-of-vocabulary characters score this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_PAIR_CACHE_SIZE = 200_000
_SLICE_BYTES = 4 << 20

# (index of the piece's last character, (length - 1, score, token count, piece text))
Match = tuple[int, tuple[int, float, int, str]]


@dataclass(frozen=True)
class UnigramVocabulary:
    """Scored vocabulary pieces, with settings for normalisation and unknown characters.

    With ``byte_fallback``, an unknown character counts as one token per byte; otherwise a run of
    them counts as one token. ``normalizer`` is a serialized SentencePiece model used to normalise
    the text.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load a SentencePiece model file as a unigram vocabulary, regardless of its model type."""
        proto = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in normal_ids)
        return cls(pieces, any(map(model.is_byte, ids)), proto)


def count_tokens(
    documents: DataFrame, vocabulary: UnigramVocabulary, with_bpe: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full ``text`` of each row.

    At each position, ties between segmentations are broken by the longest final piece, matching
    the unigram models in ``tokenizers`` and SentencePiece. Scores are summed in double precision.
    ``with_bpe`` adds ``n_bpe_tokens``, the count when scores are used as BPE merge priorities.

    Null and empty texts have zero tokens. Duplicate rows and null ids are preserved, and other
    columns are ignored. No shuffle is required.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = documents.select(document_id(), encode_utf8(col("text")))
    schema = (
        "doc_id long, n_bytes long, n_tokens long" + ", n_bpe_tokens long" * with_bpe
    )
    return map_batches(texts, partial(_count_batches, shared, with_bpe), schema)


class TokenCounter:
    """Token counter that holds the automaton and cache for one worker process."""

    def __init__(self, vocabulary: UnigramVocabulary, with_bpe: bool = False):
        self.byte_fallback = vocabulary.byte_fallback
        self.scores = dict(vocabulary.pieces)
        self.recurrences = [self._viterbi, self._by_merges][: 1 + with_bpe]
        proto = vocabulary.normalizer
        self.normalize = (
            SentencePieceProcessor(model_proto=proto).normalize if proto else str
        )
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.known = frozenset(piece for piece in self.scores if len(piece) == 1)
        self.automaton = ahocorasick.Automaton()
        self.separable = np.ones((256, 256), bool)
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece) - 1, score, 1, piece))
            encoded = list(piece.encode())
            self.separable[encoded[:-1], encoded[1:]] = False
        self.automaton.make_automaton()
        # A run of unknown characters may count as one token, so it must not be split either.
        for start_char in (*map(chr, range(128)), WORD_BOUNDARY_MARKER):
            if not (self.byte_fallback or start_char in self.known):
                self.separable[:, start_char.encode()[0]] = False
        self.cache = FragmentCache(self._count_fragment)
        self.stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def count(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return one array of per-text token counts for each recurrence."""
        normalized = [
            self.normalize(text.decode(errors="replace")) if text else ""
            for text in texts
        ]
        data, offsets = flatten_binary_array(pa.array(normalized, pa.string()))
        can_start = data < 128
        marker = WORD_BOUNDARY_MARKER.encode()
        can_start[:-2] |= (
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        split_after = self.separable[data[:-1], data[1:]] & can_start[1:]
        packed_counts, text_offsets = self.cache.look_up(data, offsets, split_after)
        counts = (
            flatten_binary_array(packed_counts)[0]
            .view(np.int32)
            .reshape(-1, len(self.recurrences))
        )
        return [
            np.diff(lengths_to_offsets(fragment_counts)[text_offsets])
            for fragment_counts in counts.T
        ]

    def _count_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        matches = list(self.automaton.iter(text))
        if not self.known.issuperset(text):
            matches = sorted(matches + self._unknowns(text), key=lambda match: match[0])
        return array(
            "i", [count_fn(matches, len(text)) for count_fn in self.recurrences]
        ).tobytes()

    def _unknowns(self, text: str) -> list[Match]:
        """Return matches for unknown characters. A token count of zero means one token per run."""
        return [
            (
                index,
                (
                    0,
                    self.unknown_score,
                    len(character.encode()) * self.byte_fallback,
                    character,
                ),
            )
            for index, character in enumerate(text)
            if character not in self.known
        ]

    def _viterbi(self, matches: list[Match], length: int) -> int:
        """Count the tokens in the highest-scoring segmentation.

        Matches are ordered by end position, longest first, so ties keep the longer piece.
        """
        best_scores = [0.0] + [-np.inf] * length
        counts = [0] * (length + 1)
        unknown_end = -1
        for last, (lookback, score, num_tokens, _) in matches:
            if (total := best_scores[last - lookback] + score) > best_scores[last + 1]:
                if not num_tokens:
                    num_tokens = unknown_end != last
                    unknown_end = last + 1
                best_scores[last + 1], counts[last + 1] = (
                    total,
                    counts[last - lookback] + num_tokens,
                )
        return counts[-1]

    def _by_merges(self, matches: list[Match], length: int) -> int:
        """Count BPE tokens via the unique segmentation in which BPE preserves each adjacent pair."""
        last_pieces = [""] * (length + 1)
        counts = [0] * (length + 1)
        unknown_end = -1
        for last, (lookback, _, num_tokens, piece) in matches:
            if not last_pieces[last + 1] and self.stay_apart(
                last_pieces[last - lookback], piece
            ):
                if not num_tokens:
                    num_tokens = unknown_end != last
                    unknown_end = last + 1
                last_pieces[last + 1], counts[last + 1] = (
                    piece,
                    counts[last - lookback] + num_tokens,
                )
        return counts[-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as the same two pieces.

        Merges are applied highest score first, with ties going to the leftmost pair.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]
            index = merge_scores.index(max(merge_scores))
            if merge_scores[index] == -np.inf:
                break
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


_get_token_counter = lru_cache(maxsize=1)(TokenCounter)


def _count_batches(shared: Broadcast, with_bpe: bool, batches: Batches) -> Batches:
    counter = _get_token_counter(shared.value, with_bpe)
    for batch in split_text_batches(batches, _SLICE_BYTES):
        sizes = np.diff(flatten_binary_array(batch["utf8"])[1])
        counts = zip(
            ("n_tokens", "n_bpe_tokens"), counter.count(batch["utf8"].to_pylist())
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": sizes, **dict(counts)}
        )
