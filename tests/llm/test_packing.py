"""Tests for packing round trips, split points against an O(n^2) reference, and the cached encoder."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from matchlake.llm.encoding import Encoder
from matchlake.llm.fragments import FragmentCache
from matchlake.llm.inputs import tokenizer_file
from matchlake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from matchlake.llm.recipe import PACKING_TOKENIZER
from tests.compare import get_query_plan
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_texts,
    sort_rows,
    generate_text,
)

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2029\u205f\u3000"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*WHITESPACE_CHARS, *".,!'7aZéà語", "'s", " the", "<|endoftext|>"]
)


def validate_and_unpack(pieces, window: int) -> list[tuple]:
    """Assert that pieces are contiguous in documents and sequences, and return each document's token ids."""
    sequence_lengths = defaultdict(int)
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = ids_by_doc[piece.doc_id, piece.copy]
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        assert 0 < piece.length == len(piece.ids) // 4 <= window - piece.offset
        sequence_lengths[piece.sequence_id] += piece.length
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(
        piece.doc_tokens == len(ids_by_doc[piece.doc_id, piece.copy])
        for piece in pieces
    )
    return [(doc_id, token_ids) for (doc_id, _), token_ids in ids_by_doc.items()]


def encode_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]


def run_packing(df, config=PackingConfig()):
    return pack_documents(df, tokenizer_file(PACKING_TOKENIZER), config)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(tokenizer_file(request.param)).read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_monotonic_queue_finds_minimum_cost_splits(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(start, end):
        return (
            10 - (end - start) + penalties[end] if end - start <= 10 else float("inf")
        )

    min_costs = {0: 0}
    for end in positions[1:]:
        min_costs[end] = min(
            prefix_cost + compute_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert (
        sum(compute_cost(*window) for window in pairwise(splits))
        == min_costs[positions[-1]]
    )


def test_edge_case_texts_round_trip_and_packing_is_deterministic(spark):
    rows = [
        *((n, generate_text(n, 3 * n)) for n in range(90)),
        (95, "word " * 3000),
        *make_edge_case_texts(),
    ]
    config = PackingConfig(window=256, shard_documents=20, block_bytes=10_000)
    pieces = run_packing(make_documents_df(spark, rows), config).collect()
    assert sort_rows(validate_and_unpack(pieces, 256)) == sort_rows(
        encode_documents(rows)
    )
    rerun_pieces = run_packing(
        make_documents_df(spark, rows[::-1]).repartition(7), config
    ).collect()
    assert sort_rows(rerun_pieces) == sort_rows(pieces)


def test_skewed_doc_id_is_distributed_across_shards(spark):
    rows = [(n, generate_text(n, 9)) for n in range(300)]
    rows += [(None, generate_text(n, 7)) for n in range(300)] + [
        (5, "The same row again.")
    ] * 300
    config = PackingConfig(window=64, shard_documents=50)
    packed_df = run_packing(make_documents_df(spark, rows), config).withColumn(
        "task", spark_partition_id()
    )
    pieces = packed_df.collect()
    assert sort_rows(validate_and_unpack(pieces, 64)) == sort_rows(
        encode_documents(rows)
    )
    assert {piece.copy for piece in pieces if piece.doc_id == 5} == set(range(301))
    assert (
        max(Counter(piece.task for piece in pieces if piece.start == 0).values()) <= 100
    )
    rerun_pieces = run_packing(
        make_documents_df(spark, rows[::-1]).repartition(7), config
    ).collect()
    assert sort_rows(rerun_pieces) == sort_rows(piece[:-1] for piece in pieces)


def test_preserves_order_and_splits_at_sentence_boundaries_with_little_padding(spark):
    rows = [(n * n, generate_text(n, 100 + 37 * n % 900)) for n in range(200)]
    packed_df = run_packing(
        make_documents_df(spark, rows[::-1]), PackingConfig(shard_documents=70)
    )
    assert get_query_plan(packed_df).count("Exchange") == 1
    pieces = packed_df.collect()
    assert validate_and_unpack(pieces, 2048) == encode_documents(rows)
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    for piece in pieces:
        if piece.start + piece.length < piece.doc_tokens:
            assert tokenizer.decode(np.frombuffer(piece.ids, "<u4").tolist()).endswith(
                (".", "\n")
            )

    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    token_bytes = b"".join(row.ids[: 4 * row.n_tokens] for row in sequences)
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        i for _, ids in encode_documents(rows) for i in ids
    ]
    assert len(token_bytes) > 0.97 * sum(len(row.ids) for row in sequences)


@pytest.mark.parametrize(("count", "lengths"), [(0, []), (4, [4]), (5, [2048])])
def test_power_of_two_length_is_not_padded(spark, count, lengths):
    sequences_df = assemble_sequences(
        run_packing(make_documents_df(spark, [(n, None) for n in range(count)]))
    )
    assert [len(row.ids) // 4 for row in sequences_df.collect()] == lengths


def test_full_cache_retains_most_frequently_used_fragments():
    cache_misses = []
    cache = FragmentCache(
        lambda fragment: cache_misses.append(fragment) or fragment.upper(), 2
    )
    for text in (b"abbccc", b"cbad"):
        data = np.frombuffer(text, np.uint8)
        values, _ = cache.look_up(
            data, np.array([0, len(text)]), np.ones(len(text) - 1, bool)
        )
        assert b"".join(values.to_pylist()) == text.upper()
    assert cache_misses == [b"a", b"b", b"c", b"a", b"d"]
