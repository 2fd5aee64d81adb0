"""Tests for exact substring deduplication against brute-force sliding-window counts."""

import random
import re
from collections import Counter

import pytest

from matchlake.llm.suffix_dedup import RepeatSearchConfig, remove_repeats
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_texts,
    sort_rows,
    generate_text,
)


def brute_force_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + min_bytes] for t in texts for pos in range(len(t) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - min_bytes + 1):
            if window_counts[text[pos : pos + min_bytes]] > 1:
                removal_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, retained_bytes))
    return results


def assert_matches_brute_force(spark, rows, config):
    actual = remove_repeats(make_documents_df(spark, rows), config).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, config.min_bytes))


def test_default_config_handles_known_repeats_and_edge_case_texts(spark):
    passage = generate_text(1, 80)
    min_length_repeat = "".join(f"{n:03d} " for n in range(50))
    rows = [
        (1, generate_text(2, 50) + passage + generate_text(3, 50)),
        (2, passage + generate_text(4, 50)),
        (3, generate_text(5, 60) + "|" + generate_text(5, 60)),
        (4, f"<{min_length_repeat}>"),
        (5, f"[{min_length_repeat}]"),
        (6, "x" + min_length_repeat[::-1][:199]),
        (7, "y" + min_length_repeat[::-1][:199]),
        (8, "a" * 200),
        (9, "b" * 201),
        (10, "start " + "abc" * 3000 + " end"),
        (11, generate_text(6, 100)[:100]),
        (12, generate_text(6, 100)[100:200]),
        (13, generate_text(6, 100)),
        *make_edge_case_texts(),
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig())


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(min_bytes=13, anchor_bytes=4),
        RepeatSearchConfig(
            min_bytes=12, anchor_bytes=5, crowd_bytes=300, buffer_bytes=100_000
        ),
        RepeatSearchConfig(min_bytes=11),
    ],
    ids=["plain", "crowded anchors on disk", "windows as anchors"],
)
def test_random_texts_with_frequent_repeats_match_brute_force(spark, search):
    rng = random.Random(search.min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(80)]
    assert_matches_brute_force(spark, list(enumerate(texts + texts[:5])), search)


def test_handles_text_with_periodic_prefix(spark):
    rows = [
        (n, (f"word{n} " * 60)[: 205 + n % 100] + generate_text(n, 5) + " ")
        for n in range(400)
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig())


def test_removes_high_frequency_passage_split_across_shards(spark):
    passage = generate_text(999, 60)
    rows = [
        (n, generate_text(n, 40) + passage * (n % 3 == 0) + generate_text(n + 500, 40))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, RepeatSearchConfig(crowd_bytes=3000))


def test_spans_can_expand_to_utf8_character_boundaries(spark):
    rows = [(1, "xé-repeat-äx"), (2, "yĩ-repeat-öy"), (3, "")]
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows),
        RepeatSearchConfig(8),
        True,
        carry=["text", "size"],
    )
    actual = sort_rows(
        (r.carried.text, r.carried.size, bytes(r.kept))
        for r in deduplicated_df.collect()
    )
    assert actual == [
        ("", "clash", b""),
        (rows[0][1], "clash", b"xx"),
        (rows[1][1], "clash", b"yy"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
