"""Tests for SimHash fingerprints, the trie join and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matchlake.llm.components import with_component_id
from matchlake.llm.hamming_trie import HammingTrie
from matchlake.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_links,
    find_simhash_components,
)
from matchlake.sources.scratch import materialize
from tests.llm.samples import (
    make_documents_df,
    compute_min_component_ids,
    make_edge_case_texts,
    sort_rows,
    generate_text,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def close_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids, fingerprints, compute_min_component_ids(ids, close_pairs(fingerprints))
        )
    )


def generate_clustered_keys(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    while len(keys) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        keys.append(rng.choice(keys) ^ flip_mask)
    return sorted(set(keys))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_finds_each_pair_within_hamming_distance_once(budget):
    keys = generate_clustered_keys(budget, 400)
    blocks = HammingTrie(np.array(keys, np.uint64)).close_pairs(budget)
    actual = np.sort(np.concatenate(list(blocks), axis=1), axis=0)
    assert sorted(map(tuple, actual.T.tolist())) == close_pairs(keys, budget)


def test_components_match_brute_force_on_edited_and_edge_case_texts(spark):
    words = generate_text(1, 400).split(" ")
    edited_texts = [
        " ".join(words[:n] + ["EDIT"] * n + words[2 * n :]) for n in range(0, 40, 2)
    ]
    rows = [
        *enumerate([*edited_texts, edited_texts[0].upper(), "a b", "A\tB"]),
        *make_edge_case_texts(),
    ]
    actual = find_simhash_components(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))
    assert (
        1
        < len(
            {component_id for doc_id, _, component_id in actual if doc_id in range(20)}
        )
        < 20
    )


def test_components_are_exact_with_oversized_subtries_and_partitioned_links(spark):
    keys = generate_clustered_keys(1, 500)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        enumerate(signed_keys), "id long, fingerprint long"
    )
    links_df = materialize(
        find_fingerprint_links(fingerprints_df, subtrie_keys=12), "links"
    )
    components_df = with_component_id(
        fingerprints_df, links_df, "fingerprint", "id", links_per_task=200
    )
    expected = compute_min_component_ids(list(range(len(keys))), close_pairs(keys))
    assert [
        row.component_id for row in components_df.orderBy("id").collect()
    ] == expected


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (None, other_text),
        (8, None),
        (9, ""),
    ]
    input_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == [
        (3, text),
        (8, None),
        (None, other_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_components(make_documents_df(spark, [])).collect() == []
