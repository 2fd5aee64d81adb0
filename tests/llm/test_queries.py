"""Tests for the built-in corpus queries on sample tables, against SQL and Python references."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from matchlake.llm import queries
from matchlake.llm.inputs import tokenizer_file
from matchlake.llm.licenses import LicenseCatalogue
from matchlake.llm.recipe import COUNTING_VOCABULARY
from matchlake.llm.token_counts import UnigramVocabulary
from tests.compare import assert_same_result, get_reference_sql
from tests.llm.samples import sort_rows
from tests.llm.test_licenses import find_reference_mentions, words_of
from tests.llm.test_packing import encode_documents
from tests.llm.test_simhash import brute_force_clusters
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.llm.test_token_counts import count_reference_tokens


def read_column_pairs(path: str, *columns: str) -> list[tuple]:
    return list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


@pytest.fixture(scope="module")
def folder(sample_dir):
    return sample_dir(0.001)


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_pairs(f"{folder}/documents.parquet", "doc_id", "text")


@pytest.mark.parametrize("query", [queries.top_k_search, queries.embedding_dedup])
def test_embedding_queries_match_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
        )
        assert_same_result(
            query(spark, folder),
            connection.sql(get_reference_sql(query)).arrow().read_all(),
        )


def test_url_filter_classifies_every_page(spark, folder):
    actual = queries.url_filter(spark, folder).collect()
    urls = read_column_pairs(f"{folder}/pages.parquet", "page_id", "url")
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (n, url.split("/")[2]) for n, url in urls
    )
    assert {row.verdict for row in actual} == {"allow", "block"}


def test_simhash_dedup(spark, folder, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_clusters(texts)
    ]
    assert sort_rows(queries.simhash_dedup(spark, folder).collect()) == sort_rows(
        expected
    )


def test_token_counts(spark, folder, texts):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(COUNTING_VOCABULARY)
    )
    actual = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, folder).collect()
    }
    assert [actual[n] for n, _ in texts] == count_reference_tokens(
        vocabulary, [text for _, text in texts]
    )


def test_toxicity_on_held_out_labels(spark, sample_dir):
    labels = dict(
        read_column_pairs(f"{sample_dir(0.1)}/labels.parquet", "doc_id", "toxic")
    )
    actual = queries.toxicity(spark, sample_dir(0.1)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_suffix_dedup(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(texts, 200)
    ]
    assert sort_rows(queries.suffix_dedup(spark, folder).collect()) == sort_rows(
        expected
    )


def test_license_scan(spark, folder, texts):
    actual = {row.doc_id: row for row in queries.license_scan(spark, folder).collect()}
    catalogue = LicenseCatalogue()
    notices = {"CC BY-NC 4.0": "cc-by-nc", "All rights reserved": "all-rights-reserved"}
    for doc_id, text in texts:
        mentions = find_reference_mentions(words_of(text), catalogue)
        positions = [pos for pos, _ in mentions]
        mentioned_labels = {label for _, label in mentions}
        labels = mentioned_labels | {
            label for notice, label in notices.items() if notice in text
        }
        assert actual[doc_id][1:3] == (len(words_of(text)), len(positions))
        assert actual[doc_id][3:5] == (
            min(positions, default=None),
            max(positions, default=None),
        )
        assert actual[doc_id][5:7] == (
            ",".join(sorted(mentioned_labels)),
            ",".join(sorted(labels)),
        )


def test_packing(spark, folder, texts):
    ids_by_doc = dict(encode_documents(texts))
    pieces = queries.packing(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in token_ids)
        )


def test_source_mix(spark, folder, texts):
    actual = queries.source_mix(spark, folder).collect()
    sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc_id, text in texts
    }
    assert {row.doc_id: row.size for row in actual} == sizes
    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
