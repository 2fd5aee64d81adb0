"""End-to-end tests for the corpus pipeline. The texts and the insult are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from matchlake.llm.inputs import DOCUMENT_COLUMNS
from matchlake.sources.scratch import materialize
from tests.llm.samples import make_edge_case_texts, sort_rows, generate_text, table
from tests.llm.test_packing import encode_documents, validate_and_unpack

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(900, 70)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [(n, generate_text(n, 60) + " grelk" * (n % 4 == 0)) for n in range(200)]
    texts += [
        *[
            (300, generate_text(300, 3000)),
            (301, generate_text(300, 3000)),
            (302, generate_text(300, 3000) + " more"),
        ],
        *[
            (303, f"Before|{PASSAGE}|after"),
            (304, PASSAGE),
            (305, generate_text(305, 60) + " grelk"),
        ],
        *make_edge_case_texts(),
    ]
    rows = [
        (n, text, None, [None, "a", "b"][(n or 0) % 3], len(text or ""))
        for n, text in texts
    ]
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    table(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return corpus_dir


def test_each_stage_transforms_corpus_and_preserves_clean_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    stage_outputs = []
    input_rows = docs_df.select(*DOCUMENT_COLUMNS).collect()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        stage_outputs.append(docs_df.collect())
        assert name == "packing" or tuple(docs_df.columns) == DOCUMENT_COLUMNS
    non_toxic, deduplicated, trimmed, mixed, pieces = stage_outputs

    assert sort_rows(non_toxic) == sort_rows(
        row for row in input_rows if "grelk" not in (row.text or "")
    )
    dropped_ids = Counter(row.doc_id for row in non_toxic) - Counter(
        row.doc_id for row in deduplicated
    )
    assert dropped_ids == Counter([301, 302, 1001, 1002, 1005, None])
    clean_rows = [row for row in deduplicated if row.doc_id not in (303, 304)]
    assert sort_rows(trimmed) == sort_rows(
        [*clean_rows, (303, "Before||after", None, None, 13)]
    )
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    assert sort_rows(validate_and_unpack(pieces, 2048)) == sort_rows(
        encode_documents([row[:2] for row in mixed])
    )
    assert sort_rows(corpus_pipeline.run(spark, corpus).collect()) == sort_rows(pieces)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, [], SCHEMA), corpus
        ).count()
        == 0
    )
