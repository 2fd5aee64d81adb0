"""Tests for the toxicity model's held-out accuracy and scoring. The texts and insults are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from matchlake.llm.toxicity import (
    PASSAGE_WORDS,
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from tests.compare import get_query_plan
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_texts,
    sort_rows,
    generate_text,
    table,
)

# In order: a unigram, a bigram of harmless words, and a skip-gram of harmless words.
INSULTS = ("Grelk!", "wet sock", "go {} away")
HARMLESS_PHRASES = ("sock wet", "away {} go", "wet", "sock", "go", "away")


def labelled_text(number: int) -> tuple[str, int]:
    is_toxic = number % 3 == 0
    phrases = INSULTS if is_toxic else HARMLESS_PHRASES
    phrase = phrases[number // 3 % len(phrases)].format(f"w{number}")
    return (
        f"{generate_text(number, 15)} {phrase} {generate_text(number + 5000, 15)}",
        int(is_toxic),
    )


def fit_model(spark, doc_ids, config=TrainingConfig(), example=labelled_text):
    docs_df = make_documents_df(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in doc_ids]
    )
    labels = [(doc_id, example(doc_id)[1]) for doc_id in doc_ids]
    return fit_toxicity(docs_df, table(spark, labels, "doc_id long, toxic int"), config)


def collect_scores(spark, model, *texts: str) -> list[float]:
    scored_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, range(900), TrainingConfig(shard_bytes=80_000))


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    held_out_rows = [(doc_id, labelled_text(doc_id)[0]) for doc_id in range(1000, 1300)]
    scored_rows = score_toxicity(
        make_documents_df(spark, held_out_rows), model
    ).collect()
    assert (
        np.mean([row.predicted == labelled_text(row.doc_id)[1] for row in scored_rows])
        >= 0.98
    )
    assert len(model.weights) < 200


def test_scores_edge_case_texts_without_truncation_or_shuffle(spark, model):
    rows = [
        *make_edge_case_texts(),
        (1, "calm " * 200_000 + "GRELK"),
        (2, "wet"),
        (3, "sock"),
    ]
    scored_df = score_toxicity(make_documents_df(spark, rows).coalesce(1), model)
    actual = scored_df.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    scores = {row.doc_id: row.score for row in actual}
    assert scores[1] > 0.5 > max(scores[2], scores[3], scores[1000])
    assert scores[1000] == scores[1001] == scores[1002]
    assert "Exchange" not in get_query_plan(scored_df)


def test_detects_insult_with_unseen_inflection(spark):
    def make_inflected_example(number: int) -> tuple[str, int]:
        is_toxic = number % 3 == 0
        return (
            f"{generate_text(number, 20)} {'грэлк' if is_toxic else 'гросс'}{number}",
            int(is_toxic),
        )

    model = fit_model(spark, range(150), example=make_inflected_example)
    toxic_score, clean_score = collect_scores(spark, model, "Грэлками!", "Гроссами!")
    assert toxic_score > 0.5 > clean_score


def test_document_length_does_not_inflate_score(spark, model):
    long_text = " ".join(f"x{i}" for i in range(500_000))
    distant_insults = "wet sock " + "calm " * PASSAGE_WORDS + "grelk"
    empty_score, long_score, *insult_scores, combined_score = collect_scores(
        spark, model, "", long_text, "wet sock", "grelk", distant_insults
    )
    assert long_score == empty_score
    assert combined_score == max(insult_scores)


def test_passage_score_is_independent_of_position(spark, model):
    conservative_model = replace(model, bias=model.bias - 8)
    for gap in (3, PASSAGE_WORDS - 3):
        passage = "wet sock " + "calm " * gap + "grelk"
        offsets = (
            0,
            1,
            300,
            *range(PASSAGE_WORDS - 6, PASSAGE_WORDS + 1),
            2 * PASSAGE_WORDS - 2,
        )
        texts = ["calm " * offset + passage + " calm" * 600 for offset in offsets]
        bigram_score, unigram_score, *passage_scores = collect_scores(
            spark, conservative_model, "wet sock", "grelk", *texts
        )
        assert (
            min(passage_scores)
            == max(passage_scores)
            > 0.5
            > max(bigram_score, unigram_score)
        )


def test_repeated_insult_counts_once_and_does_not_leak_across_documents(spark, model):
    texts = ["grelk", "", "calm", "grelk " + "calm " * 200 + "grelk", "grelk"]
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(texts))).coalesce(1), model
    )
    single_score, empty_score, clean_score, repeated_score, duplicate_doc_score = (
        row.score for row in sorted(scored_df.collect())
    )
    assert (
        single_score
        == repeated_score
        == duplicate_doc_score
        > clean_score
        == empty_score
    )


def test_model_is_pruned_to_max_weights(spark, model):
    pruned_model = fit_model(
        spark, range(900), TrainingConfig(shard_bytes=80_000, max_weights=3)
    )
    assert (
        sorted(pruned_model.weights) == sorted(model.weights)[-3:]
        and pruned_model.bias == model.bias
    )


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    config = TrainingConfig(max_examples=150)
    forward_model = fit_model(spark, range(600), config)
    reversed_model = fit_model(spark, range(599, -1, -1), config)
    assert (
        np.array_equal(forward_model.weights, reversed_model.weights)
        and forward_model.bias == reversed_model.bias
    )
    assert forward_model.bias != fit_model(spark, range(600)).bias


def test_predicts_non_toxic_when_all_labels_are_negative(spark):
    assert max(collect_scores(spark, fit_model(spark, [1, 2, 4]), "grelk", "")) < 0.5


def test_predicts_non_toxic_without_valid_labels(spark):
    docs_df = make_documents_df(spark, [(1, "grelk"), (None, "grelk")])
    labels_df = table(spark, [(1, None), (None, 1), (2, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs_df, labels_df)
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [0, 0]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
