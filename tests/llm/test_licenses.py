"""Tests for the license containment join against brute-force matching of blocks to templates."""

import random
import re
from itertools import product

import pytest

from matchlake.llm.licenses import LicenseCatalogue, scan_licenses
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_texts,
    sort_rows,
    generate_text,
)


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_reference_mentions(
    words: list[str], catalogue: LicenseCatalogue
) -> list[tuple]:
    phrases = [(words_of(phrase), label) for phrase, label in catalogue.phrases]
    candidates = product(range(len(words)), phrases)
    return sorted(
        (pos, label)
        for pos, (phrase, label) in candidates
        if words[pos : pos + len(phrase)] == phrase
    )


def find_reference_matches(
    text: str | None, catalogue: LicenseCatalogue
) -> list[tuple]:
    templates = [
        (set(words_of(template_text)), label)
        for template_text, label in catalogue.templates
    ]
    matches, word_offset = [], 0
    for words in map(words_of, re.split(r"(?<=[.!?])[\x00-\x20]", text or "")):
        for pos, (template, label) in product(
            range(0, len(words), catalogue.stride), templates
        ):
            containment = len(
                template.intersection(words[pos : pos + 2 * catalogue.stride])
            ) / len(template)
            matches += [(word_offset + pos, label, containment)] * (
                containment >= catalogue.containment
            )
        word_offset += len(words)
    return sorted(matches)


def assert_matches_reference_scan(spark, rows, catalogue):
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.mentions)),
            [m[:3] for m in row.matches],
        )
        for row in scan_licenses(make_documents_df(spark, rows), catalogue).collect()
    ]
    expected = [
        (
            doc_id,
            len(words),
            find_reference_mentions(words, catalogue),
            find_reference_matches(text, catalogue),
        )
        for (doc_id, text), words in zip(rows, (words_of(text) for _, text in rows))
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(6)

    def generate_skewed_text(word_count):
        return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(word_count))

    templates = [(generate_skewed_text(rng.randint(1, 10)), f"t{i}") for i in range(25)]
    catalogue = LicenseCatalogue(
        [("w1 w1 w2", "run")], templates, containment, stride=10
    )
    rows = [(doc_id, generate_skewed_text(rng.randrange(70))) for doc_id in range(60)]
    assert_matches_reference_scan(spark, rows, catalogue)


def test_default_catalogue_handles_edge_case_texts(spark):
    rows = [
        (
            1,
            "MIT-License; the mit\nLICENSE, émit license, GNU General  Public License.",
        ),
        (2, "Ends in Apache"),
        (3, "License is how this one starts"),
        (4, generate_text(1, 5000) + " All rights reserved"),
        *make_edge_case_texts(),
    ]
    assert_matches_reference_scan(spark, rows, LicenseCatalogue())
    assert_matches_reference_scan(spark, [], LicenseCatalogue())


def test_flags_closest_match_among_similar_notices(spark):
    gnu_template = (
        "you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License"
        " as\n * published by the Free Software Foundation"
    )
    notices = {
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "cc-by": "Licensed under CC BY 4.0.",
        "apache": "Komm mit! Licensed under the Apache License, Version 2.0. Mit Dank.",
        "gpl": gnu_template.format("General"),
        "lgpl": gnu_template.format("Lesser General"),
    }
    rows = [
        (n, f"{generate_text(n, 85)} {text} {generate_text(n, 60)}")
        for n, text in enumerate(notices.values())
    ]
    actual = scan_licenses(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    closest_labels = [
        {match.label for match in row.matches if match.closest} for row in actual
    ]
    assert closest_labels == [{label} for label in notices]
