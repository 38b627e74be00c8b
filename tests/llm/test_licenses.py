"""Test that the rare-word index finds the same matches as a brute-force scan of every template at every position."""

import math
import re
from random import Random

import pytest

from stakebook.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES, Template
from stakebook.llm.licenses import SLACK_WORDS, LicenseIndex
from stakebook.llm.queries import document_licenses
from tests.llm import texts
from tests.support.building import read_table
from tests.support.comparing import assert_rows_equal, get_executed_plan

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def places(words: list[str], phrase: list[str]) -> list[int]:
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def brute_force_matches(text: str | None, idf: dict) -> list[tuple]:
    words, matches = tokenize(text), []
    for template_id, template in enumerate(TEMPLATES):
        for pos in places(words, template.phrases[0]):
            start = pos - template.lead_offset
            window = words[
                max(start - SLACK_WORDS, 0) : start + len(template.words) + SLACK_WORDS
            ]
            score = sum(map(idf.get, {*template.words} & {*window})) / sum(
                map(idf.get, {*template.words})
            )
            if score >= template.min_score and all(
                places(window, phrase) for phrase in template.phrases
            ):
                matches.append((pos, template_id, template.label, score))
    return matches


def test_scan_matches_brute_force_on_corrupted_notices_and_edge_cases(spark):
    rng = Random(1)
    notices = [re.sub(r"[\[\]]", "", template.text) for template in TEMPLATES]
    # License notices intentionally corrupted for this test.
    corrupted_notices = [
        " ".join(
            texts.apply_random_edits(rng, notice, num_edits)
            + " "
            + texts.generate_prose(rng, 5)
            for notice in rng.sample(notices, 4)
        )
        for num_edits in [0, 1, 2] * 15
    ]
    rows = texts.make_edge_case_rows(
        *notices,
        *corrupted_notices,
        "cc by nc " * 3000,
        texts.generate_prose(rng, 30_000) + " UNDER the MIT-License",
    )
    docs = texts.with_conflicting_columns(texts.documents(spark, rows))
    index = LicenseIndex.build(docs)
    mit_doc_count = sum("mit" in tokenize(text) for _, text in rows)
    assert (
        index.idf["mit"]
        == math.log((len(rows) + 1) / (mit_doc_count + 0.5))
        > index.idf["the"]
    )
    assert index.postings(BASE_TEMPLATES[0])[0] == (2, "mit")

    scanned = index.scan(docs)
    actual = scanned.select("doc_id", "n_words", "licenses").collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, len(tokenize(text))) for doc_id, text in rows],
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, index.idf)
    ]
    assert_rows_equal(
        [(row.doc_id, *match) for row in actual for match in row.licenses], expected
    )
    assert {match[2] for match in expected} == set(range(len(TEMPLATES)))
    texts.assert_input_columns_preserved(scanned, "n_words", "licenses")


def test_scan_requires_all_key_phrases_and_avoids_shuffle(spark):
    # Synthetic license notices.
    notices = [
        "Lent under the Pond Terms by Ann Example, edition 2",
        "Lent under the Pond Terms, edition 3",
        "terms pond",
    ]
    docs = texts.documents(spark, enumerate(notices))
    scanned = LicenseIndex.build(
        docs, [Template("pond-2", "lent under the [Pond Terms], [edition 2]")]
    ).scan(docs)
    assert_rows_equal(
        scanned.select("doc_id", "licenses.label", "licenses.word"),
        [(0, ["pond-2"], [3]), (1, [], []), (2, [], [])],
    )
    assert not re.search("Exchange|Python", get_executed_plan(scanned))


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    empty_df = texts.documents(spark, [])
    assert LicenseIndex.build(empty_df, BASE_TEMPLATES).scan(empty_df).isEmpty()
    with pytest.raises(ValueError, match="key phrases"):
        Template("none", "no [!] phrase")


def test_detects_licenses_in_sample_documents(spark, sample):
    base_labels = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    extra_labels = {
        "all rights reserved": "all-rights-reserved",
        "gnu general public license version 3": "gpl-3",
    }
    expected = []
    for doc in read_table(sample, "documents"):
        words = tokenize(doc["text"])
        positions = [
            pos for phrase in base_labels for pos in places(words, phrase.split())
        ]
        labels = [
            ",".join(
                sorted(
                    label
                    for phrase, label in label_by_phrase.items()
                    if places(words, phrase.split())
                )
            )
            for label_by_phrase in (base_labels, base_labels | extra_labels)
        ]
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (doc["doc_id"], len(words), len(positions), *position_bounds, *labels)
        )
    actual = document_licenses(spark, sample).collect()
    assert_rows_equal([row[:-1] for row in actual], expected)
    assert all(
        0.5 <= row.score <= 1 if row.labels else row.score == 0 for row in actual
    )
