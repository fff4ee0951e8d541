import random
import re
from itertools import pairwise

import pytest

from seamline.llm import license_scan
from seamline.llm.license_scan import ContainmentConfig, match_blocks, scan_licenses
from seamline.llm.license_templates import NOTICES, PHRASES, Template
from tests.comparison import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_phrase_positions(phrase, words):
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
    ]


def brute_force_join(texts, templates, threshold_percent, stride):
    """Compare every block with every template and yield the pairs that meet the containment threshold."""
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(0, len(words), stride):
            block = words[start : start + 2 * stride]
            for template_id, template in enumerate(templates):
                template_bigrams = set(pairwise(words_of(template.text)))
                overlap = len(template_bigrams & set(pairwise(block)))
                if 100 * overlap >= (
                    100 if template.verbatim else threshold_percent
                ) * len(template_bigrams):
                    exact_positions = [
                        start + pos
                        for pos in find_phrase_positions(words_of(template.text), block)
                        if pos < stride
                    ]
                    yield doc_id, start, start + len(
                        block
                    ), template_id, template.label, overlap / len(
                        template_bigrams
                    ), exact_positions


def generate_skewed_text(rng, n_words):
    """Generate text from a small vocabulary with skewed frequencies, so partial matches are common."""
    words = rng.choices(
        ["a", "B", "é", "É", "7", "zz", "q"], [8, 5, 3, 2, 2, 1, 1], k=n_words
    )
    return "".join(
        word + rng.choice([" ", " ", "\n", "-", "_.", "\0"]) for word in words
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates = [
        Template(
            f"t{n}", generate_skewed_text(rng, rng.randint(2, 12)), verbatim=n % 4 == 0
        )
        for n in range(30)
    ]
    texts = [
        generate_skewed_text(rng, rng.choice([0, 1, 2, 11, 12, 13, 24, 25, 90]))
        for _ in range(150)
    ]
    result = match_blocks(
        documents(spark, texts), templates, ContainmentConfig(percent, stride=12)
    )
    expected = list(brute_force_join(texts, templates, percent, 12))
    assert len(expected) > 100 and rows(result) == expected


def test_filters_prune_most_pairs_before_verification(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_candidates = license_scan._candidates
    common_words = "under the terms of the license as published by the free".split()
    texts = [" ".join(rng.choices(common_words, k=60)) for _ in range(200)] + [
        notice.text for notice in NOTICES
    ]

    def candidates_spy(*args):
        candidate_pairs = original_candidates(*args)
        candidate_counts.append(candidate_pairs.where("doc_id < 200").count())
        return candidate_pairs

    monkeypatch.setattr(license_scan, "_candidates", candidates_spy)
    assert rows(match_blocks(documents(spark, texts), NOTICES)) == list(
        brute_force_join(texts, NOTICES, 80, 64)
    )
    n_overlapping_pairs = len(list(brute_force_join(texts[:200], NOTICES, 1, 64)))
    assert candidate_counts[0] < n_overlapping_pairs / 20


def test_counts_each_phrase_occurrence_once_across_block_boundaries(spark):
    rng = random.Random(2)
    fragments = [
        *(phrase.text for phrase in PHRASES),
        "cc by",
        "by nc",
        "under the MIT",
        "license",
        "CC_BY\nNC",
        "ccbync",
    ]
    texts = [
        " ".join(
            rng.choices(
                [*fragments, *generate_text(n, 30).split()], k=rng.randrange(300)
            )
        )
        for n in range(100)
    ]
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        matches = [
            (pos, phrase.label)
            for phrase in PHRASES
            for pos in find_phrase_positions(words_of(phrase.text), words)
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    result = rows(scan_licenses(documents(spark, texts)))
    assert [row[:6] for row in result] == expected
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in result)


def test_labels_notices_at_any_offset_without_matching_related_licenses(spark):
    cases = [
        (notice, offset) for notice in NOTICES for offset in (0, 58, 61, 100, 120, 125)
    ]
    texts = [
        f"{generate_text(1, offset)} {notice.text} {generate_text(2, 150)}"
        for notice, offset in cases
    ]
    for (notice, _), (*_, base_labels, labels, score) in zip(
        cases, rows(scan_licenses(documents(spark, texts)))
    ):
        assert (set(labels.split(",")), score) == (
            {notice.label, *filter(None, [base_labels])},
            1.0,
        )


def test_matches_edited_and_rewrapped_notice_but_not_reordered_words(spark):
    header = (
        "/* Redistribution and use in source and object forms,\n * with or without modification, are permitted\n"
        " * provided that the following conditions are met: */"
    )
    reordered = " ".join(sorted(header.split()))
    result = scan_licenses(documents(spark, [header, reordered])).select(
        "doc_id", "n_base", "labels", "score"
    )
    assert rows(result) == [(0, 0, "bsd", 0.9), (1, 0, "", 0.0)]


def test_threshold_is_inclusive_and_ties_within_license_family_are_kept(spark):
    templates = [
        Template("v1", "a b c d e one", "same"),
        Template("v2", "a b c d e two", "same"),
    ]
    result = scan_licenses(
        documents(spark, ["a b c d e", "a b c d e two", "b c d e"]), templates
    )
    assert rows(result.select("doc_id", "labels", "score")) == [
        (0, "v1,v2", 0.8),
        (1, "v2", 1.0),
        (2, "", 0.0),
    ]


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    combined_docs = docs.unionByName(
        docs.selectExpr("* EXCEPT (text)", "text || ' (CC-BY-NC)' AS text")
    )
    result = [tuple(row) for row in scan_licenses(combined_docs).collect()]
    expected = [
        (doc_id, len(words_of(text)), 0, None, None, "", "", 0.0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    for (doc_id, n, *no_match_values), (_, text, *_) in zip(
        expected[:], EDGE_CASE_ROWS
    ):
        expected.append(
            (doc_id, n, *no_match_values)
            if text is None
            else (doc_id, n + 3, 1, n, n, *["cc-by-nc"] * 2, 1.0)
        )
    assert sorted(result, key=repr) == sorted(expected, key=repr)


def test_accepts_empty_input_and_rejects_single_word_template(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("short", "MIT")])
