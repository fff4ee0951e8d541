"""Tests for full-text license matching, using synthetic licenses."""

from collections import defaultdict
from itertools import pairwise

import pytest

from seamline.llm.license_templates import Template
from seamline.llm.license_texts import find_license_texts, split_sections
from tests.comparison import rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.llm.test_license_scan import brute_force_join, words_of

TERMS = generate_text("terms", 631).split()
TEXTS = {
    "open-1": " ".join(TERMS),
    "open-2": " ".join([*TERMS[:505], generate_text("new clauses", 126)]),
    "tiny": "No Rights",
}


@pytest.mark.parametrize("n_words", [2, 64, 65, 127, 128, 1000])
def test_sections_are_balanced_and_cover_each_bigram_once(n_words):
    sections = [
        section.split() for section in split_sections(generate_text(0, n_words), 64)
    ]
    assert [bigram for section in sections for bigram in pairwise(section)] == list(
        pairwise(words_of(generate_text(0, n_words)))
    )
    assert max(map(len, sections)) <= min(64, min(map(len, sections)) + 1)


def test_full_rewrapped_and_partial_copies_match_brute_force(spark):
    doc_texts = [
        f"{generate_text(1, 150)} {'\n * '.join(TERMS)} no rights.",
        " ".join([*TERMS[:189], generate_text("rewritten", 63), *TERMS[252:]]),
        " ".join(TERMS[:130] * 2),
        generate_text("clean", 700),
    ]
    sections = {label: split_sections(text, 64) for label, text in TEXTS.items()}
    templates = [
        Template(label, section) for label in sections for section in sections[label]
    ]
    grouped_matches = defaultdict(list)
    for doc_id, start, stop, template_id, label, *_ in brute_force_join(
        doc_texts, templates, 80, 64
    ):
        grouped_matches[doc_id, label].append(
            (sections[label].index(templates[template_id].text), start, stop)
        )
    expected = []
    for (doc_id, label), matches in sorted(grouped_matches.items()):
        (section_ids, starts, stops), n_sections = zip(*matches), len(sections[label])
        missing = sorted(set(range(n_sections)) - set(section_ids))
        expected.append(
            (
                doc_id,
                label,
                len(set(section_ids)) / n_sections,
                missing,
                min(starts),
                max(stops),
            )
        )

    result = rows(find_license_texts(documents(spark, doc_texts), TEXTS))
    assert result == expected
    assert [row[:4] for row in result[:4]] == [
        (0, "open-1", 1.0, []),
        (0, "open-2", 0.8, [8, 9]),
        (0, "tiny", 1.0, []),
        (1, "open-1", 0.9, [3]),
    ]


def test_edge_case_rows_empty_input_and_blank_license(spark):
    license_texts = {
        "a": generate_text("plain", 60),
        "b": generate_text("no id", 40),
        "c": generate_text("tie", 30),
    }
    result = find_license_texts(
        make_edge_case_documents(spark).selectExpr("*", "0 AS label", "0 AS first"),
        license_texts,
    )
    expected = [(None, "b", 1.0), (-9, "c", 1.0), (1, "a", 1.0), (8, "c", 1.0)]
    assert rows(result.select("doc_id", "label", "coverage")) == expected
    assert rows(find_license_texts(documents(spark, []), license_texts)) == []
    with pytest.raises(ValueError, match="two words"):
        find_license_texts(documents(spark, []), {"blank": " - "})
