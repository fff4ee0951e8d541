"""Detect full license texts and report the sections that a copy omits or modifies.

As a single template, a text of thousands of words would make every block twice that long, and such a block contains
most of any short notice's bigrams by chance. Instead, each text is split into *sections* that fit the normal block
size, and each section is used as a template in the same exact similarity join.
"""

import math
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.license_scan import ContainmentConfig, match_blocks, normalize_words
from seamline.llm.license_templates import Template
from seamline.scratch import stage_and_clean_up


def split_sections(text: str, max_words: int) -> list[str]:
    """Split text into sections of nearly equal length, overlapping by one word so every bigram is in one section."""
    words = normalize_words(text)
    if min(len(words), max_words) < 2:
        raise ValueError("a licence text and its sections need two words or more")
    n_bigrams = len(words) - 1
    n_sections = math.ceil(n_bigrams / (max_words - 1))
    boundaries = (n_bigrams * i // n_sections for i in range(n_sections + 1))
    return [
        b" ".join(words[first : last + 1]).decode()
        for first, last in pairwise(boundaries)
    ]


def find_license_texts(
    docs: DataFrame,
    texts: Mapping[str, str],
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` and license ``label`` in ``texts`` with at least one matching section.

    ``coverage`` is the fraction of sections matched, and ``missing_sections`` holds the indices of the others in
    ``split_sections(text, containment.stride)``. The matching blocks span words ``start`` to ``stop`` (exclusive).

    Licenses that share sections are each reported, and a repeated section counts once. Rows with the same id,
    including null, are treated as one document. Null texts, texts without words and empty input produce no
    rows. Texts of any length are processed in full, and other columns are ignored.
    """
    templates = [
        Template(label, section)
        for label, text in texts.items()
        for section in split_sections(text, containment.stride)
    ]
    section_counts = Counter(t.label for t in templates)
    end_offsets = {t.label: n for n, t in enumerate(templates, start=1)}
    section_ranges = docs.sparkSession.createDataFrame(
        [
            (label, end_offsets[label] - count, count)
            for label, count in section_counts.items()
        ],
        "label string, first int, n_sections int",
    )

    def compute_coverage() -> DataFrame:
        agg_exprs = (
            "collect_set(template - first) AS found",
            "min(start) AS start",
            "max(stop) AS stop",
        )
        matches = match_blocks(docs, templates, containment).join(
            F.broadcast(section_ranges), "label"
        )
        summary = matches.groupBy("doc_id", "label", "n_sections").agg(
            *map(F.expr, agg_exprs)
        )
        missing_sql = (
            "array_except(sequence(0, n_sections - 1), found) AS missing_sections"
        )
        return summary.selectExpr(
            "doc_id",
            "label",
            "size(found) / n_sections AS coverage",
            missing_sql,
            "start",
            "stop",
        )

    return stage_and_clean_up(compute_coverage)
