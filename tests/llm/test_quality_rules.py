import random
import re
from collections import Counter

from seamline.llm.quality_rules import QualityThresholds, apply_rules
from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)

SIGNALS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def signals(doc_id, text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é# ", "a\n", "\n", "\r", "\U0001f600<"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        f"{generate_text(1, 9)} {generate_text(2, 42 - extra)} {generate_text(1, 9)}"
        for extra in (0, 1)
    ]
    actual = rows(apply_rules(documents(spark, texts)).select(*SIGNALS))
    assert actual == [signals(*pair) for pair in enumerate(texts)]
    assert [row[-2:] for row in actual[-2:]] == [(18, False), (18, True)]


def test_boilerplate_removal_and_filtering_match_brute_force(spark):
    rng = random.Random(2)
    thresholds = QualityThresholds(max_line_documents=30, max_line_share=0.15)
    line_pool = [generate_text(("line", i), rng.randint(1, 15)) for i in range(40)]
    data = []
    for doc_id in range(400):
        lines = [
            f"{line} no. {doc_id}"
            for line in rng.choices(line_pool, [1 / n for n in range(1, 41)], k=3)
        ]
        lines = [
            rng.choice([line, line.upper(), line.replace(" ", " \t")]) for line in lines
        ]
        text = "\n".join([*lines, "", generate_text(doc_id, rng.randrange(40))])
        data.append(
            (
                doc_id,
                text,
                "en",
                rng.choices(["hot", "warm", "cold", None], [20, 6, 1, 3])[0],
            )
        )

    def normalize(line):
        return tuple(tokenize_words(re.sub("[0-9]+", "0", line.lower())))

    docs_per_host = Counter(host for *_, host in data)
    doc_frequency = Counter(
        (host, line)
        for _, text, _, host in data
        for line in set(map(normalize, text.split("\n")))
        if line
    )
    boilerplate = {
        key
        for key, n in doc_frequency.items()
        if n > 30 or n >= 5 and n > 0.15 * docs_per_host[key[0]]
    }
    expected = []
    for doc_id, text, _, host in data:
        lines = text.split("\n")
        remaining = [
            line for line in lines if (host, normalize(line)) not in boilerplate
        ]
        n_words = len(tokenize_words(text))
        n_remaining = len(tokenize_words("\n".join(remaining)))
        depleted = n_remaining < n_words and (
            n_remaining < 20 or 2 * n_remaining < n_words
        )
        expected.append(
            (
                doc_id,
                len(lines) - len(remaining),
                "\n".join(remaining),
                not (depleted or signals(doc_id, text)[-1]),
            )
        )
    result_df = apply_rules(
        spark.createDataFrame(data, DOCUMENTS_SCHEMA), limits=thresholds
    )
    assert (
        rows(result_df.select("doc_id", "n_removed_lines", "text", "kept")) == expected
    )
    assert {(n_removed > 0, kept) for _, n_removed, _, kept in expected} == {
        (a, b) for a in (0, 1) for b in (0, 1)
    }


def test_boilerplate_lines_are_removed_per_host(spark):
    footers = [f"{'Page' if i % 2 else 'PAGE '} {i * 7} of our site" for i in range(5)]
    data = [
        (n, f"{generate_text(n, 30)}\n\n{footer}\nend{'x' * n}", "en", "a")
        for n, footer in enumerate(footers)
    ]
    data += [
        (10 + i, f"{generate_text(i, 30)}\n{footers[0]}\n{footers[0]}", "en", None)
        for i in range(4)
    ]
    data += [data[-1], (20, f"{footers[0]}\n{generate_text(20, 19)}", "en", "a")]
    actual = {
        row.doc_id: row
        for row in apply_rules(spark.createDataFrame(data, DOCUMENTS_SCHEMA)).collect()
    }

    assert (actual[1].text, actual[1].n_removed_words, actual[1].kept) == (
        f"{generate_text(1, 30)}\n\nendx",
        5,
        True,
    )
    assert (actual[13].text, actual[13].n_removed_lines) == (data[-2][1], 0)
    assert (actual[20].base_failed, actual[20].depleted, actual[20].kept) == (
        False,
        True,
        False,
    )


def test_line_thresholds_on_skewed_host_without_broadcast_joins(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shared_lines = (
        [generate_text("often", 31)] * 41
        + [generate_text("at the limit", 30)] * 40
        + [generate_text("rare", 30)] * 19
    )
    docs_df = documents(
        spark,
        [
            f"{line}\n{generate_text(i, 30 + i % 2)}"
            for i, line in enumerate(shared_lines)
        ],
    )
    by_count_df = apply_rules(
        docs_df, limits=QualityThresholds(max_line_documents=40, max_line_share=1)
    )
    by_share_df = apply_rules(docs_df, limits=QualityThresholds(max_line_share=0.4))
    expected = [(i, int(i < 41), i < 41 and i % 2 == 0) for i in range(100)]
    for result_df in (by_count_df, by_share_df):
        assert (
            rows(result_df.select("doc_id", "n_removed_lines", "depleted")) == expected
        )


def test_edge_case_rows(spark):
    result_df = apply_rules(make_edge_case_documents(spark))
    assert Counter(rows(result_df.select(*SIGNALS))) == Counter(
        signals(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert Counter(row.text for row in result_df.collect()) == Counter(
        row[1] or "" for row in EDGE_CASE_ROWS
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_empty_table(spark):
    assert apply_rules(documents(spark, [])).count() == 0
