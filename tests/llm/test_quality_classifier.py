import math
import random
import statistics
from collections import Counter

import pytest

from seamline.llm.quality_classifier import (
    ClassifierConfig,
    classify,
    drop_low_quality,
    extract_host_and_path,
)
from seamline.llm.queries import SITE, read_table
from seamline.llm.site_priors import MIN_PRIOR_STRENGTH, with_site_posteriors
from tests.comparison import rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
SCORED_SCHEMA = "name string, host string, path string, log_odds double"


def make_confident_rows(host, path, n_good, n_bad):
    return [(None, host, path, 8.0)] * n_good + [(None, host, path, -8.0)] * n_bad


def test_held_out_accuracy(spark, larger_folder):
    docs_df, labels_df = (
        read_table(spark, larger_folder, name) for name in ("documents", "labels")
    )
    predictions_df = classify(
        docs_df,
        labels_df.where("doc_id % 2 = 0"),
        **SITE,
        settings=ClassifierConfig(max_training_rows=180),
    )
    held_out = (
        predictions_df.select("doc_id", "kept")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_site_priors_resolve_ambiguous_documents_with_shrinkage_for_sparse_sites(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data = (
        make_confident_rows("good", "news", 300, 5)
        + make_confident_rows("good", "blog", 90, 10)
        + make_confident_rows("good", "spam", 2, 48)
    )
    data += (
        make_confident_rows(None, None, 5, 95)
        + make_confident_rows(None, "other", 5, 45)
        + make_confident_rows("tiny", "a", 0, 1)
    )
    ambiguous = {
        "news": ("good", "news"),
        "spam": ("good", "spam"),
        "unseen": ("good", "new"),
        "bad": (None, None),
    }
    data += [
        (name, *site, 0.0)
        for name, site in (
            ambiguous | {"tiny": ("tiny", "b"), "new": ("new", "a")}
        ).items()
    ]
    data.append(("clear", None, None, 8.0))
    rows_by_name = {
        row.name: row
        for row in with_site_posteriors(
            spark.createDataFrame(data, SCORED_SCHEMA), 0.5
        ).collect()
    }

    quality = {name: row.quality for name, row in rows_by_name.items()}
    assert (
        quality["news"]
        > quality["unseen"]
        > quality["new"]
        > quality["tiny"]
        > quality["bad"]
    )
    assert quality["spam"] < 0.1 < 0.9 < quality["clear"]
    assert quality["new"] == pytest.approx(
        (402 + 3 + 1 + 1) / (len(data) + 2), abs=1e-3
    )


def test_sampling_noise_has_little_effect_on_site_priors(spark):
    rng = random.Random(1)
    data = [
        (None, f"h{n % 40}", f"p{n % 3}", 8.0 if rng.random() < 0.7 else -8.0)
        for n in range(1200)
    ]
    priors = [
        row.path_prior
        for row in with_site_posteriors(
            spark.createDataFrame(data, SCORED_SCHEMA), 0.5
        ).collect()
    ]
    assert 0.6 < min(priors) <= max(priors) < 0.8


@pytest.mark.parametrize("n_paths", [1, 4])
def test_host_labels_drive_predictions_when_text_is_uninformative(spark, n_paths):
    """Five hosts have 50 positive labels each, five have 50 negative labels each, and one has a single positive label."""
    data = [
        (n, generate_text(n, 60), f"path {n // 11 % n_paths}", f"host {n % 11}")
        for n in range(11 * 250)
    ]
    labels = [(n, 1 - n % 11 % 2) for n in range(11 * 50) if n % 11 < 10 or n == 10]
    predictions_df = classify(
        spark.createDataFrame(data, DOCUMENTS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        **SITE,
    )
    unlabelled = predictions_df.where("doc_id >= 11 * 50").collect()
    assert (
        statistics.mean(
            row.kept == (row.doc_id % 11 % 2 == 0)
            for row in unlabelled
            if row.doc_id % 11 < 10
        )
        > 0.99
    )
    assert all(
        0.4 < prior < 0.63
        for row in unlabelled
        if row.doc_id % 11 == 10
        for prior in row[2:4]
    )


def reference_hierarchical_scores(data, labelled_rate):
    """Yield each row's leave-one-out host prior, path prior and posterior quality, computed in pure Python."""
    scores = [1 / (1 + math.exp(-row[3])) for row in data]
    mean = statistics.fmean(scores)
    row_indices = range(len(data))
    reliability = statistics.pvariance(scores) / (mean * (1 - mean))
    global_rate = (
        sum(score if row[4] is None else row[4] for row, score in zip(data, scores)) + 1
    ) / (len(data) + 2)

    def get_effective_counts(members):
        n = sum(reliability if data[i][4] is None else 1 for i in members)
        n_good = sum(
            reliability * mean + scores[i] - mean if data[i][4] is None else data[i][4]
            for i in members
        )
        return min(max(n_good, 0), n), n

    def shrink_to_prior(members, prior, dispersion):
        (n_good, n), strength = get_effective_counts(members), max(
            1 / dispersion - 1, MIN_PRIOR_STRENGTH
        )
        return (n_good + strength * prior) / (n + strength), 1 / (n + strength + 1)

    def estimate_dispersion(groups):
        group_stats = [
            (*get_effective_counts(members), p, uncertainty)
            for members, p, uncertainty in groups
            if get_effective_counts(members)[1] > 1
        ]
        excess_variance = sum(
            (n_good / n - p) ** 2 - p * (1 - p) * (1 + (n - 1) * uncertainty) / n
            for n_good, n, p, uncertainty in group_stats
        )
        return max(
            excess_variance
            / sum(p * (1 - p) * (1 - 1 / n) for _, n, p, _ in group_stats),
            1e-9,
        )

    hosts = {row[1]: {i for i in row_indices if data[i][1] == row[1]} for row in data}
    paths = {
        row[1:3]: {i for i in row_indices if data[i][1:3] == row[1:3]} for row in data
    }
    host_dispersion = estimate_dispersion(
        (members, global_rate, 0) for members in hosts.values()
    )
    sibling_estimates = {
        site: shrink_to_prior(hosts[site[0]] - members, global_rate, host_dispersion)
        for site, members in paths.items()
    }
    path_dispersion = estimate_dispersion(
        (members, *sibling_estimates[site]) for site, members in paths.items()
    )
    for i, (_, host, path, log_odds, _) in enumerate(data):
        sibling_rate, uncertainty = sibling_estimates[host, path]
        prior, _ = shrink_to_prior(
            paths[host, path] - {i}, sibling_rate, uncertainty + path_dispersion
        )
        odds = (
            math.exp(log_odds)
            * (1 - labelled_rate)
            / labelled_rate
            * prior
            / (1 - prior)
        )
        yield from (
            shrink_to_prior(hosts[host] - {i}, global_rate, host_dispersion)[0],
            prior,
            odds / (1 + odds),
        )


def test_site_posteriors_match_reference(spark):
    rng, data = random.Random(2), []
    for host in [None, *"abcdefghijk"]:
        host_rate = rng.betavariate(6, 4)
        for path in [None, "x", "y"][: rng.randint(1, 3)]:
            path_rate = rng.betavariate(8 * host_rate, 8 * (1 - host_rate))
            for is_good in (
                rng.random() < path_rate for _ in range(rng.choice([1, 30, 90]))
            ):
                label = rng.choice([None, None, float(is_good)])
                data.append(
                    (
                        f"{len(data):04}",
                        host,
                        path,
                        rng.gauss(1 if is_good else -1, 1.4),
                        label,
                    )
                )
    result_df = with_site_posteriors(
        spark.createDataFrame(data, f"{SCORED_SCHEMA}, label double"), 0.4
    )
    actual = [
        x
        for row in rows(result_df.select("name", "host_prior", "path_prior", "quality"))
        for x in row[1:]
    ]
    assert actual == pytest.approx(list(reference_hierarchical_scores(data, 0.4)))


def test_extracts_host_and_path_from_url(spark):
    urls_df = documents(
        spark, ["https://A.example/en/7?x=1", "http://b.example", "no url", None]
    )
    assert rows(urls_df.select(*extract_host_and_path("text"))) == [
        (None, None),
        (None, None),
        ("a.example", "en"),
        ("b.example", ""),
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (8, 1), (5, None), (None, 0), (10, 7), (99, 0)]]
)
def test_edge_case_rows_with_at_most_one_label_class(spark, labels):
    docs_df = make_edge_case_documents(spark)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    predictions = classify(docs_df, labels, **SITE).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.quality <= 1 for row in predictions)
    filtered_df = drop_low_quality(docs_df, labels, **SITE)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        n for n, text, *_ in EDGE_CASE_ROWS if tokenize_words(text)
    )


def test_empty_table(spark):
    assert (
        classify(
            documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA), **SITE
        ).count()
        == 0
    )
