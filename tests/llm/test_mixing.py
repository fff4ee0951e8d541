import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from seamline.llm.documents import row_key
from seamline.llm.mixing import MixConfig, cycling_weights, mix, plan_mix
from tests.comparison import rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    tokenize_words,
)


def make_sized_documents(spark, sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return spark.createDataFrame(
        [(n, "w " * size, "en", source) for n, (source, size) in enumerate(pairs)],
        DOCUMENTS_SCHEMA,
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_sized_documents(
        spark, dict.fromkeys([None, "a", "Z", "\U0001f600", "￮", "src10", "src2"], [1])
    )
    expected = {"Z": 5, "a": 2, "src10": 1, "src2": 5, "￮": 2, "\U0001f600": 1, None: 5}
    assert dict(cycling_weights(docs, [5, 2, 1]).collect()) == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_documents(
        spark,
        {"a": [10], "b": [10] * 10, "c": [10] * 40, None: [10] * 45, "unlisted": [70]},
    )
    plan = plan_mix(docs, {"a": 5, "b": 2, "c": 1, None: 1})
    sampled_totals = rows(plan.groupBy("source", "target").sum("taken"))
    assert sampled_totals == [
        (None, 350, 350),
        ("a", 30, 30),
        ("b", 300, 300),
        ("c", 350, 350),
        ("unlisted", 0, 0),
    ]


def test_sampling_is_systematic_and_independent_of_partitioning(spark, configure):
    rng = random.Random(1)
    n_documents = {"hot": 900, "b": 250, "c": 120}
    sizes = {
        source: [rng.randint(1, 200) for _ in range(n)]
        for source, n in n_documents.items()
    }
    docs = make_sized_documents(spark, sizes)
    weights = {"hot": 2, "b": 2, "c": 1}
    plan = rows(plan_mix(docs, weights))
    for source, doc_sizes in sizes.items():
        source_rows = [row for row in plan if row[-1] == source]
        _, _, source_size, target, *_ = source_rows[0]
        rate = target / source_size
        assert {row[5] for row in source_rows} == {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row[5] for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row[4] for row in source_rows) - target) < max(doc_sizes)

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert rows(plan_mix(docs.repartition(3), weights)) == plan
    assert rows(plan_mix(docs, weights, MixConfig(seed=1))) != plan


def reference_targets(sizes, weights):
    """Allocate the word budget by weight, repeatedly capping sources at 3x their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if allocations[source] > 3 * sizes[source]
            }
        ):
            return allocations | capped
        capped |= newly_capped


def test_targets_and_copies_match_brute_force(spark):
    rng = random.Random(3)
    n_documents = {"a": 3, "b": 12, "c": 400, "d": 30, "e": 150, "f": 1, None: 60}
    sizes = {
        source: [rng.randint(1, 20) for _ in range(n)]
        for source, n in n_documents.items()
    }
    docs = make_sized_documents(spark, sizes)
    weights = dict(zip(sizes, [5, 2, 1] * 3))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights
    )

    # The reference only relies on Spark for the hash-based random draws.
    draws = F.xxhash64(F.lit(0), row_key(F.col("source"))), F.xxhash64(
        F.lit(0), "source"
    )
    sorted_rows = rows(docs.select(F.length("text"), *draws, "source", "doc_id"))
    expected, position_by_source = [], Counter()
    for *_, offset, source, doc_id in sorted_rows:
        rate = Fraction(targets[source], sum(sizes[source]))
        start = Fraction(offset % 10**9, 10**9) + rate * position_by_source[source]
        expected.append(
            (
                doc_id,
                pytest.approx(float(targets[source])),
                math.floor(start + rate) - math.floor(start),
            )
        )
        position_by_source[source] += 1
    assert rows(plan_mix(docs, weights).select("doc_id", "target", "copies")) == sorted(
        expected
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    weights = cycling_weights(docs, [5, 2, 1])
    plan = plan_mix(docs, weights).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (n, len(tokenize_words(t))) for n, t, *_ in EDGE_CASE_ROWS
    )
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert all(row.copies <= (3 if row.size else 0) for row in plan)
    mixed = mix(docs, weights)
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        r.doc_id for r in plan for _ in range(r.copies)
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cycling_weights(docs, [1])).count() == 0
