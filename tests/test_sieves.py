from collections import Counter

import pytest
from pyspark.sql import functions as F

from seamline.operators import bloom
from seamline.operators.joins import join_on
from seamline.operators.sieves import (
    deduplicate_with_counts,
    join_sparse,
    split_duplicate_candidates,
)
from tests.comparison import rows
from tests.inputs import make_df


@pytest.fixture(params=[bloom.MAX_WORDS, 1], ids=["roomy", "overfull"])
def any_filter(request, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", request.param)


def test_duplicate_candidates_include_all_duplicates_and_few_false_positives(spark):
    candidates_df, unique_df = split_duplicate_candidates(
        spark.range(20_000).union(spark.range(200)), F.col("id")
    )
    assert candidates_df.where("id < 200").count() == 400
    assert candidates_df.count() == 20_200 - unique_df.count() < 800


def test_deduplicate_returns_exact_counts(spark, any_filter):
    data = [(n % 250, "a") for n in range(400)] + [
        (1, "b"),
        (0, None),
        (None, "a"),
        (None, "a"),
        (None, None),
    ]
    deduplicated_df = deduplicate_with_counts(
        make_df(spark, "id long, label string", data), F.col("id")
    )
    assert Counter(rows(deduplicated_df)) == Counter(
        (*row, n_rows) for row, n_rows in Counter(data).items()
    )


def test_sparse_join_matches_left_join(spark, configure, any_filter):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    left_df = make_df(
        spark,
        "id long, label string",
        [(n % 900, "a") for n in range(1000)] + [(None, "b")],
    )
    right_df = make_df(
        spark,
        "key int, found int",
        [(n, n) for n in range(0, 1200, 9)] + [(9, -9), (None, 0)],
    )
    assert rows(join_sparse(left_df, right_df, {"id": "key"})) == rows(
        join_on(left_df, right_df, {"id": "key"}, "left")
    )
