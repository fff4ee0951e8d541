import pytest
from pyspark.sql import functions as F

from seamline.llm import documents as applying
from seamline.llm.bloom import with_bloom_test
from seamline.llm.documents import row_key, with_copies
from tests.comparison import get_physical_plan, rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents


@pytest.mark.parametrize(("broadcast_keys", "bloom_keys"), [(100, 0), (0, 100), (0, 0)])
def test_all_join_strategies_produce_expected_copy_counts(
    spark, configure, monkeypatch, broadcast_keys, bloom_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(applying, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(applying, "MAX_KEYS", bloom_keys)
    data = [(i, f"text {i}", "en", "web") for i in range(60)]
    docs_df = spark.createDataFrame(
        [row for row in data for _ in range(1 + row[0] % 3)] + data[1:2] * 100,
        DOCUMENTS_SCHEMA,
    )
    result_df = with_copies(
        docs_df,
        row_key(),
        lambda: docs_df.select(row_key(), "doc_id"),
        F.max(F.col("doc_id") % 5),
    )
    assert rows(result_df) == [row for row in data for _ in range(row[0] % 5)]


def test_dropping_few_rows_does_not_shuffle_text(spark):
    docs_df = documents(spark, list("abc"))
    filtered_df = with_copies(
        docs_df,
        row_key(),
        lambda: docs_df.select(row_key(), "text"),
        F.count_if(F.col("text") != "b"),
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df) and rows(
        filtered_df.select("text")
    ) == [("a",), ("c",)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = with_bloom_test(
        spark.range(100_000), spark.range(10_000), "id", 10_000
    ).where("may_be_listed")
    n_true_positives, n_false_positives = matched_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 900
