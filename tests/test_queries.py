"""Check that each query with reference SQL matches its results and has a scalable physical plan."""

import importlib
import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from seamline.scratch import stage
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    capture_write_plans,
    run_sql,
)

TOPICS = ["harmonization", "review", "tables", "files", "feeds", "estimates", "steps"]

# These queries have no reference SQL and are covered by brute-force or accuracy tests instead.
WITHOUT_SQL = {
    "unmapped_labels",
    "approx_price_quantiles",
    "approx_distinct_coverage",
    "clipped_price_means",
    "anchor_ratio_estimates",
    "price_imputation_model",
    "technology_classifier",
    "price_path_clusters",
}

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|Window .*\n.*\n.*SinglePartition"
)


def iter_query_cases():
    for topic in TOPICS:
        query_module = importlib.import_module(f"seamline.queries.{topic}")
        sql_module = importlib.import_module(f"seamline.queries.{topic}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and name not in WITHOUT_SQL:
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def written_plans():
    with pytest.MonkeyPatch.context() as patch:
        yield capture_write_plans(patch)


@pytest.fixture(scope="module")
def outcomes(spark, request, written_plans):
    """Map each selected case to an (Arrow table, DataFrame) future. Cases run concurrently as planning dominates."""

    def run_query(query, input_dir):
        result_df = query(spark, input_dir)
        return result_df.toArrow(), result_df

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
@pytest.mark.parametrize(("query", "sql"), list(iter_query_cases()))
def test_query_matches_its_sql(outcomes, request, tables, query, sql):
    expected = run_sql(sql, request.getfixturevalue(tables))
    actual, result_df = outcomes[query, tables].result()

    assert expected.num_rows or tables == "sample_folder"
    assert_same_table(actual, expected)
    assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))


def test_staged_and_written_plans_are_scalable(outcomes, written_plans):
    for future in outcomes.values():
        future.exception()
    assert not list(filter(UNSCALABLE_PLAN_PATTERN.search, written_plans))


def test_plan_check_detects_unscalable_plan_hidden_by_staging(spark, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    staged_df = stage(spark.range(9).selectExpr("sum(id) OVER (ORDER BY id) AS total"))
    assert UNSCALABLE_PLAN_PATTERN.search(
        plans[0]
    ) and not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(staged_df))
