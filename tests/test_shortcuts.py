"""Check that precomputed size bounds are as safe as sizes measured by a separate Spark job."""

import pytest

from seamline import vocabulary as V
from seamline.operators.joins import max_row_bytes_sql
from seamline.operators.merges import upsert
from seamline.plans import assumptions
from seamline.plans.study import Study
from seamline.scratch import stage
from tests.comparison import get_physical_plan


def test_new_key_bytes_is_tight_upper_bound(spark, sample_folder):
    by_year_df = stage(
        assumptions.spliced_by_year(Study.of(spark, sample_folder).aligned)
    )
    [upper_bound] = by_year_df.selectExpr(assumptions.new_key_bytes_sql()).first()
    key_cols = V.ASSUMPTION_LABELS
    [size] = (
        assumptions.new_rows(by_year_df)
        .selectExpr(f"sum({max_row_bytes_sql(len(key_cols), key_cols)})")
        .first()
    )
    assert size <= upper_bound < 1.25 * size


@pytest.mark.parametrize(
    ("max_key_bytes", "join"), [(100, "BroadcastHashJoin"), (1 << 30, "SortMergeJoin")]
)
def test_max_key_bytes_determines_upsert_join_strategy(spark, max_key_bytes, join):
    merged_df = upsert(
        spark.range(9),
        spark.range(1).selectExpr("explode(array(8L, 9L)) AS id"),
        ["id"],
        max_key_bytes,
    )
    assert join in get_physical_plan(merged_df) and merged_df.count() == 10
