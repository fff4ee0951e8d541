import math

import numpy as np
import pytest

from seamline.llm.shingle_counts import LEVELS_PER_DOUBLING, ShingleCounter
from seamline.tasks import ship_library
from tests.comparison import rows


@pytest.mark.parametrize(("max_direct", "most_rows"), [(100, 100), (99, 10)])
def test_frequency_levels_are_exact_and_relays_bound_group_size(
    spark, max_direct, most_rows
):
    """One hot shingle makes up a third of each of the 100 blocks. The others occur from once to a few dozen times."""
    ship_library(spark)
    shingle_sql = "xxhash64(if(id % 3 = 0, 0, bigint(pow(id, 2) / 20000))) AS shingle"
    shingles_df = spark.range(30_000).selectExpr("id % 100 AS block", shingle_sql)
    counter = ShingleCounter(100, max_direct)
    blocks = shingles_df.groupBy("block")

    def get_shingles(block):
        return block["shingle"].to_numpy().view(np.uint64)

    def look_up_levels(block, responses):
        block_levels = counter.levels(get_shingles(block), responses).astype(int)
        result = block.select(["shingle"]).append_column("level", [block_levels])
        return result.append_column("n_rows", [[responses.num_rows] * block.num_rows])

    schema = "shingle long, level long, n_rows long"
    result_df = blocks.cogroup(counter.answers(blocks, get_shingles)).applyInArrow(
        look_up_levels, schema
    )
    levels = rows(result_df.groupBy("shingle", "level").max("n_rows"))
    expected = [
        (shingle, round(LEVELS_PER_DOUBLING * math.log2(n)))
        for shingle, n in rows(shingles_df.groupBy("shingle").count())
    ]
    assert [row[:2] for row in levels] == expected
    assert most_rows / 2 < max(row[2] for row in levels) <= most_rows
