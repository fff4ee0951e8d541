"""Streaming job for the assumption revisions feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V
from seamline.operators.merges import get_latest_per_key
from seamline.plans.assumptions import (
    VALUE_COLUMNS,
    REVISED_VALUE_COLUMNS,
    REVISION_ORDER,
)
from seamline.streaming.feed import Feed


def apply_revisions(feed: Feed) -> DataFrame:
    """Upsert the latest revision for each key into a copy of the assumptions table.

    The streaming state holds the latest revision per key, so late-arriving older revisions, duplicates
    and replayed batches have no effect, and no batch reads the output table.
    """
    feed.tables.check("assumptions")
    latest_df = get_latest_per_key(
        feed.stream("assumption_revisions"), V.ASSUMPTION_LABELS, REVISION_ORDER
    )
    initial_df = feed.tables["assumptions"].selectExpr(
        "*", "timestamp(NULL) AS issued_at", "bigint(NULL) AS revision_id"
    )
    table = feed.table("assumptions", initial_df.schema, V.ASSUMPTION_LABELS)
    if table.note() is None:
        table.replace(initial_df)
    missing_cols = {"row_id": F.expr("bigint(NULL)")} | {
        name: F.expr("double(NULL)")
        for name in VALUE_COLUMNS
        if name not in REVISED_VALUE_COLUMNS
    }
    feed.consume(latest_df.withColumns(missing_cols), table.replace)
    return table.read()
