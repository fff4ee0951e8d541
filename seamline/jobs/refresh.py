"""Incremental refresh of the stored baseline, skipping regions that have not changed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seamline import vocabulary as V
from seamline.jobs.baseline import BASELINE_INPUTS
from seamline.plans.arrivals import (
    INITIAL_WATERMARKS,
    SOURCES,
    filter_by_regions,
    watermarks_at,
    filter_by_received_time,
    find_affected_regions,
)
from seamline.plans.baseline import harmonized_baseline
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.study import Study
from seamline.scratch import release, stage_with_metrics
from seamline.sinks.keyed_table import KeyedTable
from seamline.sources.tables import Tables


def _get_baseline_table(spark: SparkSession, location: str) -> KeyedTable:
    columns = [
        *(f"{name} string" for name in V.ASSUMPTION_LABELS),
        "year int",
        "value double",
        "refreshed boolean",
    ]
    return KeyedTable(
        spark, location, StructType.fromDDL(", ".join(columns)), ["region"]
    )


def refresh_baseline(
    tables: Tables,
    location: str,
    until: datetime | None = None,
    basis: Basis = STANDARD,
) -> DataFrame:
    """Process rows received since the last call (and before ``until``, if given), and return the stored baseline.

    A region with any new row is recomputed from all its rows, since one late-arriving null can make a
    mean null. Its stored rows are overwritten and flagged ``refreshed``. The initial load writes
    every region, unflagged. Per-source watermarks are committed atomically with the rows, so a
    failed call is safe to retry, and one source may lag behind the other by any amount.
    Within a source, new rows must have a later ``received_at`` than those already processed.

    The table never mixes anchors or dollar years: if ``basis`` or its price levels have changed since the last call,
    every region is recomputed.
    """
    tables.check(*BASELINE_INPUTS)
    baseline_table = _get_baseline_table(tables.spark, location)
    metadata = baseline_table.note()
    start_watermarks = (metadata or {}).get("read_before", INITIAL_WATERMARKS)
    basis_fingerprint = Study(tables, basis=basis).basis.fingerprint
    full_refresh = (
        metadata is None
        or metadata.get("basis", STANDARD.fingerprint) != basis_fingerprint
    )

    affected_regions, max_received_at = stage_with_metrics(
        find_affected_regions(
            filter_by_received_time(
                tables, start_watermarks, until and watermarks_at(until)
            )
        ),
        **{name: f"max(last_of_{name})" for name in SOURCES},
    )
    end_watermarks = {
        name: (
            start_watermarks[name]
            if max_received_at[name] is None
            else max_received_at[name] + 1
        )
        for name in SOURCES
    }
    if full_refresh or end_watermarks != start_watermarks:
        inputs = filter_by_received_time(tables, before=end_watermarks)
        study = Study(
            inputs if full_refresh else filter_by_regions(inputs, affected_regions),
            basis=basis,
        )
        updates = harmonized_baseline(study.aligned, study.basis).withColumn(
            "refreshed", F.lit(metadata is not None)
        )
        write = (
            baseline_table.replace_all
            if full_refresh
            else partial(baseline_table.replace, keys=affected_regions)
        )
        write(updates, read_before=end_watermarks, basis=basis_fingerprint)
    release(affected_regions)
    return baseline_table.read()
