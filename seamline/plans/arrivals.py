"""Point-in-time filtering of the two sources, and detection of regions affected by newer rows."""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.operators.joins import join_skewed, union_by_name
from seamline.sources.tables import Tables

SOURCES = ("sim_runs", "outlook")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# One timestamp per source, in microseconds since the epoch.
Watermarks = Mapping[str, int]


def watermarks_at(timestamp: datetime) -> Watermarks:
    return dict.fromkeys(SOURCES, (timestamp - EPOCH) // timedelta(microseconds=1))


INITIAL_WATERMARKS = watermarks_at(datetime.min.replace(tzinfo=timezone.utc))


def filter_by_received_time(
    tables: Tables, since: Watermarks | None = None, before: Watermarks | None = None
) -> Tables:
    """Filter the source tables to rows received between ``since`` (inclusive) and ``before`` (exclusive)."""
    sources = {name: tables[name] for name in SOURCES}
    for comparison, watermarks in ((">=", since), ("<", before)):
        for name, micros in (watermarks or {}).items():
            sources[name] = sources[name].where(
                f"received_at {comparison} timestamp_micros({micros})"
            )
    return tables.replacing(**sources)


def find_affected_regions(tables: Tables) -> DataFrame:
    """Return each ``region`` that has a row in either source.

    ``last_of_<source>`` is the region's latest ``received_at`` in that source, in microseconds since the epoch.
    """
    arrivals = [
        tables[name].selectExpr("region", f"unix_micros(received_at) AS {name}")
        for name in SOURCES
    ]
    return (
        union_by_name(*arrivals)
        .groupBy("region")
        .agg(*(F.max(name).alias(f"last_of_{name}") for name in SOURCES))
    )


def filter_by_regions(tables: Tables, regions: DataFrame) -> Tables:
    """Filter the raw source tables to ``regions``, so that nothing is computed for other regions."""
    region_keys = regions.select("region")
    return tables.replacing(
        **{
            name: join_skewed(tables[name], region_keys, ["region"], "semi")
            for name in SOURCES
        }
    )
