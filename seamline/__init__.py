"""Seamline: harmonize projections from multiple sources into energy model inputs with Spark."""

from seamline.errors import IntegrityError, SchemaError
from seamline.grid import Grid
from seamline.jobs.release import harmonize
from seamline.jobs.run import execute
from seamline.plans.basis import Basis
from seamline.plans.study import Study
from seamline.sinks.editions import current_edition
from seamline.sinks.keyed_table import KeyedTable
from seamline.sources.tables import Tables
from seamline.streaming.feed import Feed
from seamline.streaming.release import read_release

__all__ = [
    "Basis",
    "Feed",
    "Grid",
    "IntegrityError",
    "KeyedTable",
    "SchemaError",
    "Study",
    "Tables",
    "current_edition",
    "execute",
    "harmonize",
    "read_release",
]
