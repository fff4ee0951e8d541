"""Helpers that run a job with a scratch output path and return its result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seamline.jobs.run import Job, execute
from seamline.scratch import new_scratch_path
from seamline.sources.tables import Tables
from seamline.streaming.feed import Feed


def run_batch_job(job: Job, spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return execute(job, Tables(spark, data_dir), new_scratch_path(spark), **options)


def run_streaming_job(
    job: Callable[[Feed], DataFrame], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return job(Feed(Tables(spark, data_dir), new_scratch_path(spark), **options))
