"""Deterministic train/test split shared by the ML models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def split(has_target: Column, otherwise: str) -> Column:
    """Assign ``train`` or ``test`` by run ID, so a run and its duplicates always land in the same split."""
    split_label = F.expr(f"if(run_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')")
    return F.when(has_target, split_label).otherwise(otherwise)
