"""Checkpoint intermediate results to the shared directory so they survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from tillfold.session import get_shared_dir


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream consumers do not recompute them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like ``stage``, but also return an aggregate metric observed during the same pass."""
    observation = Observation()
    staged = stage(rows.observe(observation, metric.alias("measure")))
    return staged, observation.get["measure"]
