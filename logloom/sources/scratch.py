"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logloom.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    return f"{_get_scratch_root(spark).rstrip('/')}/logloom-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch Parquet table and return that table.

    This truncates the lineage of an iterative job and lets several consumers share one expensive computation.
    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_totals(
    df: DataFrame, purpose: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        *[aggregate.alias(f"total_{n}") for n, aggregate in enumerate(aggregates)],
    )
    materialized_df = materialize(observed_df, purpose)
    metrics = observation.get
    return materialized_df, [metrics[f"total_{n}"] for n in range(len(aggregates))]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. An already persisted DataFrame is left unchanged."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="logloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
