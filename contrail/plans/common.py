"""Shared plumbing of the jobs: reading inputs and publishing outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from contrail.session import ensure_utc, workspace
from contrail.sources import publish_table, read_table
from contrail.sources.tables import table_path
from contrail.sources.versions import current_version, input_state, make_current, new_version


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def published_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace(spark, data_dir, "tables", name)


def publish(spark: SparkSession, data_dir: str, name: str, df: DataFrame,
            key: str | Sequence[str] | None = None, clustering: str = "hash",
            inputs: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as the new version of table ``name`` and return it as read back.

    ``inputs`` names the tables it is made from, for ``published`` to compare.
    """
    state = state_of(spark, data_dir, inputs)
    path = new_version(published_path(spark, data_dir, name))
    publish_table(df, path, key, clustering)
    make_current(spark, path, state)
    return spark.read.parquet(path).select(*df.columns)


def state_of(spark: SparkSession, data_dir: str, inputs: Sequence[str]) -> str:
    return input_state(spark, [table_path(data_dir, name) for name in inputs])


def published(spark: SparkSession, data_dir: str, name: str, inputs: Sequence[str] = ()) -> DataFrame | None:
    """The published table ``name``, if it was made from ``inputs`` as they are now."""
    path = current_version(spark, published_path(spark, data_dir, name), state_of(spark, data_dir, inputs))
    return spark.read.parquet(path) if path else None
