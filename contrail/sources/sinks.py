"""Sinks: publish tables for keyed lookups, export JSON Lines, append and replace.

A *published* table is Parquet, range-partitioned and sorted on its lookup key,
so that Parquet min/max statistics let a reader skip every file and row group
that cannot hold the key it asks for.  Publishing overwrites the previous set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import path_exists


# Instants keep microseconds and their UTC offset; nulls stay as JSON null.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _cols(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _spread_writers(df: DataFrame, partition_by: str | Sequence[str], key: str | Sequence[str]) -> DataFrame:
    """Deal ranges of (partition value, key) to a fixed number of writers.

    A large partition value is split among several tasks, while a small one
    stays in one task or two, so a run adds few files.  The count is explicit
    so that adaptive execution does not fold a small append into a single
    writer that would then open every value's file in turn.
    """
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(writers, *dict.fromkeys(_cols(partition_by) + _cols(key)))


def publish_table(df: DataFrame, path: str, key: str | Sequence[str] | None = None,
                  clustering: str = "hash") -> None:
    """Overwrite ``path`` with ``df``, clustered on ``key`` for lookups by key.

    ``clustering``: ``"hash"`` co-locates each key in one file and sorts the
    files; ``"range"`` gives files disjoint key ranges, at the price of a
    sampling pass that recomputes ``df``, so it suits plain scans; ``"sorted"``
    only sorts, for results already partitioned on ``key`` by their aggregate.
    """
    out = df
    if key:
        cols = _cols(key)
        if clustering == "range":
            out = out.repartitionByRange(*cols)
        elif clustering == "hash":
            out = out.repartition(*cols)
        out = out.sortWithinPartitions(*cols)
    out.write.mode("overwrite").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, with no clustering."""
    df.write.mode("overwrite").parquet(path)


def write_jsonl(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Overwrite a JSON Lines export; null fields are written as JSON null.

    ``single_file`` gathers the rows into one part file.  It shuffles the
    finished result into one task, so it is meant for bounded outputs such as
    per-route tables, never for row-level data.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**JSON_OPTIONS, compression=compression).json(path)


def append_new_rows(
    df: DataFrame,
    path: str,
    key: str | Sequence[str],
    partition_by: str | Sequence[str] | None = None,
) -> None:
    """Append the rows of ``df`` whose key the table at ``path`` does not hold yet.

    Rerunning after a stop, or on the same input, appends nothing twice.  When
    the key holds the single partition column, only the partitions that ``df``
    has rows for are read; their values reach the driver, one per folder.
    """
    cols = _cols(key)
    new = df
    if path_exists(df.sparkSession, path):
        held = df.sparkSession.read.schema(df.select(*cols).schema).parquet(path)  # it may be empty yet
        folders = _cols(partition_by or ())
        if len(folders) == 1 and folders[0] in cols:
            held = held.where(F.col(folders[0]).isin([row[0] for row in df.select(*folders).distinct().collect()]))
        new = df.join(held, on=cols, how="left_anti")
    if partition_by:
        new = _spread_writers(new, partition_by, key)
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*_cols(partition_by))
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str | Sequence[str], key: str | Sequence[str]) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    ``key`` tells the rows of a partition apart, to split a large one among writers.
    """
    (
        _spread_writers(df, partition_by, key).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_cols(partition_by))
        .parquet(path)
    )
