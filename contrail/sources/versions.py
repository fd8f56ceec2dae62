"""Versioned results: every write goes to a new folder, and a marker makes it current.

Readers keep the version that they opened while a newer one is written, and a
stopped write leaves the current version as it was.  A marker also names the
state of the inputs, so a result of older inputs is never taken for current.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``."""
    seen = []
    for path in paths:
        hadoop_path, files = file_system(spark, path)
        listed = files.listFiles(hadoop_path, True)
        while listed.hasNext():
            file = listed.next()
            seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:20]


def new_version(path: str) -> str:
    """Where the next version under ``path`` is to be written; later ones sort higher."""
    return f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def make_current(spark: SparkSession, version: str, state: str = "") -> None:
    marker, files = file_system(spark, f"{version}.current-{state}")
    files.create(marker).close()


def current_version(spark: SparkSession, path: str, state: str | None = None) -> str | None:
    """The newest finished version under ``path``, or the newest one of an input state."""
    markers, files = file_system(spark, f"{path}/*.current-{'*' if state is None else state}")
    found = files.globStatus(markers)
    names = sorted(status.getPath().getName() for status in found or ())
    return f"{path}/{names[-1].split('.current-')[0]}" if names else None
