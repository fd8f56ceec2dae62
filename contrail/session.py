"""Session helpers: where jobs publish, where they checkpoint, and the zone.

Jobs publish into a *workspace*: a folder under the warehouse that is named
after the input folder, so that runs over different inputs never mix.  The
warehouse is ``contrail.warehouse`` when set, else ``spark.sql.warehouse.dir``;
on a cluster both point at shared storage.

Lineage cuts (``DataFrame.checkpoint``) go under the cluster's
``spark.checkpoint.dir``.  Only when the session has none does the library set
one, inside the warehouse, so that they still land on shared storage.  A
streaming query's checkpoint sits beside its sink (``stream_checkpoint``).
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "contrail.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All stored times are UTC; day boundaries and dates are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """The folder of all published results.

    A ``file:`` folder counts on a cluster too, as machines often mount shared
    storage at a local path.  Spark's own default lies beside the driver, so
    there one of the two settings must name a folder that all machines see.
    """
    return (spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A stable folder name for one input folder: its base name plus a digest."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm.rstrip("/"))) or "data"
    return f"{base}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def workspace(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a published artefact derived from the tables in ``data_dir``."""
    return "/".join([warehouse_root(spark), "contrail", dataset_tag(data_dir), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set inside the warehouse only if unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            configured = jdir.get()
    if not configured:
        configured = "/".join([warehouse_root(spark), "contrail", "_checkpoints"])
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set(CHECKPOINT_CONF, configured)
    else:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def stream_checkpoint(spark: SparkSession, sink: str) -> str:
    """Checkpoint location of the streaming query that writes ``sink``.

    It sits beside the sink, in the same published tree, so the two always
    live and go together: a checkpoint can never outlive its output and make
    a rerun skip messages whose responses are gone.
    """
    parent, _, name = sink.rstrip("/").rpartition("/")
    return f"{parent}/_checkpoints/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed but its folder is shared."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])
