"""Shared plumbing: reading tables, intermediate results, sized broadcasts, running totals."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import contrail
from contrail.session import checkpoint_root
from contrail.sources.tables import table_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Tables of at most this many narrow rows (some tens of MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed but its folder is shared."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(contrail.__file__)))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


class Scratch:
    """Intermediate tables of one run, in a new folder under the shared checkpoint folder.

    A saved table cuts the lineage: later steps read files that every executor
    sees, so a lost executor costs no recomputation of earlier steps.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/contrail-{uuid.uuid4().hex}"
        self.paths: dict[int, str] = {}
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.saved}"
        self.saved += 1
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        """Delete a table that this object saved and that no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast when it is counted small; else joins shuffle it."""
    return F.broadcast(df) if df.count() <= max_rows else df


def document_key(id_column: str, text_column: str) -> Column:
    """Names a document by its id and text, so null and repeated ids stay apart.

    Rows equal in both are one document that is stored twice.  The text's hash
    has 128 bits, so that texts without id don't meet by chance in any corpus.
    """
    return F.struct(F.col(id_column).alias("id"), text_name(text_column).alias("text_hash"))


def text_name(text_column: str) -> Column:
    return F.unhex(F.md5(F.col(text_column).cast("binary")))


def running_total(df: DataFrame, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in (bucket, order).

    Each bucket is summed on its own, and the few bucket totals are summed
    once, so no task orders the whole table.  ``df`` is read twice.
    """
    totals = df.groupBy(bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(offsets), bucket)  # one row per bucket, and callers use at most 4,096
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_offset")
    )


def number_rows(df: DataFrame, order: list[str], name: str, scratch: Scratch) -> DataFrame:
    """Save ``df`` with ``name``: each row's place in ``order``, from 0 without gaps.

    Rows are dealt by ranges and sorted within them; the sizes of the ranges
    then give where each one starts, so no task orders the whole table.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = scratch.save(ranged.withColumn(name, F.monotonically_increasing_id()))
    # The number is the partition's, shifted by 33 bits, and the row's place in it.
    part = F.shiftright(name, 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    return (
        placed.join(F.broadcast(starts), part == F.col("_part"))  # one row per partition
        .withColumn(name, F.col("_start") + F.col(name).bitwiseAND(2**33 - 1))
        .drop("_part", "_start")
    )
