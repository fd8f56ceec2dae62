"""Table readers.  Every read declares its schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, path: str, view: str | None = "on_time") -> DataFrame:
    """Scan the Parquet fact table of flight legs and expose it to SQL as ``view``."""
    ensure_utc(spark)
    df = spark.read.schema(schemas.ON_TIME).parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_jsonl(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON Lines (plain or compressed).  Pass a schema to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the training export (JSON Lines, plain or bzip2) with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(schemas.DELAY_FEATURES).json(path)


def read_drifting_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """A JSON Lines export as one variant column, ``record``.

    Every value keeps the type that its own file gave it, so a field that is a
    number in one file and text in another loses nothing.  Take fields out with
    ``try_variant_get``; ``schema_of_variant_agg`` merges the types of all files.
    """
    return spark.read.option("singleVariantColumn", "record").json(path)
