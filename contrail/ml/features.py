"""Training-export validation, labels, keyed splits, category vocabularies and
feature vectors.  The same functions feed training, batch scoring and the
streaming scorer, so all of them derive identical features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import epoch_seconds, iso_utc_date, route

# Arrival-delay class boundaries in minutes; buckets are closed on the left.
DELAY_SPLITS = (float("-inf"), -15.0, 0.0, 30.0, float("inf"))

CATEGORY_COLUMNS = ("Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear", "Origin", "Dest", "Route")

# The ten feature slots of the classifier.  Origin is assembled twice, as the
# published model layout has it.
FEATURE_SLOTS = (
    "DepDelay", "Distance", "Carrier_index", "DayOfMonth_index", "DayOfWeek_index", "DayOfYear_index",
    "Origin_index", "Origin_index", "Dest_index", "Route_index",
)

# Fields that gate a training row, in the order a rejection names them.
REQUIRED_FOR_TRAINING = ("ArrDelay", "DepDelay", "Distance", "FlightDate")

TRAINING_COLUMNS = (
    "FlightId", "ArrDelay", "CRSArrTime", "CRSDepTime", "Carrier", "DayOfMonth", "DayOfWeek", "DayOfYear",
    "DepDelay", "Dest", "Distance", "FlightDate", "FlightNum", "Origin",
)

ONE_HOT_TEXT = ("Carrier", "Dest", "FlightNum", "Origin")
ONE_HOT_NUMERIC = ("CRSArrTime", "CRSDepTime", "DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear")


def with_flight_date(features: DataFrame) -> DataFrame:
    """FlightDate text (ISO timestamp with offset) to its UTC calendar date."""
    return features.withColumn("FlightDate", iso_utc_date("FlightDate"))


def quarantine_reason() -> F.Column:
    """The first missing field among ArrDelay, DepDelay, Distance, FlightDate, or null."""
    expr = None
    for name in REQUIRED_FOR_TRAINING:
        cond = F.col(name).isNull()
        expr = F.when(cond, F.lit(f"missing_{name}")) if expr is None else expr.when(cond, F.lit(f"missing_{name}"))
    return expr


def split_accepted(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with a typed FlightDate, quarantined rows with ``reason``)."""
    typed = with_flight_date(features).withColumn("_reason", quarantine_reason())
    accepted = typed.where(F.col("_reason").isNull()).select(*TRAINING_COLUMNS)
    rejected = typed.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def training_records(flights: DataFrame) -> DataFrame:
    """One training record per flown flight; day parts come from the flight date, not the feed's text."""
    date = F.col("FlightDate")
    return flights.where("Cancelled = 0").dropDuplicates(["FlightId"]).select(
        "FlightId", "ArrDelay", "CRSArrTime", "CRSDepTime", "Carrier", F.dayofmonth(date).alias("DayOfMonth"),
        (F.weekday(date) + 1).alias("DayOfWeek"), F.dayofyear(date).alias("DayOfYear"), "DepDelay", "Dest", "Distance", "FlightDate", "FlightNum", "Origin")


def bucketize_delay(df: DataFrame, splits: Sequence[float] = DELAY_SPLITS,
                    input_col: str = "ArrDelay", output_col: str = "ArrDelayBucket") -> DataFrame:
    """Delay class as a double: bucket i holds ``splits[i] <= x < splits[i+1]``.

    The last bucket also holds ``+inf``; null and NaN give null.
    """
    x = F.col(input_col)
    expr = None
    last = len(splits) - 2
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        cond = (x >= F.lit(lo)) & ((x < F.lit(hi)) if i < last else (x <= F.lit(hi)))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return df.withColumn(output_col, F.when(~F.isnan(x), expr))


def labeled_delay_features(features: DataFrame) -> DataFrame:
    """``FlightId, FlightDate, Route, ArrDelay, ArrDelayBucket`` of every row."""
    typed = with_flight_date(features).withColumn("Route", route())
    return bucketize_delay(typed).select("FlightId", "FlightDate", "Route", "ArrDelay", "ArrDelayBucket")


def keyed_split(df: DataFrame, key: str = "FlightId", train_fraction: float = 0.7, seed: int = 0,
                split_col: str = "split") -> DataFrame:
    """Add ``split`` = train/test as a fixed function of ``key`` and ``seed``.

    The side of a row depends on nothing else, so any partitioning or subset
    of the input, and every copy of a row, lands on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    cut = int(round(train_fraction * 1_000_000))
    return df.withColumn(split_col, F.when(bucket < cut, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 0,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test).  With ``key`` the side is a function of the key and seed
    (stable under any partitioning); without it, Spark's ``randomSplit``."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    marked = keyed_split(df, key, weights[0] / sum(weights), seed, "_side")
    return (marked.where(F.col("_side") == "train").drop("_side"),
            marked.where(F.col("_side") == "test").drop("_side"))


def index_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<col>_index`` for each category column, most frequent value first."""
    source = df if "Route" not in cols or "Route" in df.columns else df.withColumn("Route", route())
    return fit_category_indexer(source, cols).transform(source)


def category_vocabulary(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``column, value, frequency, index``: each column's values, most frequent first.

    Values are compared as text (integers in plain decimal); ties go to the
    smaller text in binary order, so "10" precedes "2".  Counting is one
    partial-aggregated shuffle; the ranking runs once per column over its
    distinct values only.
    """
    source = df if "Route" not in cols or "Route" in df.columns else df.withColumn("Route", route())
    stacked = source.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]))
        .alias("p")
    ).select("p.column", "p.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency"))
    rank = Window.partitionBy("column").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(rank) - 1).cast("int"))


def indexer_from_vocabulary(vocabulary: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS,
                            suffix: str = "_index") -> PipelineModel:
    """One StringIndexerModel per column holding its vocabulary, as one model.

    Unseen and null values take index n, the column's number of known values.
    Only the distinct labels reach the driver, as with ``StringIndexer.fit``.
    Each column gets its own single-column model: the multi-column
    constructor pads shorter label lists to the longest one.
    """
    rows = vocabulary.select("column", "value", "index").collect()
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for r in rows:
        labels[r["column"]].append((r["index"], r["value"]))
    return PipelineModel(stages=[
        StringIndexerModel.from_labels([v for _, v in sorted(labels[c])], inputCol=c, outputCol=f"{c}{suffix}",
                                       handleInvalid="keep")
        for c in cols
    ])


def vocabulary_sizes(indexer: PipelineModel) -> list[int]:
    return [len(stage.labels) for stage in indexer.stages]


def fit_category_indexer(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> PipelineModel:
    return indexer_from_vocabulary(category_vocabulary(df, cols), cols)


def feature_assembler(slots: Sequence[str] = FEATURE_SLOTS, output_col: str = "Features_vec") -> VectorAssembler:
    return VectorAssembler(inputCols=list(slots), outputCol=output_col)


def assemble_features(indexed: DataFrame, slots: Sequence[str] = FEATURE_SLOTS) -> DataFrame:
    """Build ``Features_vec`` from the numeric fields and indexes, then drop the indexes."""
    out = feature_assembler(slots).transform(indexed)
    return out.drop(*[c for c in set(slots) if c.endswith("_index")])


def feature_vectors(features: DataFrame, indexer: PipelineModel) -> DataFrame:
    """``FlightId, features, ArrDelayBucket`` for rows with DepDelay and Distance."""
    rows = features.where(F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull()).withColumn("Route", route())
    assembled = assemble_features(indexer.transform(bucketize_delay(rows)))
    return assembled.select("FlightId", vector_to_array("Features_vec").alias("features"), "ArrDelayBucket")


def regression_features(features: DataFrame) -> DataFrame:
    """ArrDelay as ``label``, scheduled times as Unix seconds, FlightDate dropped."""
    return features.select(
        "FlightId",
        F.col("ArrDelay").alias("label"),
        epoch_seconds("CRSArrTime").alias("CRSArrTime"),
        epoch_seconds("CRSDepTime").alias("CRSDepTime"),
        "DepDelay", "Distance", "Carrier", "Dest", "FlightNum", "Origin", "DayOfMonth", "DayOfWeek", "DayOfYear",
    )


def one_hot_features(shaped: DataFrame, key: str = "FlightId") -> DataFrame:
    """``FlightId, feature, value`` sparse entries: ``<field>=<text>`` with 1.0 for
    text fields, and the field name with its value for non-zero numbers."""
    entries = [
        F.when(F.col(c).isNotNull(), F.struct(F.concat(F.lit(f"{c}="), F.col(c)).alias("feature"),
                                              F.lit(1.0).alias("value")))
        for c in ONE_HOT_TEXT
    ] + [
        F.when(F.col(c).isNotNull() & (F.col(c) != 0), F.struct(F.lit(c).alias("feature"),
                                                              F.col(c).cast("double").alias("value")))
        for c in ONE_HOT_NUMERIC
    ]
    one_per_key = shaped.dropDuplicates([key])
    return (
        one_per_key.select(key, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .select(key, "e.feature", "e.value")
    )
