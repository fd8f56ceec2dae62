"""The four-class arrival-delay classifier and the arrival-delay regressor.

Each model is one ``PipelineModel`` holding every fitted stage (vocabularies,
encoders, assembler, estimator), saved and reloaded as a unit so that
scoring reuses the training vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import route
from contrail.ml.features import (
    CATEGORY_COLUMNS,
    FEATURE_SLOTS,
    bucketize_delay,
    feature_assembler,
)

LABEL = "ArrDelayBucket"


def category_indexer(cols: Sequence[str] = CATEGORY_COLUMNS) -> StringIndexer:
    """All category vocabularies in one fit: most frequent first, ties by text,
    unseen and null values at index n.  Spark counts every column in one pass."""
    return StringIndexer(inputCols=list(cols), outputCols=[f"{c}_index" for c in cols], handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def train_delay_classifier(train: DataFrame, seed: int = 42, num_trees: int = 20, max_depth: int = 5,
                           cols: Sequence[str] = CATEGORY_COLUMNS) -> PipelineModel:
    """Fit vocabularies on ``train`` and a random forest of 20 trees, depth 5, gini.

    ``train`` holds accepted rows with ``Route`` and ``ArrDelayBucket``.
    Every index slot is a categorical feature, so ``maxBins`` follows the
    largest vocabulary.
    """
    indexer = category_indexer(cols).fit(train)
    max_bins = max(32, max(map(len, indexer.labelsArray)) + 1)
    forest = RandomForestClassifier(
        featuresCol="Features_vec", labelCol=LABEL, predictionCol="prediction", numTrees=num_trees,
        maxDepth=max_depth, impurity="gini", maxBins=max_bins, maxMemoryInMB=1024, seed=seed,
    )
    return Pipeline(stages=[indexer, feature_assembler(FEATURE_SLOTS), forest]).fit(train)


def prepare_for_classifier(df: DataFrame) -> DataFrame:
    """Add ``Route``; the only derived input the classifier needs."""
    return df.withColumn("Route", route())


def classify_delays(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``; drop the feature vector, raw scores, probabilities and indexes."""
    scored = model.transform(df)
    drop = ["Features_vec", "rawPrediction", "probability"] + [
        c for c in scored.columns if c.endswith("_index") or c.endswith("_ordinal")]
    return scored.drop(*drop)


def classification_metrics(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """``test_rows, accuracy, majority_share`` of scored rows with a label.

    One pass: per-class row and hit counts (a partial-aggregated shuffle of at
    most a few rows per task), then a global aggregate over the classes.
    """
    hit = (F.col("prediction") == F.col(label)).cast("long")
    per_class = predictions.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
    return per_class.agg(
        F.sum("n").cast("long").alias("test_rows"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )


def classification_accuracy(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: the share of rows whose ``prediction`` equals the label."""
    return predictions.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"))


def backtest_classifier(rows: DataFrame, date: str = "FlightDate", seed: int = 42, **forest) -> DataFrame:
    """``quarter, train_rows, test_rows, accuracy, majority_share`` of forests that only know the past.

    Each calendar quarter but the earliest is classified by a forest fitted,
    vocabularies included, on all rows of earlier quarters.  ``rows`` is read
    once per quarter and should be persisted; only totals reach the driver.
    ``forest`` goes to ``train_delay_classifier``.
    """
    quarter = F.trunc(date, "quarter")
    sizes = rows.groupBy(quarter.alias("quarter")).agg(F.count(F.lit(1)).alias("n")).orderBy("quarter").collect()
    known, report = 0, []
    for start, size in sizes:
        if known:
            model = train_delay_classifier(rows.where(F.col(date) < F.lit(start)), seed=seed, **forest)
            found = classification_metrics(classify_delays(model, rows.where(quarter == F.lit(start)))).first()
            report.append((start, known, *found))
        known += size
    return rows.sparkSession.createDataFrame(
        report, "quarter date, train_rows bigint, test_rows bigint, accuracy double, majority_share double")


def score_prediction_tasks(model: PipelineModel, tasks: DataFrame, day) -> DataFrame:
    """Score the tasks of one UTC day that carry DepDelay and a route Distance."""
    of_day = tasks.where(F.col("task_day") == F.lit(day).cast("date"))
    usable = of_day.where(F.col("DepDelay").isNotNull() & F.col("Distance").isNotNull())
    return classify_delays(model, prepare_for_classifier(usable))


def sample_predictions(df: DataFrame, fraction: float = 0.001, seed: int = 18, n: int = 6,
                       order=("CRSDepTime",)) -> DataFrame:
    """A sample without replacement, showing its first ``n`` rows by ``order``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed).orderBy(*order).limit(n)


def training_rows(accepted: DataFrame) -> DataFrame:
    """Accepted export rows with Route and the delay class label."""
    return bucketize_delay(prepare_for_classifier(accepted))


def train_delay_regressor(train: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str],
                          label: str = "label") -> PipelineModel:
    """Unregularised least squares with an intercept over one-hot text and numbers.

    Text values unseen in training, and nulls, encode as all zeros (the
    indexer keeps an extra slot for them and the encoder drops that slot).
    Null numbers count as 0, as absent entries of a sparse record do.
    """
    indexer = StringIndexer(inputCols=list(text_cols), outputCols=[f"{c}_idx" for c in text_cols],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in text_cols], outputCols=[f"{c}_vec" for c in text_cols],
                            dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(numeric_cols) + [f"{c}_vec" for c in text_cols],
                                outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                                  regParam=0.0, elasticNetParam=0.0, fitIntercept=True, maxIter=200)
    return Pipeline(stages=[indexer, encoder, assembler, regression]).fit(fill_numeric(train, numeric_cols))


def train_boosted_regressor(train: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str],
                            label: str = "label", num_trees: int = 20, max_depth: int = 5, smoothing: float = 50.0,
                            seed: int = 43) -> PipelineModel:
    """Gradient-boosted regression trees over numbers and text.

    Each text value is replaced by the mean label of its training rows, drawn
    towards the overall mean as if ``smoothing`` more rows had that one.  So a
    text column is one number however many values it has.  Unseen and null
    texts get the mean of the unknown, which is the overall one where training
    met none.
    """
    indexer = StringIndexer(inputCols=list(text_cols), outputCols=[f"{c}_idx" for c in text_cols],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = TargetEncoder(inputCols=[f"{c}_idx" for c in text_cols], outputCols=[f"{c}_mean_idx" for c in text_cols],
                            labelCol=label, targetType="continuous", smoothing=smoothing, handleInvalid="keep")
    # The encoder marks its means as categories; a computed column carries no such mark.
    numbers = SQLTransformer(statement="SELECT *, " + ", ".join(f"`{c}_mean_idx` + 0 AS `{c}_vec`" for c in text_cols) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=list(numeric_cols) + [f"{c}_vec" for c in text_cols], outputCol="features")
    trees = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", maxIter=num_trees,
                         maxDepth=max_depth, maxBins=128, stepSize=0.25, maxMemoryInMB=1024, seed=seed)
    return Pipeline(stages=[indexer, encoder, numbers, assembler, trees]).fit(fill_numeric(train, numeric_cols))


def fill_numeric(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    return df.fillna(0, subset=list(numeric_cols))


def regress(model: PipelineModel, df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Add ``prediction`` (minutes) and drop the model's working columns."""
    scored = model.transform(fill_numeric(df, numeric_cols))
    return scored.drop(*[c for c in scored.columns if c.endswith("_idx") or c.endswith("_vec")], "features")


def exact_median(df: DataFrame, column: str, accuracy: int = 10_000) -> float | None:
    """Exact median of a numeric column (mean of the two middle values for an even count).

    A distributed selection that never gathers the column into one task:
    an approximate-quantile pass brackets the middle ranks, a second pass
    counts the values below the bracket, and the middle values are picked
    from inside the bracket with a bounded top-k (each task keeps at most the
    bracket's share of rows).  If the bracket misses the middle ranks, it is
    widened and the selection repeats, so the answer is always exact.
    """
    x = F.col(column)
    values = df.select(x.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    width = 2.0 / accuracy
    while True:
        q_lo, q_hi = max(0.0, 0.5 - width), min(1.0, 0.5 + width)
        lo, hi = values.agg(F.percentile_approx("v", [q_lo, q_hi], accuracy)).first()[0]
        if q_lo == 0.0:
            lo = values.agg(F.min("v")).first()[0]
        if q_hi == 1.0:
            hi = values.agg(F.max("v")).first()[0]
        below, inside = values.agg(
            F.count_if(F.col("v") < lo), F.count_if((F.col("v") >= lo) & (F.col("v") <= hi))
        ).first()
        if below <= lo_rank and hi_rank < below + inside:
            picked = (
                values.where((F.col("v") >= lo) & (F.col("v") <= hi))
                .orderBy("v").offset(lo_rank - below).limit(hi_rank - lo_rank + 1)
                .collect()
            )
            return sum(r.v for r in picked) / len(picked)
        width *= 4


def regress_delays(model: PipelineModel, requests: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Add ``Delay``, the predicted arrival delay in minutes."""
    return regress(model, requests, numeric_cols).withColumnRenamed("prediction", "Delay")


def regression_metrics(predictions: DataFrame, label: str = "label") -> DataFrame:
    """``test_rows, median_abs_error, r2`` over scored rows with a label.

    The median is an exact distributed selection (``exact_median``); the
    rest is one aggregate with SST taken as ``var_pop(label) * n``; where all
    labels are equal, r2 is null.  The
    scored rows are persisted for these passes, so the model runs once.
    """
    err = F.col("prediction") - F.col(label)
    n = F.count(F.lit(1))
    scored = predictions.select(F.abs(err).alias("_abs_err"), err.alias("_err"), F.col(label))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        median = exact_median(scored, "_abs_err")
        totals = scored.agg(
            n.alias("test_rows"),
            (F.lit(1.0) - F.try_divide(F.sum(F.col("_err") * F.col("_err")), F.var_pop(label) * n)).alias("r2"),
        ).first()
    finally:
        scored.unpersist()
    return predictions.sparkSession.createDataFrame(
        [(totals["test_rows"], median, totals["r2"])], "test_rows bigint, median_abs_error double, r2 double"
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
