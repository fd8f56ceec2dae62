"""Jobs over the training export: validation, audit, labels, vocabularies,
feature vectors, splits, and the two delay models with their hold-out metrics.

Models are saved in the workspace of their input.  Scoring jobs load the saved
model, and train it first only when none has been saved yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import iso_utc_date
from contrail.ml import features as feat
from contrail.ml import models
from contrail.operators import rollups
from contrail.plans.common import publish, state_of, table
from contrail.session import workspace
from contrail.sources import overwrite_table, read_features, write_jsonl
from contrail.sources.versions import current_version, make_current, new_version

CLASSIFIER_SPLIT = {"train_fraction": 0.7, "seed": 7}
REGRESSOR_SPLIT = {"train_fraction": 0.9, "seed": 43}
FOREST_SEED = 42
# Trees and depth of the forests that tuning compares; the first is the served one.
FOREST_SETTINGS = ((20, 5), (10, 5), (20, 3))

# Saved models live under a layout version, so that a change to the stages of a
# pipeline never loads a model saved with the old stages.
MODEL_LAYOUT = "v1"

# Partitions of the rows that a model is fitted on.  Another number gives other
# trees; raise it with the size of the training export.
TRAINING_PARTITIONS = 32

REQUEST_TEXT = ("Carrier", "Dest", "FlightNum", "Origin")
REQUEST_NUMERIC = ("DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear")


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace(spark, data_dir, "models", MODEL_LAYOUT, name)


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """Rows in the same partitions and order on any cluster, so that a seed gives the same model."""
    return rows.repartition(TRAINING_PARTITIONS, "FlightId").sortWithinPartitions("FlightId")


def _save(spark: SparkSession, data_dir: str, name: str, model) -> None:
    version = new_version(_model_path(spark, data_dir, name))
    models.save_model(model, version)
    make_current(spark, version, state_of(spark, data_dir, ["delay_features"]))


def _saved(spark: SparkSession, data_dir: str, name: str) -> PipelineModel | None:
    """The newest model that was trained on the training export as it is now."""
    path = current_version(spark, _model_path(spark, data_dir, name), state_of(spark, data_dir, ["delay_features"]))
    return models.load_model(path) if path else None


def accepted_features(spark: SparkSession, data_dir: str, quarantine: bool = False) -> DataFrame:
    accepted, rejected = feat.split_accepted(table(spark, data_dir, "delay_features"))
    if quarantine:
        overwrite_table(rejected, workspace(spark, data_dir, "quarantine", "delay_features"))
    return accepted


def validate_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted training rows with FlightDate as a date; rejected rows are
    written to the quarantine with the first missing field as the reason."""
    return accepted_features(spark, data_dir, quarantine=True)


def load_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training rows as bzip2-compressed JSON Lines and load them as trainers do."""
    path = workspace(spark, data_dir, "exports", "delay_features")
    write_jsonl(table(spark, data_dir, "delay_features"), path, compression="bzip2")
    return read_features(spark, path).withColumn("FlightDate", iso_utc_date("FlightDate"))


def build_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per flown flight, exported as JSON Lines in the layout that the trainers read."""
    records = feat.training_records(table(spark, data_dir, "on_time"))
    path = workspace(spark, data_dir, "exports", "training_records")
    write_jsonl(records, path)
    return spark.read.schema(records.schema).json(path)


def delay_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the training export, in one scan."""
    return rollups.null_audit(table(spark, data_dir, "delay_features"))


def labeled_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.labeled_delay_features(table(spark, data_dir, "delay_features"))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category vocabularies over all training rows, saved as a table and as a
    fitted indexer for scoring."""
    vocabulary = feat.category_vocabulary(table(spark, data_dir, "delay_features"))
    published = publish(spark, data_dir, "category_vocabulary", vocabulary, ["column", "index"], inputs=["delay_features"])
    indexer = feat.indexer_from_vocabulary(published)
    _save(spark, data_dir, "category_indexer", indexer)
    return published.select("column", "value", "frequency", "index")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = table(spark, data_dir, "delay_features")
    indexer = feat.fit_category_indexer(raw)
    return feat.feature_vectors(raw, indexer)


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's 70/30 split, one row per FlightId."""
    ids = table(spark, data_dir, "delay_features").select("FlightId").distinct()
    return feat.keyed_split(ids, "FlightId", **CLASSIFIER_SPLIT)


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.regression_features(table(spark, data_dir, "delay_features"))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.one_hot_features(feat.regression_features(table(spark, data_dir, "delay_features")))


def classifier_rows(spark: SparkSession, data_dir: str, quarantine: bool = False) -> DataFrame:
    accepted = accepted_features(spark, data_dir, quarantine=quarantine)
    return feat.keyed_split(models.training_rows(accepted), "FlightId", **CLASSIFIER_SPLIT)


def train_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, quarantine, split, fit on the train side, save, and report hold-out accuracy."""
    raw = table(spark, data_dir, "delay_features")
    publish(spark, data_dir, "delay_features_null_audit", rollups.null_audit(raw))
    rows = classifier_rows(spark, data_dir, quarantine=True)
    train = in_fixed_order(rows.where(F.col("split") == "train")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.train_delay_classifier(train, seed=FOREST_SEED)
        train_rows = train.count()
    finally:
        train.unpersist()
    _save(spark, data_dir, "delay_classifier", model)
    test = rows.where(F.col("split") == "test")
    metrics = models.classification_metrics(models.classify_delays(model, test))
    return metrics.select(F.lit(train_rows).cast("long").alias("train_rows"), "test_rows", "accuracy",
                          "majority_share")


def tune_delay_classifier(spark: SparkSession, data_dir: str, settings: Sequence[tuple[int, int]] = FOREST_SETTINGS,
                          folds: int = 3) -> DataFrame:
    """Cross-validate forests of each (trees, depth), then train, test and save the best.

    A row's fold depends on its FlightId alone, and each fit learns its own
    vocabularies, so neither held-out nor test rows reach a model.
    """
    rows = classifier_rows(spark, data_dir).withColumn("fold", F.pmod(F.xxhash64("FlightId", F.lit(FOREST_SEED)), F.lit(folds)))
    train = in_fixed_order(rows.where(F.col("split") == "train")).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(part: DataFrame, setting: tuple[int, int]) -> PipelineModel:
        return models.train_delay_classifier(part, seed=FOREST_SEED, num_trees=setting[0], max_depth=setting[1])

    def accuracy(model: PipelineModel, part: DataFrame) -> float | None:
        return models.classification_accuracy(models.classify_delays(model, part)).first().accuracy

    try:
        means = {}
        for setting in settings:
            shares = [accuracy(fit(train.where(F.col("fold") != fold), setting), train.where(F.col("fold") == fold))
                      for fold in range(folds)]
            means[setting] = sum(shares) / folds
        best = min(means, key=lambda setting: (-means[setting], *setting))
        model = fit(train, best)
    finally:
        train.unpersist()
    _save(spark, data_dir, "tuned_delay_classifier", model)
    tested = accuracy(model, rows.where(F.col("split") == "test"))
    return spark.createDataFrame(
        [(*setting, mean, setting == best, tested if setting == best else None) for setting, mean in means.items()],
        "num_trees int, max_depth int, mean_accuracy double, chosen boolean, test_accuracy double")


def backtest_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the served kind of forest, quarter by quarter, when it has seen earlier flights only."""
    rows = in_fixed_order(models.training_rows(accepted_features(spark, data_dir))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return models.backtest_classifier(rows, seed=FOREST_SEED)
    finally:
        rows.unpersist()


def delay_classifier(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved classifier of this input; trained and saved first if absent."""
    model = _saved(spark, data_dir, "delay_classifier")
    if model is None:
        train_delay_classifier(spark, data_dir)
        model = _saved(spark, data_dir, "delay_classifier")
    return model


def classifier_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    model = delay_classifier(spark, data_dir)
    test = classifier_rows(spark, data_dir).where(F.col("split") == "test")
    return models.classification_metrics(models.classify_delays(model, test))


def classify_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    model = delay_classifier(spark, data_dir)
    rows = models.prepare_for_classifier(accepted_features(spark, data_dir))
    return models.classify_delays(model, rows).select("FlightId", "Route", "prediction")


def sample_scored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 0.1% of scored rows (seed 18), the six earliest by scheduled departure.

    Scoring is a per-row projection that keeps rows and their order, so
    sampling first picks the very rows a sample of the scored table would,
    and only those are scored.
    """
    model = delay_classifier(spark, data_dir)
    rows = models.training_rows(accepted_features(spark, data_dir))
    sample = models.sample_predictions(rows, fraction=0.001, seed=18, n=6, order=("CRSDepTime", "FlightId"))
    scored = models.classify_delays(model, sample)
    return scored.orderBy("CRSDepTime", "FlightId").select(
        "FlightId", "CRSDepTime", "Carrier", "Origin", "Dest", "Route", "DepDelay", "ArrDelay", "ArrDelayBucket",
        "prediction",
    )


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    shaped = feat.regression_features(table(spark, data_dir, "delay_features")).dropDuplicates(["FlightId"])
    return feat.keyed_split(shaped.where(F.col("label").isNotNull()), "FlightId", **REGRESSOR_SPLIT)


def _fit_regressor(spark: SparkSession, data_dir: str, name: str, text, numeric) -> DataFrame:
    rows = regression_rows(spark, data_dir)
    train = in_fixed_order(rows.where(F.col("split") == "train")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.train_delay_regressor(train, text, numeric)
        train_rows = train.count()
    finally:
        train.unpersist()
    _save(spark, data_dir, name, model)
    test = rows.where(F.col("split") == "test")
    metrics = models.regression_metrics(models.regress(model, test, numeric))
    return metrics.select(F.lit(train_rows).cast("long").alias("train_rows"), "test_rows", "median_abs_error",
                          "r2")


def train_delay_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on one-hot text and numeric features; 90/10 keyed split, seed 43."""
    return _fit_regressor(spark, data_dir, "delay_regressor", feat.ONE_HOT_TEXT, feat.ONE_HOT_NUMERIC)


def compare_delay_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares beside gradient-boosted trees: fitted on the same rows, saved, and measured on the same others."""
    rows = regression_rows(spark, data_dir)
    train = in_fixed_order(rows.where(F.col("split") == "train")).persist(StorageLevel.MEMORY_AND_DISK)
    columns = feat.ONE_HOT_TEXT, feat.ONE_HOT_NUMERIC
    try:
        fitted = {"linear": models.train_delay_regressor(train, *columns),
                  "boosted_trees": models.train_boosted_regressor(train, *columns)}
    finally:
        train.unpersist()
    _save(spark, data_dir, "delay_regressor", fitted["linear"])
    _save(spark, data_dir, "boosted_delay_regressor", fitted["boosted_trees"])
    test = rows.where(F.col("split") == "test")
    reports = [models.regression_metrics(models.regress(model, test, feat.ONE_HOT_NUMERIC)).select(F.lit(name).alias("model"), "*")
               for name, model in fitted.items()]
    return reports[0].union(reports[1])


def _saved_regressor(spark: SparkSession, data_dir: str, name: str, text, numeric) -> PipelineModel:
    model = _saved(spark, data_dir, name)
    if model is None:
        _fit_regressor(spark, data_dir, name, text, numeric)
        model = _saved(spark, data_dir, name)
    return model


def regression_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _saved_regressor(spark, data_dir, "delay_regressor", feat.ONE_HOT_TEXT, feat.ONE_HOT_NUMERIC)
    test = regression_rows(spark, data_dir).where(F.col("split") == "test")
    return models.regression_metrics(models.regress(model, test, feat.ONE_HOT_NUMERIC))


def request_delay_regressor(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The regressor over the fields a prediction request carries."""
    return _saved_regressor(spark, data_dir, "request_delay_regressor", REQUEST_TEXT, REQUEST_NUMERIC)
