"""Jobs over stored prediction results and status polls."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import lookups, results
from contrail.plans.common import published_path, state_of, table
from contrail.sources.merges import MergedTable


def prediction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.prediction_status(table(spark, data_dir, "status_polls"),
                                     table(spark, data_dir, "prediction_results"))


def predictions_for_day(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2016, 1, 2)) -> DataFrame:
    return lookups.predictions_for_day(table(spark, data_dir, "prediction_results"), day)


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.label_predictions(table(spark, data_dir, "prediction_results"))


def served_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions against how late the flights really arrived."""
    return results.prediction_outcomes(table(spark, data_dir, "prediction_results"), table(spark, data_dir, "on_time"))


def results_table(spark: SparkSession, data_dir: str) -> MergedTable:
    """The results that status polls read, one per request and origin."""
    return MergedTable(spark, published_path(spark, data_dir, "results_by_request"), results.HELD_RESULTS, key=["UUID", "came_from"],
                       version=results.RESULT_VERSION, lookup="UUID")


def merge_stored_results(spark: SparkSession, data_dir: str) -> MergedTable:
    """Merge the stored results, unless they are held as they are now."""
    held = results_table(spark, data_dir)
    stored = results.with_origin(table(spark, data_dir, "prediction_results"), results.STORED)
    held.merge(stored, f"stored-{state_of(spark, data_dir, ['prediction_results'])}")
    return held


def merge_prediction_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored results into the table that status polls read, and return their current versions.

    A merge writes only its own rows.  Results that the table got otherwise, or
    from other deliveries, stay as they are.
    """
    held = merge_stored_results(spark, data_dir).read(F.col("came_from") == results.STORED)
    delivered = table(spark, data_dir, "prediction_results").select("UUID").distinct()
    return held.join(delivered, "UUID", "left_semi").select(*results.RESULT_FIELDS)


def served_predictions(spark: SparkSession, data_dir: str, ids: Sequence[str]) -> DataFrame:
    """The results that polls for a few requests get; their ids reach the scan."""
    return results.served_results(results_table(spark, data_dir).versions(F.col("UUID").isin(list(ids))))


def prediction_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users polled before they saw their prediction, month by month."""
    return results.prediction_waits(table(spark, data_dir, "status_polls"), table(spark, data_dir, "prediction_results"))
