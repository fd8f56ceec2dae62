"""Features and models: labels, keyed splits, vocabularies, model properties."""

from __future__ import annotations

import numpy as np

from contrail.ml import features as feat
from contrail.ml import models
from contrail.plans import training


def test_buckets_are_closed_on_the_left(spark):
    df = spark.createDataFrame([(-15.1,), (-15.0,), (-0.1,), (0.0,), (29.9,), (30.0,), (None,), (float("nan"),)],
                               "ArrDelay double")
    got = [r.ArrDelayBucket for r in feat.bucketize_delay(df).collect()]
    assert got == [0.0, 1.0, 1.0, 2.0, 2.0, 3.0, None, None]


def test_keyed_split_ignores_partitioning_and_hits_the_share(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "FlightId")
    a = feat.keyed_split(ids.repartition(3), "FlightId", 0.7, seed=7)
    b = feat.keyed_split(ids.repartition(11).where("FlightId % 2 = 0"), "FlightId", 0.7, seed=7)
    sides = {r.FlightId: r.split for r in a.collect()}
    assert all(sides[r.FlightId] == r.split for r in b.collect())
    share = sum(1 for s in sides.values() if s == "train") / len(sides)
    assert 0.68 <= share <= 0.72


def test_vocabulary_ranks_by_frequency_then_text(spark):
    df = spark.createDataFrame([(10, "A"), (2, "A"), (10, "B"), (2, "B"), (3, None)], "DayOfMonth int, Carrier string")
    vocab = {(r.column, r.value): r["index"] for r in feat.category_vocabulary(df, ["DayOfMonth", "Carrier"]).collect()}
    assert vocab == {("DayOfMonth", "10"): 0, ("DayOfMonth", "2"): 1, ("DayOfMonth", "3"): 2,
                     ("Carrier", "A"): 0, ("Carrier", "B"): 1}


def test_unseen_and_null_categories_take_their_own_column_size(spark):
    df = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", "y")], "c1 string, c2 string")
    indexer = feat.fit_category_indexer(df, ["c1", "c2"])
    probe = spark.createDataFrame([("Q", None), ("A", "y")], "c1 string, c2 string")
    got = [(r.c1_index, r.c2_index) for r in indexer.transform(probe).collect()]
    assert got == [(3.0, 2.0), (0.0, 1.0)]


def test_classification_metrics_on_rule_predictions(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 2.0), (1.0, 2.0), (2.0, 2.0)], "prediction double, ArrDelayBucket double")
    r = models.classification_metrics(df).first()
    assert (r.test_rows, r.accuracy, r.majority_share) == (4, 0.5, 0.75)


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(size=101)
    p = y + rng.normal(scale=0.3, size=101)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    r = models.regression_metrics(df).first()
    assert r.test_rows == 101
    assert np.isclose(r.median_abs_error, np.median(np.abs(p - y)))
    assert np.isclose(r.r2, 1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2))


def test_least_squares_recovers_a_planted_line_and_zeroes_unseen_text(spark):
    rows = [(float(x), "a" if i % 2 else "b", 3.0 * x + (5.0 if i % 2 else 1.0)) for i, x in enumerate(range(40))]
    df = spark.createDataFrame(rows, "x double, kind string, label double")
    model = models.train_delay_regressor(df, ["kind"], ["x"])
    probe = spark.createDataFrame([(10.0, "a"), (10.0, "b"), (10.0, "zzz"), (11.0, "zzz")], "x double, kind string")
    pred = [r.prediction for r in models.regress(model, probe, ["x"]).collect()]
    assert np.isclose(pred[0], 35.0, atol=1e-3) and np.isclose(pred[1], 31.0, atol=1e-3)
    assert np.isclose(pred[3] - pred[2], 3.0, atol=1e-3)


def test_classifier_beats_majority_and_reloads_identically(spark, sf001):
    report = training.train_delay_classifier(spark, sf001).first()
    accepted = training.accepted_features(spark, sf001).count()
    assert report.train_rows + report.test_rows == accepted
    assert 0 <= report.accuracy <= 1 and report.accuracy > report.majority_share
    again = training.classifier_holdout_accuracy(spark, sf001).first()
    assert np.isclose(again.accuracy, report.accuracy) and again.test_rows == report.test_rows
    scored = training.classify_feature_rows(spark, sf001)
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0.0, 1.0, 2.0, 3.0}
    assert scored.count() == accepted


def test_regressor_reports_hold_out_metrics(spark, sf001):
    report = training.train_delay_regressor(spark, sf001).first()
    assert report.r2 <= 1 and report.median_abs_error >= 0 and report.test_rows > 0
    again = training.regression_holdout_metrics(spark, sf001).first()
    assert np.isclose(again.r2, report.r2) and np.isclose(again.median_abs_error, report.median_abs_error)


def test_request_delay_is_affine_in_dep_delay(spark, sf001):
    model = training.request_delay_regressor(spark, sf001)
    base = dict(Carrier="ZX", Origin="SFG", Dest="EAW", FlightNum="1", Distance=500.0, DayOfMonth=2, DayOfWeek=6,
                DayOfYear=2)
    probe = spark.createDataFrame([{**base, "DepDelay": d} for d in (0.0, 10.0, 20.0)])
    p = [r.prediction for r in models.regress(model, probe, training.REQUEST_NUMERIC).orderBy("DepDelay").collect()]
    assert np.isclose(p[1] - p[0], p[2] - p[1])


def test_fitted_indexer_equals_the_vocabulary(spark, sf001):
    rows = models.training_rows(training.accepted_features(spark, sf001))
    fitted = models.category_indexer().fit(rows)
    vocab = feat.category_vocabulary(rows).collect()
    for col, labels in zip(feat.CATEGORY_COLUMNS, fitted.labelsArray):
        expected = [r.value for r in sorted((r for r in vocab if r.column == col), key=lambda r: r["index"])]
        assert list(labels) == expected, col


def test_exact_median_matches_numpy_with_ties_and_even_counts(spark):
    rng = np.random.default_rng(11)
    for size in (1, 2, 7, 1000, 5001):
        values = np.round(rng.normal(size=size) * 3, 1)
        df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(4)
        assert np.isclose(models.exact_median(df, "x", accuracy=100), np.median(values))
    empty = spark.createDataFrame([], "x double")
    assert models.exact_median(empty, "x") is None


def test_split_wrappers_partition_the_rows(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "FlightId")
    for key in ("FlightId", None):
        train, test = feat.train_test_split(df, (0.9, 0.1), seed=43, key=key)
        a, b = {r.FlightId for r in train.collect()}, {r.FlightId for r in test.collect()}
        assert not a & b and len(a | b) == 2000 and 0.85 < len(a) / 2000 < 0.95
    indexed = feat.index_categories(spark.createDataFrame([("A", "B")], "Origin string, Dest string"),
                                    ["Origin", "Dest", "Route"])
    assert indexed.first().Route_index == 0.0


def test_same_input_and_seed_give_the_same_forest(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        dep = float(rng.normal(scale=20))
        rows.append(dict(FlightId=i, DepDelay=dep, Distance=float(rng.integers(100, 3000)), Carrier=f"C{i % 5}",
                         DayOfMonth=1 + i % 28, DayOfWeek=1 + i % 7, DayOfYear=1 + i % 365, Origin=f"A{i % 9}",
                         Dest=f"B{i % 4}", ArrDelay=dep + float(rng.normal(scale=8))))
    df = models.training_rows(spark.createDataFrame(rows))
    trees = [models.train_delay_classifier(training.in_fixed_order(df.repartition(n)), seed=42, num_trees=5).stages[-1]
             .toDebugString.split("\n", 1)[1] for n in (2, 5)]
    assert trees[0] == trees[1]


def test_saved_models_keep_serving_while_a_new_one_is_saved(spark, fresh_warehouse, sf0001):
    first = training.delay_classifier(spark, sf0001)
    rows = models.prepare_for_classifier(training.accepted_features(spark, sf0001))
    scored = models.classify_delays(first, rows)
    training.train_delay_classifier(spark, sf0001)
    again = models.classify_delays(training.delay_classifier(spark, sf0001), rows)
    assert scored.select("FlightId", "prediction").exceptAll(again.select("FlightId", "prediction")).count() == 0
