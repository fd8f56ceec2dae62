"""Job-level laws for the jobs whose output is not fixed row by row."""

from __future__ import annotations

import datetime as dt
import glob
import json
import tempfile

from pyspark.sql import functions as F

from contrail.ml import features as feat
from contrail.ml import models
from contrail.operators import lookups, rollups
from contrail.plans import aircraft, flights, requests, results, serving, streams, training
from contrail.plans.common import published_path, table
from contrail.session import workspace


def test_published_flights_round_trip_and_republish(spark, fresh_warehouse, sf001):
    first = flights.publish_on_time(spark, sf001)
    source = table(spark, sf001, "on_time")
    assert first.schema == source.schema or [f.dataType for f in first.schema] == [f.dataType for f in source.schema]
    assert first.exceptAll(source).count() == 0 and source.exceptAll(first).count() == 0
    again = flights.publish_on_time(spark, sf001)
    assert again.count() == source.count()


def test_route_distances_export_is_one_file(spark, fresh_warehouse, sf001):
    flights.route_distances(spark, sf001)
    parts = glob.glob(workspace(spark, sf001, "exports", "origin_dest_distances") + "/part-*")
    assert len(parts) == 1


def test_task_queue_appends_each_request_once(spark, fresh_warehouse, sf001):
    first = requests.append_prediction_tasks(spark, sf001).collect()
    ids = [r.request_id for r in first]
    assert len(ids) == len(set(ids))
    batch_ids = table(spark, sf001, "delay_requests").where("form = 'batch'").select("request_id").distinct().count()
    assert len(ids) == batch_ids
    second = requests.append_prediction_tasks(spark, sf001).collect()
    assert sorted(map(tuple, second)) == sorted(map(tuple, first))
    assert all(r.task_day is not None for r in first)


def test_published_messages_replay_the_same_ids(spark, fresh_warehouse, sf001):
    first = {r.request_id: json.loads(r.value) for r in requests.publish_request_messages(spark, sf001).collect()}
    second = {r.request_id: json.loads(r.value) for r in requests.publish_request_messages(spark, sf001).collect()}
    assert first == second
    assert len({m["UUID"] for m in first.values()}) == len(first)
    enriched = {r.request_id: r for r in requests.enrich_requests(spark, sf001).collect()}
    for rid, m in first.items():
        e = enriched[rid]
        assert (m["Carrier"], m["Origin"], m["Dest"], m["DepDelay"], m["Distance"]) == (
            e.Carrier, e.Origin, e.Dest, e.DepDelay, e.Distance)
        assert m["FlightDate"] == (e.FlightDate.isoformat() if e.FlightDate else None)


def test_day_scoring_reads_one_day_and_replaces_it(spark, fresh_warehouse, sf001):
    day = dt.date(2016, 1, 4)
    assert requests.score_prediction_tasks(spark, sf001, dt.date(2014, 1, 1)).count() == 0  # before any request
    scored = requests.score_prediction_tasks(spark, sf001, day).collect()
    tasks = spark.read.parquet(published_path(spark, sf001, "prediction_tasks"))
    expected = tasks.where((F.col("task_day") == F.lit(day)) & F.col("DepDelay").isNotNull()
                           & F.col("Distance").isNotNull()).count()
    assert len(scored) == expected
    assert {r.prediction for r in scored} <= {0.0, 1.0, 2.0, 3.0}
    again = requests.score_prediction_tasks(spark, sf001, day).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, scored))


def test_merge_is_idempotent_and_newer_versions_win(spark, fresh_warehouse, sf001):
    first = results.merge_prediction_results(spark, sf001)
    n = first.count()
    assert n == table(spark, sf001, "prediction_results").select("UUID").distinct().count()
    snapshot = sorted(map(tuple, first.collect()), key=repr)
    second = results.merge_prediction_results(spark, sf001)
    assert sorted(map(tuple, second.collect()), key=repr) == snapshot


def test_approximate_fleets_within_bound(spark, sf001):
    approx = {r.Carrier: r.approx_tails for r in flights.approx_fleet_sizes(spark, sf001).collect()}
    exact = {r.Carrier: r.n for r in table(spark, sf001, "on_time").where("TailNum <> ''").groupBy("Carrier")
             .agg(F.countDistinct("TailNum").alias("n")).collect()}
    for carrier, n in exact.items():
        assert abs(approx[carrier] - n) <= max(2, 0.05 * n)


def test_approximate_routes_within_bound(spark, sf001):
    approx = flights.approx_busiest_routes(spark, sf001).collect()
    exact = {(r.Origin, r.Dest): r["count"] for r in flights.busiest_routes(spark, sf001).collect()}
    cut = min(exact.values())
    assert len(approx) == len(exact)
    for r in approx:
        assert r.approx_count >= 0.98 * cut


def test_keyed_split_share(spark, sf001):
    split = training.keyed_train_test_split(spark, sf001)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert split.count() == table(spark, sf001, "delay_features").select("FlightId").distinct().count()
    assert set(counts) == {"train", "test"}


def test_sample_spot_check_equals_sampling_the_scored_table(spark, sf001):
    rows = training.sample_scored_flights(spark, sf001).collect()
    assert len(rows) <= 6
    assert [r.CRSDepTime for r in rows] == sorted(r.CRSDepTime for r in rows)
    model = training.delay_classifier(spark, sf001)
    everything = models.classify_delays(model, models.training_rows(training.accepted_features(spark, sf001)))
    brute = everything.sample(withReplacement=False, fraction=0.001, seed=18).orderBy("CRSDepTime", "FlightId").limit(6)
    assert [(r.FlightId, r.prediction) for r in brute.collect()] == [(r.FlightId, r.prediction) for r in rows]


def test_registry_export_round_trips(spark, fresh_warehouse, sf001):
    records = aircraft.extract_aircraft_records(spark, sf001)
    assert records.count() == table(spark, sf001, "registry_pages").where("html IS NOT NULL").count() - \
        spark.read.parquet(f"{sf001}/registry_pages.parquet").where("html IS NOT NULL AND html NOT LIKE '%<table%<table%<table%<table%<table%<table%'").count()


def test_queue_and_topic_answer_for_their_own_input(spark, fresh_warehouse, sf0001):
    queued = requests.append_prediction_tasks(spark, sf0001)
    batch = table(spark, sf0001, "delay_requests").where("form = 'batch'").select("request_id").distinct()
    first = sorted(map(tuple, queued.collect()))
    assert len(first) == batch.count()
    assert sorted(map(tuple, requests.append_prediction_tasks(spark, sf0001).collect())) == first
    sent = requests.publish_request_messages(spark, sf0001).count()
    requests.publish_request_messages(spark, sf0001)
    assert spark.read.parquet(requests.request_topic_path(spark, sf0001)).count() == sent


def test_stored_distances_follow_the_flight_table(spark, fresh_warehouse, sf0001, scratch):
    folder = tempfile.mkdtemp(prefix="changed-", dir=scratch)
    on_time = spark.read.parquet(f"{sf0001}/on_time.parquet")
    on_time.write.parquet(f"{folder}/on_time.parquet")
    before = {(r.Origin, r.Dest): r.Distance for r in flights.route_distance_table(spark, folder).collect()}
    on_time.withColumn("Distance", F.col("Distance") * 2).write.mode("overwrite").parquet(f"{folder}/on_time.parquet")
    after = {(r.Origin, r.Dest): r.Distance for r in flights.route_distance_table(spark, folder).collect()}
    assert all(after[route] is None or abs(after[route] - 2 * distance) < 1e-6 for route, distance in before.items() if distance)


def test_training_export_loads_as_the_table(spark, fresh_warehouse, sf0001):
    loaded = training.load_training_export(spark, sf0001)
    stored = table(spark, sf0001, "delay_features")
    assert loaded.drop("FlightDate").exceptAll(stored.drop("FlightDate")).count() == 0 and loaded.count() == stored.count()


def test_carrier_punctuality_counts_every_leg(spark, sf0001):
    rows = flights.carrier_punctuality(spark, sf0001).collect()
    assert sum(r.flights for r in rows) == table(spark, sf0001, "on_time").count()
    for r in rows:
        better = [x for x in rows if x.month == r.month and x.very_late_share is not None and r.very_late_share is not None
                  and x.very_late_share < r.very_late_share]
        assert r.rank == (None if r.very_late_share is None else 1 + len(better))


def test_merged_responses_answer_polls(spark, fresh_warehouse, sf0001):
    merged = streams.merge_stream_responses(spark, sf0001)
    rows = sorted(map(tuple, merged.collect()), key=repr)
    responses = streams.score_request_stream(spark, sf0001).where("UUID is not null")
    polls = responses.select(F.col("message_id").alias("poll_id"), "UUID", F.current_timestamp().alias("polled_at"))
    assert {r.status for r in lookups.prediction_status(polls, merged).select("status").distinct().collect()} == {"OK"}
    ids = responses.select("UUID").union(table(spark, sf0001, "prediction_results").select("UUID")).distinct()
    assert len(rows) == ids.count()
    assert sorted(map(tuple, streams.merge_stream_responses(spark, sf0001).collect()), key=repr) == rows


def test_feed_loads_twice_and_keeps_other_months(spark, fresh_warehouse, sf0001, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    feed = spark.read.parquet(f"{sf0001}/on_time.parquet")
    feed.unionByName(feed.limit(50)).write.parquet(f"{folder}/on_time.parquet")
    first = flights.load_monthly_feed(spark, folder).orderBy("month").collect()
    assert flights.load_monthly_feed(spark, folder).orderBy("month").collect() == first
    assert sum(row.stored_rows for row in first) == feed.select("FlightId").distinct().count()
    feed.where(F.trunc("FlightDate", "month") == F.lit(first[0].month)).write.mode("overwrite").parquet(f"{folder}/on_time.parquet")
    assert flights.load_monthly_feed(spark, folder).count() == 1
    table = spark.read.parquet(published_path(spark, folder, "flight_feed"))
    assert table.count() == sum(row.stored_rows for row in first)
    assert table.drop("feed_month").exceptAll(feed.distinct()).isEmpty()


def test_resolving_makers_again_changes_nothing(spark):
    # Made-up aircraft makers in differing spellings.
    names = ["Acme  Air", "acme air", "acme air ", "acme air", "Élan", "élan", "Elan", "", None]
    aircraft_rows = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)], "TailNum string, Manufacturer string")
    once = rollups.resolve_makers(aircraft_rows)
    found = dict(once.collect())
    assert [found[str(i)] for i in range(len(names))] == ["acme air"] * 4 + ["Élan", "Élan", "Elan", "", None]
    assert sorted(rollups.resolve_makers(once).collect(), key=str) == sorted(once.collect(), key=str)


def test_serving_store_holds_what_its_jobs_return(spark, fresh_warehouse, sf0001):
    held = dict(serving.refresh_serving_store(spark, sf0001).collect())
    assert list(held) == list(serving.COLLECTIONS)
    assert held["airplane_manufacturer_totals"] == 1
    assert held["flights_by_month"] == flights.monthly_flight_counts(spark, sf0001).count()
    assert dict(serving.refresh_serving_store(spark, sf0001).collect()) == held


def test_tuning_chooses_and_saves_one_forest(spark, fresh_warehouse, sf0001):
    rows = training.tune_delay_classifier(spark, sf0001, settings=((4, 2), (2, 3), (2, 2))).collect()
    chosen = [row for row in rows if row.chosen]
    assert len(rows) == 3 and len(chosen) == 1
    assert chosen[0].mean_accuracy == max(row.mean_accuracy for row in rows)
    assert [row.test_accuracy is None for row in rows] == [not row.chosen for row in rows]
    model = training._saved(spark, sf0001, "tuned_delay_classifier")
    assert model.stages[-1].getNumTrees == chosen[0].num_trees


def test_backtest_never_looks_ahead(spark, sf0001):
    rows = training.in_fixed_order(models.training_rows(training.accepted_features(spark, sf0001))).cache()
    report = models.backtest_classifier(rows, num_trees=3, max_depth=3).collect()
    sizes = {r.quarter: r["count"] for r in rows.groupBy(F.trunc("FlightDate", "quarter").alias("quarter")).count().collect()}
    assert [row.quarter for row in report] == sorted(sizes)[1:]
    for row in report:
        assert row.test_rows == sizes[row.quarter]
        assert row.train_rows == sum(n for start, n in sizes.items() if start < row.quarter)
        assert 0 <= row.accuracy <= 1 and 0.25 <= row.majority_share <= 1
    earlier = rows.where(F.col("FlightDate") < F.lit(report[2].quarter))
    assert models.backtest_classifier(earlier, num_trees=3, max_depth=3).collect() == report[:2]
    assert models.backtest_classifier(rows.limit(0)).isEmpty()
    rows.unpersist()


def test_compared_regressors_are_saved_and_measured_alike(spark, fresh_warehouse, sf0001):
    linear, trees = training.compare_delay_regressors(spark, sf0001).collect()
    assert (linear.model, trees.model) == ("linear", "boosted_trees") and linear.test_rows == trees.test_rows > 0
    held = training.regression_holdout_metrics(spark, sf0001).first()
    assert abs(held.r2 - linear.r2) < 1e-9
    model = training._saved(spark, sf0001, "boosted_delay_regressor")
    test = training.regression_rows(spark, sf0001).where("split = 'test'")
    again = models.regression_metrics(models.regress(model, test, feat.ONE_HOT_NUMERIC)).first()
    assert abs(again.r2 - trees.r2) < 1e-9
    unseen = test.withColumn("Carrier", F.lit("??")).withColumn("Origin", F.lit(None).cast("string"))
    assert models.regress(model, unseen, feat.ONE_HOT_NUMERIC).where("prediction is not null").count() == test.count()
