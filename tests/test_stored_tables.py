"""Stored tables keep what a later delivery doesn't touch."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from aerogap.operators import smoother
from aerogap.sources import readings, store


def test_one_station_delivery_keeps_all_others(spark, tmp_path):
    path = str(tmp_path / "stations")
    first = spark.range(64).select(F.format_string("%04dA", "id").alias("station"), F.lit(1).alias("version"),
                                   F.abs(F.hash("id") % 4).alias("bucket"))
    store.upsert(first, path, "station", "version", "bucket")
    one = first.filter("station = '0007A'")
    store.upsert(one.withColumn("version", F.lit(3)), path, "station", "version", "bucket")
    store.upsert(one.withColumn("version", F.lit(2)), path, "station", "version", "bucket")
    got = {r.station: r.version for r in spark.read.parquet(path).collect()}
    assert got == {f"{i:04d}A": 3 if i == 7 else 1 for i in range(64)}


def test_one_network_feed_keeps_other_networks_of_the_day(spark, tmp_path):
    path, day = str(tmp_path / "panel"), dt.date(2020, 1, 1)
    rows = spark.createDataFrame([("a", day, 1.0), ("b", day, 2.0)], "network string, day date, value double")
    store.write_clean_panel(rows, path)
    store.write_clean_panel(rows.filter("network = 'a'").withColumn("value", F.lit(5.0)), path)
    assert {(r.network, r.value) for r in spark.read.parquet(path).collect()} == {("a", 5.0), ("b", 2.0)}


def test_hour_text_with_a_line_end_is_no_hour(spark):
    texts = spark.createDataFrame([("2019-01-01 10:00:00",), ("2019-01-01 10:00:00\n",)], "t string")
    assert [r[0] is None for r in texts.select(readings.parse_hour(F.col("t"))).collect()] == [False, True]


def test_a_series_without_parameters_leaves_the_others_alone():
    draw = np.random.default_rng(1)
    obs, noise, phi = draw.normal(size=(30, 2)), np.full((30, 2), 0.1), np.array([0.8, 0.5])
    sigma, v0 = np.tile(np.eye(2), (30, 1, 1)), np.eye(2)
    alone = smoother.kalman_smooth(obs[:, :1], noise[:, :1], phi[:1], sigma[:, :1, :1], v0[:1, :1])
    phi[1] = np.nan
    means, variances, _ = smoother.smooth_present(obs, noise, phi, sigma, v0)
    np.testing.assert_allclose(means[:, 0], alone[0][:, 0])
    np.testing.assert_allclose(variances[:, 0], alone[1][:, 0])
    assert np.isnan(means[:, 1]).all()


def test_panel_of_many_days_is_found_by_one_task_per_core(spark, tmp_path):
    path, sc = str(tmp_path / "panel"), spark.sparkContext
    day = F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int"))
    rows = spark.range(40).select(
        F.lit("007").alias("network"), F.lit("S1").alias("station"), F.lit("pm25").alias("series"),
        day.cast("timestamp_ntz").alias("ts"), day.alias("day"), F.lit(1.0).alias("value"), F.col("id").alias("reading_id"),
        F.lit("2021-01-01").cast("timestamp").alias("loaded_at"))
    store.write_clean_panel(rows, path)
    before = spark.conf.get(store.LISTING_TASKS)
    sc.setJobGroup("listing", "reading the panel")
    try:
        panel = store.read_clean_panel(spark, path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    seen = sc.statusTracker()
    stages = [s for j in seen.getJobIdsForGroup("listing") for s in seen.getJobInfo(j).stageIds]
    assert 0 < max(seen.getStageInfo(s).numTasks for s in stages) <= sc.defaultParallelism
    assert spark.conf.get(store.LISTING_TASKS) == before
    assert sorted(map(tuple, panel.collect())) == sorted(map(tuple, rows.select(panel.columns).collect()))
