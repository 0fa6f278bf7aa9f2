"""Training rows of many designs: each row is copied for the designs that do not hide it."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from aerogap.operators import holdout as ho
from tests.frames import assert_same

DAY = dt.date(2020, 1, 1)


def test_copies_are_the_rows_that_masks_leave(spark):
    # Made-up station-days, one of them twice and one of a series that no design hides.
    rows = spark.createDataFrame(
        [("n", s, p, DAY + dt.timedelta(d), float(d)) for s in "AB" for p in ("pm25", "o3") for d in (0, 1, 1)],
        "network string, station string, series string, day date, value double")
    truth = spark.createDataFrame(
        [("x", "n", "pm25", None, DAY), ("y", "n", "pm25", "A", DAY + dt.timedelta(1)), ("y", "other", "o3", None, DAY)],
        "scenario string, network string, series string, station string, day date")
    names = ["x", "y", "z"]
    expected = ho.mask(ho.tag_with_scenarios(rows, names), truth, ["scenario"])
    copies = ho.training_copies(rows, truth, ho.scenario_array(names), ["scenario"])
    assert_same(copies.select(*expected.columns).toPandas(), expected.toPandas())
    assert copies.count() == 3 * 12 - 2 - 2


def test_rows_are_joined_before_they_are_copied(spark):
    rows = spark.range(1000).select(
        F.lit("n").alias("network"), F.lit("A").alias("station"), F.lit("pm25").alias("series"),
        F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("day"))
    truth = spark.createDataFrame(pd.DataFrame({"scenario": ["x"], "network": "n", "series": "pm25", "station": "A", "day": DAY}))
    copies = ho.training_copies(rows, truth, ho.scenario_array(["x", "y"]), ["scenario"])
    plan = copies._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")  # a plan starts with its last step
