"""Costly steps run once, and on keys that are cheap to compare."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerogap.operators import hourly
from aerogap.sources.readings import READINGS_SCHEMA, clean_readings


def test_hourly_effects_clean_each_reading_once(spark):
    passed = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            passed.add(len(part))
            yield part

    start = F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz")
    made_up = spark.range(240).select(
        F.lit("n").alias("network"), F.lit("s").alias("series"), F.concat(F.lit("S"), F.col("id") % 2).alias("station"),
        (start + F.make_dt_interval(hours=F.floor(F.col("id") / 2).cast("int"))).alias("ts"), (1.0 + F.col("id") % 7).alias("value"))
    clean = made_up.withColumn("day", F.to_date("ts"))
    rows = hourly.hourly_effects(clean.mapInPandas(counted, clean.schema)).collect()
    assert [r.n for r in rows] == [240]
    assert passed.value == 240


def test_deliveries_are_sorted_by_day_before_names(spark):
    plan = clean_readings(spark.createDataFrame([], READINGS_SCHEMA).repartition(2))._jdf.queryExecution().sparkPlan().toString()
    window = plan[plan.index("windowspecdefinition("):]
    assert window.startswith("windowspecdefinition(day#")
