"""How strongly a station's readings scatter within a day, from daily totals alone.

The positive readings of a station and series are taken as Gamma distributed
with one shape ``a`` and a mean of its own for each day. Count, sum and sum of
logs of each day are sufficient: given them, the likelihood in ``a`` is the one
of the hourly readings, and it is highest where
``log a - digamma(a)`` equals the mean over readings of
``log(day's mean) - log(reading)``. So hourly rows are reduced to station-days
once, and each station and series ends in one scalar equation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogap.functions.stats import gamma_shape
from aerogap.operators.panel import positive_day_totals


def log_spread() -> Column:
    """A day's sum of ``log(mean) - log(reading)``: 0 for equal readings, whatever their rounding."""
    spread = F.col("n") * F.log(F.col("sum_y") / F.col("n")) - F.col("sum_log_y")
    return F.when(F.col("varies"), F.greatest(spread, F.lit(0.0))).otherwise(0.0)


def hourly_dispersion(clean: DataFrame) -> DataFrame:
    """Gamma shape and coefficient of variation per network, station and series.

    A stuck instrument, with no day that holds two different values, has a null
    shape and a ``cv`` of 0.
    """
    fitted = (positive_day_totals(clean).withColumn("_spread", log_spread())
              .groupBy("network", "station", "series")
              .agg(F.sum("n").alias("n"), F.count("*").alias("n_days"), F.sum("_spread").alias("_spread"))
              .withColumn("shape", gamma_shape(F.col("_spread") / F.col("n"))))
    return fitted.select("network", "station", "series", "n", "n_days", "shape",
                         F.coalesce(1.0 / F.sqrt("shape"), F.lit(0.0)).alias("cv"))
