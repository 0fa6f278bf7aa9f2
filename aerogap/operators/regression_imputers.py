"""Regression imputation and predictive mean matching of hidden series-days.

Both predict a series' daily mean from the means of the network's other series
on the same day. One task handles one scenario of one network, whose rows the
calendar bounds: a row per day and series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METHODS = ["regression", "matching"]
PREDICTIONS = ("network string, scenario string, series string, day date, method string, "
               "truth double, prediction double")


def fitted_values(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Least-squares values, with intercept, for every row of ``x``; None if the coefficients aren't unique.

    The fit uses the rows on which neither ``x`` nor ``y`` has a gap. Rows
    with a gap in ``x`` get NaN.
    """
    used = np.isfinite(y) & np.isfinite(x).all(axis=1)
    if used.sum() <= x.shape[1] or (np.ptp(x[used], axis=0) == 0).any():
        return None
    centre, scale = x[used].mean(axis=0), x[used].std(axis=0)
    slopes, _, rank, _ = np.linalg.lstsq((x[used] - centre) / scale, y[used] - y[used].mean(), rcond=None)
    if rank < x.shape[1]:
        return None
    # Summed column by column, so that equal days get exactly equal values.
    return y[used].mean() + sum(((x[:, j] - centre[j]) / scale[j] * b for j, b in enumerate(slopes)),
                                np.zeros(len(x)))


def nearest_donor(fitted: np.ndarray, y: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The observed value on the day whose fitted value is nearest to ``at``, the earliest if tied."""
    donors = np.flatnonzero(np.isfinite(fitted) & np.isfinite(y))
    nearest = [donors[np.argmin(np.abs(fitted[donors] - v))] if np.isfinite(v) else -1 for v in at]
    return np.array([y[i] if i >= 0 else np.nan for i in nearest])


def _impute(rows: pd.DataFrame) -> pd.DataFrame:
    wide = rows.pivot(index="day", columns="series", values="mean_value").sort_index()
    hidden = rows[rows["hidden"]]
    targets = sorted(hidden["series"].unique())
    x = wide.drop(columns=targets).to_numpy(float)
    parts = []
    for target in targets:
        days = hidden.loc[hidden["series"] == target, "day"].sort_values()
        at = wide.index.get_indexer(days)
        truth = wide[target].to_numpy(float)
        y = truth.copy()
        y[at] = np.nan
        fitted = fitted_values(x, y)
        nothing = np.full(len(at), np.nan)
        found = {"regression": nothing if fitted is None else fitted[at],
                 "matching": nothing if fitted is None else nearest_donor(fitted, y, fitted[at])}
        parts += [pd.DataFrame({"network": rows["network"].iloc[0], "scenario": rows["scenario"].iloc[0],
                                "series": target, "day": days.to_numpy(), "method": method,
                                "truth": truth[at], "prediction": found[method]}) for method in METHODS]
    return pd.concat(parts)


def predictions(daily: DataFrame, truth: DataFrame) -> DataFrame:
    """Every hidden network-day by both methods; null where a method can't predict it.

    ``daily`` has ``network, series, day, mean_value``; ``truth`` the hidden rows
    of the scenarios. Hidden values influence no prediction.
    """
    hidden = (truth.where(F.col("station").isNull())
              .select("network", "scenario", "series", "day", F.lit(True).alias("hidden")))
    rows = (daily.where(F.col("mean_value").isNotNull()).select("network", "series", "day", "mean_value")
            .join(hidden.select("network", "scenario").distinct(), "network")
            .join(hidden, ["network", "scenario", "series", "day"], "left")
            .withColumn("hidden", F.coalesce("hidden", F.lit(False))))
    return (rows.groupBy("network", "scenario").applyInPandas(_impute, PREDICTIONS)
            .withColumn("prediction", F.nanvl("prediction", F.lit(None).cast("double"))))
