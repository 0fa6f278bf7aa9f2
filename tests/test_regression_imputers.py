"""Regression imputation and predictive mean matching against a direct computation."""

import datetime as dt

import numpy as np

from aerogap.operators.regression_imputers import fitted_values, nearest_donor, predictions

START = dt.date(2020, 1, 1)


def _frames(spark, means, hidden, scenario):
    daily = [("n", s, START + dt.timedelta(i), float(v)) for s, values in means.items()
             for i, v in enumerate(values) if np.isfinite(v)]
    truth = [("n", scenario, s, None, START + dt.timedelta(i), 24, float(means[s][i])) for s, i in hidden]
    return (spark.createDataFrame(daily, "network string, series string, day date, mean_value double"),
            spark.createDataFrame(truth, "network string, scenario string, series string, station string, "
                                         "day date, n_obs long, truth double"))


def _predicted(rows):
    return {(r.series, r.method, (r.day - START).days): r.prediction for r in rows.collect()}


def test_predictions_match_the_normal_equations(spark):
    rng = np.random.default_rng(3)
    a, b = rng.gamma(5, 4, 60), rng.gamma(5, 4, 60)
    y = 3 + 0.5 * a + 2 * b + rng.normal(0, 1, 60)
    a[10] = np.nan  # a predictor is missing on this hidden day
    hidden = [5, 10, 40]
    got = _predicted(predictions(*_frames(spark, {"o3": y, "no2": a, "pm10": b}, [("o3", i) for i in hidden],
                                          "o3missing")))
    used = [i for i in range(60) if i not in hidden]
    x = np.column_stack([np.ones(60), a, b])
    coefficients = np.linalg.solve(x[used].T @ x[used], x[used].T @ y[used])
    for day in (5, 40):
        value = x[day] @ coefficients
        assert np.isclose(got["o3", "regression", day], value)
        assert got["o3", "matching", day] == y[min(used, key=lambda i: abs(x[i] @ coefficients - value))]
    assert got["o3", "regression", 10] is None and got["o3", "matching", 10] is None


def test_hidden_values_influence_nothing_and_pairs_use_the_other_series(spark):
    rng = np.random.default_rng(4)
    means = {s: rng.gamma(5, 4, 40) for s in ("o3", "no2", "pm10")}
    hidden = [(s, i) for s in ("o3", "no2") for i in (3, 20)]
    first = _predicted(predictions(*_frames(spark, means, hidden, "no2o3missing")))
    for s, i in hidden:
        means[s][i] = 1e6
    assert first == _predicted(predictions(*_frames(spark, means, hidden, "no2o3missing")))
    assert len(first) == 8 and None not in first.values()


def test_coefficients_that_are_not_unique_predict_nothing(spark):
    x = np.arange(10.0)
    y = x + 1
    assert fitted_values(np.column_stack([x, 2 * x]), y) is None
    assert fitted_values(np.column_stack([x, np.ones(10)]), y) is None
    assert fitted_values(x[:1, None], y[:1]) is None
    assert np.allclose(fitted_values(np.empty((10, 0)), y), y.mean())


def test_ties_take_the_earliest_donor():
    fitted, y = np.array([4.0, 2.0, 2.0, np.nan]), np.array([1.0, 5.0, 6.0, 7.0])
    assert nearest_donor(fitted, y, np.array([2.0, 3.0, np.nan]))[:2].tolist() == [5.0, 1.0]
