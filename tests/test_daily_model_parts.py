"""Parts of the daily model on small series that the tests simulate."""

import datetime as dt
import math

import numpy as np
import pytest

from aerogap.operators import daily_model, draws

DAY = dt.date(2017, 1, 1)


def test_state_and_noise_are_told_apart_across_gaps():
    rng = np.random.default_rng(5)
    state = np.zeros(3000)
    for t in range(1, len(state)):
        state[t] = 0.7 * state[t - 1] + 0.5 * rng.standard_normal()
    r = state + 0.3 * rng.standard_normal(len(state))
    day = np.flatnonzero(rng.random(len(state)) < 0.8)
    phi, state_var, noise_var = daily_model.state_and_noise(day, r[day] - r[day].mean())
    assert abs(phi - 0.7) < 0.07
    assert abs(state_var - 0.25 / 0.51) < 0.1
    assert abs(noise_var - 0.09) < 0.05


@pytest.mark.parametrize("r", [[0.0], [0.0, 0.0, 0.0]])
def test_constant_series_keep_finite_parameters(r):
    assert np.isfinite(daily_model.state_and_noise(np.arange(len(r)), np.array(r))).all()


def test_series_of_a_trend_group_share_their_trend(spark):
    days = [DAY + dt.timedelta(d) for d in range(800)]
    slopes = {"pm25": 0.5, "pm10": 0.5, "o3": -0.4}
    rows = [("n", s, d, math.exp(3 + slope * (k - 1095) / 2091.5)) for s, slope in slopes.items()
            for k, d in enumerate(days)]
    levels = spark.createDataFrame([("pm25", 1, 1), ("pm10", 2, 1), ("o3", 3, None)],
                                   "series string, code int, trend_group int")
    frame = daily_model.daily_frame(spark.createDataFrame(rows, "network string, series string, day date, value double"),
                                    ["network"], levels, "2017-01-01", "2022-12-31")
    found = {r.series: r.estimate for r in daily_model.fit_means(frame, ["network"], ridge=0.0)
             .where("term = 'trend'").collect()}
    assert found["pm25"] == found["pm10"]
    assert found == pytest.approx(slopes, abs=1e-6)


def test_saved_draws_predict_a_day_from_all_their_terms(spark):
    terms = {("miu", "2"): 1.0, ("factor_trend", "2"): 0.5, ("factor_d", "1,2"): 0.25,
             **{("betas", f"2,{k}"): 0.1 * k for k in range(1, 5)}, **{("factor_w", f"2,{d}"): 0.01 * d for d in range(1, 8)}}
    rows = [(1, "n", "s", 1, i, p, x, v) for i in (1, 2) for (p, x), v in terms.items() if (i, p) != (2, "miu")]
    kept = spark.createDataFrame(rows, "fit_id long, network string, scenario string, chain int, iteration int, "
                                       "param string, idx string, value double")
    found = draws.predict_days(kept, spark.createDataFrame([(1, 2, DAY)], "fit_id long, code int, day date")).collect()
    a = 2 * math.pi * (DAY - dt.date(1970, 1, 1)).days / 365.25
    seasonal = 0.1 * math.cos(a) + 0.2 * math.cos(2 * a) + 0.3 * math.sin(a) + 0.4 * math.sin(2 * a)
    expected = math.exp(1.0 + seasonal + 0.5 * (1 - 1096) / 2091.5 + 0.07 + 0.25)  # a Sunday
    assert [r.iteration for r in found] == [1]
    assert found[0].prediction == pytest.approx(expected)
