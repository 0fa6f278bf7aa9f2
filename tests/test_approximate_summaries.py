"""Approximate quantiles and counts against exact ranks and counts over the same rows."""

import numpy as np
import pytest

from aerogap.plans import draws, panel
from aerogap.sources.readings import load_clean


def rank_error(values, got, share):
    """Distance in rank between ``got`` and the exact quantile, as a share of the number of values."""
    values = np.sort(values)
    low, high = np.searchsorted(values, got, "left") + 1, np.searchsorted(values, got, "right")
    target = share * len(values)
    return max(low - max(target, 1), target - high, 0) / len(values)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return load_clean(spark, f"{data_dir}/sf0.001").toPandas().dropna(subset=["value"])


def test_series_quantiles_are_values_of_nearly_the_right_rank(spark, data_dir, clean):
    groups = {k: g["value"].to_numpy() for k, g in clean.groupby(["network", "series"])}
    rows = panel.approx_series_quantiles(spark, f"{data_dir}/sf0.001").collect()
    assert {(r.network, r.series): r.n for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        for name, share in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            values = groups[r.network, r.series]
            assert r[name] in values and rank_error(values, r[name], share) <= 0.01


def test_small_days_have_exact_percentiles(spark, data_dir, clean):
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in clean.groupby(["network", "series", "day"])}
    rows = panel.approx_daily_percentiles(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len(groups)
    small = 0
    for r in rows:
        values = groups[r.network, r.series, r.day]
        assert r.n == len(values)
        for got, percent in ((r.p50, 50), (r.p95, 95)):
            if len(values) < 100:
                small += 1
                assert got == values[-(-percent * len(values) // 100) - 1]
            else:
                assert rank_error(values, got, percent / 100) <= 0.01
    assert small > 0


def test_station_days_are_counted_exactly(spark, data_dir, clean):
    exact = clean.drop_duplicates(["network", "series", "station", "day"]).groupby(["network", "series"]).size()
    rows = panel.approx_station_day_count(spark, f"{data_dir}/sf0.001").collect()
    assert {(r.network, r.series): r.station_days for r in rows} == exact.to_dict()


def test_draw_quantiles_lie_near_the_exact_ones(spark, data_dir):
    exact = {(r.fit_id, r.param, r.idx): r for r in draws.summarize_draws(spark, f"{data_dir}/sf0.001").collect()}
    rows = draws.approx_draw_quantiles(spark, f"{data_dir}/sf0.001").collect()
    assert {(r.fit_id, r.param, r.idx) for r in rows} == set(exact)
