"""Draws that a job does not need are dropped as they are read, and the results stay the same."""

import datetime as dt

import pytest

from aerogap.operators import draws
from aerogap.plans.draws import annual_exposure
from aerogap.session import cut_lineage
from aerogap.sources.tables import DRAWS_SCHEMA

DAY = dt.date(2017, 1, 1)
TERMS = {"miu": ["1"], "alpha": ["1"], "factor_trend": ["1"], "betas": [f"1,{k}" for k in range(1, 5)],
         "factor_w": [f"1,{k}" for k in range(1, 8)], "factor_d": [f"{d},1" for d in range(1, 11)]}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up draws of two chains, one cut short; iteration 5 of the first comes twice, without a value for day 3."""
    rows = [(1, "n", "s", chain, i, p, x, None if (chain, i, x) == (1, 5, "3,1") else 0.01 * i)
            for chain, last in ((1, 9), (2, 6)) for i in range(1, last + 1) for p, at in TERMS.items() for x in at]
    rows.append((2, "n", "s", 1, 4, "miu", "1", float("nan")))
    return spark.createDataFrame(rows + [r for r in rows if r[3:5] == (1, 5)], DRAWS_SCHEMA)


def test_warm_up_is_dropped_before_repeats_are_looked_for(made_up):
    kept = draws.kept_draws(made_up)
    plan = _plan(kept)
    assert plan.index("Aggregate") < plan.index("Join")
    found = kept.groupBy("fit_id", "chain", "iteration").count().collect()
    assert {tuple(r) for r in found} == {(1, c, i, 24 - ((c, i) == (1, 5))) for c in (1, 2) for i in (4, 5, 6)}


def test_only_fits_with_kept_draws_are_listed(made_up):
    assert [tuple(r) for r in draws.drawn_fits(made_up, draws.kept_lengths(made_up)).collect()] == [(1, "n", "s")]


def test_states_of_other_days_are_dropped_before_repeats_are_looked_for(spark, made_up):
    kept = draws.kept_draws(made_up)
    days = cut_lineage(spark.createDataFrame([(1, 1, DAY), (1, 1, DAY + dt.timedelta(2)), (1, 1, None)],
                                             "fit_id long, code int, day date"))
    few = draws.predict_days(kept, days, few=True)
    plan = _plan(few)
    assert "Aggregate" in plan[:plan.index("LeftSemi")]
    assert sorted(few.collect()) == sorted(draws.predict_days(kept, days).collect())
    assert few.count() == 11


def test_densities_of_a_day_need_no_shuffle_after_its_join(spark, made_up):
    kept = cut_lineage(draws.kept_draws(made_up))
    days = spark.createDataFrame([(1, 1, DAY, 1, 2.0)], "fit_id long, code int, day date, day_index int, y double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        found = draws.day_densities(draws.predict_days(kept, days), ["fit_id", "code", "day_index", "day"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[:plan.index("SortMergeJoin")]
        assert [r.day for r in found.collect()] == [DAY]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_yearly_means_read_the_calendar_that_found_the_gaps(spark, data_dir):
    assert "Generate" not in _plan(annual_exposure(spark, f"{data_dir}/sf0.01"))
