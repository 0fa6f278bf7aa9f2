"""Small hand-built inputs with answers worked out from the formulas."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerogap.functions import stats
from aerogap.functions.calendar import trend_centre, with_calendar
from aerogap.functions.sampling import sample_key
from aerogap.operators import draws as dr
from aerogap.operators import fit
from aerogap.operators import model as md
from aerogap.operators import panel
from aerogap.sources.readings import clean_readings, parse_hour


def test_calendar_features(spark):
    days = ["2017-01-01", "2020-01-01", "2020-02-29", "2022-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("day"))
    rows = {str(r.day): r for r in with_calendar(df).collect()}
    expected = {
        "2017-01-01": (1, 7, 0.999991, 0.999963, 0.004301, 0.008601, -0.523548),
        "2020-01-01": (1096, 3, 0.999963, 0.999852, -0.008601, -0.017202, 0.0),
        "2020-02-29": (1155, 6, 0.534955, -0.427646, 0.844881, 0.903946, 0.028209),
        "2022-12-31": (2191, 6, 0.999769, 0.999075, -0.021501, -0.042993, 0.523548),
    }
    for day, (index, dow, c12, c6, s12, s6, tr) in expected.items():
        r = rows[day]
        assert (r.day_index, r.dow) == (index, dow)
        assert np.allclose([r.cos12, r.cos6, r.sin12, r.sin6, r.trend], [c12, c6, s12, s6, tr],
                           atol=1e-6)


def test_trend_centre_rounds_half_to_even():
    assert trend_centre(2191) == 1096
    assert trend_centre(365) == 182


def test_hour_parsing_rejects_other_layouts(spark):
    texts = ["2019-02-28 10:00:00", "2019-02-30 10:00:00", "2020-06-31 24:00:00", "NA", "",
             "17-03-2021 09:00", "2018/05/03 07:00", " 2019-01-01 00:00:00", None,
             "2019-01-01 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_hour(F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2019, 2, 28, 10)
    assert got[-1] == dt.datetime(2019, 1, 1, 23, 59, 59)
    assert all(g is None for g in got[1:-1])


def test_sampling_key_orders_days(spark):
    df = (spark.range(1).select(F.explode(F.sequence(F.lit("2017-01-01").cast("date"),
                                                     F.lit("2017-01-05").cast("date"))).alias("day")))
    key = sample_key(F.lit(128), F.lit("pm25missing"), F.col("day"))
    picked = [r.day for r in df.orderBy(key, "day").limit(2).collect()]
    assert picked == [dt.date(2017, 1, 1), dt.date(2017, 1, 4)]
    first = df.where(F.col("day") == "2017-01-01").select(key.alias("k")).first().k
    assert first.startswith("03464f2c")


def _raw(spark, rows):
    # Made-up readings for the test: (id, network, station, pollutant, date, value, loaded).
    schema = ("reading_id long, network string, station string, pollutant string, date string, "
              "value double, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_pooled_mean_and_empty_day(spark):
    t0 = dt.datetime(2020, 1, 2)
    raw = _raw(spark, [
        (1, "n", "A", "pm25", "2020-01-01 00:00:00", 10.0, t0),
        (2, "n", "A", "pm25", "2020-01-01 01:00:00", 20.0, t0),
        (3, "n", "B", "pm25", "2020-01-01 00:00:00", 60.0, t0),
        (4, "n", "B", "pm25", "2020-01-01 01:00:00", None, t0),
        (5, "n", "A", "no2", "2020-01-01 00:00:00", None, t0),
        (6, "n", "A", "no2", "2020-01-01 01:00:00", float("nan"), t0),
        # A re-delivery and a later correction of the same station-hour.
        (7, "n", "A", " PM25", "2020-01-01 02:00:00", 1.0, t0),
        (7, "n", "A", " PM25", "2020-01-01 02:00:00", 1.0, t0),
        (8, "n", "a ", "pm25", "2020-01-01 02:00:00", 30.0, t0 + dt.timedelta(hours=1)),
    ])
    cov = {r.series: r for r in panel.daily_coverage(clean_readings(raw)).collect()}
    assert cov["pm25"].n_obs == 4 and cov["pm25"].mean_value == pytest.approx(30.0)
    assert cov["no2"].n_obs == 0 and cov["no2"].mean_value is None


def test_completeness_needs_every_station(spark):
    t0 = dt.datetime(2020, 1, 5)
    rows, rid = [], 0
    for day, counts in [(1, (24, 23)), (2, (24, 24)), (3, (24, 24))]:
        for station, n in zip("AB", counts):
            for h in range(n):
                rid += 1
                rows.append((rid, "n", station, "o3", f"2020-01-0{day} {h:02d}:00:00", 5.0, t0))
    rows.append((rid + 1, "n", "A", "o3", "2020-01-03 00:00:00", None, t0 + dt.timedelta(1)))
    complete = panel.complete_days(clean_readings(_raw(spark, rows)))
    assert [str(r.day) for r in complete.collect()] == ["2020-01-02"]


def test_gamma_density(spark):
    df = spark.range(1).select(stats.gamma_logpdf(F.lit(25.0), F.lit(1 / 0.5 ** 2), F.lit(20.0)).alias("v"))
    assert df.first().v == pytest.approx(-3.572884, abs=1e-6)


def test_log_gamma_matches_python(spark):
    xs = [0.01, 0.5, 1.0, 2.5, 7.0, 33.3, 1234.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", stats.log_gamma(F.col("x")).alias("g"))
    for r in df.collect():
        assert r.g == pytest.approx(math.lgamma(r.x), abs=1e-9)


def _two_series_fit(spark):
    cols = {"tau_1": 0.5, "tau_2": 2.0, "L_save_1_1": 1.0, "miu_cov_1": 0.3, "miu_cov_2": 0.4,
            "arcoef_phi_1": 0.5, "arcoef_phi_2": 0.8}
    for j in (1, 2):
        for k in range(1, 5):
            cols[f"betas_cov_{j}_{k}"] = 0.0
    return spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} double" for k in cols)) \
        .withColumn("day", F.lit("2017-01-01").cast("date"))


def test_covariance_correlation_and_first_day(spark):
    df = md.with_initial_covariance(md.with_covariance(_two_series_fit(spark), 2), 2).first()
    assert [df.sigma_1_1, df.sigma_1_2, df.sigma_2_2] == pytest.approx([0.25, 0.3, 1.0])
    assert df.sigma_1_2 / math.sqrt(df.sigma_1_1 * df.sigma_2_2) == pytest.approx(0.6)
    assert [df.v_1_1, df.v_1_2, df.v_2_2] == pytest.approx([0.333252, 0.497952, 2.586890], abs=1e-6)


def test_latent_density(spark):
    df = md.with_covariance(_two_series_fit(spark), 2)
    cov = {(i, j): F.col(f"sigma_{i}_{j}") for i in (1, 2) for j in (1, 2)}
    x = [F.lit(0.2) - 0.5 * F.lit(0.1), F.lit(-0.1) - 0.8 * F.lit(0.3)]
    out = stats.with_mvn_logpdf(df, cov, x, "lp").first().lp
    assert out == pytest.approx(-1.177836, abs=1e-6)


def test_quantiles_and_whiskers(spark):
    values = spark.createDataFrame([(1, "p", "1", float(v)) for v in [1, 2, 3, 4, 100]],
                                   "fit_id long, param string, idx string, value double")
    s = dr.summarize(values).first()
    assert (s.median, s.q025, s.q975) == pytest.approx((3.0, 1.1, 90.4))
    b = dr.boxplot_stats(values, ["fit_id"]).first()
    assert (b.whisker_low, b.whisker_high, b.n_outliers) == (1.0, 4.0, 1)


def test_split_rhat_flags_a_shifted_chain(spark):
    rng = np.random.default_rng(7)
    rows = []
    for shift, fit_id in [(0.0, 1), (3.0, 2)]:
        for chain in (1, 2):
            draws = rng.normal(size=500) + (shift if chain == 2 else 0.0)
            rows += [(fit_id, "n", "s", chain, it + 1, "p", "1", float(v)) for it, v in enumerate(draws)]
    kept = spark.createDataFrame(rows, "fit_id long, network string, scenario string, chain int, "
                                       "iteration int, param string, idx string, value double")
    got = {r.fit_id: r for r in dr.chain_diagnostics(kept).collect()}
    assert got[1].rhat < 1.05 and not got[1].flagged
    assert got[2].rhat > 1.5 and got[2].flagged
    assert 500 < got[1].ess < 1500


def test_short_chains_keep_their_row_without_diagnostics(spark):
    rows = [(1, "n", "s", c, i, f"p{n}", "1", float(i)) for n in (1, 2, 3) for c in (1, 2) for i in range(1, n + 1)]
    kept = spark.createDataFrame(rows, "fit_id long, network string, scenario string, chain int, "
                                       "iteration int, param string, idx string, value double")
    got = {r.param: (r.n, r.rhat, r.ess, r.flagged) for r in dr.chain_diagnostics(kept).collect()}
    assert got == {"p1": (0, None, None, None), "p2": (1, None, None, None), "p3": (1, None, None, None)}


def test_gamma_regression_matches_mllib(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    rng = np.random.default_rng(3)
    days = [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(700)]
    frame = spark.createDataFrame([("n", "s", d) for d in days], "network string, series string, day date")
    frame = with_calendar(frame)
    pdf = frame.toPandas()
    eta = 3.0 + 0.3 * pdf.cos12 - 0.2 * pdf.sin6 + 0.1 * (pdf.dow == 7) - 0.4 * pdf.trend
    pdf["y"] = rng.gamma(20.0, np.exp(eta) / 20.0)
    frame = spark.createDataFrame(pdf)
    ours = {r.term: r.estimate for r in fit.fit_seasonal_gamma(frame, ["network", "series"]).collect()}
    regressors = [t for t in fit.TERMS if t != "intercept"]
    assembled = VectorAssembler(inputCols=regressors, outputCol="features").transform(fit.with_design(frame))
    model = GeneralizedLinearRegression(family="gamma", link="log", labelCol="y", tol=1e-12,
                                        maxIter=100).fit(assembled)
    assert ours["intercept"] == pytest.approx(model.intercept, abs=1e-6)
    for name, coef in zip(regressors, model.coefficients):
        assert ours[name] == pytest.approx(coef, abs=1e-6)
