"""Training rows derived from a stored holdout run equal those computed straight from the clean panel."""

import tempfile

from aerogap.operators import holdout as ho
from aerogap.plans import holdout as hp
from tests.frames import assert_same

SCALE = "sf0.001"


def test_scenario_training_rows_round_trip(spark, data_dir):
    root = f"{data_dir}/{SCALE}"
    out = tempfile.mkdtemp(prefix="holdout-store-")
    hp.build_all(spark, root, out)
    scenarios = ["pm25missing", "pm25pm10missing", "stationo3missing"]
    cov = hp.coverage(spark, root)
    truth = hp.cut(cov, hp.grid_designs(spark, root, scenarios))
    expected = hp.training(cov, truth, scenarios).toPandas()
    assert_same(hp.stored_training(spark, out, scenarios).toPandas(), expected)
    hidden = truth.count()
    assert hidden > 0 and len(expected) == 3 * cov.clean.count() - _hidden_rows(cov, truth)


def _hidden_rows(cov, truth):
    tagged = ho.tag_with_scenarios(cov.clean, ["pm25missing", "pm25pm10missing", "stationo3missing"])
    return tagged.count() - ho.mask(tagged, truth, ["scenario"]).count()


def test_served_request_training_rows_round_trip(spark, data_dir):
    root = f"{data_dir}/{SCALE}"
    out = tempfile.mkdtemp(prefix="request-store-")
    truth = hp.serve_requests(spark, root, out)
    served = (spark.read.parquet(f"{out}/report").where("status != 'rejected'")
              .select("network", "request_id", "scenario"))
    tagged = hp.coverage(spark, root).clean.join(served, "network")
    expected = ho.mask(tagged, truth, ["request_id", "scenario"]).select(
        "request_id", "scenario", "network", "station", "series", "ts", "value")
    assert_same(hp.served_training(spark, out).toPandas(), expected.toPandas())


def test_a_rerun_leaves_other_scenarios_as_they_were(spark, data_dir):
    root = f"{data_dir}/{SCALE}"
    out = tempfile.mkdtemp(prefix="holdout-store-")
    hp.build_all(spark, root, out, scenarios=["pm25missing", "o3missing"])
    before = hp.stored_training(spark, out, ["o3missing"]).toPandas()
    hp.build_all(spark, root, out, n=3, seed=5, scenarios=["pm25missing"])
    assert_same(hp.stored_training(spark, out, ["o3missing"]).toPandas(), before)


def test_scenarios_that_were_never_written_have_no_training_rows(spark, data_dir):
    root = f"{data_dir}/{SCALE}"
    out = tempfile.mkdtemp(prefix="holdout-store-")
    hp.build_all(spark, root, out, scenarios=["pm25missing"])
    for scenario in ("o3missing", "unknown"):
        assert hp.load_training_split(spark, root, [scenario], out).count() == 0
