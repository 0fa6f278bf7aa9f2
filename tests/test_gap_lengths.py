"""Blocks of hidden days and the gaps that they make, on a small made-up calendar."""

import datetime as dt

from aerogap.operators import holdout

START = dt.date(2020, 1, 1)


def day(k: int) -> dt.date:
    return START + dt.timedelta(k)


def test_blocks_and_the_gaps_around_them(spark):
    absent = {10, 18, 19}  # days without any reading of the series
    rows = [("n", "A", "x", day(k)) for k in range(40) if k not in absent] + [("n", "A", "other", day(k)) for k in (0, 42)]
    station_daily = spark.createDataFrame(rows, "network string, station string, series string, day date")
    designs = spark.createDataFrame([("x1", "x", 1), ("x7", "x", 7), ("x30", "x", 30)], "scenario string, series string, length int")
    hidden = holdout.hidden_blocks(station_daily, designs)
    got = {}
    for r in hidden.collect():
        got.setdefault(r.scenario, set()).add((r.day - START).days)
    assert got == {"x1": {1, 11, 21, 31}, "x7": {*range(7, 14)} - absent, "x30": {*range(30, 40)}}

    daily = spark.createDataFrame([("n", s, d, None if d == day(22) else 1.0) for _, _, s, d in rows],
                                  "network string, series string, day date, mean_value double")
    gaps = {}
    for r in holdout.gap_lengths(daily, hidden).collect():
        gaps.setdefault(r.scenario, {})[(r.day - START).days] = r.gap_days
    assert gaps["x1"] == {1: 1, 11: 2, 21: 2, 31: 1}
    assert gaps["x7"] == {k: 7 for k in got["x7"]}
    assert gaps["x30"] == {k: 13 for k in range(30, 40)}  # up to the network's last day
