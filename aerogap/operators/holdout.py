"""Holdout designs: hide reproducible sets of fully observed days for validation.

A *design* names what to hide: a scenario, its level (``single``, ``pair`` or
``station``), its member series, how many days (``n``) and a ``seed``. Designs
are rows, so every scenario of every network is cut in one job and each one
from the original data (no scenario sees another's masking).

* Network levels hide whole series-days at every station. Candidates are
  complete series-days (every station reported every hour); a pair needs both
  series complete on the day.
* The station level hides single station-days with all hours present,
  counted over all stations of the network together.

Candidates are ranked by the MD5 of ``seed|scenario|[station|]day`` and the
first ``n`` per network and design are hidden (all of them when fewer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerogap.functions.sampling import sample_key
from aerogap.sources.readings import MODEL_SERIES

DEFAULT_N = 50
DEFAULT_SEED = 128
TRUTH_COLUMNS = ["network", "scenario", "series", "station", "day", "n_obs", "truth"]


def scenario_name(level: str, members: list[str]) -> str:
    return ("station" if level == "station" else "") + "".join(members) + "missing"


def scenario_grid(levels: DataFrame) -> DataFrame:
    """Every single, unordered pair and station scenario implied by the series order.

    ``levels`` is the fixed series table (one row per modelled series), so the
    pair self-join has at most a handful of rows whatever the data size.
    """
    a = levels.select(F.col("series").alias("a"), F.col("code").alias("ca"))
    b = levels.select(F.col("series").alias("b"), F.col("code").alias("cb"))
    singles = levels.select(F.concat(F.col("series"), F.lit("missing")).alias("scenario"),
                            F.lit("single").alias("level"), F.col("series").alias("members"),
                            F.col("code").alias("_o1"), F.lit(0).alias("_o2"), F.lit(0).alias("_l"))
    pairs = (a.join(b, F.col("ca") < F.col("cb"))
             .select(F.concat("a", "b", F.lit("missing")).alias("scenario"),
                     F.lit("pair").alias("level"), F.concat_ws(",", "a", "b").alias("members"),
                     F.col("ca").alias("_o1"), F.col("cb").alias("_o2"), F.lit(1).alias("_l")))
    stations = levels.select(F.concat(F.lit("station"), F.col("series"), F.lit("missing"))
                             .alias("scenario"), F.lit("station").alias("level"),
                             F.col("series").alias("members"), F.col("code").alias("_o1"),
                             F.lit(0).alias("_o2"), F.lit(2).alias("_l"))
    return (singles.unionByName(pairs).unionByName(stations)
            .orderBy("_l", "_o1", "_o2").select("scenario", "level", "members"))


def designs_from_grid(grid: DataFrame, n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """Designs applying to every network: scenario, level, member array, n, seed."""
    return grid.select("scenario", "level", F.split("members", ",").alias("members"),
                       F.lit(n).alias("n"), F.lit(seed).alias("seed"))


def _members(designs: DataFrame, keys: list[str]) -> DataFrame:
    return designs.select(*keys, "level", "n", "seed", F.size("members").alias("n_members"),
                          F.explode("members").alias("series"))


def _first_n(units: DataFrame, by: list[str], key: Column, n: Column,
             order: list[str], buckets: int = 64) -> DataFrame:
    """Exactly ``n`` smallest-key units per group, in two bounded passes.

    The first pass keeps the first ``n`` of each (group, bucket) with the
    bucket a hash of the unit, so no window partition holds a whole hot
    group; the union of per-bucket winners contains the overall winners, and
    the second pass ranks at most ``buckets * n`` rows per group.
    """
    ranked = units.withColumn("_key", key)
    bucket = F.pmod(F.hash("_key"), F.lit(buckets))
    w1 = Window.partitionBy(*by, bucket).orderBy("_key", *order)
    w2 = Window.partitionBy(*by).orderBy("_key", *order)
    first = ranked.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    return (first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= n)
            .drop("_r", "_key"))


def hidden_units(designs: DataFrame, complete: DataFrame, complete_station: DataFrame,
                 design_keys: list[str], per_network: bool = False) -> DataFrame:
    """Chosen units (design, network, station or null, day) of every design.

    ``per_network`` designs carry a ``network`` column and apply to that
    network only; otherwise a design applies to every network.
    """
    members = _members(designs, design_keys + (["network"] if per_network else []))
    join_keys = ["network", "series"] if per_network else ["series"]
    net_members = members.where(F.col("level").isin("single", "pair"))
    net = (complete.select("network", "series", "day").join(net_members, join_keys)
           .groupBy(*design_keys, "network", "day", "n", "seed")
           .agg(F.count("*").alias("_hit"), F.max("n_members").alias("_need"))
           .where(F.col("_hit") == F.col("_need"))
           .select(*design_keys, "network", F.lit(None).cast("string").alias("station"), "day",
                   "n", "seed"))
    st_members = members.where(F.col("level") == "station")
    st = (complete_station.select("network", "station", "series", "day")
          .join(st_members, join_keys)
          .select(*design_keys, "network", "station", "day", "n", "seed"))
    units = net.unionByName(st)
    # Network-level units have no station, so their key has no station part.
    key = F.when(F.col("station").isNull(),
                 sample_key(F.col("seed"), F.col("scenario"), F.col("day"))
                 ).otherwise(sample_key(F.col("seed"), F.col("scenario"), F.col("day"),
                                        F.col("station")))
    return _first_n(units, [*design_keys, "network"], key, F.col("n"), ["station", "day"])


def truth_rows(units: DataFrame, designs: DataFrame, complete: DataFrame,
               complete_station: DataFrame, design_keys: list[str],
               per_network: bool = False) -> DataFrame:
    """The hidden values: one row per hidden series-day or station-day."""
    members = _members(designs, design_keys + (["network"] if per_network else []))
    mkeys = design_keys + (["network"] if per_network else [])
    net_units = units.where(F.col("station").isNull()).drop("station", "n", "seed")
    net = (net_units.join(members.select(*mkeys, "series"), mkeys)
           .join(complete.select("network", "series", "day", "n_obs",
                                 F.col("mean_value").alias("truth")),
                 ["network", "series", "day"])
           .select(*design_keys, "network", "series", F.lit(None).cast("string").alias("station"),
                   "day", "n_obs", "truth"))
    st_units = units.where(F.col("station").isNotNull()).drop("n", "seed")
    st = (st_units.join(members.where(F.col("level") == "station").select(*mkeys, "series"), mkeys)
          .join(complete_station.select("network", "station", "series", "day", "n_obs",
                                        F.col("mean_value").alias("truth")),
                ["network", "station", "series", "day"])
          .select(*design_keys, "network", "series", "station", "day", "n_obs", "truth"))
    return net.unionByName(st)


def mask(rows: DataFrame, truth: DataFrame, design_keys: list[str]) -> DataFrame:
    """Training rows: ``rows`` (already tagged with the design keys) minus hidden keys.

    Network-level truth (no station) removes the series-day at every station;
    station-level truth removes only that station-day.
    """
    net = truth.where(F.col("station").isNull()).select(*design_keys, "network", "series", "day")
    st = truth.where(F.col("station").isNotNull()).select(*design_keys, "network", "station",
                                                          "series", "day")
    return (rows.join(net, [*design_keys, "network", "series", "day"], "left_anti")
            .join(st, [*design_keys, "network", "station", "series", "day"], "left_anti"))


def hidden_blocks(station_daily: DataFrame, designs: DataFrame, every: int = 10) -> DataFrame:
    """Days that each design hides: blocks of ``length`` days, the second of ``every`` ones, from the network's first day.

    ``designs`` has a row per ``scenario`` with its ``series`` and ``length``.
    The result has the keys of truth rows, without a station.
    """
    first = station_daily.groupBy("network").agg(F.min("day").alias("_first"))
    days = station_daily.select("network", "series", "day").distinct().join(first, "network")
    block = F.floor(F.datediff("day", "_first") / F.col("length"))
    return (days.join(F.broadcast(designs), "series").where(block % every == 1)
            .select("scenario", "network", "series", F.lit(None).cast("string").alias("station"), "day"))


def gap_lengths(daily: DataFrame, hidden: DataFrame) -> DataFrame:
    """``gap_days`` of each hidden day: the unbroken run of days around it without a mean that is left.

    Runs end at the network's first and last day. Windows hold a scenario's
    days of one series, a row per calendar day at most.
    """
    keys = ["scenario", "network", "series"]
    span = daily.groupBy("network").agg(F.date_sub(F.min("day"), 1).alias("_start"), F.date_add(F.max("day"), 1).alias("_end"))
    left = (daily.where(F.col("mean_value").isNotNull()).join(hidden.select(*keys).distinct(), ["network", "series"])
            .join(hidden.select(*keys, "day"), [*keys, "day"], "left_anti").select(*keys, "day", F.col("day").alias("_seen")))
    rows = left.unionByName(hidden.select(*keys, "day", F.lit(None).cast("date").alias("_seen")))
    by_day = Window.partitionBy(*keys).orderBy("day")
    before = F.last("_seen", ignorenulls=True).over(by_day)
    after = F.first("_seen", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return (rows.withColumns({"_before": before, "_after": after}).where(F.col("_seen").isNull()).join(span, "network")
            .select(*keys, "day", (F.datediff(F.coalesce("_after", "_end"), F.coalesce("_before", "_start")) - 1).alias("gap_days")))


def training_copies(rows: DataFrame, truth: DataFrame, designs: Column, design_keys: list[str]) -> DataFrame:
    """One copy of each row per design that does not hide it, tagged with the ``design_keys``.

    ``designs`` is an array of structs of these keys. What hides a row is looked
    up before it is copied, so joins see every row once, however many designs there are.
    """
    hidden_by = F.collect_set(F.struct(*design_keys))
    days, station_days = ["network", "series", "day"], ["network", "station", "series", "day"]
    at = F.col("station")
    found = (rows.withColumn("_designs", designs)
             .join(truth.where(at.isNull()).groupBy(*days).agg(hidden_by.alias("_days")), days, "left")
             .join(truth.where(at.isNotNull()).groupBy(*station_days).agg(hidden_by.alias("_station_days")), station_days, "left"))

    def kept(design: Column) -> Column:
        return ~(F.coalesce(F.array_contains("_days", design), F.lit(False))
                 | F.coalesce(F.array_contains("_station_days", design), F.lit(False)))

    left = F.when(F.col("_days").isNull() & F.col("_station_days").isNull(), F.col("_designs")).otherwise(
        F.filter("_designs", kept))
    return found.select(*rows.columns, F.inline(left))


def tag_with_scenarios(clean: DataFrame, scenarios: list[str]) -> DataFrame:
    """One copy of each clean row per scenario (the training store keeps a copy each)."""
    return clean.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))


def scenario_array(scenarios: list[str]) -> Column:
    """The named scenarios as the ``designs`` of ``training_copies``."""
    return F.array(*[F.struct(F.lit(s).alias("scenario")) for s in scenarios])


def training_columns(df: DataFrame) -> DataFrame:
    return df.select("scenario", "network", "station", "series", "ts", "value")


def latest_requests(requests: DataFrame) -> DataFrame:
    """Per network and scenario, the latest request (ties: larger request_id)."""
    return (requests.groupBy("network", "scenario")
            .agg(F.max_by(F.struct(*[c for c in requests.columns if c not in ("network", "scenario")]),
                          F.struct("requested_at", "request_id")).alias("r"))
            .select("network", "scenario", "r.*"))


def validate_requests(latest: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``members`` as an array and a ``reason`` (null when the request is valid).

    Members are checked with an equi-join against the series table, one row
    per requested member.
    """
    members = F.transform(F.split("members", ","), lambda m: F.lower(F.trim(m)))
    with_members = latest.withColumn("members", members)
    known = levels.select(F.col("series").alias("_member"), F.lit(True).alias("_known"))
    checks = (with_members.select("request_id", F.explode("members").alias("_member"))
              .join(F.broadcast(known), "_member", "left")
              .groupBy("request_id")
              .agg(F.min(F.coalesce(F.col("_known"), F.lit(False))).alias("_all_known")))
    expected = F.when(F.col("level") == "pair", 2).otherwise(1)
    reason = (F.when(~F.col("_all_known"), F.lit("unknown_series"))
              .when(~F.col("level").isin("single", "pair", "station"), F.lit("unknown_level"))
              .when(F.size("members") != expected, F.lit("wrong_member_count"))
              .when(F.col("n_days") <= 0, F.lit("no_days_requested")))
    return (with_members.join(checks, "request_id", "left")
            .withColumn("reason", reason).drop("_all_known"))
