"""How much network daily means still change after they are published.

Every delivery of a station-hour counts from its arrival until the next one
replaces it. One window over the deliveries of a station-day finds both
moments, so the means as they stood after any number of waits come from one
pass over the feed, not from one cleaning pass per wait.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogap.sources.readings import normalize

WAITS = [0, 1, 2, 7, 30, 60]
TOLERANCE = 1e-6
DAY_MICROS = 86_400_000_000


def deliveries(raw: DataFrame) -> DataFrame:
    """Readable deliveries with ``arrived`` and ``replaced`` in microseconds (null: never replaced)."""
    hours = (Window.partitionBy("network", "station", "series", "day")
             .orderBy("ts", "loaded_at", "reading_id"))
    return (normalize(raw).where(F.col("reason").isNull())
            .withColumns({"_next_ts": F.lead("ts").over(hours), "_next_at": F.lead("loaded_at").over(hours)})
            .select("network", "station", "series", "day", "value", F.unix_micros("loaded_at").alias("arrived"),
                    F.when(F.col("_next_ts") == F.col("ts"), F.unix_micros("_next_at")).alias("replaced")))


def _standing(wait: int) -> Column:
    """Whether a delivery counts ``wait`` days after the end of its day (in UTC)."""
    moment = (F.unix_date("day") + F.lit(1 + wait)).cast("long") * F.lit(DAY_MICROS)
    return (F.col("arrived") <= moment) & (F.col("replaced").isNull() | (F.col("replaced") > moment))


def publication_delay(raw: DataFrame, waits: list[int] | None = None) -> DataFrame:
    """Per network, series and wait: days unpublished and changed, mean and largest change.

    Differences up to 0.000001 are rounding and count as none.
    """
    waits = waits if waits is not None else WAITS
    standing = {"final": F.col("replaced").isNull(), **{f"w{w}": _standing(w) for w in waits}}
    by_station = deliveries(raw).groupBy("network", "station", "series", "day").agg(
        *[F.sum(F.when(counts, F.col("value"))).alias(f"{name}_sum") for name, counts in standing.items()],
        *[F.count(F.when(counts, F.col("value"))).alias(f"{name}_n") for name, counts in standing.items()])
    means = by_station.groupBy("network", "series", "day").agg(
        *[F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in standing])
    published = F.inline(F.array(*[F.struct(F.lit(w).alias("wait"), F.col(f"w{w}").alias("published"))
                                   for w in waits]))
    difference = F.abs(F.col("published") - F.col("final"))
    same = (F.col("published") == F.col("final")) | (difference <= TOLERANCE)
    return (means.where(F.col("final").isNotNull()).select("network", "series", "final", published)
            .withColumn("_change", F.when(same, 0.0).otherwise(difference))
            .groupBy("network", "series", "wait")
            .agg(F.count("*").alias("n_days"), F.count_if(F.col("published").isNull()).alias("n_unpublished"),
                 F.count_if(F.col("_change") > 0).alias("n_changed"), F.avg("_change").alias("mean_change"),
                 F.max("_change").alias("max_change")))
