"""Calendar features of the daily model, as native column expressions.

Harmonic phase counts days from 1970-01-01 (not from the study start) over a
365.25-day year; ``cos12``/``sin12`` are the annual and ``cos6``/``sin6`` the
half-year terms. Weekdays run Monday = 1 to Sunday = 7. The linear trend is
centred on the middle day of the study period, rounded half to even.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STUDY_START = "2017-01-01"
STUDY_END = "2022-12-31"
YEAR_DAYS = 365.25
# Divisor of the centred day index in the trend term of the daily model.
TREND_SCALE = 2091.5
HARMONICS = ["cos12", "cos6", "sin12", "sin6"]
# Weekday codes (Monday = 1) with their own effect; Wednesday (3) is the base.
WEEKDAY_CONTRASTS = [1, 2, 4, 5, 6, 7]


def n_days(start: str = STUDY_START, end: str = STUDY_END) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1


def trend_centre(days: int) -> int:
    """Half the day count rounded half to even (2191 days give 1096, 365 give 182)."""
    return round(days / 2)


def day_index(day: Column, start: str = STUDY_START) -> Column:
    """Day number with ``start`` as 1."""
    return (F.datediff(day, F.lit(start).cast("date")) + 1).cast("int")


def weekday(day: Column) -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(day) + 1).cast("int")


def harmonic_angle(day: Column, period: float = YEAR_DAYS) -> Column:
    return F.lit(2.0 * math.pi) * F.unix_date(day).cast("double") / F.lit(period)


def harmonics(day: Column, period: float = YEAR_DAYS) -> dict[str, Column]:
    """The four seasonal regressors in model order: cos a, cos 2a, sin a, sin 2a."""
    a = harmonic_angle(day, period)
    return {"cos12": F.cos(a), "cos6": F.cos(2 * a), "sin12": F.sin(a), "sin6": F.sin(2 * a)}


def trend(index: Column, start: str = STUDY_START, end: str = STUDY_END,
          scale: float = TREND_SCALE) -> Column:
    centre = trend_centre(n_days(start, end))
    return (index - F.lit(centre)).cast("double") / F.lit(scale)


def with_calendar(df: DataFrame, day_col: str = "day", start: str = STUDY_START,
                  end: str = STUDY_END) -> DataFrame:
    """Add day_index, dow, the four harmonics and trend."""
    day = F.col(day_col)
    index = day_index(day, start)
    cols = {"day_index": index, "dow": weekday(day), **harmonics(day),
            "trend": trend(index, start, end)}
    return df.withColumns(cols)


def day_range(spark: SparkSession, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))


def calendar_spine(keys: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Every day of ``start..end`` for every row of ``keys`` (for example network and series)."""
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return keys.select("*", days.alias("day"))
