"""Reproducible, engine-independent sampling keys.

A candidate's rank is the lower-case hex MD5 of ``seed|scenario|[station|]ISO day``.
The key depends only on the candidate itself, so a sample does not change with
partitioning, row order or which other scenarios run in the same job, and any
engine with MD5 reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_key(seed: Column, scenario: Column, day: Column, station: Column | None = None) -> Column:
    parts = [seed.cast("string"), scenario]
    if station is not None:
        parts.append(station)
    parts.append(day.cast("string"))
    return F.md5(F.concat_ws("|", *parts))
