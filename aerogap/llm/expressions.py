"""Column expressions shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column | str) -> Column:
    """The words of a text: runs of characters other than blanks and line ends."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def finite(vector: Column | str, below: float = float("inf")) -> Column:
    """Whether all components are numbers of an absolute value under ``below``; null for a null vector."""
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < below))
