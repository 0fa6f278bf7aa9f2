"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogap.llm.storage import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each directed link ``u, v`` with the least node among ``u`` and all its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for edges ``u, v``.

    Every round first links each node's larger neighbours, then its smaller
    ones, to the least of them, until each component is a star. A round keeps
    at most as many edges as it had, and a node with many neighbours is only
    met in sums that combine before the shuffle and in joins.
    """
    now = stored(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct(), "components")
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _with_least(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        after = stored(small.filter("u <> v").distinct(), "components")
        if not after.join(after.select(F.col("v").alias("u")), "u", "left_semi").head(1) and \
                not after.groupBy("u").count().filter("count > 1").head(1):
            return after.select(F.col("u").alias("node"), F.col("v").alias("root"))
        now = after
