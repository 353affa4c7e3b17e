"""Connected components of a link table by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advancescore.session import staged


def _with_least(pairs: DataFrame) -> DataFrame:
    """(u, v, least): each pair with the least among ``u`` and all its partners."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return pairs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node and the least node that it is connected with.

    ``links`` has two columns of one orderable type.  Each round hangs the
    larger neighbours of every node on its least neighbour, then the smaller
    ones, until every component is a star; the number of rounds grows with the
    logarithm of the longest chain.  Rounds are kept in the shared checkpoint
    folder, and no node's neighbours are ever gathered into one row.
    """
    a, b = links.columns
    star = staged(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").selectExpr("v AS u", "least AS v").distinct()
        smaller = _with_least(larger)
        hung = smaller.selectExpr("v AS u", "least AS v").unionByName(smaller.selectExpr("u", "least AS v"))
        star = staged(hung.where("u != v").distinct())
        now = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return star.selectExpr("u AS node", "v AS component").unionByName(star.selectExpr("v AS node", "v AS component").distinct())
        before = now
