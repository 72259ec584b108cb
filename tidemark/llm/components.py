"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node that ``edges`` (``src``, ``dst``) names.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller ones, to the
    smallest node it sees. Edges never grow in number, minima are aggregated before they are shuffled, and the
    number of rounds grows with the logarithm of the longest chain. Each round is written to the shared checkpoint folder, so
    a lost executor costs one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("src <> dst").selectExpr("greatest(src, dst) as high", "least(src, dst) as low").distinct().checkpoint()
    before = None
    while True:
        ends = links.selectExpr("high as node", "low as other").union(links.selectExpr("low", "high"))
        least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        far = (ends.where("other > node").join(least, "node").selectExpr("other as high", "root as low"))
        # Smaller neighbours: every node points its lower ends, and itself, to the smallest of them.
        near = far.groupBy("high").agg(F.min("low").alias("root"))
        links = (far.join(near, "high").selectExpr("low as high", "root as low").where("high <> low")
                 .union(near.select("high", F.col("root").alias("low"))).distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.selectExpr("high as node", "low as root")
    return roots.union(links.selectExpr("low as node", "low as root").distinct())
