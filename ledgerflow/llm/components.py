"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import land


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Assign every linked node to the smallest node that it can reach.

    ``links`` holds ``u`` and ``v`` (longs, any direction, repeats allowed).
    Returns ``node`` and ``root`` for each node but the roots. Each round ties
    a node's neighbours to its smallest one, which halves paths, so a few
    rounds do; every round's edges are written once. No node's neighbours are
    ever gathered in one row.
    """
    edges = land(links.where("u != v").selectExpr("greatest(u, v) AS u", "least(u, v) AS v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        larger = both.join(_smallest(both), "u").where("v > u").selectExpr("v AS u", "least(u, m) AS v").distinct()
        tied = larger.join(_smallest(larger), "u")
        edges = land(tied.selectExpr("u", "m AS v").unionByName(tied.where("v != m").selectExpr("v AS u", "m AS v")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.selectExpr("u AS node", "v AS root")
        state = now
