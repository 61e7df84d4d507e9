"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest member reachable from every linked id.

    ``links`` has columns ``a`` and ``b`` of one orderable type; null ends and self-links are
    ignored, repeated links count once, and an empty table gives no rows.
    Returns ``id, component_id`` for each id that has a link to another.

    Each round replaces a node's links by links to its smallest neighbour: first
    those to larger neighbours, then those to smaller ones.  Rounds grow with the
    logarithm of the longest chain, the table never grows, and every round is a
    join with one row per node, so a node with very many links is split like any
    skewed join key.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = scratch.save(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        small = small.union(low.select("u", F.col("m").alias("v"))).distinct()
        new = scratch.save(small, "links")
        state = new.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        scratch.drop(edges)
        edges = new
        if state == before:
            break
        before = state
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return stars.union(roots)
