"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import lookup_join
from tallyframe.sources.folders import stored


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root: the smallest reachable node.

    ``pairs_df`` is a two-column edge list. Large-star and small-star steps (Kiveris et al., 2014) reconnect nodes to
    smaller ones without adding edges, converging to a star forest in a logarithmic number of rounds. Adjacency lists
    are never collected: each node's minimum neighbour is aggregated and joined back, salting high-degree nodes.
    """
    src, dst = map(F.col, pairs_df.columns)
    edges_df = pairs_df.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
    )
    edges_df = stored(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df.withColumnRenamed("to", "component")


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge ``src`` with ``dst`` by vectorized union-find and return the updated ``roots`` (each set's minimum)."""
    while True:
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return roots
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_df = edges_df.groupBy(F.col("node").alias("hub")).agg(
        F.min("to").alias("smallest")
    )
    joined_df = lookup_join(
        edges_df.withColumnRenamed("to", "hub"), min_df, ["hub"], "left"
    )
    return stored(
        joined_df.select("node", F.coalesce("smallest", "hub").alias("to")).distinct(),
        "links",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_df = edges_df.groupBy("node").agg(F.min("to").alias("smallest"))
    src = F.when(F.col("to") == F.col("smallest"), F.col("node")).otherwise(F.col("to"))
    new_edges_df = lookup_join(edges_df, min_df, ["node"]).select(
        src.alias("node"), F.col("smallest").alias("to")
    )
    return stored(new_edges_df.distinct(), "links")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("to", "node")).alias("hangs", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return degrees_df.filter("hangs = 1 AND links > 1").count() == 0
