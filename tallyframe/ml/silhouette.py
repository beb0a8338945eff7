"""Exact silhouette scores for squared Euclidean distance, without computing pairwise distances.

A point's mean squared distance to the members of a cluster equals its squared distance to the centroid plus
the cluster's variance, so only one summary row per cluster is needed.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyframe.functions.cells import quoted
from tallyframe.sources.folders import checkpoint

# Centroids are inlined in the query plan as literals, which is many times faster than iterating over an
# array. This limit bounds the size of the generated code.
CLUSTERS_PER_PASS = 32


def with_silhouette(
    df: DataFrame,
    cluster_col: str,
    feature_cols: Sequence[str],
    clusters_per_pass: int = CLUSTERS_PER_PASS,
) -> DataFrame:
    """Add each point's silhouette ``score``: 0 in a singleton cluster, and null if there is only one cluster.

    The cluster and feature columns must not contain nulls. Runs one pass per ``clusters_per_pass`` clusters.
    """
    distances_df = df.withColumns(
        dict.fromkeys(["_own", "_other"], F.lit(None).cast("double"))
    )
    summaries = _summarize_clusters(df, cluster_col, feature_cols).toLocalIterator()
    for i, batch in enumerate(batched(summaries, clusters_per_pass)):
        distances_df = _update_mean_distances(
            checkpoint(distances_df) if i else distances_df,
            batch,
            cluster_col,
            feature_cols,
        )

    intra, inter = F.col("_own"), F.col("_other")
    score = F.when(
        inter.isNotNull(),
        F.zeroifnull(F.try_divide(inter - intra, F.greatest(intra, inter))),
    )
    return distances_df.withColumn("score", score).drop("_own", "_other")


def _summarize_clusters(
    df: DataFrame, cluster_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    # Use a constant feature's exact value: rounding error in its mean would give identical points a nonzero distance.
    centroid = (
        F.expr(f"IF(min({x}) < max({x}), avg({x}), min({x}))")
        for x in map(quoted, feature_cols)
    )
    variance = " + ".join(
        f"IF(min({x}) < max({x}), var_pop({x}), 0)" for x in map(quoted, feature_cols)
    )
    return df.groupBy(F.col(cluster_col).alias("cluster")).agg(
        F.count("*").alias("members"),
        F.array(*centroid).alias("centre"),
        F.expr(variance).alias("variance"),
    )


def _update_mean_distances(
    df: DataFrame,
    summaries: Sequence[Row],
    cluster_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Update each point's mean intra-cluster distance and its mean distance to the nearest other cluster."""
    distances = {
        f"_distance_{i}": _mean_squared_distance(summary, feature_cols)
        for i, summary in enumerate(summaries)
    }
    intra, inter = [], []
    for name, summary in zip(distances, summaries):
        is_member = F.col(cluster_col) == summary.cluster
        inter.append(F.when(~is_member, F.col(name)))
        if summary.members > 1:
            intra.append(
                F.when(
                    is_member, F.col(name) * (summary.members / (summary.members - 1))
                )
            )
    updates = {"_own": F.coalesce("_own", *intra), "_other": F.least("_other", *inter)}
    return df.withColumns(distances).withColumns(updates).drop(*distances)


def _mean_squared_distance(summary: Row, feature_cols: Sequence[str]) -> Column:
    diffs = (
        f"({quoted(name)} - DOUBLE('{mean}'))"
        for name, mean in zip(feature_cols, summary.centre)
    )
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs)) + summary.variance
