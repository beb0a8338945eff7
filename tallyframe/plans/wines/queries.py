"""Wine queries that run on the ``wines`` table of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.wines import clusters
from tallyframe.sources.tables import read_table


def wine_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wine to one of three k-means clusters and report the overall silhouette score."""
    return clusters.assign_kmeans_clusters(read_table(spark, data_dir, "wines"))


def wine_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouette scores that measure how well the customer segments separate the wines."""
    return clusters.segment_silhouettes(read_table(spark, data_dir, "wines"))
