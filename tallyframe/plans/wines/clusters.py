"""Wine clustering and silhouette scores, using squared Euclidean distance on unscaled features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numeric import all_finite
from tallyframe.ml.silhouette import with_silhouette
from tallyframe.ml.training import repartition_deterministically
from tallyframe.operators.caching import cached
from tallyframe.sources.folders import checkpoint

FEATURE_COLUMNS = (
    "alcohol",
    "acidity",
    "ash",
    "alkalinity",
    "magnesium",
    "phenols",
    "flavonoids",
    "sulphates",
    "tannins",
    "colour",
    "hue",
    "sugar",
    "proline",
)


def assign_kmeans_clusters(
    wines: DataFrame, k: int = 3, seed: int = 1, max_iterations: int = 20
) -> DataFrame:
    """Return the k-means cluster of each wine whose features are all finite, with the overall mean silhouette."""
    valid_df = wines.filter(all_finite(FEATURE_COLUMNS)).select(
        "sample_id", *FEATURE_COLUMNS
    )
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iterations, predictionCol="cluster_id")
    with cached(
        assembler.transform(
            repartition_deterministically(valid_df, "sample_id")
        ).select("features")
    ) as vectors:
        model = kmeans.fit(vectors)
    clustered_df = checkpoint(
        model.transform(assembler.transform(valid_df)).drop("features")
    )
    silhouette = (
        with_silhouette(clustered_df, "cluster_id", FEATURE_COLUMNS)
        .agg(F.avg("score"))
        .scalar()
    )
    return clustered_df.select(
        "sample_id", "cluster_id", silhouette.alias("silhouette")
    )


def segment_silhouettes(wines: DataFrame) -> DataFrame:
    """Return the wine count and mean silhouette per customer segment, with the overall mean silhouette."""
    valid_df = wines.filter(
        F.col("customer_segment").isNotNull() & all_finite(FEATURE_COLUMNS)
    )
    segment_stats = checkpoint(
        with_silhouette(valid_df, "customer_segment", FEATURE_COLUMNS)
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("wine_count"), F.avg("score").alias("segment_silhouette")
        )
    )
    overall_silhouette = F.sum(
        F.col("segment_silhouette") * F.col("wine_count")
    ) / F.sum("wine_count")
    return segment_stats.withColumn(
        "silhouette", segment_stats.agg(overall_silhouette).scalar()
    )
