import numpy as np
import pytest

from tallyframe.plans.wines import clusters, queries
from tallyframe.sources.tables import read_table


def test_kmeans_finds_compact_clusters_and_silhouette_matches_pairwise_reference(
    spark, data_dir
):
    wines_pdf = (
        read_table(spark, data_dir, "wines")
        .toPandas()
        .set_index("sample_id")[list(clusters.FEATURE_COLUMNS)]
        .dropna()
    )
    result_pdf = queries.wine_kmeans(spark, data_dir).toPandas()
    assert sorted(result_pdf.sample_id) == sorted(wines_pdf.index) and set(
        result_pdf.cluster_id
    ) == {0, 1, 2}

    points = wines_pdf.loc[result_pdf.sample_id].to_numpy()
    labels = result_pdf.cluster_id.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    centroid_sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (centroid_sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        centroid_sq_distances.min(axis=1).sum()
        < 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )

    silhouette_scores = []
    for point, label in zip(points, labels):
        sq_distance_sums = np.bincount(labels, ((points - point) ** 2).sum(axis=1))
        mean_sq_distances = sq_distance_sums / (
            np.bincount(labels) - (np.arange(3) == label)
        )
        a = mean_sq_distances[label]
        b = np.delete(mean_sq_distances, label).min()
        silhouette_scores.append((b - a) / max(a, b))
    assert result_pdf.silhouette.unique() == pytest.approx([np.mean(silhouette_scores)])
