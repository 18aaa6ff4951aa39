"""K-means clustering initialised from labelled samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, expr, transform

from fourmill.functions.literals import double_array
from fourmill.functions.numeric import euclidean_distance
from fourmill.operators.vectors.classify import split_by_label
from fourmill.sources.scratch import checkpoint


def _mean_vector(width: int) -> Column:
    return expr(
        f"array({', '.join(f'avg(features[{i}])' for i in range(width))}) AS mean"
    )


def cluster_from_labels(
    samples_df: DataFrame, width: int, num_clusters: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Run k-means and return ``id, cluster_no, distance`` for each sample.

    Centroids are initialised to the mean vectors of the most frequent labels.
    """
    samples_df = checkpoint(samples_df.select("id", "features", "label"))
    label_means_df = (
        split_by_label(samples_df)[0]
        .groupBy("label")
        .agg(count("*").alias("n"), _mean_vector(width))
        .orderBy(desc("n"), "label")
    )
    centroids = [row.mean for row in label_means_df.take(num_clusters)]
    if not centroids:
        return samples_df.selectExpr("id", "0 AS cluster_no", "0D AS distance").where(
            "false"
        )
    distances = transform(
        "centres", lambda centroid: euclidean_distance("features", centroid)
    )

    def assign_clusters(centroids: list[list[float]]) -> DataFrame:
        return (
            samples_df.withColumn("centres", double_array(centroids))
            .withColumn("distances", distances)
            .selectExpr(
                "id",
                "features",
                "int(array_position(distances, array_min(distances))) AS cluster_no",
                "array_min(distances) AS distance",
            )
        )

    for _ in range(max_iterations):
        means = dict(
            assign_clusters(centroids)
            .groupBy("cluster_no")
            .agg(_mean_vector(width))
            .collect()
        )
        new_centroids = [
            means.get(i, centroid) for i, centroid in enumerate(centroids, start=1)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return assign_clusters(centroids).drop("features")
