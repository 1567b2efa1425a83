"""k-means over numeric vectors, with each point's distance to its centre.

Training is ``pyspark.ml``'s k-means (Euclidean, k-means|| seeding, Lloyd
rounds until no centre moves more than ``tol``).  Centres are ``k`` vectors, a
bounded model, so they travel to the tasks as a broadcast k-row table and the
distance is a built-in array expression.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vec_col: str, dim: int) -> DataFrame:
    """Rows whose vector is present and complete: ``dim`` values, none null or NaN."""
    complete = (F.size(vec_col) == dim) & F.forall(
        vec_col, lambda x: x.isNotNull() & ~F.isnan(x))
    return df.where(F.col(vec_col).isNotNull() & complete)


def kmeans_assign(df: DataFrame, id_col: str, vec_col: str, k: int, max_iter: int = 20,
                  tol: float = 1e-4, seed: int = 10) -> tuple[DataFrame, DataFrame]:
    """Cluster array-valued vectors.

    Returns ``(assignments, centres)``: ``(id, cluster, distance)`` per point and
    ``(cluster, centre)`` per cluster.  Without points there are no clusters.
    """
    spark = df.sparkSession
    if df.isEmpty():
        points = df.select(id_col, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
        return points, spark.createDataFrame([], "cluster int, centre array<double>")
    vectors = df.select(id_col, vec_col, array_to_vector(vec_col).alias("_v"))
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="_v",
                   predictionCol="cluster").fit(vectors)
    centres = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>")
    assigned = model.transform(vectors).select(id_col, vec_col, F.col("cluster").cast("int"))
    sq = F.aggregate(
        F.zip_with(vec_col, "centre", lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)),
        F.lit(0.0), lambda acc, v: acc + v)
    out = assigned.join(F.broadcast(centres), "cluster").select(
        id_col, "cluster", F.sqrt(sq).alias("distance"))
    return out, centres
