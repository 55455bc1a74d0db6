"""User segmentation: k-means on log-transformed view, add-to-cart and order counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, lit, log1p, struct

from tillwater.concurrency import side_by_side
from tillwater.functions.events import funnel_count_aggs
from tillwater.sources import archive
from tillwater.storage.lake import Lake, Table
from tillwater.storage.scratch import cached, materialize

# k-means can converge to a poor local optimum, so run it once per seed and keep the best fit.
SEEDS = (1, 2, 3)
_COUNT_COLUMNS = ("views", "carts", "orders")
_CENTRE_SCHEMA = "segment int, centre array<double>"


def train_segments(
    users: DataFrame, centres_table: Table, num_segments: int = 5
) -> None:
    """Cluster the users and save the cluster centres, numbered from least to most active.

    Users with identical counts are aggregated into one weighted point, so each k-means iteration
    scans far fewer rows. With at most `num_segments` points, each point becomes a centre.
    """
    point = array([log1p(name) for name in _COUNT_COLUMNS]).alias("point")
    points = materialize(users.groupBy(*_COUNT_COLUMNS).count().select(point, "count"))
    centres = [row.point for row in points.take(num_segments + 1)]
    if len(centres) > num_segments:
        centres = _fit_best_centres(points, num_segments)
    centre_rows = list(enumerate(sorted(centres, key=sum)))
    centres_table.replace(
        users.sparkSession.createDataFrame(centre_rows, _CENTRE_SCHEMA)
    )


def _fit_best_centres(points: DataFrame, num_segments: int) -> list[list[float]]:
    with cached(
        points.select(array_to_vector("point").alias("features"), "count")
    ) as weighted_points:

        def fit(seed: int) -> KMeansModel:
            k_means = KMeans(
                k=num_segments, weightCol="count", maxIter=60, tol=0.002, seed=seed
            )
            return k_means.fit(weighted_points)

        models = side_by_side(points.sparkSession, fit, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def assign_segments(users: DataFrame, centres_table: Table) -> DataFrame:
    """Assign each user the `segment` of the nearest saved cluster centre."""
    distances = [
        struct(
            sum(
                (log1p(name) - coord) ** 2
                for name, coord in zip(_COUNT_COLUMNS, centre, strict=True)
            ),
            lit(segment).alias("segment"),
        )
        for segment, centre in centres_table.read().collect()
    ]
    nearest_segment = array_min(array(distances))["segment"] if distances else lit(0)
    return users.withColumn("segment", nearest_segment)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the users in archived Silver data into five behavioural segments."""
    silver = archive.silver_history(spark, data_dir)
    users = materialize(silver.groupBy("user_id").agg(*funnel_count_aggs()))
    centres_table = Lake.scratch(spark).table("models", "segment_centres")
    train_segments(users, centres_table)
    return assign_segments(users, centres_table)
