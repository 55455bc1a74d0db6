"""Purchase propensity: the probability that a user orders in the next two weeks."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, least, lit, log1p, some, when

from tillwater.functions.events import is_cart, is_order, is_view
from tillwater.functions.time import DAY, to_micros, micros_between, utc_date
from tillwater.models.holdout import CUTOFF, HORIZON, is_event_before
from tillwater.sources import archive
from tillwater.storage.scratch import materialize, scratch_folder

# Unlike all-time counts, fixed lookback windows are comparable between training and scoring.
FEATURE_WINDOW_DAYS = (7, 21, 56)
DEFAULT_SCORE = 0.5


def build_user_examples(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Build point-in-time `features` and the future `ordered` label for users seen before `as_of`."""
    is_before_as_of = is_event_before(as_of)
    daily_activity = (
        silver.where(is_event_before(as_of + HORIZON))
        .groupBy("user_id", utc_date("event_ts"), is_before_as_of.alias("is_past"))
        .agg(
            (micros_between(F.max("event_ts"), lit(as_of)) / to_micros(DAY)).alias(
                "age"
            ),
            count_if(is_view()).alias("views"),
            count_if(is_cart()).alias("carts"),
            count_if(is_order()).alias("orders"),
        )
    )
    is_past = col("is_past")
    age = col("age")
    has_order = col("orders") > 0
    metrics = [col("views"), col("carts"), col("orders"), lit(1), has_order.cast("int")]
    window_totals = [
        F.sum(when(is_past & (age <= window_days), metric).otherwise(0))
        for window_days in FEATURE_WINDOW_DAYS
        for metric in metrics
    ]
    ages = [
        F.min(when(is_past, age)),
        F.min(when(is_past & has_order, age)),
        F.max(age),
    ]
    features = [
        *window_totals,
        *[least(value, lit(max(FEATURE_WINDOW_DAYS))) for value in ages],
    ]
    users = daily_activity.groupBy("user_id").agg(
        some(is_past).alias("is_known"),
        array([log1p(feature) for feature in features]).alias("features"),
        some(~is_past & has_order).alias("ordered"),
    )
    return users.where("is_known").select(
        "user_id", array_to_vector("features").alias("features"), "ordered"
    )


def train_propensity(silver: DataFrame, cutoff: datetime, model_path: str) -> bool:
    """Fit on labels from the last horizon before the cutoff and save the model to a new path.

    Returns False without saving if no user has events before that horizon.
    """
    examples = materialize(build_user_examples(silver, cutoff - HORIZON))
    if examples.isEmpty():
        return False
    labelled = examples.withColumn("label", col("ordered").cast("double"))
    LogisticRegression(regParam=0.01, maxIter=25).fit(labelled).save(model_path)
    return True


def score_propensity(silver: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Return the saved model's `score` per user as of the cutoff, with the `ordered` label."""
    scored = LogisticRegressionModel.load(model_path).transform(
        build_user_examples(silver, cutoff)
    )
    # Round for reproducibility: the low bits depend on the order of gradient aggregation.
    score = F.round(vector_to_array("probability")[1], 6)
    return scored.select("user_id", score.alias("score"), "ordered")


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users in archived Silver data, with labels from the two-week holdout."""
    silver = archive.silver_history(spark, data_dir)
    model_path = f"{scratch_folder(spark, 'models')}/propensity"
    if train_propensity(silver, CUTOFF, model_path):
        return score_propensity(silver, CUTOFF, model_path)
    users = build_user_examples(silver, CUTOFF)
    return users.select("user_id", lit(DEFAULT_SCORE).alias("score"), "ordered")
