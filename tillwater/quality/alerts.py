"""Alert when a quality rule's failure rate rises above its baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, unix_date

from tillwater.functions.numbers import ratio
from tillwater.functions.time import utc_date
from tillwater.quality.validation import rule_metrics
from tillwater.sources import archive


def rule_alerts(
    history: DataFrame,
    baseline_days: int = 7,
    min_z_score: float = 3,
    min_factor: float = 1.5,
) -> DataFrame:
    """Compare each rule's daily failure rate with its rate over the preceding `baseline_days`.

    `history` has `passed` and `failed` per `ingest_date` and `rule`. An `alert` requires an
    increase that is statistically significant (two-proportion z-test) and by at least `min_factor`.
    The z-test suppresses false alerts on low-volume days, and the factor on high-volume days.
    """
    window = (
        Window.partitionBy("rule")
        .orderBy(unix_date("ingest_date"))
        .rangeBetween(-baseline_days, -1)
    )
    failed = col("failed")
    total = col("passed") + col("failed")
    baseline_failed, baseline_total = (
        F.sum(count).over(window) for count in (failed, total)
    )
    fail_rate = ratio(failed, total)
    baseline_rate = ratio(baseline_failed, baseline_total)
    pooled_rate = ratio(failed + baseline_failed, total + baseline_total)
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / total + 1 / baseline_total))
    z_score = ratio(fail_rate - baseline_rate, std_error)
    is_alert = (z_score >= min_z_score) & (fail_rate >= baseline_rate * min_factor)
    return history.select(
        "ingest_date",
        "rule",
        total.alias("judged"),
        failed,
        fail_rate.alias("fail_rate"),
        baseline_rate.alias("baseline_rate"),
        z_score.alias("z_score"),
        is_alert.eqNullSafe(True).alias("alert"),
    )


def quality_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rate alerts per ingest date and rule for archived Bronze."""
    bronze = archive.bronze_events(spark, data_dir)
    return rule_alerts(rule_metrics(bronze, ingest_date=utc_date("ingested_at")))
