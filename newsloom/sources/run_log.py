"""The training run log, with one row of metrics per fitted classifier."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans.sizing import create_local_frame
from newsloom.sources.tables import write_table

LOGGED_METRICS = (
    "cv_accuracy_mean",
    "cv_accuracy_std",
    "cv_precision_mean",
    "cv_precision_std",
    "train_accuracy",
    "train_precision_weighted",
)


def append_metrics(
    spark: SparkSession, path: str, model_name: str, metrics: Mapping[str, float]
) -> DataFrame:
    """Append a row to the log, creating the log if needed, and return the full log. Missing metrics are null."""
    schema = ", ".join(["model string", *[f"{name} double" for name in LOGGED_METRICS]])
    row = (model_name, *[metrics.get(name) for name in LOGGED_METRICS])
    return write_table(create_local_frame(spark, [row], schema), path, append=True)
