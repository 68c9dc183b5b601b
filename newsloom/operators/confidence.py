"""Decode model scores and build summary tables for confidence charts.

A predictions DataFrame has `prediction` and `confidence` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.labels import N_CLASSES
from newsloom.functions.literals import literal, lookup
from newsloom.functions.scores import argmax, is_finite_vector, softmax
from newsloom.functions.shares import percentage
from newsloom.plans.quantiles import exact_quantiles
from newsloom.plans.ranking import top_rows
from newsloom.plans.sizing import collect_small, create_local_frame

ALL = "all"
THRESHOLDS = tuple(step / 20 for step in range(21))
PERCENTILES = (5, 25, 50, 75, 95)
WHISKER_IQR_MULTIPLIER = 1.5
# Values within this distance of a Tukey fence count as inliers, to allow for floating-point error.
FENCE_TOLERANCE = 1e-9


def decode_scores(
    outputs: DataFrame, column: str, *, logits: bool = False, n_classes: int = N_CLASSES
) -> DataFrame:
    """Add `probs`, `prediction` and `confidence`, keeping only rows with a finite score for every class."""
    scores = F.col(column)
    probs = softmax(scores) if logits else scores
    decoded = {
        "probs": probs,
        "prediction": argmax(scores),
        "confidence": F.array_max(probs),
    }
    return outputs.filter(is_finite_vector(scores, n_classes)).withColumns(decoded)


def confidence_stats_by_scope(predictions: DataFrame, scope: Column) -> DataFrame:
    """Compute the count, mean, exact median, sample stddev, min and max of confidence per `scope` and for "all"."""
    scoped = predictions.select(
        F.explode(F.array(scope.cast("string"), F.lit(ALL))).alias("scope"),
        "confidence",
    )
    stats = scoped.groupBy("scope").agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.stddev_samp("confidence").alias("std_confidence"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )
    return stats.join(
        exact_quantiles(scoped, ["scope"], "confidence", {"median_confidence": 0.5}),
        "scope",
    )


def confidence_summary(predictions: DataFrame) -> DataFrame:
    """Summarize confidence overall and per predicted class, with each class's percentage of the predictions."""
    return confidence_stats_by_scope(predictions, F.col("prediction")).select(
        "scope",
        "n",
        percentage(F.col("n"), F.max("n").over(Window.partitionBy())).alias("pct"),
        *[f"{stat}_confidence" for stat in ("mean", "median", "std", "min", "max")],
    )


def confidence_by_topic(
    predictions: DataFrame, topic_col: str = "prediction"
) -> DataFrame:
    """Compute the count, mean and sample stddev of confidence per topic, ranked by descending mean."""
    stats = (
        predictions.dropna(subset=[topic_col])
        .groupBy(topic_col)
        .agg(
            F.count("*").alias("n"),
            F.avg("confidence").alias("mean_confidence"),
            F.stddev_samp("confidence").alias("std_confidence"),
        )
    )
    return stats.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("mean_confidence"), topic_col)),
    )


def threshold_curve(
    predictions: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Count the predictions with confidence at or above each threshold."""
    confidence = F.col("confidence")
    counts = predictions.agg(
        F.array(
            *[F.count_if(confidence >= threshold) for threshold in thresholds]
        ).alias("reached"),
        F.count("*").alias("total"),
    )
    return counts.select(
        F.posexplode("reached").alias("step", "n_at_least"), "total"
    ).select(
        "step",
        F.get(literal(list(thresholds), "array<double>"), "step").alias("threshold"),
        "n_at_least",
        percentage(F.col("n_at_least"), F.col("total")).alias("pct"),
    )


def confidence_quartiles(predictions: DataFrame) -> DataFrame:
    """Compute box plot statistics of confidence per predicted `label`: quartiles, whiskers and outlier count."""
    quartiles = exact_quantiles(
        predictions,
        ["prediction"],
        "confidence",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
    )
    quartiles_by_class = {
        row.prediction: row.asDict() for row in collect_small(quartiles, "classes")
    }
    class_quartiles = lookup(
        "prediction",
        quartiles_by_class,
        "struct<q1: double, median: double, q3: double>",
    )
    confidence = F.col("confidence")
    q1 = F.col("box.q1")
    q3 = F.col("box.q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    is_inlier = confidence.between(q1 - fence_offset, q3 + fence_offset)
    return (
        predictions.withColumn("box", class_quartiles)
        .groupBy(F.col("prediction").alias("label"))
        .agg(
            F.count("*").alias("n"),
            *[F.max(f"box.{name}").alias(name) for name in ("q1", "median", "q3")],
            F.min(F.least(F.when(is_inlier, confidence), q1)).alias("whisker_low"),
            F.max(F.greatest(F.when(is_inlier, confidence), q3)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )


def approx_confidence_quantiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate confidence percentiles per predicted `label` in one pass, with relative rank error <= 1/`accuracy`."""
    quantiles = predictions.groupBy(F.col("prediction").alias("label")).agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            "confidence", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    by_percentile = F.map_from_arrays(
        literal(list(percentiles), "array<int>"), "values"
    )
    exploded = quantiles.select(
        "label", "n", F.explode(by_percentile).alias("percentile", "value")
    )
    return exploded.select("label", "percentile", "n", "value")


def confidence_histogram(
    frame: DataFrame, bins: int = 50, column: str = "confidence"
) -> DataFrame:
    """Compute a histogram with `bins` equal-width bins from min to max. The last bin includes its upper edge."""
    return histogram_with_bounds(
        frame, column, *frame.agg(F.min(column), F.max(column)).first(), bins
    )


def histogram_with_bounds(
    frame: DataFrame, column: str, low: float | None, high: float | None, bins: int
) -> DataFrame:
    """Like `confidence_histogram`, but with a precomputed min and max (None if the column has no non-null values)."""
    spark = frame.sparkSession
    values = frame.filter(F.col(column).isNotNull())
    schema = "bin int, bin_low double, bin_high double"
    if low is None:
        return create_local_frame(spark, [], f"{schema}, n bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + index * (high - low) / bins for index in range(bins + 1)]
    bin_index = F.floor((F.col(column) - low) / (high - low) * bins).cast("int")
    counts = values.groupBy(F.least(bin_index, F.lit(bins - 1)).alias("bin")).agg(
        F.count("*").alias("n")
    )
    all_bins = create_local_frame(
        spark,
        [(index, edges[index], edges[index + 1]) for index in range(bins)],
        schema,
    )
    return all_bins.join(counts, "bin", "left").fillna({"n": 0})


def confidence_bands(predictions: DataFrame) -> DataFrame:
    """Count predictions per confidence band: below 0.4, [0.4, 0.6), [0.6, 0.8] and above 0.8."""
    confidence = F.col("confidence")
    counts = predictions.agg(
        F.count("*").alias("total"),
        F.count_if(confidence < 0.4).alias("low"),
        F.count_if((confidence >= 0.4) & (confidence < 0.6)).alias("medium"),
        F.count_if(confidence.between(0.6, 0.8)).alias("high"),
        F.count_if(confidence > 0.8).alias("very_high"),
    )
    bands = counts.unpivot("total", None, "band", "n")
    return bands.select(
        "band", "n", percentage(F.col("n"), F.col("total")).alias("pct")
    )


def topic_band_crosstab(predictions: DataFrame) -> DataFrame:
    """Count predictions per `label` and confidence level. Unlike `confidence_bands`, all intervals are (low, high]."""
    levels = {
        "n_low": (0.0, 0.4),
        "n_medium": (0.4, 0.6),
        "n_high": (0.6, 0.8),
        "n_very_high": (0.8, 1.0),
    }

    def is_in_range(low: float, high: float) -> Column:
        return (F.col("confidence") > low) & (F.col("confidence") <= high)

    return (
        predictions.filter(is_in_range(0.0, 1.0))
        .groupBy(F.col("prediction").alias("label"))
        .agg(
            *[
                F.count_if(is_in_range(*bounds)).alias(name)
                for name, bounds in levels.items()
            ]
        )
    )


def confidence_extremes(predictions: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most and `n` least confident predictions, tagged with a `side` column."""
    highest = top_rows(predictions, [F.desc("confidence"), "row_id"], n).withColumn(
        "side", F.lit("highest")
    )
    lowest = top_rows(predictions, ["confidence", "row_id"], n).withColumn(
        "side", F.lit("lowest")
    )
    return highest.unionByName(lowest)
