"""Evaluate predictions against true labels.

Examples are rows with a true `label`, a `prediction` and its `confidence`; ROC curves also need `probs`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.labels import N_CLASSES
from newsloom.functions.shares import ratio_or_zero
from newsloom.functions.text import snippet
from newsloom.operators.confidence import ALL, confidence_stats_by_scope
from newsloom.plans.ranking import top_rows_per_group, range_bucket, with_running_totals
from newsloom.plans.sizing import create_local_frame
from newsloom.plans.staging import materialize
from newsloom.sources.lookups import Taxonomy

MICRO = "micro"
# Confidences are rounded to this many decimals for ranking, so floating-point noise cannot reorder ties.
TIE_DECIMALS = 12


def _is_correct() -> Column:
    return F.col("label") == F.col("prediction")


def confusion_matrix(examples: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return one row per true and predicted label, with its count `n` and its `rate` within the true label."""
    cells = [
        (actual, predicted, 0)
        for actual in range(n_classes)
        for predicted in range(n_classes)
    ]
    zero_counts = create_local_frame(
        examples.sparkSession, cells, "true_label int, predicted_label int, n bigint"
    )
    label_pairs = zero_counts.union(examples.select("label", "prediction", F.lit(1)))
    counts = label_pairs.groupBy("true_label", "predicted_label").agg(
        F.sum("n").alias("n")
    )
    return counts.withColumn(
        "rate",
        ratio_or_zero(F.col("n"), F.sum("n").over(Window.partitionBy("true_label"))),
    )


def confusion_rates(matrix: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Pivot `confusion_matrix` rates to one row per true label and one column per predicted label."""
    rates = [
        F.max(F.when(F.col("predicted_label") == label, F.col("rate"))).alias(
            f"predicted_{label}"
        )
        for label in range(n_classes)
    ]
    return matrix.groupBy("true_label").agg(*rates)


def class_report(examples: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus "macro" and "weighted" averages."""
    report = class_report_from_counts(examples.groupBy("label", "prediction").count())
    accuracy = F.when(
        F.col("scope").isin("macro", "weighted"), F.try_divide("n_correct", "support")
    )
    return report.select(
        "scope", "precision", "recall", "f1", "support", accuracy.alias("accuracy")
    )


def class_report_from_counts(
    counts: DataFrame, **extra_conditions: Column
) -> DataFrame:
    """Build a classification report from a `count` per label and prediction, with `n_predicted` and `n_correct`.

    Each named condition adds a column counting the matching examples of each true class. The "macro"
    and "weighted" rows sum every count across classes.
    """
    class_label = F.col("own")
    weight = F.col("weight")
    conditions = {
        "support": F.col("label") == class_label,
        "n_predicted": F.col("prediction") == class_label,
        "n_correct": _is_correct(),
        **{
            name: (F.col("label") == class_label) & condition
            for name, condition in extra_conditions.items()
        },
    }
    class_counts = (
        counts.withColumn(
            "own", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy("own")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    n_correct = F.col("n_correct")
    support = F.col("support")
    n_predicted = F.col("n_predicted")
    weights = F.create_map(
        class_label.cast("string"),
        F.lit(1),
        F.lit("macro"),
        F.lit(1),
        F.lit("weighted"),
        support,
    )
    metrics = {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, support),
        "f1": ratio_or_zero(2 * n_correct, support + n_predicted),
    }
    return (
        class_counts.select("*", F.explode(weights).alias("scope", "weight"))
        .groupBy("scope")
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            *[
                (F.sum(metric * weight) / F.sum(weight)).alias(name)
                for name, metric in metrics.items()
            ],
        )
    )


def weighted_metrics(examples: DataFrame) -> DataFrame:
    """Return accuracy and support-weighted precision, recall and F1 in one row, or no rows for empty input."""
    weighted = class_report(examples).filter(F.col("scope") == "weighted")
    return weighted.select(
        F.col("support").alias("n_examples"),
        "accuracy",
        *[
            F.col(name).alias(f"{name}_weighted")
            for name in ("precision", "recall", "f1")
        ],
    )


def prediction_analysis(
    examples: DataFrame, taxonomy: Taxonomy, text_col: str, shown_length: int = 500
) -> DataFrame:
    """Return each example's text snippet, true and predicted class names, confidence and `correct` flag."""
    return examples.select(
        "row_id",
        snippet(text_col, shown_length).alias("text"),
        taxonomy.name_of("label").alias("true_label"),
        taxonomy.name_of("prediction").alias("pred_label"),
        "confidence",
        _is_correct().alias("correct"),
    )


def best_and_worst(examples: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` correct and top `n` incorrect predictions by confidence."""
    order = [F.round("confidence", TIE_DECIMALS).desc(), "row_id"]
    return top_rows_per_group(
        examples.withColumn("correct", _is_correct()), ["correct"], order, n
    )


def confidence_by_correctness(examples: DataFrame) -> DataFrame:
    """Compute the count and the mean and median confidence of "all", "correct" and "wrong" predictions."""
    outcomes = materialize(
        examples.select(_is_correct().alias("correct"), "confidence"), "outcomes"
    )
    stats = confidence_stats_by_scope(
        outcomes, F.when(F.col("correct"), "correct").otherwise("wrong")
    )
    scopes = create_local_frame(
        examples.sparkSession, [(ALL,), ("correct",), ("wrong",)], "scope string"
    )
    return scopes.join(stats, "scope", "left").select(
        "scope", F.zeroifnull("n").alias("n"), "mean_confidence", "median_confidence"
    )


def _roc_steps(examples: DataFrame) -> DataFrame:
    """Count positives and negatives per scope and distinct `threshold`, with cumulative `tp` and `fp`."""
    is_positive = F.col("label") == F.col("class")
    class_scores = examples.select(
        "label", F.posexplode_outer("probs").alias("class", "threshold")
    )
    counts = class_scores.groupBy("class", "threshold").agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    counts = materialize(counts, "score-tallies")
    steps = (
        counts.withColumn(
            "scope", F.explode(F.array(F.col("class").cast("string"), F.lit(MICRO)))
        )
        .groupBy("scope", "threshold")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    increments = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return with_running_totals(
        steps,
        ["scope"],
        [F.desc("threshold")],
        -range_bucket(counts, "threshold"),
        increments,
    )


def roc_points(examples: DataFrame) -> DataFrame:
    """Compute the one-vs-rest ROC curve per class and the micro-average, with one point per distinct score."""
    return _roc_steps(examples).select(
        "scope",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "tp_total").alias("tpr"),
        F.try_divide("fp", "fp_total").alias("fpr"),
    )


def roc_auc(examples: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Compute the exact per-class and micro-averaged ROC AUC; ties count as half."""
    # For each negative, count the higher-scoring positives plus half of the tied ones (Mann-Whitney U).
    u_statistic = F.sum(F.col("negatives") * (F.col("tp") - F.col("positives") / 2))
    auc_by_scope = (
        _roc_steps(examples)
        .groupBy("scope")
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(
                u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auc"),
        )
    )
    scope_rows = [(str(label),) for label in range(n_classes)] + [(MICRO,)]
    scopes = create_local_frame(examples.sparkSession, scope_rows, "scope string")
    return scopes.join(auc_by_scope, "scope", "left").fillna(
        {"n_positive": 0, "n_negative": 0}
    )


def align_labellings(
    predictions: DataFrame,
    other_labels: DataFrame,
    label_col: str,
    join_key: str = "row_id",
) -> DataFrame:
    """Left-join another set of labels to the predictions and add a `labels_match` flag."""
    joined = predictions.join(other_labels, join_key, "left")
    return joined.withColumn(
        "labels_match", (F.col("prediction") == F.col(label_col)).eqNullSafe(True)
    )


def label_agreement(frame: DataFrame, comparisons: Mapping[str, Column]) -> DataFrame:
    """Count matches and mismatches for each named comparison in one pass, ignoring null results."""
    count_structs = [
        F.struct(
            F.lit(name).alias("comparison"),
            F.count(match).alias("n_compared"),
            F.count_if(match).alias("n_matches"),
            F.count_if(~match).alias("n_mismatches"),
        )
        for name, match in comparisons.items()
    ]
    counts = frame.agg(F.array(*count_structs).alias("tallies")).select(
        F.inline("tallies")
    )
    return counts.withColumn("agreement", F.try_divide("n_matches", "n_compared"))
