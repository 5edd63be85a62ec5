"""Evaluation metrics for binary classifiers.

Every ``scored_df`` input must have a ``label`` of 0 or 1 and a non-null ``score``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from tallyfold.functions.bands import grid_index
from tallyfold.functions.columns import explode_rows
from tallyfold.functions.formats import format_count, format_decimal, format_percent
from tallyfold.functions.numbers import ratio, ratio_or_zero, sum_columns
from tallyfold.operators.reshape import (
    name_value_rows,
    union_by_name,
    pad_missing_groups,
)
from tallyfold.operators.running import SLICE, with_range_slices, repartition_by_slice
from tallyfold.operators.sketches import limit_partial_sketches, quantile_estimates
from tallyfold.operators.splitting import TEST, VALIDATION

# Decision thresholds in hundredths: 0.10, 0.11, ..., 0.89.
THRESHOLD_STEPS = range(10, 90)
DEFAULT_THRESHOLD = 0.5

# Names of the negative and the positive class.
CLASS_NAMES = ("Legit", "Fraud")

SCORES = ("precision_score", "recall_score", "f1_score")
SWEEP_COLUMNS = (
    "threshold",
    "true_positives",
    "false_positives",
    "false_negatives",
    *SCORES,
)

# Number of evenly spaced quantiles that summarise each class's scores in the approximate ROC-AUC.
AUC_QUANTILES = 500


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each decision threshold.

    Scores at or above a threshold are predicted positive. One aggregation counts the rows between
    adjacent thresholds, and cumulative sums over those 81 bins cover all thresholds at once.
    ``is_best`` marks the highest F1, with ties going to the lowest threshold. The two ``_change``
    columns hold the difference from the default threshold.
    """
    score = least(greatest("score", lit(0.0)), lit(1.0))
    step = grid_index(score, score * 100, lambda index: index / 100)
    step = least(greatest(step, lit(THRESHOLD_STEPS[0] - 1)), lit(THRESHOLD_STEPS[-1]))
    binned_df = pad_missing_groups(
        scored_df.select("label", step.alias("step")), "step", THRESHOLD_STEPS
    )
    at_or_above_window = Window.orderBy("step").rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    below_window = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    confusion_df = (
        binned_df.groupBy("step")
        .agg(*_class_counts())
        .select(
            (col("step") / 100).alias("threshold"),
            F.sum("positives").over(at_or_above_window).alias("true_positives"),
            F.sum("negatives").over(at_or_above_window).alias("false_positives"),
            coalesce(F.sum("positives").over(below_window), lit(0)).alias(
                "false_negatives"
            ),
            coalesce(F.sum("negatives").over(below_window), lit(0)).alias(
                "true_negatives"
            ),
        )
        .filter(col("threshold") >= THRESHOLD_STEPS[0] / 100)
    )
    tp = col("true_positives")
    sweep_df = confusion_df.withColumns(
        _class_scores(tp, tp + col("false_positives"), tp + col("false_negatives"))
    )

    def diff_from_default(name: str) -> Column:
        default_value = when(col("threshold") == DEFAULT_THRESHOLD, col(name))
        return col(name) - F.max(default_value).over(Window.partitionBy())

    return sweep_df.withColumns(
        {
            "is_best": row_number().over(Window.orderBy(desc("f1_score"), "threshold"))
            == 1,
            "recall_change": diff_from_default("recall_score"),
            "fp_change": diff_from_default("false_positives"),
        }
    ).orderBy("threshold")


def threshold_tradeoff(sweep_df: DataFrame) -> DataFrame:
    """Return the ``default`` and ``optimal`` rows of a sweep, which may share a threshold."""
    settings = array(
        when(col("threshold") == DEFAULT_THRESHOLD, "default"),
        when(col("is_best"), "optimal"),
    )
    setting = explode(array_compact(settings)).alias("setting")
    return sweep_df.select(
        setting, *SWEEP_COLUMNS, "recall_change", "fp_change"
    ).orderBy("setting")


def validated_sweep(validation_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Sweep thresholds per ``split_name``. ``is_chosen`` marks the best validation threshold."""
    sweeps_df = union_by_name(
        threshold_sweep(scored_df).withColumn("split_name", lit(name))
        for name, scored_df in ((VALIDATION, validation_df), (TEST, test_df))
    )
    is_validation_best = col("is_best") & (col("split_name") == VALIDATION)
    is_chosen = (
        bool_or(is_validation_best)
        .over(Window.partitionBy("threshold"))
        .alias("is_chosen")
    )
    count_cols = (
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
    )
    return sweeps_df.select(
        "split_name", "threshold", *count_cols, *SCORES, is_chosen
    ).orderBy(desc("split_name"), "threshold")


def validation_summary(sweeps_df: DataFrame) -> DataFrame:
    """Return one row with the chosen threshold, its validation F1 and test metrics vs. default."""

    def get_metric(split_name: str, threshold_filter: Column, name: str) -> Column:
        return F.max(
            when((col("split_name") == split_name) & threshold_filter, col(name))
        )

    settings = {
        "chosen": col("is_chosen"),
        "default": col("threshold") == DEFAULT_THRESHOLD,
    }
    return sweeps_df.agg(
        get_metric(VALIDATION, settings["chosen"], "threshold").alias(
            "chosen_threshold"
        ),
        get_metric(VALIDATION, settings["chosen"], "f1_score").alias(
            "validation_f1_score"
        ),
        *[
            get_metric(TEST, threshold_filter, name).alias(f"{setting}_test_{name}")
            for name in ("f1_score", "recall_score", "false_positives")
            for setting, threshold_filter in settings.items()
        ],
    )


def roc_auc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the exact ROC-AUC (null if a class is missing).

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. Pairs are never materialized: concordant pairs are counted within each
    range slice of the distinct scores, and then across slices.
    """
    score_counts_df = scored_df.groupBy("score").agg(*_class_counts())
    slice_counts_df = (
        repartition_by_slice(with_range_slices(score_counts_df, ["score"]))
        .withColumn("wins", _concordant_pairs([SLICE], "score", tie_credit=0.5))
        .groupBy(SLICE)
        .agg(*sum_columns("positives", "negatives", "wins"))
    )
    return slice_counts_df.withColumn(
        "wins", col("wins") + _concordant_pairs([], SLICE, tie_credit=0.0)
    ).agg(*sum_columns("positives", "negatives"), _concordance_ratio().alias("roc_auc"))


def approximate_roc_auc(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact class counts and the ROC-AUC to within 0.005 for each group, in one scan.

    Each class is summarised by evenly spaced quantiles of its scores. This changes its CDF by at
    most 0.002 at any point, regardless of the scale of the scores or the number of ties.
    """
    probabilities = [(index + 0.5) / AUC_QUANTILES for index in range(AUC_QUANTILES)]
    quantiles_df = (
        limit_partial_sketches(scored_df)
        .groupBy(group_col, "label")
        .agg(
            count("*").alias("size"),
            quantile_estimates("score", probabilities).alias("scores"),
        )
        .select(group_col, "label", "size", explode("scores").alias("score"))
    )
    class_sizes = [
        F.max(when(col("label") == label, col("size")).otherwise(0)).alias(name)
        for label, name in ((1, "positive_rows"), (0, "negative_rows"))
    ]
    return (
        quantiles_df.repartition(group_col)
        .groupBy(group_col, "score")
        .agg(*_class_counts(), *class_sizes)
        .withColumn("wins", _concordant_pairs([group_col], "score", tie_credit=0.5))
        .groupBy(group_col)
        .agg(
            F.max("positive_rows").alias("positives"),
            F.max("negative_rows").alias("negatives"),
            _concordance_ratio().alias("roc_auc"),
        )
    )


def classification_report(
    scored_df: DataFrame,
    predicted_positive: Column,
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and weighted averages, and accuracy.

    ``predicted_positive`` is the condition under which a row is classified as positive.
    """
    class_rows = []
    for label, name in enumerate(class_names):
        is_actual = col("label") == label
        is_predicted = predicted_positive == bool(label)
        support, predicted, correct = map(
            count_if, (is_actual, is_predicted, is_actual & is_predicted)
        )
        counts = {"support": support, "predicted": predicted, "correct": correct}
        class_rows.append(
            {"report_row": name, **_class_scores(correct, predicted, support), **counts}
        )

    def sum_over_classes(name: str, weight: str | None = None) -> Column:
        negative, positive = (
            row[name] * row[weight] if weight else row[name] for row in class_rows
        )
        return negative + positive

    totals = {
        name: sum_over_classes(name) for name in ("support", "predicted", "correct")
    }
    average_fns = {
        "accuracy": lambda _: ratio_or_zero(totals["correct"], totals["support"]),
        "macro avg": lambda metric: sum_over_classes(metric) / 2,
        "weighted avg": lambda metric: ratio_or_zero(
            sum_over_classes(metric, "support"), totals["support"]
        ),
    }
    average_rows = [
        {
            "report_row": name,
            **{metric: average_fn(metric) for metric in SCORES},
            **totals,
        }
        for name, average_fn in average_fns.items()
    ]
    return scored_df.agg(explode_rows(class_rows + average_rows))


def detection_kpis(sweep_df: DataFrame, auc_df: DataFrame) -> DataFrame:
    """Return the eight formatted fraud detection KPIs at a sweep's best threshold."""
    fp = col("false_positives")
    kpis = {
        "Fraud Detection Rate (Recall)": format_percent("recall_score", 2),
        "Precision": format_percent("precision_score", 2),
        "False Positive Rate": format_percent(
            ratio_or_zero(fp, fp + col("true_negatives")), 4
        ),
        "F1 Score": format_decimal("f1_score", 4),
        "ROC-AUC": format_decimal(auc_df.select("roc_auc").scalar(), 4),
        "True Positives (Caught Fraud)": format_count("true_positives"),
        "False Positives (Noise)": format_count(fp),
        "Missed Fraud (FN)": format_count("false_negatives"),
    }
    return name_value_rows(sweep_df.filter("is_best"), kpis, "kpi", "kpi_value")


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _class_scores(
    correct: Column, predicted: Column, support: Column
) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(correct, predicted),
        "recall_score": ratio_or_zero(correct, support),
        "f1_score": ratio_or_zero(correct * 2, predicted + support),
    }


def _concordant_pairs(
    partition_cols: Sequence[str], order_col: str, tie_credit: float
) -> Column:
    """Count pairs of a row's positives with preceding rows' negatives, plus weighted ties."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum("negatives").over(running_window) - col("negatives") * (
        1.0 - tie_credit
    )
    return col("positives") * negatives_below


def _concordance_ratio() -> Column:
    return ratio(F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives"))
