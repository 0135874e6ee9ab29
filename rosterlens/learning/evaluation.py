"""Evaluation metrics for predicted attrition probabilities.

``scored_df`` is any DataFrame with a binary ``label`` (1 for leavers) and a ``probability`` in
[0, 1]. Ratios with a zero denominator are 0, and counts are multiplied as doubles to avoid
overflow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    min_by,
    sqrt,
    stack,
    struct,
    when,
)

from rosterlens.functions.arithmetic import (
    finite,
    probability_bin,
    percent,
    ratio,
    rounded,
)
from rosterlens.functions.bands import DEFAULT_THRESHOLD
from rosterlens.operators.selection import Distributions
from rosterlens.operators.totals import alias_columns
from rosterlens.session import checkpoint, create_literal_df

THRESHOLD_STEPS = 100
HISTOGRAM_BINS = 10


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Return the harmonic mean of precision and recall."""
    return ratio(2 * tp, 2 * tp + fp + fn)


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp``, treating probabilities above 0.5 as positive."""
    actual = col("label") == 1
    predicted = col("probability") > DEFAULT_THRESHOLD
    return scored_df.groupBy(*group_cols).agg(
        count_if(~actual & ~predicted).alias("tn"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(actual & predicted).alias("tp"),
    )


def binary_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, standard metrics and Matthews correlation."""
    tn, fp, fn, tp = (col(name).cast("double") for name in ("tn", "fp", "fn", "tp"))
    marginal_product = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return confusion_matrix(scored_df).withColumns(
        {
            "predicted_no": col("tn") + col("fn"),
            "predicted_yes": col("tp") + col("fp"),
            "accuracy": ratio(tp + tn, tp + tn + fp + fn),
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "specificity": ratio(tn, tn + fp),
            "f1": f1_score(tp, fp, fn),
            "mcc": ratio(tp * tn - fp * fn, sqrt(marginal_product)),
        }
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    negatives = tn + fp
    positives = tp + fn
    total = tn + fp + fn + tp
    negative_metrics = (ratio(tn, tn + fn), ratio(tn, negatives), f1_score(tn, fn, fp))
    positive_metrics = (ratio(tp, tp + fp), ratio(tp, positives), f1_score(tp, fp, fn))
    pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    null_metric = lit(None).cast("double")
    rows = {
        "No": (*negative_metrics, negatives),
        "Yes": (*positive_metrics, positives),
        "accuracy": (null_metric, null_metric, ratio(tn + tp, total), total),
        "macro avg": (*((a + b) / 2 for a, b in pairs), total),
        "weighted avg": (
            *(ratio(a * negatives + b * positives, total) for a, b in pairs),
            total,
        ),
    }
    exprs = [expr for name, metrics in rows.items() for expr in (lit(name), *metrics)]
    report = stack(lit(len(rows)), *exprs)
    return confusion_matrix(scored_df).select(
        report.alias("row_name", "precision", "recall", "f1", "support")
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute positive-class precision, recall and F1 at thresholds 0.01 to 0.99 in one pass.

    ``chosen`` marks the lowest threshold with the best F1 if that exceeds ``default_f1``, the F1
    when probabilities above 0.5 are positive. Otherwise it marks 0.5.
    """
    actual = col("label") == 1
    probability = col("probability")
    predicted = probability > DEFAULT_THRESHOLD
    bins_df = _count_by_probability_bin(
        scored_df,
        THRESHOLD_STEPS,
        leavers=actual,
        stayers=~actual,
        default_tp=actual & predicted,
        default_fp=~actual & predicted,
    )
    global_window = Window.partitionBy()
    running_window = Window.orderBy(desc("step"))
    positives, default_tp, default_fp = (
        F.sum(name).over(global_window)
        for name in ("leavers", "default_tp", "default_fp")
    )
    tp = F.sum("leavers").over(running_window)
    fp = F.sum("stayers").over(running_window)
    sweep_df = bins_df.select(
        *alias_columns(threshold_pct=col("step"), tp=tp, fp=fp, fn=positives - tp),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, positives).alias("recall"),
        f1_score(tp, fp, positives - tp).alias("f1"),
        f1_score(default_tp, default_fp, positives - default_tp).alias("default_f1"),
    ).filter(col("threshold_pct") > 0)

    best_pct = min_by("threshold_pct", struct(-col("f1"), "threshold_pct")).over(
        global_window
    )
    improves_f1 = F.max("f1").over(global_window) > col("default_f1")
    chosen_pct = when(improves_f1, best_pct).otherwise(
        round(DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    )
    return sweep_df.withColumn("chosen", col("threshold_pct") == chosen_pct)


def probability_histogram(scored_df: DataFrame) -> DataFrame:
    """Return the count and percentage in each of ten probability bins; the last includes 1."""
    bins_df = _count_by_probability_bin(scored_df, HISTOGRAM_BINS, employees=lit(True))
    bin_index = col("step")
    count = col("employees")
    return bins_df.select(
        (bin_index + 1).alias("bin_no"),
        (bin_index / HISTOGRAM_BINS).alias("lower_edge"),
        ((bin_index + 1) / HISTOGRAM_BINS).alias("upper_edge"),
        count,
        rounded(percent(count, F.sum(count).over(Window.partitionBy()))).alias(
            "share_pct"
        ),
    )


def probability_summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with the count, mean, exact median, min and max of the probabilities."""
    distribution = Distributions(
        checkpoint(scored_df.select("probability")), [finite("probability")]
    )
    stats = (0, None, None, None, None)
    if distribution.counts[0]:
        summary = distribution.summary(0)
        stats = (
            summary.size,
            summary.mean,
            distribution.medians()[0],
            summary.low,
            summary.high,
        )
    return create_literal_df(
        scored_df.sparkSession,
        [stats],
        "scored bigint, mean_probability double, median_probability double, "
        "min_probability double, max_probability double",
    )


def _count_by_probability_bin(
    scored_df: DataFrame, num_bins: int, **conditions: Column
) -> DataFrame:
    """Count rows matching each condition per equal-width bin (``step``); empty bins get zeros."""
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    bin_index = probability_bin(col("probability"), num_bins).alias("step")
    bin_counts_df = scored_df.groupBy(bin_index).agg(*alias_columns(**counts))
    all_bins_df = create_literal_df(
        scored_df.sparkSession, zip(range(num_bins)), "step int"
    )
    return all_bins_df.join(broadcast(bin_counts_df), "step", "left").fillna(0)
