"""Per-feature drift between new joiners and the employees a model was trained on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from rosterlens.functions.arithmetic import finite
from rosterlens.operators.ordered import with_exclusive_running_sums
from rosterlens.schema import NUMERIC_FEATURES, RAW_FEATURES, TEXT_FEATURES
from rosterlens.session import checkpoint, create_literal_df

_DATASETS = ("employees", "joiners")


def feature_drift(employees_df: DataFrame, joiners_df: DataFrame) -> DataFrame:
    """Return both missing shares, the joiners' ``unseen_share`` and ``distance`` per raw feature.

    A category is unseen if no employee has it; a number is unseen if it is outside the employees'
    range. The distance is the largest difference between the datasets' category shares or, for
    numeric features, their empirical CDFs (the Kolmogorov-Smirnov statistic). Both metrics exclude
    missing values and are null if either dataset has no values left. Each input is scanned once,
    and all results are exact.
    """
    counts_df = checkpoint(_value_counts(employees_df, joiners_df))
    is_number = col("number").isNotNull()
    is_text = col("text").isNotNull()
    feature_totals_df = checkpoint(
        counts_df.groupBy("position").agg(
            *(F.sum(name).alias(f"{name}_rows") for name in _DATASETS),
            *(
                _sum_if(is_number | is_text, name).alias(f"{name}_filled")
                for name in _DATASETS
            ),
        )
    )
    sum_cols = {f"{name}_below": name for name in _DATASETS}
    numeric_df = with_exclusive_running_sums(
        counts_df.filter(is_number), ["number"], ["position"], **sum_cols
    )
    values_df = numeric_df.unionByName(
        counts_df.filter(is_text).withColumns(dict.fromkeys(sum_cols, lit(0)))
    )

    employee_count, joiner_count = (
        col(name) + col(f"{name}_below") for name in _DATASETS
    )
    share_diff = F.abs(
        try_divide(employee_count, "employees_filled")
        - try_divide(joiner_count, "joiners_filled")
    )
    is_unseen = (employee_count == 0) | (
        col("employees_below") == col("employees_filled")
    )
    comparable_df = feature_totals_df.filter(
        "employees_filled > 0 AND joiners_filled > 0"
    )
    drift_df = (
        values_df.join(broadcast(comparable_df), "position")
        .groupBy("position")
        .agg(
            (_sum_if(is_unseen, "joiners") / F.sum("joiners")).alias("unseen_share"),
            F.max(share_diff).alias("distance"),
        )
    )
    missing_shares = [
        expr(
            f"try_divide({name}_rows - {name}_filled, {name}_rows) AS {name}_missing_share"
        )
        for name in _DATASETS
    ]
    return (
        create_literal_df(
            joiners_df.sparkSession,
            enumerate(RAW_FEATURES),
            "position int, feature string",
        )
        .join(broadcast(feature_totals_df), "position", "left")
        .join(broadcast(drift_df), "position", "left")
        .select("feature", *missing_shares, "unseen_share", "distance")
    )


def _value_counts(employees_df: DataFrame, joiners_df: DataFrame) -> DataFrame:
    """Count each dataset's rows by feature ``position`` and value (``number`` or ``text``)."""
    tagged_dfs = [
        df.select(*RAW_FEATURES, lit(dataset).alias("side"))
        for dataset, df in zip(_DATASETS, (employees_df, joiners_df), strict=True)
    ]
    value_structs = [
        struct(
            (finite(name) if name in NUMERIC_FEATURES else lit(None)).alias("number"),
            (col(name) if name in TEXT_FEATURES else lit(None)).alias("text"),
        )
        for name in RAW_FEATURES
    ]
    exploded_values = posexplode(array(*value_structs)).alias("position", "cell")
    values_df = DataFrame.unionByName(*tagged_dfs).select("side", exploded_values)
    return values_df.groupBy("position", "cell.number", "cell.text").agg(
        *(count_if(col("side") == dataset).alias(dataset) for dataset in _DATASETS)
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)).otherwise(0))
