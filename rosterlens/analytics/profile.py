"""Employee table profiling: row counts, data quality checks and approximate column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rosterlens.analytics.spells import with_spell
from rosterlens.functions.arithmetic import finite
from rosterlens.functions.bands import is_leaver, is_retained
from rosterlens.functions.months import format_month, parse_month
from rosterlens.operators.totals import with_totals
from rosterlens.schema import NUMERIC_FEATURES, TEXT_COLUMNS
from rosterlens.session import checkpoint, create_literal_df, get_shuffle_partitions

QUARTILES = (25, 50, 75)

# Maximum rank error of an approximate quantile, as a fraction of the value count.
QUANTILE_RELATIVE_ERROR = 0.001

# Log2 of the HyperLogLog sketch size, giving a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def workforce_profile(employees: DataFrame) -> DataFrame:
    """Return each ``attrition`` value's count and share, with table size and first hire month."""
    first_hire = F.min(parse_month(col("joining_month_year"))).alias("first_hire")
    by_class = employees.groupBy("attrition")
    class_counts = checkpoint(by_class.agg(F.count("*").alias("employees"), first_hire))
    is_labelled = col("attrition").isNotNull()
    count = col("employees")
    profile = with_totals(
        class_counts.filter(is_labelled),
        class_counts,
        labelled_rows=F.sum(when(is_labelled, count)),
        total_rows=F.sum(count),
        first_joining_month=format_month(F.min("first_hire")),
    )
    return profile.select(
        "attrition",
        count,
        (count / col("labelled_rows")).alias("share"),
        "total_rows",
        lit(len(employees.columns)).alias("column_count"),
        "first_joining_month",
    )


def quality_audit(employees: DataFrame) -> DataFrame:
    """Return one row per employee and violated ``rule``, for issues reports silently tolerate."""
    joined, exited = col("joined"), col("exited")

    def is_invalid_flag(name: str) -> Column:
        return col(name).isNull() | ~col(name).isin("Yes", "No")

    rules = {
        "no_joining_month": joined.isNull(),
        "bad_termination_month": (col("termination_month_year") != "")
        & exited.isNull(),
        "exit_before_joining": exited < joined,
        "leaver_without_exit": is_leaver() & exited.isNull(),
        "stayer_with_exit": is_retained() & exited.isNotNull(),
        "bad_attrition_flag": is_invalid_flag("attrition"),
        "bad_overtime_flag": is_invalid_flag("overtime_done"),
        "missing_number": greatest(
            *(finite(name).isNull() for name in NUMERIC_FEATURES)
        ),
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    rule_results = with_spell(employees).select(
        "employee_id", explode(violations).alias("rule")
    )
    return rule_results.filter(col("rule").isNotNull())


def approximate_quantiles(employees: DataFrame) -> DataFrame:
    """Estimate ``QUARTILES`` of each numeric feature's finite values in a single pass.

    The rank error is bounded by ``QUANTILE_RELATIVE_ERROR``.
    """
    probabilities = [percentile / 100 for percentile in QUARTILES]
    sketches = [
        struct(
            lit(name).alias("feature"),
            F.count(finite(name)).alias("value_count"),
            percentile_approx(
                finite(name), probabilities, round(2 / QUANTILE_RELATIVE_ERROR)
            ).alias("estimates"),
        )
        for name in NUMERIC_FEATURES
    ]
    exploded_quartiles = posexplode(lit(list(QUARTILES))).alias(
        "position", "percentile"
    )
    estimate = col("estimates")[col("position")].alias("estimate")
    feature_stats = employees.agg(inline(array(*sketches))).select(
        "*", exploded_quartiles
    )
    return feature_stats.select("feature", "percentile", "value_count", estimate)


def approximate_cardinality(employees: DataFrame) -> DataFrame:
    """Compute each text column's non-null count and approximate distinct count in a single pass.

    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    # HLL sketches ignore empty strings, so hash the values first to count them too.
    hashes = employees.select(
        (spark_partition_id() % get_shuffle_partitions(employees.sparkSession)).alias(
            "part"
        ),
        *(
            when(col(name).isNotNull(), xxhash64(name)).alias(name)
            for name in TEXT_COLUMNS
        ),
    )
    sketches = [
        struct(
            lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        for name in TEXT_COLUMNS
    ]
    column_stats = (
        hashes.groupBy("part")
        .agg(inline(array(*sketches)))
        .groupBy("column_name")
        .agg(
            F.sum("filled").alias("filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    column_names_df = create_literal_df(
        employees.sparkSession, zip(TEXT_COLUMNS), "column_name string"
    )
    return column_names_df.join(broadcast(column_stats), "column_name", "left").fillna(
        0
    )
