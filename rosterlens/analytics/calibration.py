"""Find the log-odds shift per department at which mean predicted risk equals the leaver share.

Employees are scanned once and aggregated into narrow logit bins, which removes the data skew
between departments. Replacing a bin's logits with their mean changes the result by less than one
eighth of the squared bin width (2e-9). All departments are then solved together using Newton's
method, safeguarded by a shrinking bracket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

from rosterlens.functions.arithmetic import log_odds, sigmoid
from rosterlens.functions.bands import is_leaver
from rosterlens.operators.lookup import join_lookup, lookup_size
from rosterlens.session import checkpoint

BINS_PER_UNIT = 8192
MAX_ITERATIONS = 100

# The error after a Newton step is roughly the step squared, so a step this small means convergence.
STEP_TOLERANCE = 1e-5

_SOLVER_STATE_COLUMNS = ("department", "employees", "leavers", "low", "high", "shift")


class ConvergenceError(RuntimeError):
    """Raised when a department's shift does not converge to the required tolerance."""


def calibrate_departments(
    risk_scores: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each department's size, leaver share, ``shift`` and calibrated mean probability.

    The last two are null if no employees or all employees left, since no finite shift exists.
    """
    bins = checkpoint(_binned(risk_scores))
    states = [checkpoint(_initialize_shifts(bins))]
    lookup_bytes = states[0].agg(lookup_size("department")).first()[0]
    while unconverged_row := (
        unconverged := states[-1].filter(~col("solved")).select(*_SOLVER_STATE_COLUMNS)
    ).first():
        if len(states) > max_iterations:
            raise ConvergenceError(
                f"no shift found for {unconverged_row.department!r} in {max_iterations} steps"
            )
        bins_with_state = join_lookup(
            bins, unconverged, "department", spread_by="bin", lookup_bytes=lookup_bytes
        )
        states.append(checkpoint(_apply_newton_step(_evaluate_shifts(bins_with_state))))
    share = (col("leavers") / col("employees")).alias("leaver_share")
    solved = reduce(DataFrame.unionByName, states).filter("solved")
    return solved.select("department", "employees", share, "shift", "mean_probability")


def _binned(risk_scores: DataFrame) -> DataFrame:
    logit = col("logit")
    return (
        risk_scores.filter(col("department").isNotNull())
        .groupBy("department", rint(logit * BINS_PER_UNIT).alias("bin"))
        .agg(
            count(logit).alias("people"),
            count_if(is_leaver()).alias("left"),
            avg(logit).alias("logit"),
        )
        .filter(col("people") > 0)
    )


def _initialize_shifts(bins: DataFrame) -> DataFrame:
    """Compute each department's initial shift and bracket it using the max and min logits."""
    employee_count = F.sum("people")
    leaver_count = F.sum("left")
    target_logit = log_odds(leaver_count / employee_count)
    return bins.groupBy("department").agg(
        employee_count.alias("employees"),
        leaver_count.alias("leavers"),
        (target_logit - F.max("logit")).alias("low"),
        (target_logit - F.min("logit")).alias("high"),
        (target_logit - F.sum(col("logit") * col("people")) / employee_count).alias(
            "shift"
        ),
        lit(None).cast("double").alias("mean_probability"),
        target_logit.isNull().alias("solved"),
    )


def _evaluate_shifts(bins_with_state: DataFrame) -> DataFrame:
    """Evaluate expected leavers (``likely + gain - loss``) and derivatives at the current shift.

    ``likely`` counts employees with exit probability p >= 0.5, ``loss`` sums their 1 - p, and
    ``gain`` sums p for the rest. Separate terms avoid losing tiny probabilities to rounding.
    """
    shifted_logit = col("logit") + col("shift")
    employee_count = col("people")
    tail_prob = col("chance")
    count_above, count_below = (
        when(condition, employee_count).otherwise(0)
        for condition in (shifted_logit >= 0, shifted_logit < 0)
    )
    slope = tail_prob * (1 - tail_prob)
    return (
        bins_with_state.filter(col("shift").isNotNull())
        .withColumn("chance", sigmoid(-F.abs(shifted_logit)))
        .groupBy(*_SOLVER_STATE_COLUMNS)
        .agg(
            F.sum(count_above).alias("likely"),
            F.sum(count_below * tail_prob).alias("gain"),
            F.sum(count_above * tail_prob).alias("loss"),
            F.sum(count_below * slope).alias("gain_slope"),
            F.sum(count_above * slope).alias("loss_slope"),
        )
    )


def _apply_newton_step(evaluated_shifts: DataFrame) -> DataFrame:
    """Apply one Newton step to ``log(surplus / shortfall)``, which is nearly linear in the shift.

    If the step would leave the bracket, fall back to bisection, in log scale to handle huge logits.
    """
    likely, gain, loss, leaver_count = map(col, ("likely", "gain", "loss", "leavers"))
    shift, low, high, step = map(col, ("shift", "low", "high", "move"))
    surplus = gain + greatest(likely - leaver_count, lit(0))
    shortfall = loss + greatest(leaver_count - likely, lit(0))
    slope = try_divide("gain_slope", surplus) + try_divide("loss_slope", shortfall)
    newton_step = try_divide(log(shortfall) - log(surplus), slope)
    updated_state = evaluated_shifts.withColumns(
        {
            "low": when(surplus < shortfall, shift).otherwise(low),
            "high": when(surplus > shortfall, shift).otherwise(high),
            "move": when(surplus == shortfall, 0.0).otherwise(newton_step),
        }
    )
    candidate_shift = shift + step
    has_converged = (F.abs(step) < STEP_TOLERANCE).eqNullSafe(True)
    accept_step = has_converged | ((candidate_shift > low) & (candidate_shift < high))
    next_shift = when(accept_step, candidate_shift).otherwise(
        _log_scale_midpoint(low, high)
    )
    expected_leavers = (
        likely + gain - loss + step * (col("gain_slope") + col("loss_slope"))
    )
    return updated_state.withColumn("shift", next_shift).select(
        *_SOLVER_STATE_COLUMNS,
        (expected_leavers / col("employees")).alias("mean_probability"),
        has_converged.alias("solved"),
    )


def _log_scale_midpoint(low: Column, high: Column) -> Column:
    log_midpoint = sum(signum(bound) * log1p(F.abs(bound)) for bound in (low, high)) / 2
    return signum(log_midpoint) * expm1(F.abs(log_midpoint))
