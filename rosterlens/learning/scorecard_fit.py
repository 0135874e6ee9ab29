"""Fit the scorecard weights and per-manager offsets to observed attrition.

The fit minimises log loss with L2 penalties that shrink the weights towards the fixed scorecard's
and the offsets towards zero. An offset therefore captures only what team composition does not
explain, and offsets for small teams stay close to zero.

There may be millions of offsets, but each affects only one team. Every Newton step eliminates them
per manager in a DataFrame (a Schur complement), leaving a linear system in the weights alone.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    isnull,
    lit,
    posexplode,
)

from rosterlens.analytics.scorecard import FIXED_WEIGHTS, scorecard_terms
from rosterlens.functions.bands import is_leaver
from rosterlens.functions.literals import constant
from rosterlens.learning.logistic_path import NotConvergedError
from rosterlens.operators.lookup import join_lookup, lookup_size
from rosterlens.session import checkpoint, repartition_across_cores

# Prior standard deviations of the weights (around the fixed weights) and offsets (around zero).
WEIGHT_PRIOR_STDDEV = 1.0
OFFSET_PRIOR_STDDEV = 0.2

MAX_ITERATIONS = 100

# The penalties give the objective a curvature of at least 1, so a step with a predicted gain this
# small changes no parameter by more than 1e-7.
_TOLERANCE = 5e-15

_TERM_INDICES = range(len(FIXED_WEIGHTS))


class ScorecardFit(NamedTuple):
    """Fitted ``weights`` by term, and ``offsets`` with manager_id, risk_offset and employees."""

    weights: dict[str, float]
    offsets: DataFrame
    employees: int


@dataclass(frozen=True)
class _NewtonStep:
    """The ``objective`` value and Newton step at a given set of weights and offsets."""

    weights: np.ndarray
    teams: DataFrame
    objective: float
    change: np.ndarray
    gain: float

    def taken(self, share: float) -> tuple[np.ndarray, DataFrame]:
        teams = self.teams.withColumn(
            "change", constant(self.change.tolist(), "array<double>")
        )
        offset_delta = expr(
            f"-(slope + {_dot_product_sql('terms', 'change')}) / curvature"
        )
        offset = (col("risk_offset") + share * offset_delta).alias("risk_offset")
        return self.weights + share * self.change, teams.select(
            "manager_id", offset, "employees"
        )


def fit_scorecard(
    employees: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> ScorecardFit:
    """Fit on employees with no null scorecard terms. Employees without a manager have no offset.

    Returns the fixed scorecard if no employees can be scored.
    """
    terms = array(*scorecard_terms().values()).alias("terms")
    train_df = employees.select(
        "employee_id", "manager_id", is_leaver().alias("left"), terms
    )
    train_df = checkpoint(
        repartition_across_cores(train_df).filter(~exists("terms", isnull))
    )
    team_sizes = checkpoint(
        train_df.groupBy("manager_id").agg(count("*").alias("employees"))
    )
    num_employees, lookup_bytes = team_sizes.agg(
        F.sum("employees"), lookup_size("manager_id")
    ).first()

    def compute_step(weights: np.ndarray, offsets: DataFrame) -> _NewtonStep:
        lookup_df = offsets.select("manager_id", "risk_offset")
        joined_df = join_lookup(
            train_df, lookup_df, "manager_id", lookup_bytes=lookup_bytes
        )
        return _newton_step(joined_df.fillna({"risk_offset": 0.0}), weights)

    step = compute_step(
        np.zeros(len(_TERM_INDICES)), team_sizes.withColumn("risk_offset", lit(0.0))
    )
    step_size = 1
    for _ in range(max_iterations):
        if step.gain <= _TOLERANCE:
            weights, offsets = step.taken(1)
            return ScorecardFit(
                dict(zip(FIXED_WEIGHTS, weights.tolist())), offsets, num_employees or 0
            )
        candidate = compute_step(*step.taken(step_size))
        is_accepted = candidate.objective <= step.objective * (1 + 1e-12)
        step, step_size = (candidate, 1) if is_accepted else (step, step_size / 2)
    raise NotConvergedError(
        f"the scorecard has not converged in {max_iterations} steps"
    )


def _newton_step(df: DataFrame, weights: np.ndarray) -> _NewtonStep:
    """Compute a Newton step from per-employee gradients and Hessians, eliminating team offsets."""
    employee_terms = (
        df.withColumn("weights", constant(weights.tolist(), "array<double>"))
        .selectExpr(
            "*",
            f"({_dot_product_sql('terms', 'weights')} + risk_offset) * if(left, -1, 1) AS wrong",
        )
        .selectExpr(
            "manager_id",
            "risk_offset",
            "terms",
            "greatest(wrong, 0) + log1p(exp(-abs(wrong))) AS loss",
            "if(left, -1, 1) / (1 + exp(-wrong)) AS slope",
            "1 / (2 + 2 * cosh(wrong)) AS curvature",
        )
    )
    precision = f"{OFFSET_PRIOR_STDDEV**-2}D"
    teams = employee_terms.filter(col("manager_id").isNotNull()).groupBy(
        "manager_id", "risk_offset"
    )
    teams = checkpoint(
        teams.agg(
            count("*").alias("employees"),
            expr(f"{_weighted_sums_sql('curvature')} AS terms"),
            expr(f"sum(slope) + {precision} * risk_offset AS slope"),
            expr(f"sum(curvature) + {precision} AS curvature"),
        )
    )
    contributions = employee_terms.selectExpr(
        "terms", "slope", "curvature", "loss", "0D AS gain"
    ).union(
        teams.selectExpr(
            "terms",
            "-slope / curvature",
            "-1 / curvature",
            f"{precision} * risk_offset * risk_offset / 2",
            "slope * slope / curvature / 2",
        )
    )
    agg_exprs = "array(sum(loss), sum(gain), sum(slope * term))", _weighted_sums_sql(
        "curvature * term"
    )
    by_term = contributions.select(
        "*", posexplode("terms").alias("at", "term")
    ).groupBy("at")
    sums = np.zeros((len(_TERM_INDICES), 3 + len(_TERM_INDICES)))
    for index, term_sums in by_term.agg(expr(" || ".join(agg_exprs))).collect():
        sums[index] = term_sums
    if not np.isfinite(sums).all():
        raise NotConvergedError(
            "the scorecard cannot be fitted: some numbers are too large"
        )

    z_scores = (weights - list(FIXED_WEIGHTS.values())) / WEIGHT_PRIOR_STDDEV
    (loss, gain), gradient = sums[0, :2], sums[:, 2] + z_scores / WEIGHT_PRIOR_STDDEV
    weight_delta = -np.linalg.solve(
        sums[:, 3:] + np.eye(len(_TERM_INDICES)) / WEIGHT_PRIOR_STDDEV**2, gradient
    )
    return _NewtonStep(
        weights,
        teams,
        loss + z_scores @ z_scores / 2,
        weight_delta,
        gain - gradient @ weight_delta / 2,
    )


def _dot_product_sql(left: str, right: str) -> str:
    return " + ".join(f"{left}[{i}] * {right}[{i}]" for i in _TERM_INDICES)


def _weighted_sums_sql(factor: str) -> str:
    return f"array({', '.join(f'sum({factor} * terms[{i}])' for i in _TERM_INDICES)})"
