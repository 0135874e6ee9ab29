"""Tests for refitting the scorecard and evaluating risk rankings against actual outcomes."""

import math

import numpy as np
import pandas as pd
import pytest

from rosterlens.analytics.outcomes import outcomes_by_decile
from rosterlens.analytics.scorecard import FIXED_WEIGHTS, NUMERIC_WEIGHTS
from rosterlens.jobs.scorecard import (
    load_scorecard,
    refit_scorecard,
    score_with_scorecard,
)
from rosterlens.plans.risk import risk_scorecard_refit
from tests.builders import employee, make_df, update
from tests.comparison import run_sql


def dense_fit(employees_pdf):
    """Fit by Newton's method on a dense design matrix; return employee counts and coefficients."""
    features = (
        employees_pdf[list(NUMERIC_WEIGHTS)]
        .astype(float)
        .assign(
            intercept=1.0,
            base_pay=np.log1p(
                employees_pdf.base_pay.where(employees_pdf.base_pay > -1)
            ),
            overtime_done=employees_pdf.overtime_done == "Yes",
            contract_type=employees_pdf.contract_type == "Contract",
        )[list(FIXED_WEIGHTS)]
    )
    valid_pdf = employees_pdf[np.isfinite(features.astype(float)).all(axis=1)]
    manager_dummies = pd.get_dummies(
        valid_pdf.manager_id.astype(object).map(str.encode, na_action="ignore")
    )
    design_matrix = np.hstack([features.loc[valid_pdf.index], manager_dummies]).astype(
        float
    )
    prior = np.append(list(FIXED_WEIGHTS.values()), np.zeros(manager_dummies.shape[1]))
    precision = np.append(
        np.ones(features.shape[1]), np.full(manager_dummies.shape[1], 25)
    )
    coefs = np.zeros(len(prior))
    for _ in range(200):
        probs = (1 + np.tanh(design_matrix @ coefs / 2)) / 2
        gradient = (probs - (valid_pdf.attrition == "Yes").to_numpy()) @ design_matrix
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.diag(
            precision
        )
        coefs -= np.linalg.solve(hessian, gradient + precision * (coefs - prior)) / 2
    counts = {("weight", name): len(valid_pdf) for name in FIXED_WEIGHTS}
    counts |= {
        ("manager", name.decode()): size for name, size in manager_dummies.sum().items()
    }
    return counts, dict(zip(counts, coefs, strict=True))


def assert_matches_dense_fit(spark, data_dir):
    counts, coefs = dense_fit(run_sql(data_dir, "FROM employees").to_pandas())
    actual = risk_scorecard_refit(spark, data_dir).collect()
    assert {row[:2]: row.employees for row in actual} == counts and len(actual) == len(
        counts
    )
    assert {row[:2]: math.log(row.odds_ratio) for row in actual} == pytest.approx(
        coefs, abs=1e-8
    )


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_refit_matches_dense_reference(spark, request, tables):
    assert_matches_dense_fit(spark, request.getfixturevalue(tables))


def test_refit_matches_reference_on_edge_cases_without_broadcasting_offsets(
    spark, awkward_dir, nothing_fits_in_memory
):
    assert_matches_dense_fit(spark, awkward_dir)


def test_manager_offsets_control_for_team_composition(spark, tmp_path):
    # Manager -> (disengaged employee count, disengaged attrition %, engaged attrition %).
    teams = {"mixed": (200, 60, 10), "unlucky": (300, 60, 10), "harsh": (200, 85, 35)}
    employees = [
        employee(
            400 * team_index + n,
            manager_id=manager,
            engagement_score=1.0 if n < num_disengaged else 5.0,
            attrition="Yes" if n % 100 < rates[n >= num_disengaged] else "No",
        )
        for team_index, (manager, (num_disengaged, *rates)) in enumerate(teams.items())
        for n in range(400)
    ]
    refit_scorecard(spark, make_df(spark, employees), tmp_path)
    offsets = dict(
        load_scorecard(spark, tmp_path).offsets["manager_id", "risk_offset"].collect()
    )
    assert abs(offsets["unlucky"] - offsets["mixed"]) < 0.05 < offsets["harsh"] - 0.5
    scores_pdf = score_with_scorecard(
        spark, make_df(spark, employees), tmp_path
    ).toPandas()
    attrition_count = sum(record["attrition"] == "Yes" for record in employees)
    assert scores_pdf.probability.sum() == pytest.approx(attrition_count, abs=0.1)


def test_outcomes_by_decile_matches_hand_computed_values(spark):
    scored_df = make_df(spark, map(employee, range(1, 5))).selectExpr(
        "*", "0.5D AS probability"
    )
    updates = [
        update(1, 1, 0, attrition="Yes"),
        update(2, 2, 0, attrition="Yes"),
        update(3, 2, 1, is_deleted=True, attrition="Yes"),
        update(4, 3, 0, attrition="Yes"),
        update(5, 3, 0),
    ]
    outcomes_df = outcomes_by_decile(
        scored_df, make_df(spark, updates, "employee_updates")
    )
    assert sorted(outcomes_df.drop("department", "mean_probability").collect()) == [
        (1, 1, 0, 1, 1.0, 3.0, 1.0),
        (3, 1, 1, 0, None, None, 1.0),
        (6, 1, 0, 0, 0.0, 0.0, 1.0),
        (8, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
