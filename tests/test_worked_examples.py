"""Tests against hand-calculated results on small datasets."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from rosterlens.analytics import (
    attrition,
    forecast,
    headcount,
    performance,
    scorecard,
    spells,
)
from rosterlens.learning import evaluation, features
from rosterlens.learning.drift import feature_drift
from rosterlens.learning.encoding import column_roles
from rosterlens.session import create_literal_df
from tests.builders import employee, make_df, update


def table(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def nine(spark):
    """Return nine employees covering date edge cases.

    One joins and leaves in the same month, one leaves before joining, and two have malformed months.
    """
    columns = ("department", "gender", "joining_month_year", "termination_month_year")
    rows = [
        ("Engineering", "Male", "2024-11", None),
        ("Engineering", "Female", "2024-12", "2025-02"),
        ("Engineering", "Male", "2025-02", "2025-02"),
        ("Sales", "Female", "2025-02", None),
        ("Sales", "Other", "2024-11", "2025-04"),
        ("Sales", None, "2025-04", None),
        ("HR", "Male", "bad", "2025-02"),
        ("HR", "Male", "2025-02", "2025-01"),
        ("Engineering", "MALE", "2025-01", "bad"),
    ]
    return make_df(
        spark, [employee(n, **dict(zip(columns, row))) for n, row in enumerate(rows)]
    )


def test_monthly_headcount_includes_months_without_hires_or_exits(nine):
    assert table(headcount.headcount_monthly(nine)) == [
        ("2024-11", 0, 2, 2, 2, 0),
        ("2024-12", 2, 3, 3, 1, 0),
        ("2025-01", 3, 4, 4, 1, 1),
        ("2025-02", 4, 6, 4, 3, 3),
        ("2025-03", 4, 4, 4, 0, 0),
        ("2025-04", 4, 5, 4, 1, 1),
    ]


def test_dashboard_changes_are_percentage_points_and_attrition_changes_are_relative(
    nine,
):
    cards_df = headcount.dashboard_history(nine).filter("month = '2025-04'")
    assert table(cards_df.select(*headcount.CARD_COLUMNS)) == [
        (4, 0, 25, 25, "2.0:1", 4, 4)
    ]
    assert table(attrition.attrition_kpis(nine, "2025-04", "2025-04")) == [
        ("2025-04", 5, 25, 1, 100, 1, 100, 25, 100)
    ]


def test_gender_ratio_without_women_is_the_number_of_men(spark):
    men_df = make_df(spark, [employee(n, gender="Male") for n in range(3)])
    assert headcount.dashboard_history(men_df).first().gender_ratio == "3:1"


def test_department_rates_use_average_headcount(nine):
    assert table(attrition.attrition_by_department(nine, "2025-04")) == [
        ("Engineering", 2, 2, 100),
        ("HR", 0, 2, 0),
        ("Sales", 3, 1, 50),
    ]


def test_forecast_applies_half_the_trend_and_clamps_at_zero(nine):
    statistics = forecast.attrition_trends(nine, "2025-04").first()
    assert tuple(statistics) == pytest.approx((33.3325, 27.0031, -16.6667), abs=1e-4)
    timeline = table(forecast.attrition_timeline(nine, "2025-04"))
    assert [row[4] for row in timeline] == [
        33.33,
        75,
        0,
        25,
        25,
        16.67,
        8.33,
        0,
        0,
        0,
        0,
        0,
    ]
    assert timeline[4] == ("2025-05", "predicted", 5, 1, 25, 0, 65.5)


@pytest.mark.parametrize("as_of, predicted", [("2025-01", 11), ("2025-12", 0)])
def test_forecast_at_year_boundaries(nine, as_of, predicted):
    row_types = [row[1] for row in table(forecast.attrition_timeline(nine, as_of))]
    assert row_types == ["actual"] * (12 - predicted) + ["predicted"] * predicted
    rates = [
        row.attrition_rate for row in forecast.attrition_forecast(nine, as_of).collect()
    ]
    assert rates == [33.33] * predicted


def test_headcount_and_spells_support_maximum_date_range(spark):
    date_range = {"joining_month_year": "0001-1", "termination_month_year": "9999-12"}
    employee_df = make_df(spark, [employee(1, **date_range)])
    totals_df = headcount.headcount_monthly(employee_df).agg(
        count("*"), F.sum("total_employees")
    )
    assert totals_df.first() == (9999 * 12, 9999 * 12 - 1)
    assert table(spells.employment_spells(employee_df, "2025-10")) == [
        (1, date(1, 1, 1), date(9999, 12, 1), True, 9)
    ]


def test_performance_points_at_boundary_values(spark):
    tenure_points = {0: 40, 1: 70, 2: 80, 3: 98, 7: 90, 8: 80, 10: 70, 11: 70}
    overtime_points = {
        1: 90,
        170: 90,
        170.1: 75,
        190: 75,
        200: 60,
        210: 60,
        210.1: 40,
        None: 40,
    }
    employees = [
        employee(
            n,
            years_at_company=years,
            overtime_done="Yes",
            avg_hours_worked_per_month=hours,
        )
        | {"count_courses_done_last_year": 0}
        for n, (years, hours) in enumerate(zip(tenure_points, overtime_points))
    ]
    scores = sorted(
        performance.performance_scores(make_df(spark, employees), "2024-11").collect()
    )
    assert [row.tenure_points for row in scores] == list(tenure_points.values())
    assert [row.overtime_points for row in scores] == list(overtime_points.values())
    assert all(
        row.courses_points == row.hike_points == row.bonus_points == 50
        for row in scores
    )
    assert scores[0].overall_score == 18 + 14 + 5 + 6 + 5 + 5 + 4.5


def test_training_and_serving_ratios_differ(spark):
    df = make_df(spark, [employee(1)])
    assert features.training_features(df).select(*features.RATIOS).first() == (
        0.5,
        0,
        100,
    )
    assert features.serving_features(df).select(*features.RATIOS).first() == (
        0.4,
        1.1,
        90,
    )


def test_encoding_switches_from_one_hot_to_frequency_above_twenty_categories(spark):
    rows = [
        employee(n, job_role=f"role {n % 20}", manager_id=f"M{n}") for n in range(21)
    ]
    encodings = {
        row.feature: row.encoding
        for row in column_roles(make_df(spark, rows)).collect()
    }
    assert (encodings["job_role"], encodings["manager_id"]) == ("one_hot", "frequency")


def test_metrics_match_known_confusion_matrix(spark):
    cells = [(0, 0.2, 6848), (0, 0.8, 1842), (1, 0.5, 608), (1, 0.7, 702)]
    scored_df = create_literal_df(
        spark, cells, "label int, probability double, people int"
    ).withColumn("person", explode(sequence(lit(1), col("people") * 100)))
    report = evaluation.classification_report(scored_df).collect()
    assert {name: metrics for name, *metrics in report} == {
        "No": pytest.approx([0.9185, 0.7880, 0.8483, 869_000], abs=5e-5),
        "Yes": pytest.approx([0.2759, 0.5359, 0.3643, 131_000], abs=5e-5),
        "accuracy": [None, None, 0.755, 1_000_000],
        "macro avg": pytest.approx([0.5972, 0.6620, 0.6063, 1_000_000], abs=5e-5),
        "weighted avg": pytest.approx([0.8343, 0.7550, 0.7849, 1_000_000], abs=5e-5),
    }
    assert evaluation.binary_metrics(scored_df).first().mcc == pytest.approx(
        0.2509, abs=5e-5
    )


def test_cohort_retention_subtracts_monthly_exits(nine):
    cohorts = table(headcount.cohort_retention(nine, "2025-02"))
    assert [row for row in cohorts if row[0] in ("2024-12", "2025-02")] == [
        ("2024-12", 0, 1, 0, 1, 1.0),
        ("2024-12", 1, 1, 0, 1, 1.0),
        ("2024-12", 2, 1, 1, 0, 0.0),
        ("2025-02", 0, 2, 1, 1, 0.5),
    ]
    assert len(cohorts) == 4 + 3 + 2 + 1


def test_backdated_termination_restates_affected_months(spark, nine):
    months = {"joining_month_year": "2024-11", "termination_month_year": "2025-02"}
    updates_df = make_df(spark, [update(1, 4, 0, **months)], "employee_updates")
    assert table(headcount.headcount_restatement(nine, updates_df, "2025-06")) == [
        ("2025-02", 4, 3, 3, 3, 3, 4),
        ("2025-03", 4, 3, 0, 0, 0, 0),
        ("2025-04", 4, 4, 1, 1, 1, 0),
    ]


def test_segments_distinguish_null_values_from_subtotals(nine):
    rates = {
        row[:4]: row[4:]
        for row in attrition.attrition_by_segment(nine, "2025-04").collect()
    }
    assert rates[7, None, None, None] == (3, 5, 5, 125.0)
    assert rates[3, "Sales", None, None] == (1, 3, 1, 50.0)
    assert rates[1, "Sales", None, None] == (0, 1, 0, 0.0)
    assert rates[0, "HR", "Male", "26-35"] == (0, 0, 2, 0.0)


def test_forecast_backtest_with_two_months_of_history(nine):
    # Rates of 33.33% and 75% give a mean of 54.165 and a standard deviation and trend of 20.835.
    # The March forecast adds half the trend to the mean.
    assert table(forecast.forecast_backtest(nine, "2025-02", "2025-03")) == [
        ("2025-02", "2025-03", 1, 64.5825, 33.33, 95.835, 0.0, 64.5825, False)
    ]


def test_team_summary_risk_includes_only_scored_active_employees(spark):
    leaver = employee(
        3, attrition="Yes", termination_month_year="2025-03", engagement_score=1.0
    )
    team = [
        employee(1),
        employee(2, engagement_score=4.5),
        leaver,
        employee(4, manager_id=None),
    ]
    team.append(employee(5, engagement_score=math.nan))
    risks = enumerate([0.75, 0.6, 0.9, 0.9], start=1)
    scores_df = create_literal_df(
        spark, risks, "employee_id bigint, probability double"
    )
    [summary] = table(
        attrition.manager_team_summary(make_df(spark, team), scores_df, "2025-11")
    )
    assert summary == ("M1", 4, 3, 1, 4.0, 2, 1, pytest.approx(1.35))


@pytest.fixture(scope="module")
def performers(spark):
    """Return three employees, one of them without a performance rating.

    The base score is 18 + 14 + 14.4 + 5 + 5 + 5 = 61.4; courses add at most 10 points.
    """
    new_hire = employee(2, count_courses_done_last_year=4, joining_month_year="2024-02")
    return make_df(spark, [employee(1), new_hire, employee(3, performance_rating=None)])


def test_new_hire_affects_score_normalisation_from_joining_month(performers):
    rankings_df = performance.top_performers_by_month(
        performers, "2024-01", "2024-02", limit=2
    )
    columns = ("period", "rank", "employee_id", "overall_score", "previous_rank")
    assert table(performance.with_previous_rank(rankings_df).select(*columns)) == [
        ("2024-01", 1, 1, 71.4, None),
        ("2024-01", 2, 3, None, None),
        ("2024-02", 1, 2, 71.4, None),
        ("2024-02", 2, 1, 63.9, 1),
    ]


def test_tier_mix_includes_empty_tiers_and_unscored_employees(performers):
    assert table(
        performance.performance_tier_mix(performers, "2024-02").drop("department")
    ) == [
        ("Critical", 1, 1, 1 / 3, None),
        ("Exceptional", 0, 0, 0.0, None),
        ("High Performer", 1, 0, 1 / 3, 71.4),
        ("Needs Improvement", 0, 0, 0.0, None),
        ("Solid Performer", 1, 0, 1 / 3, 63.9),
    ]


def test_scorecard_logit_equals_sum_of_terms(spark):
    contractor = employee(
        2, overtime_done="Yes", contract_type="Contract", manager_id="M2"
    )
    df = make_df(spark, [employee(1), contractor, employee(3, base_pay=-1.0)])
    offsets_df = make_df(
        spark, [{"manager_id": "M2", "risk_offset": 0.25}], "manager_offsets"
    )
    risks_df = scorecard.with_risk(df, offsets_df).select(
        "employee_id", "logit", "probability"
    )
    base_logit = (
        -1.2 - 0.3 + 0.16 - 0.6 * math.log(901) - 3.5 - 0.24 - 0.1 + 0.16 + 0.24
    )
    base_logit += -0.2 - 0.36 - 0.03 + 0.05
    first, second, third = table(risks_df)
    assert first == pytest.approx((1, base_logit, 1 / (1 + math.exp(-base_logit))))
    assert second[1] == pytest.approx(base_logit + 0.15 + 0.4 + 0.25) and third == (
        3,
        None,
        None,
    )


def test_calibration_scales_odds_by_constant_factor(spark):
    # Calibrating a mean risk of 0.5 to a target of 0.2 divides the odds (1/3 and 3) by 4.
    risks = [(-math.log(3), 0.25), (math.log(3), 0.75), (None, None)]
    risks_df = create_literal_df(spark, risks, "logit double, probability double")
    calibrated = scorecard.calibrate_base_rate(risks_df, target=0.2).collect()
    assert [row.probability for row in calibrated] == pytest.approx(
        [1 / 13, 3 / 7, None]
    )


def test_drift_for_numeric_and_categorical_features(spark):
    baseline_rows = [
        (20, "Female"),
        (30, "Female"),
        (40, "Male"),
        (50, "Male"),
        (None, None),
    ]
    joiner_rows = [(10, "Female"), (20, "male"), (25, "male"), (60, "")]
    dfs = [
        make_df(
            spark,
            [
                employee(n, age=age, gender=gender)
                for n, (age, gender) in enumerate(rows)
            ],
        )
        for rows in (baseline_rows, joiner_rows)
    ]
    drift = {row.feature: row[1:] for row in feature_drift(*dfs).collect()}
    # At age 25, the empirical CDF is 0.25 for existing employees and 0.75 for new joiners.
    assert drift["age"] == (0.2, 0.0, 0.5, 0.5)
    assert drift["gender"] == (0.2, 0.0, 0.75, 0.5) and drift["base_pay"] == (
        0.0,
        0.0,
        0.0,
        0.0,
    )
