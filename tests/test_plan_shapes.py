"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from rosterlens.analytics.performance import top_performers_by_month
from rosterlens.plans import (
    attrition,
    evaluation,
    headcount,
    performance,
    risk,
    sampling,
    workforce,
)


@pytest.fixture
def plan_of(spark, small_dir, capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (workforce.employee_months, 1, 0),
        (workforce.employee_quality_audit, 1, 0),
        (workforce.hires_and_exits, 1, 0),
        (workforce.approx_feature_quantiles, 1, 1),
        (headcount.headcount_monthly, 1, 2),
        (headcount.dashboard_cards_history, 1, 2),
        (headcount.diversity_shares, 1, 4),
        (attrition.attrition_timeline, 1, 1),
        (attrition.manager_attrition_forecast, 1, 1),
        (attrition.attrition_by_segment, 1, 2),
        (performance.performance_scores, 2, 1),
        (risk.risk_scorecard, 2, 0),
        (evaluation.best_threshold, 2, 3),
        (evaluation.roc_auc, 2, 5),
    ],
)
def test_scan_and_shuffle_counts_and_no_slow_operators(plan_of, query, scans, shuffles):
    operators = parse_plan_operators(plan_of(query))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [
        name
        for name in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas", name)
    ]


def test_headcount_reads_only_the_two_month_columns(plan_of):
    read_schema = "struct<joining_month_year:string,termination_month_year:string>"
    assert f"ReadSchema: {read_schema}" in plan_of(headcount.headcount_monthly)


def test_top_risk_pushes_down_filters_and_limits_before_shuffle(plan_of):
    plan = plan_of(risk.top_risk_by_department)
    assert re.search(r"PushedFilters: .*Equal\w*\(attrition,No\)", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(probability,1.0\)", plan)
    assert "WindowGroupLimit Exchange" in " ".join(parse_plan_operators(plan))


def test_auc_aggregates_within_range_partitions_before_next_shuffle(plan_of):
    plan = plan_of(evaluation.roc_auc)
    downstream_ops = parse_plan_operators(
        plan[plan.index("Arguments: rangepartitioning") :]
    )
    assert [op for op in downstream_ops if op != "Project"][:2] == [
        "Sort",
        "HashAggregate",
    ]


def test_false_negatives_and_totals_reuse_materialized_join(plan_of):
    plan = plan_of(risk.missed_attritions)
    assert "Join" not in plan and "Scan parquet" not in plan


def test_synthetic_rows_are_exploded_after_last_shuffle(
    plan_of, nothing_fits_in_memory
):
    operators = parse_plan_operators(plan_of(sampling.smote_oversample))
    assert (
        "Exchange" in operators
        and "Exchange" not in operators[operators.index("Generate") :]
    )


def test_smote_avoids_interpreted_zip_with(plan_of):
    assert "zip_with" not in plan_of(sampling.smote_oversample)


def test_oversampling_plans_only_join_source_and_neighbour(
    plan_of, nothing_fits_in_memory
):
    assert "Range" not in parse_plan_operators(plan_of(sampling.balanced_training_set))
    assert (
        parse_plan_operators(plan_of(sampling.smote_oversample)).count("SortMergeJoin")
        == 2
    )


def test_top_performers_filters_monthly_scales_before_exploding(staff, capsys):
    top_performers_by_month(staff, "2024-01", "2024-11").explain()
    assert "Generate inline(filter(scales" in capsys.readouterr().out
