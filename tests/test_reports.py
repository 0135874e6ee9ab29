import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import map_keys, raise_error

from rosterlens.functions.bands import AGE_BANDS, TENURE_BANDS
from rosterlens.jobs import monthly
from rosterlens.jobs.attrition import publish_attrition
from rosterlens.jobs.dashboard import publish_dashboard
from rosterlens.jobs.directory import RefreshCounts, refresh_directory
from rosterlens.jobs.diversity import publish_diversity
from rosterlens.jobs.monthly import MonthlyRun, StageError
from rosterlens.jobs.performance import performance_rows, publish_performance
from rosterlens.plans import reports
from rosterlens.schema import MissingColumnsError
from rosterlens.sources.store import Table
from tests.builders import CSV_HEADER, csv_line, employee, make_df
from tests.comparison import assert_matches_sql, run_sql


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_refresh_overwrites_employee_directory(spark, tmp_path):
    path = f"{tmp_path}/directory"
    (tmp_path / "staff.csv").write_text(f"{CSV_HEADER}\n{csv_line(employee(9))}\n")
    employees_df = make_df(spark, [employee(1), employee(2)])
    assert refresh_directory(spark, employees_df, path) == RefreshCounts(
        removed=0, inserted=2
    )
    assert refresh_directory(spark, f"{tmp_path}/staff.csv", path) == RefreshCounts(
        2, 1
    )
    with pytest.raises(MissingColumnsError, match="job_role"):
        refresh_directory(spark, employees_df.drop("job_role"), path)
    assert [row.employee_id for row in Table(spark, path).read().collect()] == [9]
    assert refresh_directory(spark, employees_df.limit(0), path) == RefreshCounts(1, 0)


def test_dashboard_is_single_document_preserved_on_failure(spark, staff, tmp_path):
    publish_dashboard(spark, make_df(spark, [employee(1)]), tmp_path)
    [document] = publish_dashboard(spark, staff, tmp_path).read().collect()
    months = [point.month for point in document.overview_chart]
    assert months == sorted(months) and document.current_month == months[-1]
    assert document.cards.total_employees == document.overview_chart[-1].total_employees
    failing_df = staff.withColumn(
        "gender", raise_error("source went away").cast("string")
    )
    with pytest.raises(Exception, match="source went away"):
        publish_dashboard(spark, failing_df, tmp_path)
    assert Table(spark, tmp_path).read().collect() == [document]


def test_diversity_upsert_overwrites_only_affected_periods(spark, tmp_path):
    initial_df = make_df(
        spark, [employee(1, gender="Other"), employee(2, department="Stores", age=60)]
    )
    publish_diversity(spark, initial_df, tmp_path, "2020-12", "2021-03")
    initial_mtimes = get_file_mtimes(tmp_path)
    updated_df = make_df(
        spark, [employee(1, gender=None, termination_month_year="2021-02")]
    )
    table = publish_diversity(spark, updated_df, tmp_path, "2021-02", "2021-03")

    january, february, march = table.read().orderBy("period").collect()
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert [row.write_no for row in (january, february, march)] == [1, 2, 1]
    assert january.timestamp < february.timestamp and january.frequency == "month"
    assert january.diversity_by_department == {
        "Sales": {"Other": 1},
        "Stores": {"Female": 1},
    }
    assert (february.gender_distribution, february.diversity_by_department) == ({}, {})
    bands = map_keys("age_distribution"), map_keys("tenure_distribution")
    assert table.read().select(*bands).first() == (list(AGE_BANDS), list(TENURE_BANDS))


def test_latest_report_json_matches_sql_counts(spark, awkward_dir, empty_dir):
    counts = defaultdict(lambda: defaultdict(dict))
    for row in run_sql(awkward_dir, reports.DIVERSITY_REPORT_SQL).to_pylist():
        counts[row["period"], row["section"]][row["department"]][row["category"]] = row[
            "employees"
        ]
    actual = sorted(reports.latest_report_json(spark, awkward_dir).collect())
    assert [row[:2] for row in actual] == [(1, "2025-11"), (2, "2025-06")]
    for _, period, total, document in actual:
        assert total == counts[period, "total"][""]["all"]
        assert json.loads(document) == {
            "frequency": "month",
            "period": period,
            "totalActiveEmployees": total,
            "gender_distribution": counts[period, "gender"][""],
            "age_distribution": counts[period, "age"][""],
            "tenure_distribution": counts[period, "tenure"][""],
            "diversity_by_department": counts[period, "department_gender"],
        }
    assert reports.latest_report_json(spark, empty_dir).isEmpty()


def test_rerun_keeps_one_performance_document_per_period(spark, tmp_path):
    employees_df = make_df(
        spark, [employee(n, engagement_score=float(n)) for n in range(1, 5)]
    )
    for period, limit in [
        ("2024-10", 1),
        ("2024-11", 3),
        ("2024-11", 2),
        ("2019-01", 2),
    ]:
        table = publish_performance(spark, employees_df, tmp_path, period, limit)
    ranked_df = performance_rows(table.read()).select("period", "rank", "employee_id")
    assert sorted(ranked_df.collect()) == [
        ("2024-10", 1, 4),
        ("2024-11", 1, 4),
        ("2024-11", 2, 3),
    ]
    assert table.read().count() == 2


def test_attrition_documents_are_upserted_by_report_date(spark, tmp_path):
    employees_df = make_df(spark, [employee(1), employee(2)])
    scores_df = make_df(
        spark, [{"employee_id": 2, "probability": 0.12345}], "outside_scores"
    )
    for as_of in ("2024-12", "2025-3", "2025-03"):
        table = publish_attrition(spark, employees_df, scores_df, tmp_path, as_of)
    earlier, later = table.read().orderBy("reportDate").collect()
    assert [row[:2] for row in (earlier, later)] == [
        ("2024-12", 2024),
        ("2025-03", 2025),
    ]
    assert later.overallMetrics.totalEmployees == 2
    assert [month.type for month in later.attritionTimeline] == ["actual"] * 3 + [
        "predicted"
    ] * 9
    assert later.topRiskEmployeesByDepartment == [
        ("Sales", [(1, 2, "Ansa Verlo", 30, "Clerk", 4, 3.5, 3.0, 12.34)])
    ]


def test_failed_monthly_run_resumes_and_skips_completed_stages(
    spark, small_dir, tmp_path, monkeypatch
):
    def create_run():
        input_path = f"{small_dir}/employee_lines.parquet"
        return MonthlyRun(
            spark, input_path, str(tmp_path), "2020-01", "2025-11", "2024-11"
        )

    with monkeypatch.context() as patch:
        patch.setattr(monthly, "publish_diversity", None)
        with pytest.raises(StageError, match="stage diversity"):
            create_run().run()
    assert create_run().finished_stages() == [
        "employees",
        "directory",
        "dashboard",
        "performance",
    ]
    assert create_run().run() == ["diversity"]
    final_mtimes = get_file_mtimes(tmp_path)
    assert create_run().run() == [] and get_file_mtimes(tmp_path) == final_mtimes
    assert_matches_sql(
        create_run().inventory(), small_dir, reports.MONTHLY_REPORTING_RUN_SQL
    )


def test_new_input_file_starts_new_monthly_run(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for n in (1, 2):
        (tmp_path / f"in/site{n}.csv").write_text(
            f"{CSV_HEADER}\n{csv_line(employee(n))}\n"
        )
        run = MonthlyRun(spark, f"{tmp_path}/in", f"{tmp_path}/out", *["2025-01"] * 3)
        assert run.run(["directory"]) == ["employees", "directory"]
        assert run.inventory().collect() == [("directory", "all", n)]
