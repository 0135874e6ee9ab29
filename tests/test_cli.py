import json
import logging
import shlex

import pytest
from pyspark.ml import PipelineModel

from rosterlens.analytics.risk_lists import with_scores
from rosterlens.cli import main
from rosterlens.jobs.attrition import attrition_rows, attrition_store, risk_list_rows
from rosterlens.plans.reports import ATTRITION_REPORT_SQL
from rosterlens.sources.store import Table
from rosterlens.sources.tables import load_employees, load_scores
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command))


def test_end_to_end_from_export_to_reports_and_scores(
    spark, run, small_dir, tmp_path, capsys
):
    employees_path = f"{tmp_path}/out/employees"
    model_path = f"{tmp_path}/model"
    employees_pdf = spark.read.parquet(f"{small_dir}/employees.parquet").toPandas()
    ids = " ".join(map(str, employees_pdf.employee_id[:2]))
    active_pdf = employees_pdf[
        (employees_pdf.attrition == "No") & (employees_pdf.department != "")
    ]
    assert (
        run(
            f"export --employees {small_dir}/employees.parquet --output {tmp_path}/export"
        )
        == 0
    )
    export_path = capsys.readouterr().out.strip()
    for command in (
        f"monthly --lines {export_path} --output {tmp_path}/out --reports directory"
        " --first 2025-01 --last 2025-10 --period 2025-10",
        f"train --employees {employees_path} --model {model_path} --family logistic"
        """ --settings '{"balancing": "weights"}'""",
        f"attrition-report --employees {employees_path} --model {model_path} --period 2025-10"
        f" --output {tmp_path}/attrition",
        f"score --employees {export_path} --model {model_path} --ids {ids} --output {tmp_path}/scores",
    ):
        assert run(command) == 0
    assert Table(spark, f"{tmp_path}/out/directory").read().count() == len(
        employees_pdf
    )
    report_df = attrition_store(spark, f"{tmp_path}/attrition").read()
    assert (
        risk_list_rows(report_df).count()
        == active_pdf.department.value_counts().clip(0, 10).sum()
    )
    assert Table(spark, f"{tmp_path}/scores").read().count() == 2


@pytest.mark.parametrize(
    "command, result",
    [
        ("ingest --lines {0}/employee_lines.parquet", "employees"),
        ("directory --employees {0}/employees.parquet", ""),
        ("dashboard --employees {0}/employees.parquet", ""),
        (
            "diversity-report --employees {0}/employees.parquet --first 2025-1 --last 2025-2",
            "",
        ),
        (
            "performance-report --employees {0}/employees.parquet --period 2025-1 --limit 2",
            "",
        ),
        (
            "performance-backfill --employees {0}/employees.parquet --first 2025-1 --last 2025-2",
            "",
        ),
        (
            "merge --employees {0}/employees.parquet --updates {0}/employee_updates.parquet",
            "changes",
        ),
        (
            "review-outcomes --employees {0}/employees.parquet"
            " --scores {0}/outside_scores.parquet --updates {0}/employee_updates.parquet",
            "",
        ),
        ("query --name cohort_retention --tables {0}", ""),
        ("stream-ingest --lines {0}/employee_lines.parquet", "landing"),
        ("stream-activity --updates {0}/employee_updates.parquet", "counts"),
        (
            "stream-directory --employees {0}/employees.parquet"
            " --updates {0}/employee_updates.parquet",
            "directory/changes",
        ),
    ],
    ids=lambda text: text.partition(" ")[0],
)
def test_command_writes_output_table(spark, run, small_dir, tmp_path, command, result):
    assert run(f"{command.format(small_dir)} --output {tmp_path}") == 0
    assert not Table(spark, tmp_path / result).read().isEmpty()


def test_compacts_updates_and_purges_deleted_employees(spark, run, small_dir, tmp_path):
    updates_arg = f"--updates {small_dir}/employee_updates.parquet"
    employees_arg = f"--employees {small_dir}/employees.parquet"
    stores = {"directory": f"{tmp_path}/names"}
    for command in (
        f"merge {employees_arg} {updates_arg} --output {tmp_path}/merged",
        f"fold --store {tmp_path}/merged",
        f"directory {employees_arg} --output {tmp_path}/names",
        f"purge {updates_arg} --stores '{json.dumps(stores)}'",
    ):
        assert run(command) == 0
    deleted_df = Table(spark, tmp_path / "merged/snapshot").read().where("is_deleted")
    directory_df = Table(spark, tmp_path / "names").read()
    assert (
        not deleted_df.isEmpty()
        and directory_df.join(deleted_df, "employee_id").isEmpty()
    )


def test_purge_fails_when_directories_from_previous_runs_remain(
    run, small_dir, tmp_path, monkeypatch, capsys
):
    assert (
        run(f"directory --employees {small_dir}/employees.parquet --output {tmp_path}")
        == 0
    )
    monkeypatch.setattr("rosterlens.sources.files._made_in_this_run", set())
    stores = json.dumps({"directory": str(tmp_path)})
    assert (
        run(f"purge --updates {small_dir}/employee_updates.parquet --stores '{stores}'")
        == 1
    )
    assert capsys.readouterr().out.split() == [f"{tmp_path}/v000001/data"]
    assert (tmp_path / "v000001/data").exists()


def test_saves_and_applies_forest_and_scorecard_models(
    spark, run, small_dir, staff, tmp_path
):
    employees_arg = f"--employees {small_dir}/employees.parquet"
    forest_arg = f"--model {tmp_path}/forest"
    scorecard_arg = f"--model {tmp_path}/scorecard"
    for command in (
        f"""out-of-bag {employees_arg} {forest_arg} --settings '{{"trees": 3}}' --output {tmp_path}/risks""",
        f"explain {employees_arg} {forest_arg} --output {tmp_path}/reasons",
        f"export-pipeline {forest_arg} --output {tmp_path}/pipeline",
        f"fit-scorecard {employees_arg} {scorecard_arg}",
        f"apply-scorecard {employees_arg} {scorecard_arg} --output {tmp_path}/logits",
    ):
        assert run(command) == 0
    results = [
        Table(spark, tmp_path / name).read() for name in ("risks", "reasons", "logits")
    ]
    results.append(PipelineModel.load(f"{tmp_path}/pipeline").transform(staff))
    assert {len(df.select("probability").collect()) for df in results} == {
        staff.count()
    }


def test_bucketed_tables_join_without_shuffle_and_cannot_be_overwritten(
    spark, run, small_dir, tmp_path, capsys, nothing_fits_in_memory
):
    bucket_command = (
        f"bucket --employees {small_dir}/employees.parquet --prefix november --buckets 3"
        f" --scores {small_dir}/outside_scores.parquet --output {tmp_path}/buckets"
    )
    assert [run(bucket_command), run(bucket_command)] == [0, 1]
    employees = "table:november_employees"
    scores = "table:november_scores"
    with_scores(load_employees(spark, employees), load_scores(spark, scores)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan

    report_command = (
        f"attrition-report-from-scores --employees {employees} --scores {scores}"
    )
    assert run(f"{report_command} --period 2025-11 --output {tmp_path}/attrition") == 0
    report_df = attrition_store(spark, f"{tmp_path}/attrition").read()
    assert_matches_sql(attrition_rows(report_df), small_dir, ATTRITION_REPORT_SQL)


def test_failed_stage_returns_nonzero_exit_code(run, small_dir, tmp_path, caplog):
    wrong_schema_path = f"{small_dir}/outside_scores.parquet"
    period_args = "--first 2025-01 --last 2025-02 --period 2025-02"
    with caplog.at_level(logging.ERROR):
        assert (
            run(
                f"monthly --lines {wrong_schema_path} --output {tmp_path} {period_args}"
            )
            == 1
        )
    assert "stage employees" in caplog.text and "line_text" in caplog.text


def test_missing_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["dashboard", "--employees", "somewhere"])
    assert "--output" in capsys.readouterr().err


def test_forest_sizes_are_stored_by_family(spark, run, small_dir, tmp_path, capsys):
    command = (
        f"forest-sizes --employees {small_dir}/employees.parquet --output {tmp_path}"
    )
    downscale_args = "--folds 2 --tree-scale 0.02 --depth-scale 0.1"
    assert run(f"{command} --families logistic balanced_forest {downscale_args}") == 0
    assert "is_enough" in capsys.readouterr().out
    assert Table(spark, f"{tmp_path}/balanced_forest").read().count() == 6 * 3
    assert run(f"{command} --families logistic") != 0
