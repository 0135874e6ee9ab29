"""Tests for streaming jobs with out-of-order micro-batches, restarts and crashes between writes."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from rosterlens.plans import streams
from rosterlens.schema import TABLE_SCHEMAS
from rosterlens.sources import files, store
from rosterlens.sources.tables import read_table, stream_parquet
from rosterlens.streaming.activity import UpdateActivity
from rosterlens.streaming.directory import LiveDirectory
from rosterlens.streaming.headcount import LiveHeadcount
from rosterlens.streaming.ingest import LineIngest
from rosterlens.streaming.watchlist import RiskWatchlist
from tests.builders import (
    make_edge_case_tables,
    append_parquet_file,
    employee,
    make_df,
    update,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, failing each sink's commit once in the second."""
    monkeypatch.setattr(store, "MERGE_FACTOR", 1.5)
    original_commit = files.write_json_atomically
    failed_targets = set()

    def flaky_commit(session, path, content):
        target = path.rsplit("/", 2)[0]
        if content["label"] == "batch 1" and target not in failed_targets:
            failed_targets.add(target)
            raise OSError("connection lost")
        original_commit(session, path, content)

    monkeypatch.setattr(files, "write_json_atomically", flaky_commit)

    def run_batches(table, start_query):
        rows = make_edge_case_tables(seed=1)[table]
        input_dir = tmp_path / "inbox"
        for batch_index in range(3):
            append_parquet_file(input_dir, table, rows[batch_index::3])
            while True:
                previous_failures = len(failed_targets)
                try:
                    start_query(
                        stream_parquet(spark, str(input_dir), TABLE_SCHEMAS[table])
                    ).awaitTermination()
                    break
                except StreamingQueryException:
                    if len(failed_targets) == previous_failures:
                        raise
        assert failed_targets

    return run_batches


@pytest.fixture
def snapshot(spark, awkward_dir):
    return read_table(spark, awkward_dir, "employees")


def test_lines_are_ingested_exactly_once(spark, feed, awkward_dir, tmp_path):
    job = LineIngest(spark, f"{tmp_path}/out")
    feed("employee_lines", job.start)
    job.apply(read_table(spark, awkward_dir, "employee_lines"), "batch 2")
    assert_matches_sql(job.tally.read(), awkward_dir, streams.STREAM_CSV_INGEST_SQL)
    row_counts = (job.landing.read().count(), job.quarantine.read().count())
    assert row_counts == job.tally.read().groupBy().sum("accepted", "rejected").first()


def test_directory_upserts_streamed_updates(
    spark, feed, snapshot, awkward_dir, tmp_path
):
    job = LiveDirectory(spark, f"{tmp_path}/out")
    feed("employee_updates", lambda updates_df: job.start(snapshot, updates_df))
    assert_matches_sql(
        job.directory.read(), awkward_dir, streams.STREAM_DIRECTORY_UPSERT_SQL
    )
    replayed_df = read_table(spark, awkward_dir, "employee_updates")
    assert job.directory.effective_changes(replayed_df).isEmpty()
    assert job.directory.snapshot.superseded() == []


def test_headcount_chart_reflects_streamed_updates(
    spark, feed, snapshot, awkward_dir, tmp_path
):
    job = LiveHeadcount(spark, f"{tmp_path}/out")
    feed("employee_updates", lambda updates_df: job.start(snapshot, updates_df))
    assert_matches_sql(
        job.chart.read(), awkward_dir, streams.STREAM_HEADCOUNT_MONTHLY_SQL
    )


def test_headcount_chart_drops_leading_months_when_earliest_hire_is_deleted(
    spark, tmp_path
):
    employees_df = make_df(
        spark, [employee(1, joining_month_year="2001-01"), employee(2)]
    )
    append_parquet_file(
        tmp_path / "inbox", "employee_updates", [update(1, 1, 0, is_deleted=True)]
    )
    updates_df = stream_parquet(
        spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["employee_updates"]
    )
    job = LiveHeadcount(spark, f"{tmp_path}/out")
    job.start(employees_df, updates_df).awaitTermination()
    assert job.chart.read().collect() == [("2021-01", 1, 1, 0)]


def test_activity_counts_unique_updates_by_utc_date(
    spark, feed, awkward_dir, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    job = UpdateActivity(spark, f"{tmp_path}/out")
    feed("employee_updates", job.start)
    assert_matches_sql(
        job.counts.read(), awkward_dir, streams.STREAM_UPDATE_ACTIVITY_SQL
    )


def test_file_with_old_mtime_is_processed(spark, tmp_path):
    job = UpdateActivity(spark, f"{tmp_path}/out")
    input_dir = tmp_path / "inbox"
    for update_id, mtime in enumerate([1_700_000_000, 1_000_000_000]):
        append_parquet_file(input_dir, "employee_updates", [update(update_id, 1, 0)])
        os.utime(max(input_dir.iterdir()), (mtime, mtime))
        job.start(
            stream_parquet(spark, str(input_dir), TABLE_SCHEMAS["employee_updates"])
        ).awaitTermination()
    assert job.counts.read().first().updates == 2


def test_watchlist_reflects_streamed_updates(
    spark, feed, snapshot, awkward_dir, tmp_path
):
    job = RiskWatchlist(
        spark, f"{tmp_path}/out", read_table(spark, awkward_dir, "manager_offsets")
    )
    feed("employee_updates", lambda updates_df: job.start(snapshot, updates_df))
    assert_matches_sql(
        job.watchlist.read(), awkward_dir, streams.STREAM_RISK_WATCHLIST_SQL
    )


def test_watchlist_replaces_removed_employee_with_next_ranked(spark, tmp_path):
    employees_df = make_df(
        spark, [employee(n, engagement_score=float(n)) for n in range(1, 6)]
    )
    job = RiskWatchlist(
        spark, f"{tmp_path}/out", make_df(spark, [], "manager_offsets"), limit=2
    )
    steps = [
        ([update(1, 5, 1, engagement_score=0.5)], [5, 1]),
        (
            [update(2, 5, 2, attrition="Yes"), update(3, 2, 2, engagement_score=4.5)],
            [1, 3],
        ),
    ]
    for changes, expected_ids in steps:
        append_parquet_file(tmp_path / "inbox", "employee_updates", changes)
        updates_df = stream_parquet(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["employee_updates"]
        )
        job.start(employees_df, updates_df).awaitTermination()
        ranked_rows = job.watchlist.read().orderBy("rank").collect()
        assert [row.employee_id for row in ranked_rows] == expected_ids
