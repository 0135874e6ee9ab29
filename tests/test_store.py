import re
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rosterlens.operators import lookup
from rosterlens.session import (
    checkpoint,
    create_literal_df,
    new_work_dir,
    shared_folder,
)
from rosterlens.sources import files, store
from rosterlens.sources.employee_table import EmployeeTable
from rosterlens.sources.store import (
    CompactingTable,
    CountsTable,
    KeyedTable,
    NoCommittedVersionError,
    PeriodTable,
    Table,
)
from tests.builders import employee, make_df, update


def pairs(spark, **values):
    return create_literal_df(spark, values.items(), "key string, value bigint")


def content(df):
    return sorted((row.key, row.value) for row in df.collect())


def test_replace_overwrites_rows_with_snapshot_isolation(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(pairs(spark, a=1))
    table.append(pairs(spark, b=2))
    snapshot_df = table.read()
    table.replace(pairs(spark))
    assert content(table.read()) == []
    assert content(snapshot_df) == [("a", 1), ("b", 2)]
    assert [Path(data_dir).parent.name for data_dir in table.superseded()] == [
        "v000001",
        "v000002",
    ]


def test_failed_write_is_never_visible(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(pairs(spark, a=1), "first")
    failing_col = when(col("id") < 99, col("id")).otherwise(raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).select(lit("b").alias("key"), failing_col.alias("value"))
        )
    assert content(table.read()) == [("a", 1)] and table.was_written_by("first")
    table.replace(pairs(spark, c=3))
    assert content(table.read()) == [("c", 3)]


def test_read_without_commit_raises_and_replace_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "valuable.txt").write_text("keep")
    with pytest.raises(NoCommittedVersionError):
        Table(spark, tmp_path).read()
    Table(spark, tmp_path).replace(pairs(spark, a=1))
    assert (tmp_path / "valuable.txt").read_text() == "keep"


def test_version_increments_after_thousands_of_existing_versions(spark, tmp_path):
    table_dir = tmp_path / "north,south and east"
    for version in range(1, 5001):
        (table_dir / f"v{version:06d}").mkdir(parents=True)
    table = Table(spark, table_dir)
    table.replace(pairs(spark, a=1))
    assert table.current().data.endswith("v005001/data")


def test_upserts_and_counts_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_FACTOR", 2.5)
    keyed_table = KeyedTable(spark, tmp_path / "keyed", ["key"])
    counts_table = CountsTable(spark, tmp_path / "counts", ["key"])
    for values in ({"a": 1, "z": 1}, {"a": 2}, {"b": 3}, {"a": 4, "c": 4}):
        keyed_table.upsert(pairs(spark, **values))
        counts_table.add(pairs(spark, **values))
    assert len(keyed_table.parts()) == 2
    assert content(keyed_table.read()) == [("a", 4), ("b", 3), ("c", 4), ("z", 1)]
    assert content(keyed_table.latest()) == [("c", 4)]
    assert content(counts_table.read()) == [("a", 7), ("b", 3), ("c", 4), ("z", 1)]


def test_period_filter_prunes_partitions(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(store, "MERGE_FACTOR", 1.9)
    table = PeriodTable(spark, tmp_path, "key")
    for values in (
        {"2025-01": 1, "2025-02": 1},
        {"2025-02": 2, "2025-03": 2},
        {"2025-02": 3},
        {},
    ):
        table.upsert(pairs(spark, **values))
    assert len(table.parts()) == 3
    assert content(table.read()) == [("2025-01", 1), ("2025-02", 3), ("2025-03", 2)]

    for file in tmp_path.glob("*/data/key=2025-0[13]/*.parquet"):
        file.write_bytes(b"damaged on purpose")
    february_df = table.read().filter("key = '2025-02'")
    february_df.explain("formatted")
    assert (
        len(re.findall(r"PartitionFilters: .* = 2025-02", capsys.readouterr().out)) == 2
    )
    assert content(february_df) == [("2025-02", 3)]


def test_late_arriving_updates_do_not_overwrite_newer_records(spark, tmp_path):
    table = EmployeeTable(spark, tmp_path)
    table.start_from(make_df(spark, map(employee, (1, 2, 3, 4))))
    newer = [
        update(1, 1, 9, age=51),
        update(2, 2, 9, is_deleted=True),
        update(3, 5, 9, age=None),
    ]
    older = [update(4, 1, 3, age=41), update(5, 2, 3), update(6, 3, 3, is_deleted=True)]
    same_time_higher_id = [update(7, 3, 3, age=33)]
    for batch in (newer, older, same_time_higher_id, newer + older):
        table.merge(make_df(spark, batch, "employee_updates"))
        if batch is older:
            table.fold()
    actual = {
        row.employee_id: (row.age, row.last_update_id) for row in table.read().collect()
    }
    assert actual == {1: (51, 1), 3: (33, 7), 4: (30, None), 5: (None, 3)}
    assert table.snapshot.read().filter("employee_id = 2").first().full_name is None


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_interrupted_merge_or_compaction_is_consistent_and_retryable(
    spark, tmp_path, commits
):
    table = EmployeeTable(spark, tmp_path)
    table.start_from(make_df(spark, [employee(1), employee(2)]))
    table.merge(make_df(spark, [update(0, 1, -1, age=31)], "employee_updates"))
    updates_df = make_df(
        spark, [update(1, 1, 0, is_deleted=True), update(2, 3, 0)], "employee_updates"
    )
    side_effects = [mock.DEFAULT] * commits + [OSError("stopped")]
    mock_commit = mock.Mock(wraps=files.write_json_atomically, side_effect=side_effects)
    with (
        mock.patch.object(files, "write_json_atomically", mock_commit),
        pytest.raises(OSError),
    ):
        table.merge(updates_df)
        table.fold()
    assert {row.employee_id for row in table.read().collect()} == (
        {2, 3} if commits else {1, 2}
    )
    table.merge(updates_df)
    table.fold()
    assert sorted(row.employee_id for row in table.read().collect()) == [2, 3]


def test_compacting_small_appends_does_not_rewrite_large_part(spark, tmp_path):
    table = CompactingTable(spark, tmp_path, ordered_by="id")
    table.add(spark.range(100_000))
    for batch in range(20):
        table.add(spark.range(-10 * batch - 10, -10 * batch, numPartitions=1))
    assert table.parts()[0].number == 1 and len(table.parts()) < 12
    assert table.read().distinct().count() == table.read().count() == 100_200


def test_opening_table_reads_one_commit_and_lists_versions_once(spark, tmp_path):
    for value in range(3):
        Table(spark, tmp_path).append(pairs(spark, a=value))
    with (
        mock.patch.object(files, "read_json", wraps=files.read_json) as read_spy,
        mock.patch.object(
            files, "matching_names", wraps=files.matching_names
        ) as list_spy,
    ):
        table = Table(spark, tmp_path)
        assert (table.read().count(), read_spy.call_count) == (3, 1)
        table.append(pairs(spark, a=3))
        assert (table.read().count(), list_spy.call_count) == (4, 1)


def test_small_lookup_avoids_full_table_shuffle(
    spark, tmp_path, capsys, configure, monkeypatch
):
    table = EmployeeTable(spark, tmp_path)
    table.start_from(make_df(spark, map(employee, range(200))))
    table.merge(
        make_df(spark, [update(n, n, 0, age=n) for n in range(100)], "employee_updates")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 1000)
    records_df = table.records_for(make_df(spark, map(employee, (7, 150, 999))))
    assert sorted(records_df.select("employee_id", "age").collect()) == [
        (7, 7),
        (150, 30),
    ]
    records_df.explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(r"^\(\d+\) (\w*Exchange|\w*Join)", plan, re.MULTILINE)
    assert operators == ["BroadcastExchange", "BroadcastHashJoin"] * 2 + ["Exchange"]
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(employee_id,7\)", plan))
        == 2
    )


def test_id_range_filter_includes_all_ids_and_excludes_gaps(spark):
    ids = [-(2**63), *range(0, 5000, 50), *range(10**17, 10**17 + 9), 2**63 - 1]
    ids_df = create_literal_df(spark, zip(ids), "employee_id bigint")
    gap_ids_df = create_literal_df(
        spark, zip([-9, 10**9, 10**18]), "employee_id bigint"
    )
    matched_rows = (
        ids_df.union(gap_ids_df).filter(lookup.id_range_filter(ids_df)).collect()
    )
    assert sorted(row.employee_id for row in matched_rows) == ids
    assert ids_df.filter(lookup.id_range_filter(ids_df.limit(0))).isEmpty()


def test_cleanup_only_removes_data_written_by_current_run(spark, tmp_path, monkeypatch):
    Table(spark, tmp_path).replace(pairs(spark, a=1))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    table = Table(spark, tmp_path)
    for value in (2, 3):
        table.replace(pairs(spark, a=value))
    assert table.remove_superseded() == [f"{tmp_path}/v000001/data"]
    assert [path.parent.name for path in sorted(tmp_path.glob("*/data"))] == [
        "v000001",
        "v000003",
    ]
    with pytest.raises(PermissionError):
        files.remove_owned_dir(spark, str(tmp_path))


def test_checkpoints_and_work_dirs_use_shared_folder(spark):
    checkpoint(spark.range(3))
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "job").startswith(shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
