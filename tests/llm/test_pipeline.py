"""Tests for the corpus pipeline, using synthetic documents and a synthetic benchmark."""

from collections import Counter

import pytest

import corpus_pipeline
from rosterlens.llm.tables import materialise
from tests.llm.made_up import (
    make_edge_case_rows,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.llm.test_sharding import assert_contiguous_slots

CLEAN_ROWS = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(90)]
INJECTED_ROWS = [
    (100, "buy### now### " * 30, "a"),
    (101, CLEAN_ROWS[5][1], "b"),
    (102, replace_random_words(CLEAN_ROWS[6][1], 1, 1), "c"),
    (
        103,
        f"{generate_text('before', 40)} {generate_text('item', 30)} {generate_text('after', 40)}",
        "a",
    ),
]


def write_data_dir(spark, folder, rows):
    with_conflicting_columns(table(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, [(1, generate_text("item", 30))], ITEMS_SCHEMA).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def ids(documents):
    return Counter(row["doc_id"] for row in documents.select("doc_id").collect())


def test_each_stage_removes_its_injected_rows(spark, tmp_path):
    folder = write_data_dir(spark, tmp_path, CLEAN_ROWS + INJECTED_ROWS)
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialise(stage(spark, tables[-1], folder), name))
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    raw, filtered, deduplicated, decontaminated, mix, sharded = map(ids, tables)
    assert [set(raw - filtered), set(filtered - deduplicated)] == [{100}, {101, 102}]
    assert decontaminated == Counter(range(90))
    by_source = Counter(doc_id % 3 for doc_id in mix.elements())
    assert [by_source[n] for n in range(3)] == pytest.approx(
        [56.25, 22.5, 11.25], abs=1
    )
    assert sharded == mix
    assert set(assert_contiguous_slots(tables[-1].collect())) == {2, 3}


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (
            corpus_pipeline.drop_junk,
            [9001, 9002, 9003, None, 9007, -(2**63), 2**63 - 1],
        ),
        (corpus_pipeline.drop_near_duplicates, [9004, 2**63 - 1]),
        (corpus_pipeline.drop_contaminated, []),
        (corpus_pipeline.deal_into_shards, []),
    ],
)
def test_stages_drop_expected_edge_case_rows(spark, tmp_path, stage, dropped):
    folder = write_data_dir(spark, tmp_path, make_edge_case_rows())
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert ids(stage(spark, documents, folder)) + Counter(dropped) == ids(documents)


def test_mixing_drops_only_edge_case_rows_without_words(spark, tmp_path):
    rows = [(*row[:2], None) for row in make_edge_case_rows()]
    folder = write_data_dir(spark, tmp_path, rows)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.mix_sources(spark, documents, folder)
    assert ids(mix) + Counter([9001, 9002, 9003, None]) == ids(documents)


def test_run_with_edge_case_rows_cleans_up_intermediate_tables(
    spark, tmp_path, own_work_folder
):
    result = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, CLEAN_ROWS + make_edge_case_rows())
    )
    assert sorted(
        path.name.partition("-")[0] for path in own_work_folder.iterdir()
    ) == [
        "earlier",
        "sharding",
    ]
    assert set() < ids(result).keys() - range(90) <= {None, 9004, 9005, 9006, 9008}
    assert_contiguous_slots(result.collect())


def test_empty_input_produces_empty_training_set(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
