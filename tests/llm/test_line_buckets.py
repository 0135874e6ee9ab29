from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from rosterlens.llm import line_buckets
from rosterlens.llm.line_buckets import (
    band_buckets,
    bucket_pivot_pairs,
    densification_offsets,
    assign_node_ids,
    shingles,
)
from tests.llm.made_up import generate_text, table


def make_lines_df(spark, lines):
    return assign_node_ids(
        table(spark, list(enumerate(lines))).select("doc_id", "text")
    )


def shared(bucket_rows):
    nodes_by_bucket = defaultdict(set)
    for bucket, *nodes in bucket_rows:
        nodes_by_bucket[bucket].update(nodes)
    return {frozenset(nodes) for nodes in nodes_by_bucket.values() if len(nodes) > 1}


def reference_bands(hashes, bands, band_rows):
    min_hashes = {}
    for value in sorted(hashes, key=lambda value: value % 2**31, reverse=True):
        band, row = (value >> 48 & 65535) * bands >> 16, (
            value >> 32 & 65535
        ) * band_rows >> 16
        min_hashes[band, row] = value % 2**31
    for band in range(bands):
        probe_sequences = [
            [
                ((band + offset) % bands, row)
                for offset in densification_offsets(row, bands)
            ]
            for row in range(band_rows)
        ]
        signature = [
            next(
                ((slot, min_hashes[slot]) for slot in probes if slot in min_hashes),
                None,
            )
            for probes in probe_sequences
        ]
        if any(signature):
            yield band, *signature


@pytest.mark.parametrize(
    ("chars", "bands", "band_rows"), [(8, 27, 4), (3, 20, 3), (13, 1, 1)]
)
def test_buckets_match_reference_implementation(spark, chars, bands, band_rows):
    lines_df = make_lines_df(
        spark, [generate_text(size % 5, 200)[:size] for size in range(1, 700, 3)]
    )
    hashed_rows = lines_df.select(
        "node", "text", shingles(col("text"), chars)
    ).collect()
    for _, line, hashes in hashed_rows:
        expected_shingles = {
            line[i : i + chars] for i in range(max(len(line) - chars, 0) + 1)
        }
        assert len(set(hashes)) == len(expected_shingles)
    expected = [
        (key, node)
        for node, _, line_hashes in hashed_rows
        for key in reference_bands(line_hashes, bands, band_rows)
    ]
    actual = (
        band_buckets(lines_df, chars, bands, band_rows)
        .select("bucket", "node")
        .collect()
    )
    assert len(actual) == len(expected) and shared(actual) == shared(expected)


def test_signatures_do_not_shuffle_or_leak_temp_views(spark, capsys):
    tables_before = spark.catalog.listTables()
    band_buckets(make_lines_df(spark, ["one line", "another"]), 8, 27, 4).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.catalog.listTables() == tables_before


def test_skewed_bucket_is_salted_and_keeps_all_members(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "CROWD_STRIDE", 2)
    footer = generate_text("footer", 60)
    pair_text = generate_text("pair", 60)
    lines_df = make_lines_df(
        spark, [*(f"{footer} {n}" for n in range(600)), pair_text, f"{pair_text}!"]
    )
    buckets_df = band_buckets(lines_df, 8, 3, 4)
    assert (
        max(
            num_splits
            for _, num_splits, _ in line_buckets._find_skewed_buckets(buckets_df)
        )
        > 1
    )
    pivot_pairs = bucket_pivot_pairs(lines_df, 8, 3, 4).collect()
    assert shared(pivot_pairs) == shared(buckets_df.select("bucket", "node").collect())
    assert len({(bucket, pivot) for bucket, _, pivot in pivot_pairs}) == len(
        {row[0] for row in pivot_pairs}
    )
