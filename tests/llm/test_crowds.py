"""Tests that joins on skewed keys are balanced across partitions without changing the result."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from rosterlens.llm.components import connected_components, update_components
from rosterlens.llm.crowds import SkewedKeys
from rosterlens.llm.decontamination import find_contamination
from rosterlens.llm.near_dedup import find_near_duplicate_groups
from tests.llm.made_up import sort_rows, generate_text, table

EDGES_SCHEMA = pa.struct([("left", pa.int64()), ("right", pa.int64())])
ITEMS_SCHEMA = pa.struct([("item_id", pa.int64()), ("text", pa.string())])
HOT_KEY_ROWS = 1500


def max_load_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def shares(nothing_fits_in_memory, configure, monkeypatch):
    """Record the largest partition share per join key, for joins of ``HOT_KEY_ROWS``+ rows."""
    configure("spark.sql.adaptive.skewJoin.enabled", "false")
    max_share_by_key = {}
    original_join = SkewedKeys.join

    def instrumented_join(skewed_keys, left_df, right_df, key, *args, **kwargs):
        joined_df = original_join(skewed_keys, left_df, right_df, key, *args, **kwargs)
        if skewed_keys.rows >= HOT_KEY_ROWS:
            max_share_by_key[key] = max(
                max_share_by_key.get(key, 0), max_load_share(joined_df)
            )
        return joined_df

    monkeypatch.setattr(SkewedKeys, "join", instrumented_join)
    return max_share_by_key


def test_detects_only_keys_above_skew_threshold(spark):
    df = spark.range(3200).selectExpr(
        "if(id % 2 = 0, -7L, id) AS one", "if(id < 400, 1L << 40, NULL) AS other"
    )
    assert SkewedKeys.of(df, "one") == SkewedKeys(3200, {-7: 8})
    assert SkewedKeys.of(df, "other") == SkewedKeys(400, {2**40: 7})
    assert SkewedKeys.of(df, "one", "other") == SkewedKeys(3600, {-7: 8, 2**40: 2})
    assert SkewedKeys.of(df.limit(0), "one") == SkewedKeys(0, {})


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits_in_memory, how):
    left_df = spark.range(3000).withColumn(
        "key", expr("if(id % 4 > 0, 0, nullif(id, 8))")
    )
    right_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS value")
    salted_df = SkewedKeys.of(left_df, "key").join(
        left_df, right_df, "key", ["id"], how
    )
    unsalted_df = left_df.join(right_df, "key", how)
    assert salted_df.columns == unsalted_df.columns and sort_rows(
        salted_df.collect()
    ) == sort_rows(unsalted_df.collect())
    assert max_load_share(salted_df) < 0.5 < max_load_share(unsalted_df)


def test_hubs_and_giant_components_do_not_skew_partitions(spark, shares):
    edges = [(0, leaf) for leaf in range(1, HOT_KEY_ROWS)]
    edges += [
        (leaf, 3 * HOT_KEY_ROWS) for leaf in range(HOT_KEY_ROWS, 2 * HOT_KEY_ROWS)
    ]
    components_df = connected_components(table(spark, edges, EDGES_SCHEMA))
    assert sorted(
        Counter(row.component for row in components_df.collect()).values()
    ) == [HOT_KEY_ROWS, HOT_KEY_ROWS + 1]
    merged_df = update_components(
        components_df, table(spark, [(5, HOT_KEY_ROWS + 5)], EDGES_SCHEMA)
    )
    assert list(Counter(row.component for row in merged_df.collect()).values()) == [
        2 * HOT_KEY_ROWS + 1
    ]
    assert (
        shares.keys() == {"left", "right", "component"} and max(shares.values()) < 0.5
    )


def test_large_near_duplicate_group_does_not_skew_partitions(spark, shares):
    rows = [
        (doc_id, f"{generate_text('original', 60)} {doc_id}")
        for doc_id in range(HOT_KEY_ROWS)
    ] + [(-1, generate_text(1, 60))]
    groups = find_near_duplicate_groups(table(spark, rows)).collect()
    assert Counter(row.component_id for row in groups) == {0: HOT_KEY_ROWS, -1: 1}
    assert shares.keys() >= {"left", "right", "node"} and max(shares.values()) < 0.6


def test_frequently_quoted_item_does_not_skew_partitions(spark, shares):
    item_text = generate_text("quoted", 5)
    rows = [
        (doc_id, f"{generate_text(doc_id, 9)} {item_text}")
        for doc_id in range(HOT_KEY_ROWS)
    ] + [(-1, generate_text("own", 30))]
    results = find_contamination(
        table(spark, rows), table(spark, [(1, item_text)], ITEMS_SCHEMA)
    ).collect()
    assert {row.doc_id for row in results if row.contaminated} == set(
        range(HOT_KEY_ROWS)
    )
    assert shares.keys() == {"seed", "item"} and max(shares.values()) < 0.6
