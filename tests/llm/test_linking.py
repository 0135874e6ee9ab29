import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, expr, spark_partition_id, split

from rosterlens.llm import linking
from rosterlens.llm.banding import bucket_members
from rosterlens.llm.components import connected_components, update_components
from rosterlens.llm.crowds import SkewedKeys
from rosterlens.llm.linking import (
    Similarity,
    find_similarity_components,
    shared_buckets,
)
from rosterlens.llm.tables import join_groups, member_count, materialise
from rosterlens.llm.text_arrays import mix64
from rosterlens.session import shared_folder
from tests.llm.made_up import components, table

EDGES_SCHEMA = pa.struct([("left", pa.int64()), ("right", pa.int64())])
NODES_SCHEMA = pa.struct(
    [("node", pa.int64()), ("text", pa.string()), ("buckets", pa.list_(pa.int64()))]
)


def collect_components(components_df):
    groups = defaultdict(set)
    for node, component in components_df.select("node", "component").collect():
        groups[component].add(node)
    assert all(component in nodes for component, nodes in groups.items())
    return set(map(frozenset, groups.values()))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(60)] + [
        (900, leaf) for leaf in range(500, 800)
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    nodes = {node for edge in edges for node in edge}
    result = connected_components(table(spark, edges, EDGES_SCHEMA))
    assert collect_components(result) == set(components(nodes, edges).values())

    new_edges = [(3, 700), (1000, 1001), (1002, 5)]
    expected = components(nodes | {1000, 1001, 1002}, edges + new_edges)
    assert collect_components(
        update_components(result, table(spark, new_edges, EDGES_SCHEMA))
    ) == set(expected.values())


def test_iterations_with_few_edges_skip_skew_detection_with_same_result(
    spark, monkeypatch
):
    edges = table(
        spark, [(node, node + 1) for node in range(12) if node != 7], EDGES_SCHEMA
    )
    with mock.patch.object(SkewedKeys, "of", wraps=SkewedKeys.of) as skew_spy:
        actual = sorted(connected_components(edges).collect())
    assert skew_spy.call_count == 2
    monkeypatch.setattr("rosterlens.llm.components.FEW_LINKS", 0)
    assert actual == sorted(connected_components(edges).collect())


def test_remaining_pairs_between_components_are_verified_only_if_top_candidate_fails(
    spark,
):
    texts = [(node, f"abcdefghi{node}") for node in range(10)]
    texts += [(10, "abcdefghi"), (11, "bcdefghi7x")]
    pairs = spark.range(20).selectExpr(
        "id % 10 AS `left`",
        "10 + id div 10 AS `right`",
        "0L AS lower_component",
        "10 + id div 10 AS upper_component",
        "id AS flips",
    )
    similarity = Similarity(
        lambda df, cols: df.withColumns({c: split(c, "") for c in cols}), 0.8
    )
    edges = linking._find_connecting_edges(
        pairs, table(spark, texts, NODES_SCHEMA), similarity
    )
    assert sorted(edges.collect()) == [(0, 10), (7, 11)]


def test_links_similar_bucket_members_that_do_not_match_pivot(spark, monkeypatch):
    monkeypatch.setattr("rosterlens.llm.linking.BLOCK_MEMBERS", 2)
    texts = [
        "abcdefghi",
        "abcdefghj",
        "abcdefgjk",
        "mnopqrstu",
        "mnopqrstv",
        "mnopqwxyz",
        "0123",
    ]
    nodes = table(
        spark, [(node, text, [7]) for node, text in enumerate(texts)], NODES_SCHEMA
    )
    similarity = Similarity(
        lambda df, cols: df.withColumns({c: split(c, "") for c in cols}), 0.8
    )
    result = find_similarity_components(
        shared_buckets(nodes), nodes.select("node", "text"), similarity
    )
    assert collect_components(result) == {frozenset({0, 1, 2}), frozenset({3, 4})}


def test_prunes_candidate_pairs_for_pages_sharing_a_template(spark, monkeypatch):
    def make_page(node):
        n_unique = {5: 0, 6: 1}.get(node, 15 if node % 2 else 25)
        return " ".join(
            [*map(str, range(80)), *(f"{node}:{word}" for word in range(n_unique))]
        )

    screened = []
    original_screened_pairs = linking._screened_pairs

    def screened_pairs_spy(members, similarity):
        screened.extend(members.collect())
        return original_screened_pairs(members, similarity)

    monkeypatch.setattr(linking, "_screened_pairs", screened_pairs_spy)
    nodes = table(
        spark, [(node, make_page(node), [7]) for node in range(2000)], NODES_SCHEMA
    )
    word_similarity = Similarity(
        lambda df, cols: df.withColumns({c: split(c, " ") for c in cols}), 0.8
    )
    result = find_similarity_components(
        shared_buckets(nodes), nodes.select("node", "text"), word_similarity
    )
    assert collect_components(result) == {frozenset({6, *range(1, 2000, 2)})}
    assert (
        sum(right["block"] < left["blocks"] for left in screened for right in screened)
        <= 2 * 2000
    )


def test_packed_key_buckets_match_grouping_by_key(spark):
    rng = random.Random(3)
    keys = {
        n: [10**6 + n if n % 3 else 0, *rng.sample(range(1, 4000), 2)]
        for n in range(900)
    }
    keys |= {2**40: [5001, 5002, 5003], 2**41: [5001, 5002, 5004]}
    nodes = table(
        spark,
        [(node, " ".join(map(str, node_keys))) for node, node_keys in keys.items()],
        NODES_SCHEMA,
    )

    def compute_band_keys(texts):
        return mix64(np.array([text.split() for text in texts]).astype(int))

    texts = nodes.select("node", col("text").cast("binary"))
    actual = defaultdict(set)
    expected = defaultdict(set)
    for bucket, node, pivot in bucket_members(
        texts, compute_band_keys, bands=3
    ).collect():
        actual[bucket] |= {node, pivot}
    for node, node_keys in keys.items():
        for key in node_keys:
            expected[key].add(node)
    shared = {frozenset(members) for members in expected.values() if len(members) > 1}
    assert set(map(frozenset, actual.values())) == shared


def test_join_spreads_skewed_key_across_partitions(spark, nothing_fits_in_memory):
    df = spark.range(6000).withColumn("key", expr("if(id % 3 > 0, 0, id)"))
    joined = join_groups(df, df.groupBy("key").agg(member_count()), ["key"], ["id"])
    row_counts = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 6000
    assert max(row_counts) < 3000


def test_materialise_writes_to_shared_folder_and_preserves_spark_conf(spark):
    folder = shared_folder(spark).removeprefix("file:")
    original_conf = spark.conf.getAll
    assert all(
        folder in path for path in materialise(spark.range(3), "test").inputFiles()
    )
    assert spark.conf.getAll == original_conf
