import math
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow as pa
import pytest

from rosterlens.llm.mixing import cycled_weights, mixed, build_mixing_plan
from tests.llm.made_up import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

WEIGHTS_SCHEMA = pa.struct([("source", pa.string()), ("weight", pa.float64())])
SOURCES = ["hot"] * 12 + ["Zed", "alpha", "alpha", "", "￿", "😀", None]
ROWS = [
    (n, generate_text(n, 1 + n * 7 % 90), SOURCES[n % 19]) for n in range(1500)
] + make_edge_case_rows()
ROWS += [(1500, generate_text("crowd", 9), "hot")] * 700


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        scale = remaining / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source for source in sizes if scale * weights[source] > 3 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(3 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


def assert_reaches_targets(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    for row in plan:
        by_source[row["source"]].append(row)
    assert sort_rows(row[:2] for row in plan) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for source, group in by_source.items():
        rate = targets[source] / sizes[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert [row["target"] for row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert {row["copies"] for row in group if row["size"]} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert all(row["taken"] == row["copies"] * row["size"] for row in group)
        deviation = sum(row["taken"] for row in group) - targets[source]
        assert abs(deviation) < max(row["size"] for row in group)


@pytest.fixture(scope="module")
def weights(spark):
    return cycled_weights(table(spark, ROWS), (5, 2, 1))


@pytest.fixture(scope="module")
def plan(spark, weights):
    return build_mixing_plan(
        with_conflicting_columns(table(spark, ROWS)), weights
    ).collect()


def test_source_totals_are_within_one_document_of_capped_targets(plan):
    assert_reaches_targets(plan, ROWS)
    assert {row["copies"] for row in plan} == {0, 1, 2, 3}


def test_mix_matches_plan_regardless_of_partitioning(spark, weights, plan):
    documents = with_conflicting_columns(table(spark, ROWS[::-1], partitions=2))
    result = mixed(documents, weights)
    assert result.columns == documents.columns
    expected = Counter(
        (r["doc_id"], r["source"]) for r in plan for _ in range(r["copies"])
    )
    assert Counter(map(tuple, result.select("doc_id", "source").collect())) == expected


def test_excludes_unweighted_sources_and_caps_weighted_sources(spark):
    rows = [(n, "two words", source) for n, source in enumerate("aabcde")] + [
        (9, " ", "f")
    ]
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 0.0),
        ("c", None),
        ("d", math.nan),
        ("f", 1.0),
    ]
    plan = build_mixing_plan(
        table(spark, rows),
        table(spark, weight_rows, WEIGHTS_SCHEMA),
        share=2,
        max_copies=4,
    )
    assert sorted(plan.select("doc_id", "copies").collect()) == [
        (0, 4),
        (1, 4),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (9, 0),
    ]
