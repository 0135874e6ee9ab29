from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rosterlens.llm.near_dedup import find_near_duplicate_groups
from rosterlens.llm.similarity_sketch import bands_needed, sketch_sets
from tests.llm import made_up
from tests.llm.made_up import (
    make_edge_case_rows,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def shingles(text):
    words = made_up.split_words(made_up.ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows, threshold):
    sets = [shingles(row[1]) for row in rows]
    edges = [
        (left, right)
        for left, right in combinations(range(len(rows)), 2)
        if (overlap := len(sets[left] & sets[right]))
        and overlap >= threshold * (len(sets[left]) + len(sets[right]) - overlap)
    ]
    for i, group in sorted(made_up.components(range(len(rows)), edges).items()):
        min_doc_id = min(
            (rows[j][0] for j in group if rows[j][0] is not None), default=None
        )
        yield rows[i][0], len(sets[i]), min_doc_id, min_doc_id == rows[i][0]


def test_near_duplicate_groups_match_brute_force(spark):
    chain = [generate_text("chain", 150)]
    template = generate_text("template", 120)
    tail = generate_text("tail", 24).split()
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = chain + [
        replace_random_words(template, seed, seed % 5) for seed in range(60)
    ]
    # 17 of 20 shingles is exactly the threshold; 14 of 17 is below it.
    texts += [" ".join(tail), " ".join(tail[:21]), " ".join(tail[:18])]
    texts += [
        "Two  Words",
        "two\nwords ",
        "É short",
        "é short",
        "a a a a a",
        "a a a a a a a",
    ]
    rows = (
        [(500 - i, text) for i, text in enumerate(texts)]
        + [(None, chain[0])]
        + make_edge_case_rows()
    )
    result = find_near_duplicate_groups(
        with_conflicting_columns(table(spark, rows)), threshold=0.85
    )
    expected = sort_rows(brute_force(rows, Fraction("0.85")))
    assert sort_rows(result.drop("doc_key", "survivor_key").collect()) == expected
    assert 20 < len({row[2] for row in expected}) < len(rows) - 30


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(table(spark, []), threshold=0)


@pytest.mark.parametrize("size", [1, 2, 40, 3000])
def test_sketch_fills_all_bins_independently_of_other_sets_in_batch(size):
    elements = (
        np.random.default_rng(size).integers(2**63, size=size + 9).astype(np.uint64)
    )
    single = sketch_sets(elements[:size], np.array([size]), 96)
    batched = sketch_sets(elements[::-1], np.array([9, 0, size]), 96)
    assert single.max() < np.iinfo(np.uint64).max
    assert np.array_equal(single[0], batched[2])


@pytest.mark.parametrize("union", [10, 1000])
def test_similarity_estimates_are_unbiased_and_as_precise_as_minhash(union):
    pairs, bins, size = 300, 128, union * 9 // 10
    elements = (
        np.random.default_rng(0).integers(2**63, size=(pairs, union)).astype(np.uint64)
    )
    sides = [elements[:, :size], elements[:, -size:]]
    left, right = (
        sketch_sets(side.reshape(-1), np.full(pairs, size), bins) for side in sides
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() <= 1.1 * (0.8 * 0.2 / bins) ** 0.5


def test_band_count_is_minimal_for_target_false_negative_rate():
    bands = bands_needed(0.85, 6, 1e-6)
    assert (1 - 0.85**6) ** bands <= 1e-6 < (1 - 0.85**6) ** (bands - 1)
