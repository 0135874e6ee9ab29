import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterlens.llm import reference_shards, substring_dedup
from rosterlens.llm.substring_dedup import remove_repeated_runs
from rosterlens.llm.suffix_automaton import RepeatAutomaton
from tests.llm.made_up import (
    make_edge_case_rows,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window):
    """Yield each row's ID, word count, removed spans and retained words by counting all n-grams."""
    texts = [split_words(row[1]) for row in rows]
    ngrams_per_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, texts, ngrams_per_doc, strict=True):
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained_words = [word for i, word in enumerate(words) if i not in removed]
        yield row[0], len(words), [
            (run[0], run[-1] + 1) for run in runs
        ], retained_words


def assert_equals_brute_force(spark, rows, window):
    result = remove_repeated_runs(
        with_conflicting_columns(table(spark, rows)), window
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row["removed"])), split_words(row["text"]))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))
    return {row["doc_id"]: row["text"] for row in result}


@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=12), st.integers(1, 2)),
        max_size=4,
    ),
    st.lists(st.integers(0, 3), max_size=15),
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, text):
    counts = Counter()
    for passage, copies in passages:
        for stop in range(len(passage) + 1):
            counts.update(
                [tuple(passage[start:stop]) for start in range(stop)] * copies
            )
    expected = [
        max(
            (stop - i for i in range(stop) if counts[tuple(text[i:stop])] > 1),
            default=0,
        )
        for stop in range(1, len(text) + 1)
    ]
    automaton = RepeatAutomaton.of(
        [pair[0] for pair in passages], [pair[1] for pair in passages]
    )
    assert list(automaton.matching_statistics(text)) == expected


@pytest.mark.parametrize("budget", [0, 8_000, 10**8])
def test_dedup_matches_brute_force_for_any_broadcast_threshold(
    spark, monkeypatch, budget
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 500)
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", budget)
    notice = generate_text("notice", 50)
    article = generate_text("article", 900)
    exact = generate_text("exact", 35)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {notice}\n{generate_text(doc_id // 2, 9)}",
        )
        for doc_id in range(60)
    ]
    rows += [
        (100 + edits, replace_random_words(article, edits, edits))
        for edits in (0, 3, 12)
    ]
    rows += [
        (200, f"{exact} {generate_text('gap', 5)} {exact}"),
        (201, "ha " * 36),
        (202, "ho " * 35),
    ]
    rows += [
        (doc_id, f"{doc_id} {generate_text('short', 34)} {doc_id}")
        for doc_id in (300, 301)
    ]
    rows += [
        (400, "tick tock " * 400),
        (401, notice.upper()),
        (402, notice.replace(" ", "\r\n\t")),
    ]
    texts = assert_equals_brute_force(spark, rows + make_edge_case_rows(), 35)
    assert texts[0] == f"{generate_text(0, 40)} " and texts[202] == "ho " * 35
    assert [texts[doc_id] for doc_id in (201, 402, 9001, 9003)] == [
        "",
        "",
        "",
        " \t\r\n\v\f\n",
    ]


@pytest.mark.parametrize("window, letters", [(1, 900), (5, 5), (13, 2)])
def test_dedup_matches_brute_force_on_small_vocabularies(
    spark, monkeypatch, window, letters
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 300)
    rng = random.Random(window)
    texts = [rng.choices(range(letters), k=rng.randrange(120)) for _ in range(40)]
    rows = [(doc_id, " ".join(map(str, words))) for doc_id, words in enumerate(texts)]
    assert_equals_brute_force(spark, rows, window)


def test_automaton_handles_segments_across_multiple_arrow_batches(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 100)
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 5)} {generate_text(f'notice {doc_id % 9}', 40)} {doc_id}",
        )
        for doc_id in range(300)
    ]
    assert_equals_brute_force(spark, rows, 35)


def test_reference_size_does_not_grow_with_duplicate_count(spark):
    notice = generate_text("notice", 80)
    rows = [
        (doc_id, f"{doc_id} {doc_id}a {notice} {doc_id}b {doc_id}c")
        for doc_id in range(2000)
    ]
    segments = reference_shards.route_candidate_segments(
        table(spark, rows), 35
    ).collect()
    assert len(segments) == len(rows)
    assert sum(row["n_words"] for row in segments if row["is_reference"]) == 2 * 80


def test_input_without_duplicates_is_unchanged(spark):
    assert remove_repeated_runs(table(spark, [])).collect() == []
    assert remove_repeated_runs(table(spark, [(1, " a\nb ")])).collect() == [
        (1, 2, [], " a\nb ")
    ]
