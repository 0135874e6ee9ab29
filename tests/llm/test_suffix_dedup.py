import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.llm import suffix_dedup, suffix_runs
from rosterlens.llm.suffix_anchors import find_anchors
from rosterlens.llm.suffix_dedup import remove_repeats
from rosterlens.llm.suffix_runs import decode_run, encode_run, merge_runs
from rosterlens.llm.text_arrays import PackedTexts
from tests.llm.made_up import (
    make_edge_case_rows,
    replace_random_words,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff"]), max_size=6).map(
    b"".join
)
PARTS = [b"a", b"b", b"ab" * 5, b"a" * 15, b"0123456789", b"the same nineteen b"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=12).map(b"".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=5)


def reference_spans(texts, window):
    ngrams_per_doc = [
        [text[i : i + window] for i in range(len(text) - window + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for text, ngrams in zip(texts, ngrams_per_doc, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            duplicate_mask[start : start + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)]


def round_trip_and_merge_runs(runs):
    return list(
        merge_runs([decode_run(encode_run((key, key) for key in run)) for run in runs])
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(STRINGS, max_size=8), max_size=9))
def test_merge_runs_returns_sorted_entries_with_common_prefix_lengths(runs):
    sorted_keys = sorted(key for run in runs for key in run)
    pairs = zip([b"", *sorted_keys], sorted_keys, strict=False)
    assert round_trip_and_merge_runs(runs) == [
        (len(os.path.commonprefix(pair)), pair[1], pair[1]) for pair in pairs
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    keys = [b"p" * 150 + b"%03d" % i for i in range(640)]
    runs = [encode_run((key, b"") for key in keys[offset::16]) for offset in range(16)]
    match_lengths = []
    original_common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(left, right, known_length):
        match_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    input_lcp_sum = sum(entry[0] for run in runs for entry in decode_run(run))
    lcp_increase = (
        sum(entry[0] for entry in merge_runs(list(map(decode_run, runs))))
        - input_lcp_sum
    )
    assert sum(match_lengths) == lcp_increase


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.sampled_from([16, 21, 40]), st.integers(1, 6))
def test_merging_runs_across_tasks_finds_exact_duplicate_spans(
    texts, window, hot_seed_threshold
):
    counts = Counter(find_anchors(PackedTexts(texts), window).seed.tolist())
    seed_columns = [
        [[seed for seed in counts if counts[seed] > threshold]]
        for threshold in (1, hot_seed_threshold)
    ]
    shared_seeds, hot_seeds = (
        pa.array(column, pa.list_(pa.int64())) for column in seed_columns
    )
    shards, spans = defaultdict(list), []
    for doc_id, text in enumerate(texts):
        row = {
            "doc_key": [b"%16d" % doc_id],
            "text": [text],
            "shared": shared_seeds,
            "crowded": hot_seeds,
        }
        for batch in suffix_dedup._sort_into_runs(
            [pa.record_batch(row)], window, shards=2
        ):
            for shard, run, *span in map(dict.values, batch.to_pylist()):
                (spans if run is None else shards[shard]).append(run or tuple(span))
    for runs in shards.values():
        spans += suffix_dedup._find_repeated_spans(
            merge_runs(list(map(decode_run, runs))), window
        )
    expected = enumerate(reference_spans(texts, window))
    assert suffix_dedup._merge_spans(spans) == [
        (b"%16d" % n, *s) for n, doc_spans in expected for s in doc_spans
    ]


def test_remove_repeats_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_IN_MEMORY", 5000)
    monkeypatch.setattr(suffix_dedup, "CROWDED_SEED", 128)
    passage = generate_text("passage", 50)
    article = generate_text("article", 400)
    exact = "".join(map(str, range(1000, 1050)))
    texts = [
        f"{generate_text(n, 3)} {passage} {generate_text(-n, 3)}" for n in range(1, 150)
    ]
    texts += [
        article,
        replace_random_words(article, 1, 6),
        f"<{exact}>",
        f"[{exact}]",
        "é" * 101,
    ]
    texts += [f"({exact[:0:-1]})", f"|{exact[:0:-1]}|", exact[:100], exact[100:]]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded = [(row[1] or "").encode() for row in rows]
    expected = []
    for row, text, spans in zip(
        rows, encoded, reference_spans(encoded, 200), strict=True
    ):
        retained_bytes = bytearray(text)
        for start, stop in reversed(spans):
            del retained_bytes[start:stop]
        expected.append((row[0], len(text), spans, bytes(retained_bytes)))
    result = remove_repeats(with_conflicting_columns(table(spark, rows))).collect()
    actual = [
        (*row[:2], list(map(tuple, row["removed"])), bytes(row["kept"]))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert [row[2] for row in expected[151:158]] == [[(1, 201)]] * 2 + [[(0, 202)]] + [
        []
    ] * 4


def test_rejects_window_below_minimum(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeats(table(spark, []), window=8)
