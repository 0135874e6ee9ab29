"""Tests for the built-in corpus queries on sample tables with edge-case rows and on empty tables."""

import hashlib
import math
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, struct, xxhash64

from rosterlens.functions.draws import DEFAULT_SEED, ticket, uniform
from rosterlens.llm import corpus, queries
from rosterlens.llm.license_rules import RULES
from tests.llm import (
    test_mixing,
    test_near_dedup,
    test_quality_rules,
    test_substring_dedup,
    test_suffix_dedup,
)
from tests.llm.made_up import ascii_lower, make_edge_case_rows, sort_rows
from tests.llm.test_decontamination import reference_tiles
from tests.llm.test_licenses import NOTICES
from tests.llm.test_sharding import assert_contiguous_slots, reference_shard_assignments

QUERIES = (
    queries.benchmark_contamination,
    queries.license_findings,
    queries.deduplicated_lines,
    queries.tokens_by_line,
    queries.document_shards,
    queries.near_duplicates,
    queries.quality_by_host,
    queries.repeated_passages,
    queries.source_mix,
    queries.learned_quality,
    queries.repeated_word_runs,
)
BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def copy_tables(source_dir, target_dir, transform):
    for name in ("documents", "benchmark", "labels"):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(transform(name, table), target_dir / f"{name}.parquet")
    return str(target_dir)


class QueryResults:
    """Run all queries concurrently. A failed query affects only the tests that read its result."""

    def __init__(self, run_query):
        with ThreadPoolExecutor(6) as pool:
            self._futures = {query: pool.submit(run_query, query) for query in QUERIES}

    def __getitem__(self, query):
        return self._futures[query].result()


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory):
    added = [row[1:] for row in make_edge_case_rows()] + [
        (notice, "odd") for notice in NOTICES
    ]
    records = [
        {"doc_id": -n, "text": t, "source": s}
        for n, (t, s) in enumerate(added, start=1)
    ]

    def append_edge_case_rows(name, table):
        extra = pa.Table.from_pylist(
            records if name == "documents" else [], table.schema
        )
        return pa.concat_tables([table, extra])

    return copy_tables(
        small_dir, tmp_path_factory.mktemp("corpus"), append_edge_case_rows
    )


@pytest.fixture(scope="module")
def rows(data_dir):
    documents = pq.read_table(Path(data_dir, "documents.parquet"))
    return [
        (row["doc_id"], row["text"] or "", row["source"])
        for row in documents.to_pylist()
    ]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return QueryResults(lambda query: query(spark, data_dir).collect())


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_document(results, rows, query):
    assert sorted(row["doc_id"] for row in results[query]) == sorted(
        row[0] for row in rows
    )


def test_empty_input_returns_no_rows_with_same_columns(
    spark, small_dir, results, tmp_path
):
    empty_dir = copy_tables(small_dir, tmp_path, lambda name, table: table.slice(0, 0))
    empty_results = QueryResults(lambda query: query(spark, empty_dir).toArrow())
    for query in QUERIES:
        actual = empty_results[query]
        assert (actual.num_rows, actual.column_names) == (
            0,
            list(results[query][0].asDict()),
        )


def test_flags_documents_containing_benchmark_items(results, rows, small_dir):
    items = pq.read_table(Path(small_dir, "benchmark.parquet"))["text"].to_pylist()
    expected_ids = {row[0] for row in rows if any(item in row[1] for item in items)}
    actual = results[queries.benchmark_contamination]
    assert (
        expected_ids
        and {row["doc_id"] for row in actual if row["contaminated"]} == expected_ids
    )


def test_contamination_matches_brute_force_tiling(results, rows, data_dir):
    def extract_tokens_and_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.casefold())
        return tokens, set(zip(*(tokens[i:] for i in range(5))))

    items = pq.read_table(Path(data_dir, "benchmark.parquet")).to_pylist()
    items = [
        (item["item_id"], *extract_tokens_and_ngrams(item["text"])) for item in items
    ]
    expected = {}
    for doc_id, text, _ in rows:
        tokens, ngrams = extract_tokens_and_ngrams(text)
        coverage = {
            item_id: sum(tile[2] for tile in reference_tiles(item, tokens, 5))
            / len(item)
            for item_id, item, item_ngrams in items
            if ngrams & item_ngrams
        }
        matched = {
            item_id: ratio for item_id, ratio in coverage.items() if ratio >= 0.5
        }
        expected[doc_id] = (max(matched.values(), default=0.0), sorted(matched))
    assert {
        row[0]: row[2:4] for row in results[queries.benchmark_contamination]
    } == expected


def test_license_labels_and_scores_match_brute_force(results, rows):
    actual = {row["doc_id"]: row for row in results[queries.license_findings]}
    for doc_id, text, _ in rows:
        normalised, accepted = f" {' '.join(license_words(text))} ", []
        matches = [
            (
                -rule.priority,
                -match[0].count(" "),
                rule_index,
                set(range(*match.span())),
            )
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised, re.ASCII)
        ]
        for *_, rule_index, span in sorted(matches, key=lambda match: match[:3]):
            rule = RULES[rule_index]
            suppressed = (
                span <= s or span & s and r.priority > rule.priority
                for r, s in accepted
            )
            if not any(suppressed):
                accepted.append((rule, span))
        labelled = [rule for rule, _ in accepted if rule.label]
        labels = {rule.label for rule in labelled} | set(
            actual[doc_id]["base_labels"].split(",")
        )
        assert actual[doc_id]["labels"] == ",".join(sorted(labels - {""}))
        assert (
            actual[doc_id]["score"]
            == max((rule.priority for rule in labelled), default=0) / 100
        )


def test_counts_all_occurrences_of_base_license_phrases(results, rows):
    expected = []
    for doc_id, text, _ in rows:
        words = license_words(text)
        ngrams = {
            (i, " ".join(words[i : i + n])) for n in (2, 3) for i in range(len(words))
        }
        positions = [i for i, ngram in ngrams if ngram in BASE_LABELS]
        labels = ",".join(
            sorted({BASE_LABELS[ngram] for _, ngram in ngrams if ngram in BASE_LABELS})
        )
        bounds = min(positions, default=None), max(positions, default=None)
        expected.append((doc_id, len(words), len(positions), *bounds, labels))
    actual = results[queries.license_findings]
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for row in filter(lambda row: row["n_base"], actual):
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(","))


def test_deduplicated_lines_are_unique(results):
    texts = [row["text"] or "" for row in results[queries.deduplicated_lines]]
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines))


def test_heading_and_body_tokens_sum_to_line_tokens(results, rows):
    nonempty_ids = {row[0] for row in rows if row[1]}
    for row in results[queries.tokens_by_line]:
        assert row["heading_tokens"] + row["body_tokens"] == sum(row["line_tokens"])
        assert (row["n_tokens"] > 0) == (row["doc_id"] in nonempty_ids)


def test_manifest_has_balanced_shards_and_correct_sizes_and_checksums(results, rows):
    actual = results[queries.document_shards]
    shard_sizes = assert_contiguous_slots(actual)
    assert (
        len(shard_sizes) == queries.SHARDS and max(shard_sizes) - min(shard_sizes) <= 1
    )
    expected = [
        (row[0], len(row[1].encode()) + 16, zlib.crc32(row[1].encode())) for row in rows
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)


def test_shard_assignments_match_reference_consistent_hashing(spark, results, data_dir):
    documents = queries.read_corpus_table(spark, data_dir)
    positions = dict(documents.select("doc_id", xxhash64("doc_id")).collect())
    actual = {
        row["doc_id"]: (row["shard"], row["slot"])
        for row in results[queries.document_shards]
    }
    assert actual == reference_shard_assignments(positions, queries.SHARDS)


def test_near_duplicates_match_brute_force(results, rows):
    expected = test_near_dedup.brute_force(rows, Fraction("0.85"))
    assert sort_rows(results[queries.near_duplicates]) == sort_rows(expected)


def test_quality_metrics_match_brute_force(results, rows):
    metrics = [(row[0], *test_quality_rules.reference_metrics(row[1])) for row in rows]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    actual = results[queries.quality_by_host]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_repeated_passages_match_brute_force(results, rows):
    texts = [row[1].encode() for row in rows]
    expected = []
    for row, text, spans in zip(
        rows, texts, test_suffix_dedup.reference_spans(texts, 200), strict=True
    ):
        deduped = bytearray(text)
        for start, stop in reversed(spans):
            del deduped[start:stop]
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append(
            (row[0], len(text), len(text) - len(deduped), len(spans), digest)
        )
    assert sort_rows(results[queries.repeated_passages]) == sort_rows(expected)


def test_repeated_word_runs_match_brute_force(results, rows):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(deduped),
            hashlib.sha256(" ".join(deduped).encode()).hexdigest(),
        )
        for doc_id, n_words, _, deduped in test_substring_dedup.brute_force(rows, 35)
    ]
    assert sort_rows(results[queries.repeated_word_runs]) == sort_rows(expected)


def test_source_mix_copies_match_systematic_sampling(spark, results, data_dir):
    keyed = queries.read_corpus_table(spark, data_dir).select(
        "*", corpus.document_key("source")
    )
    sort_key = ticket(col(corpus.KEY), DEFAULT_SEED, "mixing order")
    offset = uniform(struct("source"), DEFAULT_SEED, "mixing offset")
    sort_keys = dict(keyed.select("doc_id", sort_key).collect())
    running_sums = dict(keyed.select("source", offset).collect())
    for row in sorted(
        results[queries.source_mix], key=lambda row: (row[1], sort_keys[row[0]])
    ):
        previous_sum = running_sums[row["source"]]
        running_sums[row["source"]] += (
            row["target"] / row["source_size"] if row["size"] else 0
        )
        assert row["copies"] == math.floor(running_sums[row["source"]]) - math.floor(
            previous_sum
        )


def test_source_mix_reaches_targets(results, rows):
    test_mixing.assert_reaches_targets(results[queries.source_mix], rows)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    def flip_held_out(name, table):
        if name != "labels":
            return table
        labels = table.to_pylist()
        for row in labels:
            row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        return pa.Table.from_pylist(labels, table.schema)

    baseline = sorted(queries.learned_quality(spark, medium_dir).collect())
    flipped = queries.learned_quality(
        spark, copy_tables(medium_dir, tmp_path, flip_held_out)
    )
    scores = [row["score"] for row in baseline]
    assert [row["score"] for row in sorted(flipped.collect())] == pytest.approx(scores)
    predicted = {row["doc_id"]: row["predicted"] for row in baseline if row["held_out"]}
    labels = pq.read_table(Path(medium_dir, "labels.parquet")).to_pylist()
    correct = [
        predicted[r["doc_id"]] == r["quality"]
        for r in labels
        if r["doc_id"] in predicted
    ]
    assert sum(correct) >= 0.95 * len(correct) > 30
