"""Tests for rule-based quality filtering, using synthetic low-quality texts and hosts."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from rosterlens.llm.quality_rules import BetaPrior, extract_domain, evaluate_quality
from tests.llm.made_up import (
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

HOSTS_SCHEMA = pa.struct([("members", pa.int64()), ("failures", pa.int64())])


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeats = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def test_reports_quality_metrics_and_failed_rules(spark):
    words = generate_text("rules", 40).split()
    cases = {
        " ".join(words[:20]): [],
        " ".join(words[:19]): ["too_short"],
        " ".join(words + words[:8]): ["repeated_passages"],
        "\n".join(f"{word}\nnext" for word in words): ["repeated_lines"],
        " ".join(f"{word} {word}" for word in words): ["stuttering"],
        " | ".join(words): ["symbols"],
        " ".join(word * 5 for word in words): ["word_length"],
        " ".join(map(str, range(1000, 1040))): ["few_letters"],
        " ".join(words).upper(): ["shouting"],
    }
    rows = [*enumerate(cases), *make_edge_case_rows()]
    actual = evaluate_quality(with_conflicting_columns(table(spark, rows))).collect()
    expected = [(row[0], *reference_metrics(row[1])) for row in rows]
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    failed_rules = {row["doc_id"]: row["failed_rules"] for row in actual}
    assert [failed_rules[doc_id] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all(row["kept"] == (not row["failed_rules"]) for row in actual)


def test_blocks_only_hosts_with_sufficient_evidence(spark, nothing_fits_in_memory):
    page_counts = {f"http://site{n}.example/": (2 + 3 * n, 60) for n in range(8)}
    page_counts |= {
        "https://WWW.spam.example/a": (70, 3),
        "http://m.spam.example": (0, 1),
    }
    page_counts |= {"http://unlucky.example/": (3, 1), "not a URL": (50, 1)}
    pages = [
        (text, url)
        for url, (n_failing, n_passing) in page_counts.items()
        for text in [""] * n_failing + [generate_text(0, 30)] * n_passing
    ]
    documents = table(spark, [(doc_id, *row) for doc_id, row in enumerate(pages)])
    actual = evaluate_quality(documents, extract_domain("source")).collect()
    blocked = Counter(
        row["host"] for row in actual if not row["failed_rules"] and not row["kept"]
    )
    assert blocked == {"spam.example": 4}
    rates = {row["host"]: row["host_failure_rate"] for row in actual}
    assert rates[None] is None
    assert (
        rates["site0.example"]
        < 0.25
        < rates["unlucky.example"]
        < 0.75
        < rates["spam.example"]
    )


def test_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 80) for _ in range(4000)]
    hosts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    prior = BetaPrior.fit(table(spark, hosts, HOSTS_SCHEMA))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.12)


@pytest.mark.parametrize(
    "hosts", [[], [(9, 4)], [(5, 0), (7, 0)], [(1, 1), (1, 0)], [(8, 4)] * 2]
)
def test_beta_prior_is_valid_for_degenerate_host_data(spark, hosts):
    prior = BetaPrior.fit(table(spark, hosts, HOSTS_SCHEMA))
    assert 0 <= prior.mean <= 1 < prior.strength < float("inf")
