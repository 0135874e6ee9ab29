"""Heuristic text quality filters, with blocking of hosts that have high failure rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    sqrt,
    struct,
    try_parse_url,
    when,
)

from rosterlens.llm import corpus
from rosterlens.llm.batches import with_computed_columns
from rosterlens.llm.corpus import KEY
from rosterlens.llm.tables import MEMBERS, join_groups, member_count, materialise
from rosterlens.llm.text_arrays import PackedTexts, Words

REPEAT_WINDOW_WORDS = 8

# Metrics computed for each text. Words are split on ASCII whitespace.
MEASURES = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # the characters # * $ % & | < >
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in a window that occurs more than once in the text
    "n_stutters",  # words identical to the previous word
    "n_letters",  # A to Z in either case, plus all non-ASCII characters
    "n_capitals",  # A to Z
)

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (2.0, 10_000.0)
_MARGIN_STDDEVS = 2


def rule_violations() -> dict[str, Column]:
    """Map each rule name to its failure condition over the ``MEASURES`` columns."""
    words = col("n_words")
    chars = col("word_chars")
    letters = col("n_letters")
    return {
        "too_short": words < 20,
        "repeated_passages": 100 * col("n_repeat_words") > 30 * words,
        "repeated_lines": 100 * col("n_dup_lines") > 15 * words,
        "stuttering": 100 * col("n_stutters") > 30 * words,
        "symbols": 100 * col("n_symbols") > 25 * words,
        "word_length": (chars < 2 * words) | (chars > 15 * words),
        "few_letters": 100 * letters < 50 * chars,
        "shouting": 100 * col("n_capitals") > 60 * letters,
    }


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``; null if it has none."""
    host = lower(try_parse_url(url, lit("HOST")))
    return regexp_replace(host, r"^(?:www|m)\.(?=.+\.)", "")


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, with a ``mean`` and a document pseudo-count ``strength``."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Fit the prior to the overdispersion of failure rates (Kleinman's method of moments)."""
        size = col(MEMBERS).cast("double")
        failures = col("failures").cast("double")
        sums = map(F.sum, [size, failures, size * size, failures * failures / size])
        n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq = hosts.agg(
            count("*"), *sums
        ).first()
        min_strength, max_strength = _PRIOR_STRENGTHS
        if not n_hosts:
            return cls(0.0, min_strength)
        mean = n_failed / n_docs
        denominator = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        if denominator <= 0 or mean in (0, 1):
            return cls(mean, min_strength)
        dispersion = (weighted_sq - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (dispersion - (n_hosts - 1)) / denominator
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))


def evaluate_quality(
    documents: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Evaluate each document against the quality rules and the failure rate of its ``host``.

    Each host's failure rate is shrunk towards the corpus rate using a beta prior fitted to all
    hosts, so a few bad pages do not block a small site. A host is blocked if its smoothed rate is
    more than two posterior standard deviations above both ``max_failure_rate`` and the corpus
    rate. For web pages, pass ``extract_domain("url")``.

    Returns one row per input row with ``doc_id``, the ``MEASURES``, ``failed_rules``, ``host``,
    ``host_failure_rate``, ``host_blocked``, ``kept`` (passes all rules and is not blocked) and
    ``doc_key``. Null or empty text has no words and fails as too short. Documents with a null host
    have a null rate and are evaluated on the rules alone. Ids may be null, duplicate rows are each
    counted, long texts are not truncated, other columns are ignored, and empty input returns no
    rows.
    """
    # Wrap the host in a struct to make the join key null-safe.
    site = struct((col(host) if isinstance(host, str) else host).alias("host")).alias(
        "site"
    )
    texts = documents.select(
        "doc_id", corpus.document_key(host), site, corpus.text_bytes()
    )
    metrics = with_computed_columns(
        texts, _compute_measures, ", ".join(f"{name} bigint" for name in MEASURES)
    )
    rule_names = array(
        *(when(violated, name) for name, violated in rule_violations().items())
    )
    metrics = materialise(
        metrics.withColumn("failed_rules", array_compact(rule_names)), "measures"
    )

    has_violations = F.size("failed_rules") > 0
    hosts = metrics.groupBy("site").agg(
        member_count(), count_if(has_violations).alias("failures")
    )
    hosts = materialise(hosts, "hosts")
    has_host = col("site.host").isNotNull()
    prior = BetaPrior.fit(hosts.filter(has_host))
    posterior_strength = col(MEMBERS) + prior.strength
    smoothed_rate = (col("failures") + prior.mean * prior.strength) / posterior_strength
    margin = _MARGIN_STDDEVS * sqrt(
        smoothed_rate * (1 - smoothed_rate) / (posterior_strength + 1)
    )
    is_blocked = has_host & (smoothed_rate - margin > max(max_failure_rate, prior.mean))
    return join_groups(metrics, hosts, ["site"], [KEY]).select(
        "doc_id",
        *MEASURES,
        "failed_rules",
        "site.host",
        when(has_host, smoothed_rate).alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
        (~has_violations & ~is_blocked).alias("kept"),
        KEY,
    )


def filter_by_quality(
    documents: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving all columns."""
    results = evaluate_quality(documents, host, max_failure_rate)
    return corpus.without(documents, results.filter(~col("kept")), host)


def _compute_measures(texts: list[bytes]) -> tuple:
    packed = PackedTexts(texts)
    words = Words(packed)
    byte_counts = packed.byte_counts()
    return (
        words.counts,
        packed.lengths - byte_counts["space"] - byte_counts["continuation"],
        byte_counts["symbol"],
        [_count_duplicate_lines(text) for text in texts],
        words.count_per_text(words.in_repeated_windows(REPEAT_WINDOW_WORDS)),
        words.count_per_text(words.same_as_previous()),
        byte_counts["lower"] + byte_counts["upper"] + byte_counts["non_ascii"],
        byte_counts["upper"],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
