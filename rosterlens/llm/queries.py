"""Queries that run the corpus operators with production settings on a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``benchmark``
(``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``). Each query returns one row per document, or per valid vector.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    try_sum,
)

from rosterlens.llm import corpus
from rosterlens.llm.conversation_trie import ConversationTrie
from rosterlens.llm.corpus import KEY
from rosterlens.llm.decontamination import find_contamination
from rosterlens.llm.id_digests import id_digests
from rosterlens.llm.license_rules import RULES
from rosterlens.llm.licenses import scan_licenses
from rosterlens.llm.line_dedup import deduplicate_lines
from rosterlens.llm.mixing import cycled_weights, build_mixing_plan
from rosterlens.llm.near_dedup import find_near_duplicate_groups
from rosterlens.llm.quality_classifier import fit_quality_model, score_quality
from rosterlens.llm.quality_rules import evaluate_quality
from rosterlens.llm.sharding import assign_shards
from rosterlens.llm.substring_dedup import remove_repeated_runs
from rosterlens.llm.suffix_dedup import remove_repeats
from rosterlens.llm.tables import join_groups, member_count, materialise
from rosterlens.llm.token_counts import Tokenizer, line_sections, count_tokens
from rosterlens.llm.vector_codes import encode, fit_codebooks
from rosterlens.session import repartition_across_cores
from rosterlens.sources import files
from rosterlens.sources.tables import table_path

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
BASE_QUALITY_RULES = ("too_short", "repeated_passages")
GOOD_SCORE = 0.3

_RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning a small single file across all cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_across_cores(df) if files.is_file(spark, path) else df


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item and list the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        "coverage",
        col("matches.item_id").alias("matched_items"),
        size(flatten("matches.tiles")).alias("n_tiles"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The three base phrases are counted even if suppressed."""
    base_rule_ids = [
        i for i, rule in enumerate(RULES) if rule.pattern in BASE_LICENSE_PHRASES
    ]
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_labels(col("base.label")).alias("base_labels"),
        _format_labels(concat("base.label", "licenses")).alias("labels"),
        col("confidence").alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("bigint"))


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, broken down by heading, body and line."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), line_sections(), Tokenizer.load()
    )
    heading_tokens = coalesce(get("sections", 0)["n_tokens"], lit(0))
    return counts.select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        heading_tokens.alias("heading_tokens"),
        (col("n_tokens") - heading_tokens).alias("body_tokens"),
        col("sections.n_tokens").alias("line_tokens"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, balancing shards by row count."""
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(corpus.text_bytes()).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(corpus.text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using ``source`` as the host."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_QUALITY_RULES))).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing repeated passages of at least 200 bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to a weighted source mix the same size as the corpus."""
    documents = read_corpus_table(spark, data_dir)
    return build_mixing_plan(documents, cycled_weights(documents, SOURCE_WEIGHTS)).drop(
        KEY
    )


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 20% of the labels held out, then score every document."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    documents = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(
        documents, labels.select("doc_id", col("quality").alias("label"))
    )
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's eight-part code, its quantisation error and its label's total error."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    labelled = vectors.select("vec_id", "embedding", struct("label").alias("label"))
    codes = materialise(encode(labelled, codebooks).drop("embedding"), "codes")
    labels = codes.groupBy("label").agg(
        member_count(), try_sum("error").alias("label_error")
    )
    serialised_codebooks = ",".join(map(str, codebooks.entries.ravel()))
    return join_groups(
        codes, materialise(labels, "labels"), ["label"], ["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialised_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing repeated runs of at least 35 words."""
    normalised = regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*+| [\x20\x09-\x0D]++", " "
    )
    return remove_repeated_runs(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2(trim(normalised), 256).alias("kept_sha256"),
    )


def trie_report(trie: ConversationTrie) -> DataFrame:
    """Return one row per trie node, with a digest of the ids of conversations that end there."""
    return trie.nodes.join(
        id_digests(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["stop"] - span["start"]
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
