"""Routing of document segments to the small reference shards they must be matched against.

Matching every document against every shard is quadratic in corpus size. Instead, each window of
words is fingerprinted by its anchor: the minimum hash of its word n-grams (Schleimer et al.,
"Winnowing", 2003). Identical windows have identical anchors, so it is enough to co-locate all
windows with the same anchor in one shard. A window whose anchor occurs once has no duplicates.

An anchor's home is the first text block that contains it, and each home maps to one shard. A
copied passage is therefore routed to its original as a few long segments, not one per anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    xxhash64,
)

from rosterlens.llm import corpus
from rosterlens.llm.batches import to_list_array, with_computed_columns
from rosterlens.llm.bloom import BloomFilter
from rosterlens.llm.corpus import KEY
from rosterlens.llm.tables import MEMBERS, join_groups, member_count, materialise
from rosterlens.llm.text_arrays import PackedTexts, Words, mix64

ANCHOR_WORDS = 8
BLOCK_WINDOWS = 256

# Anchors with more occurrences than this are skewed. Their windows are also keyed by a full-window
# hash, and only the first and last block containing each window are used as references. This caps
# a home's reference data at this many occurrences per anchor, however common a phrase or passage.
ANCHOR_SKEW_THRESHOLD = 32

_GROUP = ["anchor", "detail"]


def route_candidate_segments(documents: DataFrame, window: int) -> DataFrame:
    """Return the document segments that may contain a repeated run of ``window`` words.

    Each segment has ``doc_key``, ``first_word``, ``n_words``, ``text`` and ``home``. A window
    belongs to at most one segment. For each home, the segments marked ``is_reference`` together
    contain at least two occurrences of every repeated window routed there.
    """
    texts = documents.select(corpus.document_key(), corpus.text_bytes())
    routes = materialise(_routes(_anchored_runs(texts, window)), "routes")
    segments = with_computed_columns(
        corpus.join_documents(texts, routes),
        partial(_extract_segments, window=window),
        "stretches array<struct<first_word: int, n_words: int, text: binary, home: bigint, "
        "is_reference: boolean>>",
        inputs=("text", "routes"),
    )
    return segments.select(KEY, inline("stretches"))


def anchored_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start index, its anchor, and whether that anchor occurrence is new.

    Ties go to the rightmost hash, so two identical windows never share an anchor occurrence.
    """
    ngram_size = min(ANCHOR_WORDS, window)
    n_ngrams = window - ngram_size + 1
    positions, hashes = words.windows(ngram_size)
    min_hashes, span = hashes, 1
    while span < n_ngrams:
        step = min(span, n_ngrams - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    last_positions = positions[n_ngrams - 1 :]
    last_hashes = hashes[n_ngrams - 1 :]
    positions = positions[: len(min_hashes)]
    valid_idx = np.flatnonzero(words.owners[positions] == words.owners[last_positions])
    starts = positions[valid_idx]
    anchors = min_hashes[valid_idx]
    is_new = (anchors == last_hashes[valid_idx]) | (
        starts == words.firsts[words.owners[starts]]
    )
    is_new[1:] |= anchors[1:] != anchors[:-1]
    # Minimum hashes are biased low; rehash to spread them evenly over partitions and Bloom filters.
    return starts, mix64(anchors).view(np.int64), is_new


def _anchored_runs(df: DataFrame, window: int) -> DataFrame:
    """Group windows into runs by anchor occurrence, with one run per window for skewed anchors."""
    anchors = with_computed_columns(
        df.drop(KEY), partial(_extract_anchors, window=window), "anchors array<long>"
    )
    counts = (
        anchors.select(explode("anchors").alias("anchor")).groupBy("anchor").count()
    )
    skewed = materialise(
        counts.filter(col("count") > ANCHOR_SKEW_THRESHOLD).drop("count"), "anchors"
    )
    broadcast_bits = df.sparkSession.sparkContext.broadcast(
        BloomFilter.of(skewed, "anchor").words
    )
    runs = with_computed_columns(
        df,
        lambda texts: _runs(texts, window, BloomFilter(broadcast_bits.value)),
        "runs array<struct<anchor: bigint, detail: bigint, first_word: int, windows: int>>",
    )
    runs = materialise(runs, "runs")
    broadcast_bits.destroy()
    return runs.select(KEY, inline("runs"))


def _routes(runs: DataFrame) -> DataFrame:
    """Collect recurring runs and their homes into a flat array for each document that has any."""
    block_id = xxhash64(KEY, floor(col("first_word") / BLOCK_WINDOWS))
    groups = runs.groupBy(*_GROUP).agg(
        member_count(),
        F.min(block_id).alias("home"),
        F.max(block_id).alias("last_block"),
    )
    recurring = materialise(groups.filter(col(MEMBERS) > 1), "anchors")
    matched_runs = join_groups(
        runs, recurring, _GROUP, [KEY, "first_word"], unsorted=True
    )
    is_reference = (col("detail") == 0) | block_id.isin(col("home"), col("last_block"))
    route = array("first_word", "windows", "home", is_reference.cast("bigint"))
    return matched_runs.groupBy(KEY).agg(flatten(collect_set(route)).alias("routes"))


def _extract_anchors(texts: list[bytes], window: int) -> list[pa.Array]:
    words = Words(PackedTexts(texts))
    starts, anchors, is_new = anchored_windows(words, window)
    return [to_list_array(anchors[is_new], words.owners[starts[is_new]], len(texts))]


def _runs(
    texts: list[bytes], window: int, skewed_anchors: BloomFilter
) -> list[pa.Array]:
    """Compute the anchored runs of each text.

    A Bloom filter false positive affects all occurrences of an anchor, so it only adds rows.
    """
    words = Words(PackedTexts(texts))
    starts, anchors, is_new = anchored_windows(words, window)
    skewed_idx = skewed_anchors.possible_members(anchors)
    window_hashes = np.zeros(len(skewed_idx), np.uint64)
    for offset in range(window if len(skewed_idx) else 0):
        window_hashes = mix64(window_hashes ^ words.hashes[starts[skewed_idx] + offset])
    subkeys = np.zeros(len(starts), np.int64)
    subkeys[skewed_idx], is_new[skewed_idx] = window_hashes.view(np.int64) | 1, True
    run_starts = np.flatnonzero(is_new)
    text_idx = words.owners[starts[run_starts]]
    fields = {
        "anchor": anchors[run_starts],
        "detail": subkeys[run_starts],
        "first_word": (starts[run_starts] - words.firsts[text_idx]).astype(np.int32),
        "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
    }
    return [
        to_list_array(pa.record_batch(fields).to_struct_array(), text_idx, len(texts))
    ]


def _extract_segments(
    texts: list[bytes], routes: list[list[int]], window: int
) -> list[list]:
    """Extract text segments, merging adjacent runs that have the same destination."""
    segments = []
    for text, flat_routes in zip(texts, routes, strict=True):
        words, runs = text.split(), np.array(flat_routes).reshape(-1, 4)
        runs = runs[np.argsort(runs[:, 0])]
        starts = runs[:, 0]
        stops = runs[:, 0] + runs[:, 1]
        breaks = (starts[1:] != stops[:-1]) | (runs[1:, 2:] != runs[:-1, 2:]).any(
            axis=1
        )
        first_runs, ends = (
            runs[np.append(True, breaks)],
            stops[np.append(breaks, True)] + window - 1,
        )
        segments.append(
            [
                (
                    start,
                    end - start,
                    b" ".join(words[start:end]),
                    home,
                    bool(is_reference),
                )
                for (start, _, home, is_reference), end in zip(
                    first_runs.tolist(), ends.tolist()
                )
            ]
        )
    return [segments]
