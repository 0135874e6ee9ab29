"""Remove duplicate passages using a distributed merge sort of suffixes.

Sorting all suffixes would shuffle hundreds of times the corpus size. Two lossless filters avoid
this: only suffixes at anchors are sorted, and only if their prefix (the seed) is repeated. Each
suffix is truncated where its anchor's windows end, and carries left context back to their start.

Tasks sort their suffixes into front-coded runs, one per suffix array shard, and each shard merges
its runs. Two suffixes match if their common prefix and common left context add up to a window.
Hashes are used only to select and partition suffixes; duplicates are found by comparing bytes.
"""

import math
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    when,
)

from rosterlens.llm import corpus
from rosterlens.llm.batches import to_list_array, split_by_bytes, with_computed_columns
from rosterlens.llm.corpus import KEY
from rosterlens.llm.suffix_anchors import find_anchors, seed_length
from rosterlens.llm.suffix_runs import (
    LONGEST_STRING,
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from rosterlens.llm.tables import MEMBERS, join_groups, member_count, materialise
from rosterlens.llm.text_arrays import PackedTexts, is_repeated
from rosterlens.session import get_shuffle_partitions

# Number of suffixes a task buffers before flushing; also the approximate shard size.
SUFFIXES_IN_MEMORY = 150_000
# Suffixes are partitioned by seed. Seeds above this count would skew their shard, so each of their
# windows is sorted individually instead, and partitioned by its full contents.
CROWDED_SEED = SUFFIXES_IN_MEMORY // 4

_PLACE = "<16sI"
_PLACE_BYTES = struct.calcsize(_PLACE)
_SPAN_DDL = f"{KEY} binary, start bigint, stop bigint"
_SPAN = pa.struct([(KEY, pa.binary()), ("start", pa.int64()), ("stop", pa.int64())])
_RUN_OR_SPAN = pa.struct([("shard", pa.int64()), ("run", pa.binary()), *_SPAN])

# A duplicate byte range: (document key, start, stop).
Span = tuple[bytes, int, int]


def remove_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a ``window``-byte sequence that is repeated in the corpus.

    Texts are treated as UTF-8. All occurrences are removed, including overlapping ones and those
    within a single document. Windows never span documents.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    ``(start, stop)`` and the ``kept`` bytes, which are binary because a span may split a character.
    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows match
    each other. IDs may be null, long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    if not 16 <= window <= LONGEST_STRING:
        raise ValueError(
            f"the window must be 16 to {LONGEST_STRING} bytes, not {window}"
        )
    texts = documents.select("doc_id", corpus.document_key(), corpus.text_bytes())
    candidate_seeds, shards = _shared_seeds(texts.drop("doc_id"), window)
    runs_and_spans = corpus.join_documents(
        texts.drop("doc_id"), candidate_seeds
    ).mapInArrow(
        partial(_sort_into_runs, window=window, shards=shards),
        f"shard bigint, run binary, {_SPAN_DDL}",
    )

    def merge_shard(shard: pa.Table) -> pa.Table:
        merged = merge_runs(
            [decode_run(run) for run in shard["run"].drop_null().to_pylist()]
        )
        matches = pa.Table.from_struct_array(
            pa.array(list(_find_repeated_spans(merged, window)), _SPAN)
        )
        return pa.concat_tables(
            [matches, shard.select(matches.column_names).drop_null()]
        )

    spans = runs_and_spans.groupBy("shard").applyInArrow(merge_shard, _SPAN_DDL)
    spans_by_doc = spans.groupBy(KEY).agg(
        collect_list(F.struct("start", "stop")).alias("spans")
    )
    duplicate_spans = materialise(
        spans_by_doc.select(KEY, "spans.start", "spans.stop"), "spans"
    )
    return with_computed_columns(
        corpus.join_documents(texts, duplicate_spans, "left").drop(KEY),
        _remove_spans,
        "n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary",
        inputs=("text", "start", "stop"),
    )


def _shared_seeds(texts: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return each document's ``shared`` and ``crowded`` (skewed) seeds, and the shard count."""
    seeds = with_computed_columns(
        texts, partial(_seeds, window=window), "seeds array<bigint>"
    )
    seeds = materialise(seeds, "seeds")
    counts = (
        seeds.select(explode("seeds").alias("seed")).groupBy("seed").agg(member_count())
    )
    shared_seeds = materialise(counts.filter(col(MEMBERS) > 1), "seed-counts")
    is_skewed = col(MEMBERS) > CROWDED_SEED
    doc_seeds = seeds.select(KEY, explode(array_distinct("seeds")).alias("seed"))
    candidate_seeds = (
        join_groups(doc_seeds, shared_seeds, ["seed"], [KEY])
        .groupBy(KEY)
        .agg(
            collect_set("seed").alias("shared"),
            collect_set(when(is_skewed, col("seed"))).alias("crowded"),
        )
    )
    windows_per_anchor = (window - seed_length(window)) // 2
    suffix_count = F.sum(
        col(MEMBERS) * when(is_skewed, windows_per_anchor).otherwise(1)
    )
    shards = math.ceil(
        (shared_seeds.agg(suffix_count).first()[0] or 0) / SUFFIXES_IN_MEMORY
    )
    return materialise(candidate_seeds, "shared-seeds"), max(
        shards, 4 * get_shuffle_partitions(texts.sparkSession)
    )


def _seeds(texts: list[bytes], window: int) -> list[pa.Array]:
    anchors = find_anchors(PackedTexts(texts), window)
    return [to_list_array(anchors.seed, anchors.owner, len(texts))]


def _sort_into_runs(
    batches: Iterable[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    buffer = _RunBuffer(window, shards)
    for chunk in split_by_bytes(batches):
        keys = chunk[KEY].to_pylist()
        texts = chunk["text"].to_pylist()
        anchors = find_anchors(PackedTexts(texts), window)
        shared_mask = np.isin(anchors.seed, chunk["shared"].flatten().to_numpy())
        skewed_mask = np.isin(anchors.seed, chunk["crowded"].flatten().to_numpy())
        columns = (
            anchors.owner,
            anchors.start,
            anchors.position,
            anchors.stop,
            skewed_mask,
        )
        for text_idx, start, position, stop, is_skewed in np.stack(columns, axis=1)[
            shared_mask
        ].tolist():
            anchor_offset = None if is_skewed else position - start
            buffer.add(
                texts[text_idx][start:stop], anchor_offset, keys[text_idx], start
            )
            if len(buffer) >= SUFFIXES_IN_MEMORY:
                yield buffer.as_batch()
                buffer = _RunBuffer(window, shards)
    yield buffer.as_batch()


class _RunBuffer:
    """Map-side suffix buffer. Duplicates are recorded as spans, and only one copy is shuffled."""

    def __init__(self, window: int, shards: int) -> None:
        self._window, self._shards = window, shards
        self._first_places: dict[tuple[bytes, int | None], tuple[bytes, int] | None] = (
            {}
        )
        self._entries: dict[int, list[tuple[bytes, bytes]]] = defaultdict(list)
        self._spans: list[Span] = []

    def __len__(self) -> int:
        return len(self._first_places) + len(self._spans)

    def add(
        self, passage: bytes, anchor_offset: int | None, key: bytes, start: int
    ) -> None:
        """Add the passage's suffix at ``anchor_offset``, or every window if the offset is None."""
        if (passage, anchor_offset) in self._first_places:
            locations = (key, start), self._first_places[passage, anchor_offset]
            self._spans += [
                (doc_key, pos, pos + len(passage))
                for doc_key, pos in filter(None, locations)
            ]
            self._first_places[passage, anchor_offset] = None
            return
        self._first_places[passage, anchor_offset] = key, start
        if anchor_offset is not None:
            suffix = passage[anchor_offset:]
            payload = (
                struct.pack(_PLACE, key, start + anchor_offset)
                + passage[:anchor_offset]
            )
            self._deal(suffix[: seed_length(self._window)], suffix, payload)
        elif len(passage) == self._window:
            self._deal(passage, passage, struct.pack(_PLACE, key, start))
        else:
            for pos in range(len(passage) - self._window + 1):
                self.add(passage[pos : pos + self._window], None, key, start + pos)

    def as_batch(self) -> pa.RecordBatch:
        """Return one row per shard's sorted run and one per duplicate span found map-side."""
        rows = [
            (shard, encode_run(entries), None, None, None)
            for shard, entries in self._entries.items()
        ]
        rows += [
            (self._shard(span[0]), None, *span) for span in _merge_spans(self._spans)
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, _RUN_OR_SPAN))

    def _deal(self, shard_key: bytes, suffix: bytes, payload: bytes) -> None:
        self._entries[self._shard(shard_key)].append((suffix, payload))

    def _shard(self, shard_key: bytes) -> int:
        return zlib.crc32(shard_key) % self._shards


def _find_repeated_spans(merged: Iterable[Entry], window: int) -> Iterator[Span]:
    """Yield the repeated spans in one shard of the suffix array.

    Windows starting ``offset`` bytes before two suffixes are equal if the suffixes fall in the same
    longest common prefix (LCP) interval of depth ``window - offset``, and their reversed left
    contexts fall in the same interval of depth ``offset``. Only sorted neighbours are compared.
    """
    suffix_lcp, locations, left_contexts = [], [], []
    for lcp, _, payload in merged:
        suffix_lcp.append(lcp)
        locations.append(payload[:_PLACE_BYTES])
        left_contexts.append(payload[_PLACE_BYTES:][::-1])
    context_order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    neighbours = pairwise([b"", *(left_contexts[i] for i in context_order)])
    context_lcp = np.array([common_prefix(*pair) for pair in neighbours])
    suffix_lcp = np.array(suffix_lcp)
    context_ranks = np.argsort(context_order)

    left_extent, right_extent = np.zeros((2, len(left_contexts)), np.int64)
    for offset in range(window - seed_length(window) + 1):
        is_boundary = suffix_lcp < window - offset
        candidates = np.flatnonzero(~is_boundary | ~np.roll(is_boundary, -1))
        context_intervals = np.cumsum(context_lcp < offset)[context_ranks[candidates]]
        matches = candidates[
            is_repeated(np.cumsum(is_boundary)[candidates] << 32 | context_intervals)
        ]
        left_extent[matches], right_extent[matches] = offset, np.maximum(
            right_extent[matches], window - offset
        )
    for i in np.flatnonzero(right_extent):
        key, position = struct.unpack(_PLACE, locations[i])
        yield key, position - left_extent.item(i), position + right_extent.item(i)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans within each document."""
    merged: list[Span] = []
    for key, start, stop in sorted(spans):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1] = key, merged[-1][1], max(stop, merged[-1][2])
        else:
            merged.append((key, start, stop))
    return merged


def _remove_spans(texts: list[bytes], starts: list, stops: list) -> tuple:
    removed, cleaned = [], []
    for text, span_starts, span_stops in zip(texts, starts, stops, strict=True):
        pairs = zip(span_starts or (), span_stops or (), strict=True)
        spans = [span[1:] for span in _merge_spans((b"", *pair) for pair in pairs)]
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        removed.append(spans)
        cleaned.append(
            b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
        )
    return list(map(len, texts)), removed, cleaned
