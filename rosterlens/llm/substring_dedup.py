"""Remove long repeated word sequences from a corpus using suffix automata.

Candidate text is partitioned into small reference shards, and each shard is compiled into an
automaton of the sequences it contains at least twice. Streaming a document through an automaton
gives the longest match ending at each word. Maximal matches that meet the threshold are removed.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from rosterlens.llm import corpus
from rosterlens.llm.batches import split_by_bytes, with_computed_columns
from rosterlens.llm.corpus import KEY
from rosterlens.llm.reference_shards import route_candidate_segments
from rosterlens.llm.suffix_automaton import RepeatAutomaton
from rosterlens.llm.tables import (
    MEMBERS,
    SALT,
    default_setting,
    member_count,
    add_salt,
    materialise,
    materialise_with_cleanup,
)
from rosterlens.llm.text_arrays import PackedTexts, Words, word_bounds

# An automaton needs about 400 bytes per word to build, and at most about 60 once built.
SHARD_WORDS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024

# The JVM and Python hold several copies of each batch in memory, in addition to the automata.
_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")

_MOST_BROADCAST_SHARDS = 1024
_SPANS = f"{KEY} binary, start int, stop int"
_AUTOMATON = list(RepeatAutomaton._fields)


def remove_repeated_runs(documents: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation.
    Occurrences may be in the same document and may overlap, but never span documents. Duplicates
    are detected on the original input, and all occurrences are removed.

    Returns one row per input row with ``doc_id``, ``n_words``, the maximal ``removed`` spans
    (``start`` and ``stop`` as zero-based word offsets) and the ``text`` without those words and
    their trailing whitespace. Null text has no words and becomes empty. IDs may be null or
    non-unique. Duplicate rows count as separate occurrences, so matches are removed from each.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError(f"a run has at least one word, not {min_words}")
    with default_setting(documents.sparkSession, *_BATCH_LIMIT):
        matches = materialise_with_cleanup(
            lambda: _matches(documents, min_words), "matches"
        )
    keyed_docs = documents.select(corpus.document_key(), "doc_id", corpus.text_bytes())
    deduplicated = with_computed_columns(
        corpus.join_documents(keyed_docs, matches, "left").drop(KEY),
        _remove_matches,
        "n_words bigint, removed array<struct<start: int, stop: int>>, kept binary",
        inputs=("text", "matches"),
    )
    return deduplicated.withColumn("text", col("kept").cast("string")).drop("kept")


def _matches(documents: DataFrame, min_words: int) -> DataFrame:
    """Return each document's maximal matches, which may overlap.

    The most used automata are broadcast, up to ``BROADCAST_BYTES``, so their segments need no
    shuffle. Each remaining automaton is co-partitioned with its segments and sorted ahead of them,
    so a task holds only one batch of segments at a time regardless of shard size.
    """
    segments = materialise_with_cleanup(
        lambda: route_candidate_segments(documents, min_words), "stretches"
    )
    reference_words = (
        segments.filter("is_reference").agg(F.sum("n_words")).first()[0] or 1
    )
    shard = pmod(xxhash64("home"), lit(math.ceil(reference_words / SHARD_WORDS)))
    segments = segments.withColumn("shard", shard)
    automata = materialise(_build_automata(segments), "automata")
    hot_automata = _select_broadcast_automata(automata)
    broadcast = documents.sparkSession.sparkContext.broadcast(hot_automata)

    def match_broadcast_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in pc.unique(batch["shard"]).to_pylist():
                shard_batch = batch.filter(pc.equal(batch["shard"], shard_id))
                yield from _find_maximal_matches(
                    [shard_batch],
                    RepeatAutomaton(*broadcast.value[shard_id]),
                    min_words,
                )

    probes = segments.select("shard", KEY, "first_word", "text")
    is_broadcast = col("shard").isin(*hot_automata)
    broadcast_spans = probes.filter(is_broadcast).mapInArrow(
        match_broadcast_shards, _SPANS
    )
    salted_probes, replicated_automata = add_salt(
        probes.filter(~is_broadcast),
        automata.filter(~is_broadcast),
        ["shard"],
        [KEY, "first_word"],
    )
    combined = salted_probes.unionByName(
        replicated_automata.select("shard", SALT, *_AUTOMATON), allowMissingColumns=True
    )
    interleaved = combined.repartition("shard", SALT).sortWithinPartitions(
        "shard", isnotnull("text")
    )
    shuffled_spans = interleaved.mapInArrow(
        partial(_match_interleaved_batches, min_words=min_words), _SPANS
    )
    spans = materialise(broadcast_spans.unionByName(shuffled_spans), "spans")
    broadcast.destroy()
    return spans.groupBy(KEY).agg(collect_set(array("start", "stop")).alias("matches"))


def _build_automata(segments: DataFrame) -> DataFrame:
    """Build one automaton per shard and count the segments routed to it."""

    def build_automaton(shard_table: pa.Table) -> pa.Table:
        passages = shard_table.drop_null()
        words = Words(PackedTexts(passages["text"].to_pylist()))
        symbols = (words.of_text(i).tolist() for i in range(len(passages)))
        automaton = RepeatAutomaton.of(symbols, passages[MEMBERS].to_pylist())
        metadata = {
            "shard": shard_table["shard"][0],
            MEMBERS: pc.sum(shard_table[MEMBERS]),
        }
        size = {"bytes": sum(map(len, automaton))}
        return pa.Table.from_pylist([metadata | size | automaton._asdict()])

    reference_text = when(col("is_reference"), col("text")).alias("text")
    passage_counts = segments.groupBy("shard", reference_text).agg(member_count())
    automaton_ddl = ", ".join(f"{name} binary" for name in _AUTOMATON)
    schema = f"shard bigint, {MEMBERS} bigint, bytes bigint, {automaton_ddl}"
    return passage_counts.groupBy("shard").applyInArrow(build_automaton, schema)


def _select_broadcast_automata(automata: DataFrame) -> dict[int, list[bytes]]:
    """Collect the top automata by segment count that fit in ``BROADCAST_BYTES``, keyed by shard."""
    ranked = automata.orderBy(desc(MEMBERS), "shard").select("shard", "bytes")
    sizes = dict(ranked.take(_MOST_BROADCAST_SHARDS))
    cumulative_sizes = zip(sizes, accumulate(sizes.values()), strict=True)
    shard_ids = [shard for shard, total in cumulative_sizes if total <= BROADCAST_BYTES]
    selected = automata.filter(col("shard").isin(*shard_ids)).toArrow().to_pylist()
    return {row["shard"]: [row[name] for name in _AUTOMATON] for row in selected}


def _match_interleaved_batches(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Match each segment against the most recent automaton row, identified by its null text."""
    automaton = None
    for batch in batches:
        automaton_rows = pc.indices_nonzero(batch["text"].is_null()).to_pylist()
        for row_idx, stop in pairwise([-1, *automaton_rows, len(batch)]):
            if row_idx >= 0:
                automaton = RepeatAutomaton(
                    *(batch[name][row_idx].as_py() for name in _AUTOMATON)
                )
            yield from _find_maximal_matches(
                [batch[row_idx + 1 : stop]], automaton, min_words
            )


def _find_maximal_matches(
    segments: Iterable[pa.RecordBatch], automaton: RepeatAutomaton, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches of at least ``min_words`` words that the next word does not extend."""
    for chunk in split_by_bytes(segments):
        texts = chunk["text"].dictionary_encode()
        words = Words(PackedTexts(texts.dictionary.to_pylist()))
        spans = []
        for text_idx in range(len(texts.dictionary)):
            statistics = automaton.matching_statistics(words.of_text(text_idx).tolist())
            lengths = np.fromiter(statistics, np.int32)
            match_ends = np.flatnonzero(
                (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
            )
            spans.append(
                np.column_stack([match_ends + 1 - lengths[match_ends], match_ends + 1])
            )
        spans_by_row = [spans[text_idx] for text_idx in texts.indices.to_pylist()]
        row_indices = np.repeat(
            np.arange(len(spans_by_row)), list(map(len, spans_by_row))
        )
        doc_spans = (
            np.concatenate(spans_by_row)
            + chunk["first_word"].to_numpy()[row_indices, None]
        )
        start, stop = doc_spans.astype(np.int32).T
        yield pa.record_batch(
            {KEY: chunk[KEY].take(row_indices), "start": start, "stop": stop}
        )


def _remove_matches(texts: list[bytes], matches: list[list[list[int]] | None]) -> tuple:
    packed = PackedTexts(texts)
    starts, _ = word_bounds(packed)
    first_words = np.searchsorted(starts, packed.starts)
    word_counts = np.diff(first_words, append=len(starts))
    removed = [_merge_spans(spans or []) for spans in matches]
    cleaned = list(texts)
    for i in filter(removed.__getitem__, range(len(texts))):
        word_offsets = starts[first_words[i] :][: word_counts[i]] - packed.starts[i]
        cut_offsets = np.append(word_offsets, len(texts[i]))[
            np.ravel(removed[i])
        ].tolist()
        bounds = iter([0, *cut_offsets, None])
        cleaned[i] = b"".join(
            texts[i][start:stop] for start, stop in zip(bounds, bounds)
        )
    return word_counts, removed, cleaned


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, previous_stop = merged.pop()
            stop = max(stop, previous_stop)
        merged.append((start, stop))
    return merged
