"""Detect benchmark contamination with greedy string tiling, even when passages are reordered."""

import re
import unicodedata
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from rosterlens.llm import corpus
from rosterlens.llm.batches import to_list_array, with_computed_columns
from rosterlens.llm.bloom import BloomFilter
from rosterlens.llm.corpus import KEY
from rosterlens.llm.crowds import SkewedKeys
from rosterlens.llm.tables import MEMBERS, join_groups, member_count, materialise
from rosterlens.llm.text_arrays import ASCII_NON_ALPHANUMERIC, PackedTexts, Words
from rosterlens.llm.tiling import greedy_tiles

_TILES = "array<struct<item_start: int, document_start: int, length: int>>"
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tokens: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Flag documents whose tiles cover at least ``min_coverage`` of a benchmark item's tokens.

    Tokens are alphanumeric runs after case folding and Unicode normalisation. A tile is a run of
    at least ``min_tokens`` shared tokens; tiles never overlap and may appear in any order.

    The corpus is read once. Its seeds (n-grams of ``min_tokens`` tokens) are prefiltered with a
    bounded-size Bloom filter and joined to those of ``benchmark`` (``item_id``, ``text``), which
    may be any size. Every candidate pair sharing enough seeds to reach the coverage is then tiled.
    Joins on very common seeds and frequently quoted items are salted to handle skew.

    Returns one row per input row with ``doc_id``, ``contaminated``, the highest ``coverage`` of a
    matched item (0 if none), the ``matches`` with their tiles, and ``doc_key``. Items are
    deduplicated by text, keeping the smallest id. Null or empty texts and items shorter than
    ``min_tokens`` never match. Ids may be null, duplicate rows get identical results, texts are not
    truncated and other columns are ignored. An empty benchmark flags nothing; an empty corpus
    returns no rows.
    """
    if min_tokens < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tokens must be positive and min_coverage must lie in (0, 1]"
        )
    items = materialise(
        _prepare_benchmark_items(benchmark, min_tokens, min_coverage), "items"
    )
    seeds = materialise(_selective_seeds(items, min_tokens), "seeds")
    prefiltered = with_computed_columns(
        documents.select("doc_id", corpus.document_key(), corpus.text_bytes()),
        partial(
            _prefilter_seeds, sieve=BloomFilter.of(seeds, "seed"), width=min_tokens
        ),
        "seeds array<bigint>, text binary",
    )
    prefiltered = materialise(prefiltered, "sifted")

    doc_seeds = prefiltered.select(KEY, explode(array_distinct("seeds")).alias("seed"))
    seed_matches = SkewedKeys.of(doc_seeds, "seed").join(
        doc_seeds, seeds, "seed", [KEY]
    )
    counts = seed_matches.groupBy(KEY, "item", "seeds_needed").count()
    pairs = materialise(
        counts.filter(col("count") >= col("seeds_needed"))[KEY, "item"], "pairs"
    )
    pairs = SkewedKeys.of(pairs, "item").join(pairs, items.drop("seeds"), "item", [KEY])
    pairs = corpus.join_documents(
        prefiltered.select(KEY, "text").dropna().distinct(), pairs
    )
    tile_fn = partial(_compute_tiles, min_tokens=min_tokens)
    tiled = with_computed_columns(
        pairs, tile_fn, f"covered int, tiles {_TILES}", ("item_text", "text")
    )

    coverage = col("covered") / col("n_tokens")
    matches = sort_array(
        collect_list(struct("item_id", coverage.alias("coverage"), "tiles"))
    )
    contaminated = (
        tiled.filter(col("covered") >= col("tokens_needed"))
        .groupBy(KEY)
        .agg(F.max(coverage).alias("coverage"), matches.alias("matches"))
    )
    return corpus.join_documents(
        prefiltered.select("doc_id", KEY), contaminated, "left"
    ).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("matches", array()).alias("matches"),
        KEY,
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    results = find_contamination(documents, benchmark, **settings)
    return corpus.without(documents, results.filter("contaminated"))


def _prepare_benchmark_items(
    benchmark: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    texts = benchmark.groupBy(corpus.text_bytes()).agg(
        F.min("item_id").alias("item_id")
    )
    schema = "item_text binary, n_tokens int, seeds array<bigint>"
    items = with_computed_columns(texts, partial(_extract_seeds, width=width), schema)
    needed = ceil(col("n_tokens") * lit(min_coverage).cast("decimal(10, 9)")).cast(
        "int"
    )
    return items.filter(col("n_tokens") >= width).withColumns(
        {
            "tokens_needed": greatest(needed, lit(1)),
            "item": monotonically_increasing_id(),
        }
    )


def _selective_seeds(items: DataFrame, width: int) -> DataFrame:
    """Prune each item's most frequent seeds and compute how many of the rest a match must share.

    A phrase shared by a thousand items would pair each of them with every document containing it.
    Frequent seeds are pruned only while they cover too few of the item's tokens to match on their
    own, so pruning causes no false negatives.
    """
    positions = items.select(
        "item", "tokens_needed", posexplode("seeds").alias("at", "seed")
    )
    counts = materialise(positions.groupBy("seed").agg(member_count()), "seed-counts")
    by_item = join_groups(positions, counts, ["seed"], ["item", "at"]).groupBy(
        "item", "tokens_needed"
    )
    df = by_item.agg(
        sort_array(collect_list(struct("at", "seed", MEMBERS))).alias("seeds")
    )
    df = df.withColumn("counts", col(f"seeds.{MEMBERS}"))

    max_seed_frequency_per_token = transform(
        sequence(lit(1), size("counts") + width - 1),
        lambda pos: array_max(
            F.slice("counts", greatest(pos - width + 1, lit(1)), least(pos, lit(width)))
        ),
    )
    df = df.withColumn("ranked", sort_array(max_seed_frequency_per_token, asc=False))
    frequency_cutoff = element_at("ranked", col("tokens_needed"))
    n_pruned_tokens = array_position("ranked", frequency_cutoff) - 1
    seeds_needed = ceil((col("tokens_needed") - n_pruned_tokens) / width)
    df = df.withColumns({"cut": frequency_cutoff, "seeds_needed": seeds_needed})
    seeds = df.select("item", "cut", "seeds_needed", inline("seeds"))
    return seeds.filter(col(MEMBERS) <= col("cut")).select(
        "seed", "item", "seeds_needed"
    )


def _normalise_text(text: bytes) -> bytes:
    normalised = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return (
        normalised if normalised.isascii() else _OTHER_PUNCTUATION.sub(" ", normalised)
    ).encode()


def _tokenise(normalised: list[bytes]) -> Words:
    return Words(PackedTexts(normalised), ASCII_NON_ALPHANUMERIC)


def _extract_seeds(texts: list[bytes], width: int) -> tuple:
    normalised = list(map(_normalise_text, texts))
    tokens = _tokenise(normalised)
    positions, seeds = tokens.windows(width)
    return (
        normalised,
        tokens.counts,
        to_list_array(seeds.view(np.int64), tokens.owners[positions], len(texts)),
    )


def _prefilter_seeds(texts: list[bytes], sieve: BloomFilter, width: int) -> tuple:
    """Return the seeds passing the Bloom filter and each normalised text (None if none pass)."""
    normalised = list(map(_normalise_text, texts))
    tokens = _tokenise(normalised)
    positions, seeds = tokens.windows(width)
    hits = sieve.possible_members(seeds.view(np.int64))
    doc_indices = tokens.owners[positions[hits]]
    candidates = set(doc_indices.tolist())
    candidate_texts = [
        text if i in candidates else None for i, text in enumerate(normalised)
    ]
    return (
        to_list_array(seeds[hits].view(np.int64), doc_indices, len(texts)),
        candidate_texts,
    )


def _compute_tiles(
    item_texts: list[bytes], texts: list[bytes], min_tokens: int
) -> tuple:
    item_tokens = _tokenise(item_texts)
    doc_tokens = _tokenise(texts)
    tilings = [
        greedy_tiles(item_tokens.of_text(i), doc_tokens.of_text(i), min_tokens)
        for i in range(len(texts))
    ]
    return [sum(tile.length for tile in tiles) for tiles in tilings], tilings
