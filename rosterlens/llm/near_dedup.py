"""Find near-duplicate documents with fast similarity sketches, LSH and exact verification."""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    trim,
)

from rosterlens.llm import corpus
from rosterlens.llm.batches import to_list_array, with_computed_columns
from rosterlens.llm.components import map_to_components
from rosterlens.llm.corpus import KEY
from rosterlens.llm.crowds import SkewedKeys
from rosterlens.llm.linking import (
    Similarity,
    find_similarity_components,
    shared_buckets,
)
from rosterlens.llm.similarity_sketch import band_keys, bands_needed, sketch_sets
from rosterlens.llm.tables import MEMBERS, join_groups, member_count, materialise
from rosterlens.llm.text_arrays import PackedTexts, Words


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 6,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lower-cased. A text shorter than the shingle
    size is a single shingle. Identical shingle sets are deduplicated first, so any number of copies
    costs the same as one. The band count is chosen so that the false negative rate at the threshold
    is at most ``miss_chance``, and every match is verified on the full sets.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component), ``kept`` (whether that is the row's own id), ``doc_key``, and
    ``survivor_key``, which identifies the text to keep from the group even if ids are not unique.

    A null or blank text has no shingles and matches nothing. Duplicate rows get identical results.
    ``component_id`` is null only if all ids in the group are null. Long texts are not truncated,
    other columns are ignored, and empty input gives empty output.
    """
    similarity = Similarity(partial(_with_shingles, words=shingle_words), threshold)
    bands = bands_needed(threshold, band_rows, miss_chance)
    sketches = with_computed_columns(
        documents.select("doc_id", corpus.document_key(), corpus.text_bytes()),
        partial(_sketch, shingle_words=shingle_words, bands=bands, band_rows=band_rows),
        "n_shingles bigint, set_hash binary, buckets array<bigint>",
    )
    sketches = materialise(sketches, "sketches")
    shingle_sets = materialise(_distinct_shingle_sets(sketches), "sets")
    members = shared_buckets(shingle_sets)

    candidate_keys = shingle_sets.join(
        members.select("node").distinct(), "node"
    ).select("node", f"first.{KEY}")
    texts = corpus.join_documents(
        documents.select(corpus.document_key(), "text"), candidate_keys
    )
    texts = (
        texts.select("node", "text")
        .distinct()
        .withColumn("text", _normalise_text(col("text")))
    )
    components = find_similarity_components(
        members, materialise(texts, "texts"), similarity
    )

    representatives = materialise(
        _with_representatives(shingle_sets, components), "leaders"
    )
    has_words = col("n_shingles") > 0
    grouped = join_groups(
        sketches.filter(has_words), representatives, ["set_hash"], [KEY]
    )
    empty_documents = sketches.filter(~has_words).withColumn(
        "leader", _document_sort_key()
    )
    return (
        grouped.drop(MEMBERS)
        .unionByName(empty_documents)
        .select(
            "doc_id",
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            col("leader.doc_id").eqNullSafe(col("doc_id")).alias("kept"),
            KEY,
            col(f"leader.{KEY}").alias("survivor_key"),
        )
    )


def remove_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Rows with the same id and text are also deduplicated.
    """
    groups = find_near_duplicate_groups(documents, **settings)
    duplicate_keys = groups.filter(col(KEY) != col("survivor_key")).select(KEY)
    # Spark deduplicates within each partition before the single shuffle, which the join reuses.
    row_number = F.row_number().over(
        Window.partitionBy(KEY).orderBy(corpus.tie_breaker())
    )
    deduplicated = (
        corpus.pack_documents(documents)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return corpus.unpack_documents(
        corpus.join_documents(deduplicated, duplicate_keys, "left_anti")
    )


def _document_sort_key() -> Column:
    """Return a struct that sorts documents by id, nulls last, and then by key."""
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", KEY)


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with a ``node`` id and its first document."""
    groups = sketches.filter(col("n_shingles") > 0).groupBy("set_hash")
    shingle_sets = groups.agg(
        member_count(),
        F.min(_document_sort_key()).alias("first"),
        first("buckets").alias("buckets"),
    )
    return shingle_sets.withColumn("node", monotonically_increasing_id())


def _with_representatives(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set to its representative: the first document in its component."""
    labelled = materialise(
        map_to_components(shingle_sets.drop("buckets"), "node", components), "sets"
    )
    representatives = materialise(
        labelled.groupBy("node").agg(F.min("first").alias("leader")), "leaders"
    )
    joined = SkewedKeys.of(labelled, "node").join(
        labelled, representatives, "node", ["set_hash"]
    )
    return joined.select("set_hash", MEMBERS, "leader")


def _sketch(
    texts: list[bytes], shingle_words: int, bands: int, band_rows: int
) -> tuple:
    words = Words(PackedTexts([text.lower() for text in texts]))
    shingle_starts, hashes = words.windows(shingle_words)
    shingle_sets = [
        _sorted_set(text_hashes)
        for text_hashes in np.split(
            hashes, np.searchsorted(shingle_starts, words.firsts[1:])
        )
    ]
    for short_text_index in np.flatnonzero(
        (words.counts > 0) & (words.counts < shingle_words)
    ):
        shingle_sets[short_text_index] = np.array(
            [xxhash.xxh3_64_intdigest(words.of_text(short_text_index))], np.uint64
        )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    keys = band_keys(
        sketch_sets(np.concatenate(shingle_sets), sizes, bands * band_rows), band_rows
    )
    text_indices = np.repeat(np.arange(len(texts)), bands)
    buckets = to_list_array(keys.reshape(-1).view(np.int64), text_indices, len(texts))
    return (
        sizes,
        [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
        buckets,
    )


def _sorted_set(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _normalise_text(text: Column) -> Column:
    """Collapse whitespace to single spaces, trim, and lower-case ASCII letters."""
    collapsed = trim(regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return translate(collapsed, string.ascii_uppercase, string.ascii_lowercase)


def _with_shingles(rows: DataFrame, names: Sequence[str], words: int) -> DataFrame:
    """Replace the named columns of ``_normalise_text`` output with arrays of word shingles.

    Shingles are kept as strings, so hash collisions cannot affect verification.
    """
    full_shingle = rf"(?:[^ ]++ ){{{words - 1}}}[^ ]++"
    pattern = lit(rf"(?s)(?=({full_shingle}|\A.+))[^ ]++ ?")
    return rows.withColumns({name: regexp_extract_all(name, pattern) for name in names})
