"""Corpus-wide removal of exact and near-duplicate lines."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    decode,
    encode,
    explode,
    is_valid_utf8,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from rosterlens.llm import corpus
from rosterlens.llm.corpus import KEY
from rosterlens.llm.line_buckets import bucket_pivot_pairs, assign_node_ids, shingles
from rosterlens.llm.linking import Similarity, find_similarity_components
from rosterlens.llm.similarity_sketch import bands_needed
from rosterlens.llm.tables import materialise, materialise_with_cleanup
from rosterlens.operators.lookup import filter_by_ids

_BLANKS = " \t\r"
_LATIN_1 = "ISO-8859-1"


def deduplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    band_rows: int = 4,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Keep one line from each group of near-duplicate lines and rebuild the documents.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage
    returns. Two lines are linked if their sets of ``shingle_chars``-character shingles have a
    Jaccard similarity of at least ``threshold``; a shorter line is a single shingle. The first line
    of each connected component is kept, ordered by document id (nulls last) and then by position.

    Exact duplicates are always found. Near duplicates become candidates if their MinHash signatures
    match in a band, and are then verified on their full shingle sets. The band count is chosen so
    that the false negative rate at the threshold is about ``miss_chance``. Characters beyond
    U+FFFF, such as emoji, count as two.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_lines`` and
    ``removed_lines`` (zero-based). Blank lines are always kept. A null text stays null and has no
    lines. Rows with the same id and text count as one document and get identical results. Long
    lines are not truncated, other columns are ignored, and empty input gives empty output. No
    Python runs on the executors.
    """
    if band_rows < 1 or shingle_chars < 1:
        raise ValueError(
            "a band has at least one row, and a shingle at least one character"
        )
    similarity = Similarity(partial(_with_shingles, chars=shingle_chars), threshold)
    bands = bands_needed(threshold, band_rows, miss_chance)

    def find_retained_lines() -> DataFrame:
        lines = assign_node_ids(
            _first_line_per_group(
                _split_lines(documents), xxhash64("text"), col("text")
            )
        )
        members = bucket_pivot_pairs(lines, shingle_chars, bands, band_rows)
        candidates = members.select(
            explode(array("node", "pivot")).alias("node")
        ).distinct()
        candidates = materialise(
            filter_by_ids(lines, materialise(candidates, "nodes"), "node"), "lines"
        )
        components = find_similarity_components(
            members, candidates.select("node", "text"), similarity
        )
        linked_lines = materialise(
            candidates.drop("text").join(components, "node"), "lines"
        )
        duplicates = linked_lines.join(
            _first_line_per_group(linked_lines, col("component")), "node", "left_anti"
        )
        combined = lines.select(KEY, "line_no").unionByName(
            duplicates.select(KEY, col("line_no").alias("later")),
            allowMissingColumns=True,
        )
        retained_indices = array_except(collect_list("line_no"), collect_list("later"))
        return combined.groupBy(KEY).agg(retained_indices.alias("staying"))

    return _rebuild_documents(
        documents, materialise_with_cleanup(find_retained_lines, "lines")
    )


def _split_lines(documents: DataFrame) -> DataFrame:
    """Split documents into trimmed, non-blank lines, cast to binary."""
    keyed = documents.select("doc_id", corpus.document_key(), "text")
    text = col("text")
    exploded_lines = posexplode(split(text, "\n")).alias("line_no", "text")
    lines = keyed.select("doc_id", KEY, exploded_lines).withColumn(
        "text", _trim_line(text)
    )
    return lines.filter(text != "").withColumn("text", text.cast("binary"))


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, since trimming scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _BLANKS)
    )
    return when(is_padded, btrim(line, lit(_BLANKS))).otherwise(line)


def _first_line_per_group(lines: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the first line of each group.

    Spark applies the limit within each partition before the shuffle, so groups can be any size.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        asc_nulls_last("doc_id"), KEY, "line_no"
    )
    return (
        lines.withColumn("turn", row_number().over(window))
        .filter("turn = 1")
        .drop("turn")
    )


def _with_shingles(rows: DataFrame, names: Sequence[str], chars: int) -> DataFrame:
    return rows.withColumns({name: shingles(col(name), chars) for name in names})


def _rebuild_documents(documents: DataFrame, retained_indices: DataFrame) -> DataFrame:
    text = col("text")
    is_valid = col("is_valid")
    lines = col("lines")
    keyed = documents.select(corpus.document_key(), "doc_id", text)
    df = corpus.join_documents(keyed, retained_indices, "left")
    # Splitting would replace invalid UTF-8 bytes, so texts containing them are split as Latin-1.
    decoded_text = when(is_valid, text).otherwise(decode(text.cast("binary"), _LATIN_1))
    df = df.withColumn("is_valid", is_valid_utf8(text))
    df = df.withColumn("lines", split(decoded_text, "\n"))

    line_indices = sequence(lit(0), size(lines) - 1)
    empty_array = array().cast("array<int>")
    removal_candidates = array_except(line_indices, coalesce("staying", empty_array))
    removed_indices = F.filter(removal_candidates, lambda i: _trim_line(lines[i]) != "")
    df = df.withColumn(
        "removed_lines", when(text.isNull(), empty_array).otherwise(removed_indices)
    )
    retained_lines = transform(
        array_except(line_indices, "removed_lines"), lambda i: lines[i]
    )
    retained_text = concat_ws("\n", retained_lines)
    rebuilt_text = when(is_valid, retained_text).otherwise(
        encode(retained_text, _LATIN_1).cast("string")
    )
    return df.select(
        "doc_id",
        when(size("removed_lines") > 0, rebuilt_text).otherwise(text).alias("text"),
        when(text.isNull(), 0).otherwise(size(lines)).cast("bigint").alias("n_lines"),
        "removed_lines",
    )
