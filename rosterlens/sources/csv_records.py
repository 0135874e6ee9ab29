"""Read CSV files of any size into a DataFrame of numbered raw records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
)

from rosterlens.functions.csv_text import (
    has_unpaired_quote,
    is_full_match,
    record_pattern,
    separator_count,
)
from rosterlens.operators.lookup import join_lookup, filter_by_ids, exclude_ids
from rosterlens.operators.ordered import (
    with_row_numbers,
    exclusive_running_sum,
    with_exclusive_running_sums,
)
from rosterlens.session import checkpoint

_BYTE_ORDER_MARK_BYTES = 3


def read_csv_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Return one row per record with ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Files are split into blocks, so one large file reads as fast as many small ones. ``line_id`` is
    ordered by file name and then ``line_no``, the record's starting line. LF and CRLF line endings
    may be mixed. A record can span any number of lines, but lines are merged only if they form a
    well-formed record of ``width`` fields. A line truncated inside quotes therefore remains a
    single malformed record instead of consuming the rest of the file.
    """
    lines = _read_numbered_lines(spark, path, width)
    has_open_quote = ~col("is_whole") & has_unpaired_quote(col("line_text"))
    if not lines.filter(has_open_quote).isEmpty():
        lines = _merge_multiline_records(lines, _find_multiline_ranges(lines, width))
    return lines.select("line_id", "file_name", "line_no", "line_text")


def _read_numbered_lines(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read and number lines without shuffling them; only per-block counts are sorted and summed."""
    is_complete_record = is_full_match(
        col("value"), record_pattern([None] * width) + r"\r?"
    )
    lines = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("start"),
            "_metadata.file_size",
            monotonically_increasing_id().alias("position"),
            "value",
            is_complete_record.alias("is_whole"),
        )
    ).withColumn("block", concat_ws("@", "file_name", "start"))
    with_offsets = join_lookup(
        lines, checkpoint(_compute_block_offsets(lines)), "block", "position"
    )
    text, position = col("value"), col("position")
    has_crlf = text.endswith("\r") & ~position.eqNullSafe(col("unended_position"))
    return with_offsets.select(
        (position + col("id_shift")).alias("line_id"),
        "file_name",
        (position + col("number_shift")).alias("line_no"),
        when(has_crlf, left(text, length(text) - 1)).otherwise(text).alias("line_text"),
        when(has_crlf, "\r\n").otherwise("\n").alias("line_end"),
        "is_whole",
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute per-block ID and line number offsets, and locate any line with no trailing LF."""
    blocks = lines.groupBy("block", "file_name", "start", "file_size").agg(
        count("*").alias("lines"),
        F.sum(octet_length("value") + 1).alias("bytes"),
        (1 - F.min("position")).alias("to_one"),
        F.max("position").alias("last_position"),
    )
    blocks = with_exclusive_running_sums(
        checkpoint(blocks), ["file_name", "start"], earlier_lines="lines"
    )
    file_window = Window.partitionBy("file_name")
    unread_bytes = col("file_size") - F.sum("bytes").over(file_window)
    is_last_block = col("start") == F.max("start").over(file_window)
    is_unterminated = is_last_block & unread_bytes.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    return blocks.select(
        "block",
        (col("to_one") + col("earlier_lines")).alias("id_shift"),
        (
            col("to_one") + exclusive_running_sum("lines", file_window.orderBy("start"))
        ).alias("number_shift"),
        when(is_unterminated, col("last_position")).alias("unended_position"),
    )


def _find_multiline_ranges(lines: DataFrame, width: int) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each multiline record.

    A multiline record extends from one line with an unpaired quote to the next. Detection uses
    only separator counts: each line containing a quote is counted as if it began inside a quoted
    field, or gets an out-of-range count if it cannot be parsed that way. This avoids collecting
    text for ranges that are not valid records.
    """
    text = col("line_text")
    quote = lit('"')
    unpaired = col("unpaired")
    as_continuation = concat(quote, text, when(unpaired, "").otherwise(quote))
    quoted_lines = lines.filter(text.contains('"')).withColumn(
        "unpaired", has_unpaired_quote(text)
    )
    counts = quoted_lines.select(
        "line_id",
        (col("line_id") - col("line_no")).alias("file"),
        unpaired.cast("int"),
        when(unpaired, separator_count(concat(text, quote))).alias("opening"),
        coalesce(separator_count(as_continuation), lit(width)).alias("inner"),
    )
    running_sums = with_exclusive_running_sums(
        checkpoint(counts), ["line_id"], turn="unpaired", earlier="inner"
    )
    boundaries = checkpoint(running_sums.filter(unpaired == 1))
    inclusive_sum = col("earlier") + col("inner")
    starts = boundaries.select(
        "file",
        (col("turn") + 1).alias("turn"),
        (inclusive_sum + width - 1 - col("opening")).alias("separators"),
        col("line_id").alias("first_id"),
    )
    ends = boundaries.select(
        "file",
        "turn",
        inclusive_sum.alias("separators"),
        col("line_id").alias("last_id"),
    )
    return _drop_overlapping_ranges(
        checkpoint(starts.join(ends, ["file", "turn", "separators"]))
    )


def _drop_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Keep alternate ranges in each chain, as a line cannot end one record and start the next."""
    if ranges.join(ranges.select((col("turn") + 1).alias("turn")), "turn").isEmpty():
        return ranges
    chains = with_row_numbers(ranges, ["turn"], "number").withColumn(
        "chain", expr("turn - number")
    )
    chain_starts = chains.groupBy("chain").agg(F.min("turn").alias("first_turn"))
    return chains.join(chain_starts, "chain").filter(
        (col("turn") - col("first_turn")) % 2 == 0
    )


def _merge_multiline_records(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    exploded_line_id = explode(sequence("first_id", "last_id")).alias("line_id")
    range_lines = checkpoint(ranges.select("first_id", "last_id", exploded_line_id))
    complete = lines.filter("is_whole")
    incomplete = lines.filter(~col("is_whole"))
    # Shuffle only incomplete lines, plus the rare lines inside quotes that parse as full records.
    embedded_ids = checkpoint(range_lines.join(incomplete, "line_id", "left_anti"))
    fragments = incomplete.unionByName(filter_by_ids(complete, embedded_ids, "line_id"))

    line_end = when(col("line_id") < col("last_id"), col("line_end")).otherwise("")
    fragment = struct("line_id", concat("line_text", line_end).alias("text"))
    records = (
        fragments.join(range_lines, "line_id", "left")
        .groupBy(coalesce("first_id", "line_id").alias("line_id"), "file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sort_array(collect_list(fragment))["text"], "").alias(
                "line_text"
            ),
        )
    )
    single_line_records = exclude_ids(complete, embedded_ids, "line_id").select(
        records.columns
    )
    return single_line_records.unionByName(checkpoint(records))
