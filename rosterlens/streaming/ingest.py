"""Streaming ingestion of employee CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from rosterlens.jobs.ingest import (
    accepted_records,
    validate_lines,
    is_accepted,
    rejected_lines,
)
from rosterlens.session import checkpoint
from rosterlens.sources.store import CompactingTable, CountsTable
from rosterlens.streaming.runner import start_stream


class LineIngest:
    """Appends valid records to ``landing`` and invalid lines to ``quarantine``.

    ``tally`` holds per-file counts of both. Valid lines are not deduplicated.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.landing = CompactingTable(spark, f"{output}/landing")
        self.quarantine = CompactingTable(spark, f"{output}/quarantine")
        self.tally = CountsTable(spark, f"{output}/tally", ["file_name"])

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of raw lines."""
        return start_stream(lines, self.apply, self.output, interval)

    def apply(self, lines: DataFrame, batch_label: str) -> None:
        """Ingest one micro-batch, skipping tables it has already been written to."""
        validated_df = checkpoint(validate_lines(lines))
        if not self.landing.was_written_by(batch_label):
            self.landing.add(accepted_records(validated_df), batch_label)
        if not self.quarantine.was_written_by(batch_label):
            self.quarantine.add(rejected_lines(validated_df), batch_label)
        if not self.tally.was_written_by(batch_label):
            counts_df = validated_df.groupBy("file_name").agg(
                count("*").alias("total_lines"),
                count_if("skipped").alias("skipped"),
                count_if(is_accepted()).alias("accepted"),
                count("reason").alias("rejected"),
            )
            self.tally.add(counts_df, batch_label)
